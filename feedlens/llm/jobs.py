"""Jobs that each apply one corpus operator to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.corpus import in_fold, read_documents, read_labels, read_pages
from feedlens.llm.dedup.simhash import near_duplicate_groups
from feedlens.llm.extraction.scoring import extract_main_text
from feedlens.llm.fingerprints import OrderMinHash, as_hex
from feedlens.llm.language import identify_language, learn_profiles
from feedlens.llm.licences.scanning import detect_licences
from feedlens.llm.licences.training import load_builtin_notices, train_licence_model
from feedlens.llm.licences.wordings import UNKNOWN
from feedlens.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from feedlens.llm.packing.pieces import tokenize_and_split
from feedlens.llm.packing.sequences import pack
from feedlens.llm.packing.tokens import Vocabulary
from feedlens.llm.privacy.identifiers import NUMBER_KIND, WELL_FORMED_IDENTIFIERS
from feedlens.llm.privacy.sanitising import TERM_KIND, find_personal_data
from feedlens.llm.quality import quality_report
from feedlens.llm.toxicity.learning import learn_lexicon
from feedlens.llm.toxicity.lexicon import Lexicon, toxicity_probability
from feedlens.operators.joins import join_selective

SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7

# Document folds held out from training, as (fold index, number of folds).
_LANGUAGE_TEST_FOLD = (2, 4)
_TOXICITY_TEST_FOLD = (1, 3)


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary for sequence packing. The directory defaults to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            "pass the folder of word_bpe_49k.json, or name it in TOKENIZER_DIR"
        )
    return Vocabulary(
        os.path.join(vocab_dir, "word_bpe_49k.json"), end_id=1, by_word=True
    )


def train_toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Train the toxicity lexicon on the labelled documents outside the test fold."""
    train_labels = (
        labels.filter(~in_fold(*_TOXICITY_TEST_FOLD))
        .select("doc_id", "toxic")
        .distinct()
    )
    return learn_lexicon(
        join_selective(docs.select("doc_id", "text"), train_labels, ["doc_id"], "inner")
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the word count: source weights cycle 5, 2, 1; at most two epochs."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint, for estimating edit distance later."""
    fingerprint = as_hex(OrderMinHash().fingerprint("text"))
    return read_documents(spark, data_dir).select(
        "doc_id", fingerprint.alias("fingerprint")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token ID checksum."""
    docs = read_documents(spark, data_dir)
    chunks = tokenize_and_split(docs, load_vocabulary(tokenizer_dir), SEQUENCE_TOKENS)
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and the spans that redaction would replace.

    ``spans`` is formatted as ``kind:start:end,...``, ordered by kind and start. ``base_sha256``
    hashes only the well-formed identifier spans, excluding unformatted numbers and sensitive terms.
    """

    def format_spans(kind: str) -> Column:
        matches = F.filter("spans", lambda span: span["kind"] == kind)
        return F.transform(
            matches, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    base_spans = {
        identifier.kind: format_spans(identifier.kind)
        for identifier in WELL_FORMED_IDENTIFIERS
    }
    extra_spans = format_spans(NUMBER_KIND), format_spans(TERM_KIND)
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(spans).cast("long").alias(f"n_{kind}")
            for kind, spans in base_spans.items()
        ),
        F.sha2(F.concat_ws(",", *base_spans.values()), 256).alias("base_sha256"),
        F.concat_ws(",", *base_spans.values(), *extra_spans).alias("spans"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely confirmed ``licence``, or ``unknown``, with evidence.

    ``confirmed`` lists every family confirmed by a template match. ``unconfirmed`` lists families
    detected only by the classifier, which are candidates for manual review.
    """
    model = train_licence_model(load_builtin_notices(spark))
    findings = detect_licences("text", model).alias("findings")
    evidence = "f -> struct(f.probability, f.similarity, f.family, f.paragraph)"
    return (
        read_documents(spark, data_dir)
        .select("doc_id", findings)
        .withColumn("sure", F.expr("filter(findings, f -> f.confirmed)"))
        .withColumn("best", F.expr(f"array_max(transform(sure, {evidence}))"))
        .selectExpr(
            "doc_id",
            f"coalesce(best.family, '{UNKNOWN}') AS licence",
            "best.paragraph",
            "best.probability",
            "best.similarity",
            "concat_ws(',', sort_array(array_distinct(sure.family))) AS confirmed",
            "concat_ws(',', sort_array(array_except(findings.family, sure.family))) AS unconfirmed",
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_pages(spark, data_dir).select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it passes, and the rules it violates.

    ``base_failed`` flags severe failures: under 10 words, or over 20% of words in repeated windows.
    """
    report = quality_report("text").alias("report")
    reports = read_documents(spark, data_dir).select("doc_id", report)
    return reports.select("doc_id", "report.*").selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
        "kept AND NOT base_failed AS kept",
        "concat_ws(',', broken) AS broken_rules",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the standard mix samples per document, with its source's target."""
    documents = plan_standard_mix(read_documents(spark, data_dir)).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained without the ``held_out`` fold."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*_LANGUAGE_TEST_FOLD)
    prediction = identify_language("text", learn_profiles(docs.filter(~held_out)))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return predictions.select("doc_id", "held_out", "verdict.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding ``held_out`` labels from training."""
    docs = read_documents(spark, data_dir)
    score = toxicity_probability(
        "text", train_toxicity_lexicon(docs, read_labels(spark, data_dir))
    )
    return docs.select(
        "doc_id", in_fold(*_TOXICITY_TEST_FOLD).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))
