"""Information-theoretic sanitisation (Sánchez and Batet, 2016).

Masking an entity is not enough if it can be re-identified from the remaining terms. The corpus
models the attacker's background knowledge. An entity c has information content IC = -log p(c), of
which a term t discloses PMI = log(p(c, t) / (p(c) p(t))). A term whose disclosure, PMI / IC,
reaches the threshold is generalised throughout each document where it co-occurs with that entity,
or redacted if its generalised form also reaches the threshold.

Implemented entirely with DataFrame operations. Term counts use map-side aggregation, so a term or
entity that appears in every document shuffles only one row per task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.arrays import bind, sorted_contains
from feedlens.llm.corpus import (
    document_key,
    key_documents,
    null_to_empty,
    extract_words,
)
from feedlens.llm.privacy.identifiers import IDENTIFIERS, Identifier, identifier_spans
from feedlens.llm.privacy.spans import drop_overlapping, find_spans, replace
from feedlens.operators.joins import (
    join_materialized_lookup,
    join_lookup,
    join_sparse,
    prefilter_by_keys,
)
from feedlens.sources.shared import materialize

TERM_KIND = "term"
REDACTED = "[REDACTED]"

_TERM = r"[\p{L}\p{M}\p{N}]++"
_PAIR_KEYS = ["entity_id", "term_id"]
_SHINGLE_TERMS = 3
_SKETCH_SIZE = 256


def first_letters(term: Column) -> Column:
    """Generalise a term to its three-character prefix, e.g. ``94305`` to ``943*``."""
    return F.concat(F.substring(term, 1, 3), F.lit("*"))


@dataclass(frozen=True)
class Policy:
    """The identifiers to protect and the disclosure threshold for terms.

    A term and an entity co-occur if they appear anywhere in the same document. They must co-occur
    in at least ``min_texts`` distinct texts; otherwise any word that appears once in the corpus
    would score as full disclosure. Near-duplicates, whose three-term shingles have a Jaccard
    similarity of at least ``copies_from``, count as one text. A value above 1 merges only exact
    duplicates. ``generalise`` maps a lower-case term to a broader one, e.g. through a taxonomy.
    """

    identifiers: Sequence[Identifier] = IDENTIFIERS
    max_disclosure: float = 0.9
    min_texts: int = 2
    generalise: Callable[[Column], Column] = first_letters
    copies_from: float = 0.5

    def forms(self, terms: Column) -> Column:
        """Return the distinct lower-case and generalised forms of ``terms``."""
        return bind(
            F.transform(F.array_distinct(terms), lambda term: F.lower(term)),
            lambda lowered: F.array_union(
                lowered, F.transform(lowered, lambda term: self.generalise(term))
            ),
        )


def _with_hash_id(df: DataFrame, col_name: str) -> DataFrame:
    """Add a hash of the entity or term column for use as a fixed-size join key."""
    return df.withColumn(f"{col_name}_id", F.xxhash64(col_name))


def _extract_entities(texts: DataFrame, policy: Policy, *keep_cols: str) -> DataFrame:
    """Explode each text into one row per distinct ``entity``, retaining ``keep_cols``."""
    entities = F.array_distinct(
        identifier_spans(F.col("text"), policy.identifiers)["entity"]
    )
    return _with_hash_id(
        texts.select(*keep_cols, F.explode(entities).alias("entity")), "entity"
    )


def _extract_terms(texts: DataFrame, policy: Policy, *keep_cols: str) -> DataFrame:
    """Explode each text into its distinct terms and generalised forms, retaining ``keep_cols``."""
    forms = policy.forms(extract_words("text", _TERM))
    return _with_hash_id(
        texts.select(*keep_cols, F.explode(forms).alias("term")), "term"
    )


def _find_recurring_entities(
    docs: DataFrame, policy: Policy
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the entities found in at least ``min_texts`` texts, their mentions and those texts.

    Most entities appear in only one text, so prefiltering avoids extracting terms for them.
    Duplicate texts are collapsed into one row, with the document count in ``docs``.
    """
    texts = docs.select(
        document_key().alias("key"), null_to_empty("text").alias("text")
    )
    texts = texts.withColumn("text_hash", F.col("key.text_hash"))
    all_mentions = materialize(
        _extract_entities(texts, policy, "key", "text_hash").drop("entity")
    )
    entities = materialize(
        all_mentions.groupBy("entity_id", "text_hash")
        .count()
        .groupBy("entity_id")
        .agg(
            F.sum("count").alias("entity_docs"),
            F.count("*").alias("texts"),
            F.bit_xor("text_hash").alias("texts_hash"),
        )
        .filter(F.col("texts") >= policy.min_texts)
    )
    mentions = materialize(prefilter_by_keys(all_mentions, entities, ["entity_id"]))
    grouped_texts = prefilter_by_keys(texts, mentions, ["text_hash"]).groupBy(
        "text_hash", "text"
    )
    return (
        entities,
        mentions,
        materialize(grouped_texts.agg(F.count("*").alias("docs"))),
    )


def _build_entity_term_pairs(
    docs: DataFrame,
    entities: DataFrame,
    mentions: DataFrame,
    texts: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Return one row per text and entity-term pair, with entity and term document frequencies."""
    text_terms = materialize(
        _extract_terms(texts, policy, "text_hash", "docs").drop("term")
    )
    recurring_terms = (
        text_terms.groupBy("term_id").count().filter(F.col("count") >= policy.min_texts)
    )
    term_counts = (
        prefilter_by_keys(_extract_terms(docs, policy), recurring_terms, ["term_id"])
        .groupBy("term_id")
        .agg(F.count("*").alias("term_docs"))
    )
    mentions_with_counts = join_lookup(
        mentions, entities.select("entity_id", "entity_docs"), ["entity_id"]
    )
    terms_with_counts = materialize(join_lookup(text_terms, term_counts, ["term_id"]))
    return join_lookup(
        terms_with_counts, mentions_with_counts.drop("key").distinct(), ["text_hash"]
    )


def _disclosure_score(joint_docs: Column, corpus_size: int) -> Column:
    information_content = F.log(corpus_size / F.col("entity_docs"))
    pmi = information_content + F.log(joint_docs / F.col("term_docs"))
    return F.zeroifnull(F.try_divide(pmi, information_content))


def _score_pairs(pairs: DataFrame, corpus_size: int, policy: Policy) -> DataFrame:
    """Compute counts and ``disclosure`` for pairs in at least ``min_texts`` distinct texts."""
    return (
        pairs.groupBy(*_PAIR_KEYS, "entity_docs", "term_docs")
        .agg(F.sum("docs").alias("joint_docs"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= policy.min_texts)
        .drop("texts")
        .withColumn("disclosure", _disclosure_score(F.col("joint_docs"), corpus_size))
    )


def _minhash_sketch(text: Column | str) -> Column:
    """Build a bottom-k MinHash sketch of the full text's term shingles (Broder, 1997)."""

    def hash_shingles(terms: Column) -> Column:
        return F.transform(
            terms,
            lambda _, i: F.hash(
                *(F.get(terms, i - offset) for offset in range(_SHINGLE_TERMS))
            ),
        )

    return _bottom_k(
        F.array_distinct(bind(extract_words(F.lower(text), _TERM), hash_shingles))
    )


def _bottom_k(hashes: Column) -> Column:
    return F.slice(F.sort_array(hashes), 1, _SKETCH_SIZE)


def _estimate_jaccard(left_col: str, right_col: str) -> Column:
    """Estimate Jaccard similarity from sketches: exact for short texts, else within about 0.03."""
    sample = _bottom_k(F.array_union(left_col, right_col))
    return F.size(
        F.array_intersect(sample, F.array_intersect(left_col, right_col))
    ) / F.size(sample)


def _filter_by_distinct_texts(
    pairs: DataFrame, texts: DataFrame, policy: Policy
) -> DataFrame:
    """Keep the pairs found in at least ``min_texts`` texts after near-duplicate removal.

    Each iteration drops a pair's first text and its near-duplicates. Texts are compared only with
    that first text, so the cost is linear in the size of a near-duplicate cluster.
    """
    sketches = materialize(
        texts.select("text_hash", _minhash_sketch("text").alias("sketch"))
    )
    first_sketches = sketches.toDF("first_hash", "first_sketch")
    entry_count = sketches.count() * _SKETCH_SIZE
    comparison_keys = ["text_hash", "first_hash"]
    for _ in range(policy.min_texts - 1):
        first_hashes = pairs.groupBy(*_PAIR_KEYS).agg(
            F.min("text_hash").alias("first_hash")
        )
        remaining = materialize(
            join_lookup(pairs, first_hashes, _PAIR_KEYS).filter(
                "text_hash != first_hash"
            )
        )
        text_pairs = remaining.select(*comparison_keys).distinct()
        text_pairs = join_materialized_lookup(
            materialize(text_pairs), sketches, entry_count, ["text_hash"]
        )
        text_pairs = join_materialized_lookup(
            materialize(text_pairs), first_sketches, entry_count, ["first_hash"]
        )
        dissimilar = text_pairs.filter(
            _estimate_jaccard("sketch", "first_sketch") < policy.copies_from
        )
        pairs = join_lookup(
            remaining, dissimilar.select(*comparison_keys), comparison_keys
        ).drop("first_hash")
    return pairs.select(*_PAIR_KEYS).distinct()


def compute_disclosures(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Score how much each ``term`` or generalised form discloses about a co-occurring ``entity``.

    Counts cover the full text of every document. ``disclosure`` is 1 if the term occurs only with
    the entity, and 0 if they are independent or the entity appears in every document.
    """
    entities, mentions, texts = _find_recurring_entities(docs, policy)
    pairs = materialize(
        _build_entity_term_pairs(docs, entities, mentions, texts, policy)
    )
    supported_pairs = _filter_by_distinct_texts(
        pairs.select(*_PAIR_KEYS, "text_hash"), texts, policy
    )
    scores = join_lookup(
        _score_pairs(pairs, docs.count(), policy), supported_pairs, _PAIR_KEYS
    )
    scores = join_lookup(
        scores, _extract_entities(texts, policy).distinct(), ["entity_id"]
    )
    scores = join_lookup(scores, _extract_terms(texts, policy).distinct(), ["term_id"])
    return scores.select(
        "entity", "term", "entity_docs", "term_docs", "joint_docs", "disclosure"
    )


def _find_revealing_terms(docs: DataFrame, policy: Policy) -> DataFrame:
    """Return the ``revealing`` terms and ``unsafe`` replacements for each document ``key``."""
    entities, mentions, texts = _find_recurring_entities(docs, policy)
    corpus_size = docs.count()
    # Entities in exactly the same texts share their revealing terms, so keep one per group.
    representatives = entities.groupBy("texts_hash", "entity_docs").agg(
        F.expr("min(entity_id) entity_id")
    )
    # The joint count cannot exceed the entity or term count. This bound prunes all common terms.
    upper_bound = _disclosure_score(F.least("entity_docs", "term_docs"), corpus_size)
    pairs = _build_entity_term_pairs(docs, representatives, mentions, texts, policy)
    pairs = materialize(pairs.filter(upper_bound >= policy.max_disclosure))
    violations = _score_pairs(pairs, corpus_size, policy).filter(
        F.col("disclosure") >= policy.max_disclosure
    )
    unsafe_pairs = materialize(
        join_lookup(
            pairs.select(*_PAIR_KEYS, "text_hash"),
            violations.select(*_PAIR_KEYS),
            _PAIR_KEYS,
        )
    )
    supported_pairs = _filter_by_distinct_texts(unsafe_pairs, texts, policy).withColumn(
        "attested", F.col("term_id")
    )
    terms_by_text = materialize(
        join_lookup(unsafe_pairs, supported_pairs, _PAIR_KEYS, "left")
        .groupBy("text_hash")
        .agg(
            F.sort_array(F.collect_set("attested")).alias("revealing"),
            F.sort_array(F.collect_set("term_id")).alias("unsafe"),
        )
        .filter(F.size("revealing") > 0)
    )
    doc_keys = mentions.select("key", "text_hash").distinct()
    return materialize(
        join_materialized_lookup(
            doc_keys, terms_by_text, _count_entries(terms_by_text), ["text_hash"]
        )
    )


def _count_entries(term_lists: DataFrame) -> int:
    return term_lists.agg(
        F.zeroifnull(F.sum(F.size("revealing") + F.size("unsafe")))
    ).first()[0]


def _term_spans(
    text: Column, revealing_ids: Column, unsafe_ids: Column, policy: Policy
) -> Column:
    def to_replacement_span(match: Column) -> Column:
        generalised = policy.generalise(F.lower(match["value"]))
        is_safe = generalised.isNotNull() & ~sorted_contains(
            unsafe_ids, F.xxhash64(generalised)
        )
        return _make_span(
            match, F.lit(TERM_KIND), F.when(is_safe, generalised).otherwise(REDACTED)
        )

    def is_revealing(match: Column) -> Column:
        return sorted_contains(revealing_ids, F.xxhash64(F.lower(match["value"])))

    matches = F.filter(find_spans(text, _TERM), is_revealing)
    return F.transform(matches, to_replacement_span)


def _make_span(span: Column, kind: Column, replacement: Column) -> Column:
    bounds = (span[name].alias(name) for name in ("start", "end"))
    return F.struct(*bounds, kind.alias("kind"), replacement.alias("replacement"))


def _with_spans(docs: DataFrame, policy: Policy) -> DataFrame:
    """Return each document as a ``row`` struct with the ``spans`` to replace."""
    terms_by_doc = _find_revealing_terms(docs, policy)
    text = null_to_empty("row.text")
    revealing_ids = F.col("revealing")
    term_spans = _term_spans(text, revealing_ids, F.col("unsafe"), policy)

    def merge_spans(entity_spans: Column) -> Column:
        masks = F.transform(
            entity_spans,
            lambda s: _make_span(
                s, s["kind"], F.upper(F.format_string("[%s]", s["kind"]))
            ),
        )
        merged = F.sort_array(
            F.concat(masks, drop_overlapping(term_spans, entity_spans))
        )
        return F.when(revealing_ids.isNull(), masks).otherwise(merged)

    spans = bind(identifier_spans(text, policy.identifiers), merge_spans)
    joined = join_sparse(
        key_documents(docs), terms_by_doc, _count_entries(terms_by_doc), ["key"]
    )
    return joined.select("row", spans.alias("spans"))


def find_personal_data(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Find the ``spans`` of personal data in each ``doc_id, text`` row.

    Spans are ``start, end, kind, replacement`` structs with code point offsets, sorted by start.
    They cover all identifiers in the text and, with kind ``term``, the terms that disclose them.
    The disclosure threshold is inclusive. Null or empty texts and texts without identifiers have no
    spans. Duplicate rows and rows with a null id each produce a row and count as a document. Other
    columns are ignored, and empty input returns no rows.
    """
    return _with_spans(docs.select("doc_id", "text"), policy).select(
        "row.doc_id", "spans"
    )


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return ``docs`` with every span found by ``find_personal_data`` replaced in ``text``.

    Other columns, null texts and texts without spans are unchanged.
    """
    sanitised = F.col("row").withField(
        "text", replace(F.col("row.text"), F.col("spans"))
    )
    return _with_spans(docs, policy).select(sanitised.alias("row")).select("row.*")
