"""Extend a lexicon from labelled texts by selecting new words and stems and fitting weights."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import split_batch
from feedlens.llm.regression import fit_to_convergence, sparse_vector
from feedlens.llm.toxicity.folding import folded_words
from feedlens.llm.toxicity.lexicon import (
    BASIC_LEXICON,
    STEM_WILDCARD,
    Lexicon,
    match_densities,
    entry_pattern,
)
from feedlens.sources.shared import materialize

_STEM_LENGTHS = (4, 5)
_MIN_TEXTS = 3
# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_MIN_EVIDENCE = 10.8
_PRIOR_VARIANCE = 25.0
_TOLERANCE = 1e-4
_SLICE_BYTES = 1 << 22


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        chunk for batch in batches for chunk in split_batch(batch, _SLICE_BYTES)
    ):
        text_counts, toxic_counts = Counter(), Counter()
        for text, label in zip(chunk["text"].tolist(), chunk["label"].tolist()):
            entries = set(folded_words(text))
            for stem_length in _STEM_LENGTHS:
                stems = {
                    word[:stem_length] for word in entries if len(word) >= stem_length
                }
                entries.update(stem + STEM_WILDCARD for stem in stems if stem.isalpha())
            text_counts.update(entries)
            if label:
                toxic_counts.update(entries)
        yield pa.record_batch(
            [
                list(text_counts),
                list(text_counts.values()),
                [toxic_counts[entry] for entry in text_counts],
            ],
            pa.schema({"entry": pa.string(), "texts": pa.int64(), "toxic": pa.int64()}),
        )


def _select_candidate_entries(examples: DataFrame) -> list[str]:
    """Return all words and stems that occur mostly in toxic texts, ranked by G-test statistic."""
    base_rate = examples.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return []
    toxic_count = F.col("toxic")
    text_count = F.col("texts")
    log_ratio_terms = (
        F.zeroifnull(observed * F.log(observed / (text_count * rate)))
        for observed, rate in (
            (toxic_count, base_rate),
            (text_count - toxic_count, 1 - base_rate),
        )
    )
    candidates = (
        examples.mapInArrow(_partial_counts, "entry string, texts long, toxic long")
        .groupBy("entry")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(
            (toxic_count >= _MIN_TEXTS)
            & (toxic_count >= text_count * max(0.5, base_rate))
        )
        .withColumn("evidence", 2 * sum(log_ratio_terms))
        .filter(F.col("evidence") > _MIN_EVIDENCE)
    )
    return [
        row.entry for row in candidates.orderBy(F.desc("evidence"), "entry").collect()
    ]


def _find_benign_entries(match_counts: DataFrame) -> set[int]:
    """Return the indices of entries that match at least ``_MIN_TEXTS`` more clean than toxic texts."""
    margins = (
        match_counts.select(F.explode("matches.entry").alias("entry"), "label", "texts")
        .groupBy("entry")
        .agg(F.expr("sum(texts * (1 - 2 * label))").alias("lead_of_clean"))
    )
    return {
        row.entry
        for row in margins.filter(F.col("lead_of_clean") >= _MIN_TEXTS).collect()
    }


def learn_lexicon(
    labelled_df: DataFrame, base_lexicon: Lexicon = BASIC_LEXICON
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` from all ``text, toxic`` rows (``toxic`` is 1 or 0).

    Every word and stem with enough evidence becomes a feature, so no candidate displaces another.

    Weights come from a class-balanced logistic regression on match densities. They are never
    negative, and an entry of ``base_lexicon`` keeps at least its original weight unless the labels
    show it is benign. Unlabelled rows are skipped, null text is treated as empty and duplicate rows
    are counted. If either class is missing, ``base_lexicon`` is returned unchanged.
    """
    valid_df = labelled_df.filter("toxic IN (0, 1)")
    examples = materialize(
        valid_df.selectExpr("nvl(text, '') AS text", "double(toxic) AS label")
    )
    entries_by_pattern = {entry_pattern(entry): entry for entry in base_lexicon.weights}
    for entry in _select_candidate_entries(examples):
        entries_by_pattern.setdefault(entry_pattern(entry), entry)
    candidate_lexicon = replace(
        base_lexicon,
        weights={
            e: base_lexicon.weights.get(e, 0.0) for e in entries_by_pattern.values()
        },
    )
    match_counts = materialize(
        examples.select(
            match_densities("text", candidate_lexicon).alias("matches"), "label"
        )
        .groupBy("matches", "label")
        .agg(F.count("*").alias("texts"))
    )
    class_counts = dict(match_counts.groupBy("label").sum("texts").collect())
    if not candidate_lexicon.weights or len(class_counts) < 2:
        return base_lexicon

    estimator = LogisticRegression(
        regParam=1 / (_PRIOR_VARIANCE * 2 * class_counts[0]),
        standardization=False,
        weightCol="weight",
        tol=_TOLERANCE,
    )
    columns = {
        "features": sparse_vector(
            len(candidate_lexicon.weights), "matches.entry", "matches.density"
        ),
        "weight": F.col("texts")
        * F.when(F.col("label") == 1, class_counts[0] / class_counts[1]).otherwise(1),
    }
    model = fit_to_convergence(estimator, match_counts.withColumns(columns))
    benign_indices = _find_benign_entries(match_counts)
    coefficients = model.coefficients.toArray().tolist()
    # A lower bias needs larger weights to produce the same predictions.
    prior_scale = (
        max(model.intercept / base_lexicon.bias, 1) if base_lexicon.bias < 0 else 1
    )
    weights = {
        entry: round(
            max(
                coefficients[index],
                0 if index in benign_indices else prior_scale * prior,
            ),
            2,
        )
        for index, (entry, prior) in enumerate(candidate_lexicon.weights.items())
    }
    positive_weights = {
        entry: weight for entry, weight in weights.items() if weight > 0
    }
    return Lexicon(positive_weights, base_lexicon.exceptions, round(model.intercept, 2))
