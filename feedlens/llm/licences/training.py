"""Train and calibrate the paragraph-level licence classifier."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.arrays import nested_literal
from feedlens.llm.licences.features import is_feature, extract_ngrams, tokenize
from feedlens.llm.licences.wordings import NOTICES, UNKNOWN
from feedlens.llm.regression import fit_to_convergence
from feedlens.sources.shared import materialize

MAX_EXAMPLES = 2000

_HELD_OUT_EVERY = 4
_VARIANTS = 6
_WORD_DROPOUT_ONE_IN = 10
_REG_PARAM = 2e-4
_TEMPERATURES = [0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8]
_UNKNOWN_SHIFTS = [step / 2 for step in range(-6, 7)]


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated multinomial logistic regression, with templates to confirm its predictions.

    ``families`` starts with the unknown class. ``intercepts`` and each n-gram's ``weights`` hold
    one value per family. ``templates`` holds the n-grams of each notice, grouped by family.
    """

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: list[list[list[str]]]


def load_builtin_notices(spark: SparkSession) -> DataFrame:
    """Load the built-in labelled paragraphs as ``family, text`` rows."""
    by_family = spark.range(1).select(
        F.explode(nested_literal(NOTICES)).alias("family", "texts")
    )
    return by_family.select("family", F.explode("texts").alias("text"))


def _augment_with_dropout(notices: DataFrame) -> DataFrame:
    """Return n-grams for each notice and its word-dropout variants, so no single word dominates."""
    variant = F.col("variant")
    tokens = F.filter(
        tokenize("text"),
        lambda _, i: (variant == 0)
        | (F.xxhash64("text", variant, i) % _WORD_DROPOUT_ONE_IN != 0),
    )
    variants = notices.withColumn(
        "variant", F.explode(nested_literal(list(range(_VARIANTS))))
    )
    return variants.select("family", "held_out", extract_ngrams(tokens).alias("ngrams"))


def _fit_calibration(
    model: LogisticRegressionModel, held_out: DataFrame
) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class logit shift that minimize held-out log loss."""
    logits = F.transform(
        vector_to_array(F.col("rawPrediction")),
        lambda raw, i: (raw + F.when(i == 0, F.col("shift")).otherwise(0))
        / F.col("temperature"),
    )
    losses = (
        model.transform(held_out)
        .withColumn("temperature", F.explode(nested_literal(_TEMPERATURES)))
        .withColumn("shift", F.explode(nested_literal(_UNKNOWN_SHIFTS)))
        .withColumn("logits", logits)
        .groupBy("temperature", "shift")
        .agg(
            F.expr(
                "avg(ln(aggregate(logits, 0D, (t, x) -> t + exp(x))) - logits[label]) AS loss"
            )
        )
    )
    best = losses.orderBy("loss", "temperature", "shift").first()
    return (best.temperature, best.shift) if best else (1.0, 0.0)


def train_licence_model(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LicenceModel:
    """Fit the classifier on ``family, text`` rows, where ``unknown`` labels non-licence text.

    Drops rows with nulls, deduplicates, and samples at most ``max_examples`` rows by hash. Every
    fourth example of each family is held out from a preliminary fit to calibrate the probabilities.
    L1 regularization drives most n-gram weights to zero.
    """
    deduplicated = labelled.select("family", "text").dropna().distinct()
    row_number = F.row_number().over(
        Window.partitionBy("family").orderBy(F.xxhash64("text"))
    )
    notices = materialize(
        deduplicated.orderBy(F.xxhash64("family", "text"))
        .limit(max_examples)
        .withColumn("held_out", row_number % _HELD_OUT_EVERY == 0)
    )
    templates = defaultdict(list)
    for family, ngrams in sorted(
        notices.select("family", extract_ngrams(tokenize("text"))).collect()
    ):
        templates[family].append([ngram for ngram in ngrams if is_feature(ngram)])
    if UNKNOWN not in templates or len(templates) < 2:
        raise ValueError(
            f"training needs paragraphs of a licence family and of {UNKNOWN!r}"
        )
    families = [UNKNOWN, *sorted(set(templates) - {UNKNOWN})]
    vocabulary = sorted(
        {ngram for group in templates.values() for ngrams in group for ngram in ngrams}
    )

    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "ngrams", "features")
    label = F.array_position(nested_literal(families), F.col("family")) - 1
    examples = materialize(
        vectorizer.transform(_augment_with_dropout(notices)).withColumn("label", label)
    )
    regression = LogisticRegression(
        family="multinomial",
        regParam=_REG_PARAM,
        elasticNetParam=0.5,
        standardization=False,
        tol=1e-3,
    )
    preliminary_model = fit_to_convergence(regression, examples.filter("NOT held_out"))
    temperature, shift = _fit_calibration(
        preliminary_model, examples.filter("held_out")
    )
    model = fit_to_convergence(regression, examples)
    intercepts = model.interceptVector.toArray() + shift * (
        np.arange(len(families)) == 0
    )
    weights = zip(vocabulary, model.coefficientMatrix.toArray().T / temperature)
    return LicenceModel(
        families,
        (intercepts / temperature).tolist(),
        {ngram: row.tolist() for ngram, row in weights if row.any()},
        [[], *(templates[family] for family in families[1:])],
    )
