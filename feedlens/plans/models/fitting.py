"""Distributed model fitting. Only parameters and fixed-size aggregates reach the driver."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.errors import ConvergenceError

StatisticsFn = Callable[[int, pd.DataFrame], np.ndarray]

# Fits run to convergence. Reaching this many iterations raises ConvergenceError.
MAX_STEPS = 1000

# Keeps a predicted probability strictly between 0 and 1.
_MAX_LOG_ODDS = 20.0
# Features are scaled to a spread of about 1, so centroids that move less than this have converged.
_KMEANS_TOLERANCE = 0.005


def _to_training_data(
    df: DataFrame, features: Mapping[str, str], label: str
) -> DataFrame:
    values = F.array(*(F.expr(f"double({expr})") for expr in features.values()))
    label_col = F.expr(f"double({label}) AS label")
    return df.select(array_to_vector(values).alias("features"), label_col)


def _linear_predictor(
    features: Mapping[str, str], intercept: float, weights: np.ndarray
) -> Column:
    values = (F.expr(f"double({expr})") for expr in features.values())
    return sum(
        (value * float(weight) for value, weight in zip(values, weights)),
        F.lit(intercept),
    )


def fit_logistic_scorer(
    df: DataFrame, features: Mapping[str, str], label: str, reg_param: float
) -> Column:
    """Fit a logistic regression of ``label`` on ``features`` and return a scoring expression.

    Features and label must be non-null SQL expressions. If either class has no examples, no model
    can be fitted and the score is a constant: the smoothed positive rate.
    """
    num_rows, num_positives = df.selectExpr("count(*)", f"count_if({label})").first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    regression = LogisticRegression(regParam=reg_param, maxIter=MAX_STEPS)
    model = regression.fit(_to_training_data(df, features, label))
    if model.summary.totalIterations >= MAX_STEPS:
        raise ConvergenceError("the logistic regression", MAX_STEPS)
    log_odds = _linear_predictor(
        features, model.intercept, model.coefficients.toArray()
    )
    clipped_log_odds = F.greatest(
        F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
    )
    return 1 / (1 + F.exp(-clipped_log_odds))


def assign_clusters(
    df: DataFrame, features: Column, k: int, seed: int, name: str
) -> DataFrame:
    """Add each row's k-means cluster ID as ``name``, numbered by ascending centroid coordinate sum.

    ``features`` is a numeric array column. ``df`` is read more than once, so pass it materialized.
    """
    if df.isEmpty():
        return df.withColumn(name, F.lit(0))
    vector_df = df.withColumn("_point", array_to_vector(features))
    k_means = KMeans(
        featuresCol="_point", k=k, seed=seed, maxIter=MAX_STEPS, tol=_KMEANS_TOLERANCE
    )
    model = k_means.fit(vector_df)
    if model.summary.numIter >= MAX_STEPS:
        raise ConvergenceError("k-means", MAX_STEPS)
    cluster_ranks = np.argsort(
        np.argsort([centroid.sum() for centroid in model.clusterCenters()])
    )
    cluster_id = F.get(F.lit(cluster_ranks.tolist()), model.getPredictionCol())
    return model.transform(vector_df).select(*df.columns, cluster_id.alias(name))


def sum_statistics(
    df: DataFrame, group_col: str, stats_fn: StatisticsFn
) -> dict[int, np.ndarray]:
    """Sum a statistics matrix over the rows of each group, as one pass of an optimizer.

    ``group_col`` must be a low-cardinality integer column. ``stats_fn`` runs on the executors, on
    one batch of a group's rows at a time. Pass a nested function: it is serialized with the task,
    so executors do not need this package installed.
    """

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group_pdf in batch.groupby(group_col):
                matrix = stats_fn(key, group_pdf)
                row, column = np.indices(matrix.shape).reshape(2, -1)
                entries = {
                    "key": key,
                    "row": row,
                    "column": column,
                    "value": matrix.ravel(),
                }
                yield pd.DataFrame(entries)

    partials = df.mapInPandas(
        compute_partial_sums, "key long, row long, column long, value double"
    )
    sums = partials.groupBy("key", "row", "column").agg(F.sum("value").alias("value"))
    return {
        key: entries.pivot(index="row", columns="column", values="value").to_numpy()
        for key, entries in sums.toArrow().to_pandas().groupby("key")
    }
