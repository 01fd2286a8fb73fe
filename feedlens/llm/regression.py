"""Helpers for fitting Spark ML logistic regression on sparse features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.errors import ConvergenceError

MAX_STEPS = 1000

_ROWS_PER_TASK = 100_000


def sparse_vector(size: int, indices_col: str, values_col: str) -> Column:
    """Build a sparse vector in the JVM from columns of ascending indices and their values."""
    struct_sql = f"struct(0 AS type, {size} AS size, {indices_col} AS indices, {values_col} AS `values`)"
    vector_json = F.expr(f"to_json(struct({struct_sql} AS vector))")
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def fit_to_convergence(
    estimator: LogisticRegression, train_df: DataFrame
) -> LogisticRegressionModel:
    """Fit on materialized ``train_df``, raising ``ConvergenceError`` if it fails to converge."""
    # Each iteration runs a Spark job, so coalesce to avoid scheduling unnecessary tasks.
    coalesced_df = train_df.coalesce(train_df.count() // _ROWS_PER_TASK + 1)
    model = estimator.fit(coalesced_df, {estimator.maxIter: MAX_STEPS})
    if model.summary.totalIterations >= MAX_STEPS:
        raise ConvergenceError("the logistic regression", MAX_STEPS)
    return model
