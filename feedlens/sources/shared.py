"""Checkpointing to shared storage, so intermediate results survive executor loss."""

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import is_local, session_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_COALESCE_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then uses a temporary directory, removed on exit.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="feedlens-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def generate_unique_name() -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"feedlens_{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` for iterative self-joins and return it with its row count.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates, so repeated
    self-joins soon produce estimates with millions of digits and stall query planning. Caching the
    DataFrame first replaces the estimate with its measured size.
    """
    with session_settings(df.sparkSession, _COALESCE_CACHED_PARTITIONS):
        df.persist()
    try:
        row_count = df.count()
        return materialize(df), row_count
    finally:
        df.unpersist()
