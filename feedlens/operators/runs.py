"""Queries over the run history of scheduled jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.periods import utc_date


def get_started_runs(job_runs: DataFrame, job_names: Sequence[str]) -> DataFrame:
    """Return the runs of the given jobs, excluding those cancelled before they started."""
    return job_runs.filter(
        F.col("job").isin(*job_names) & F.col("started_at").isNotNull()
    )


def get_latest_daily_runs(job_runs: DataFrame, job_names: Sequence[str]) -> DataFrame:
    """Return ``attempts`` and the latest run's ID and start time per ``job`` and data ``date``.

    A daily job processes the day before its scheduled date. ``day`` is the data date in days since
    the epoch, for use as a join key. Ties on start time are broken by run ID.
    """
    return (
        get_started_runs(job_runs, job_names)
        .groupBy("job", F.date_sub(utc_date("scheduled_at"), 1).alias("date"))
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.struct("started_at", "run_id")).alias("last"),
        )
        .select("job", "date", "attempts", "last.run_id", "last.started_at")
        .withColumn("day", F.unix_date("date"))
    )
