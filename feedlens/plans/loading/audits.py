"""Data quality audits for the logs and completeness audits for their loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import ANDROID, IOS, LIKE, VIEW, sum_if, totals
from feedlens.functions.periods import day_number, is_late, utc_date
from feedlens.operators.joins import join_summary
from feedlens.operators.runs import get_latest_daily_runs
from feedlens.operators.skew import transform_by_group_size

LOAD_JOB = "slices_load"


def audit_log_quality(log: DataFrame) -> DataFrame:
    """Count a log's total, duplicate, incomplete, invalid-code, late and early rows per day.

    Duplicates match on every column except ``loaded_at``. Most rows are unique, so they are
    aggregated only after the shuffle; heavily duplicated rows are pre-aggregated before it.
    """
    dedup_columns = [column for column in log.columns if column != "loaded_at"]

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*dedup_columns).agg(
            F.count("*").alias("copies"),
            F.count_if(is_late()).alias("late_rows"),
            F.count_if(F.col("loaded_at") < F.col("time")).alias("early_rows"),
        )

    distinct_rows = transform_by_group_size(
        log, dedup_columns, ordinary=aggregate_duplicates, heavy=aggregate_duplicates
    )
    has_null = F.expr(" OR ".join(f"{column} IS NULL" for column in dedup_columns))
    is_invalid_action = (
        ~F.col("action").isin(VIEW, LIKE) if "action" in dedup_columns else F.lit(False)
    )
    return distinct_rows.groupBy(utc_date().alias("date")).agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        sum_if(has_null, "copies").alias("with_nulls"),
        sum_if(is_invalid_action, "copies").alias("odd_action"),
        sum_if(~F.col("os").isin(IOS, ANDROID), "copies").alias("odd_os"),
        *totals("late_rows", "early_rows"),
    )


def audit_load_completeness(events: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Count missed rows per event day and mark its load ``missing``, ``stale`` or ``complete``."""
    latest_runs = get_latest_daily_runs(job_runs, [LOAD_JOB])
    is_missed = F.col("started_at").isNull() | (
        F.col("loaded_at") > F.col("started_at")
    )
    status = (
        F.when(F.col("attempts") == 0, "missing")
        .when(F.col("missed_rows") > 0, "stale")
        .otherwise("complete")
    )
    return (
        join_summary(events.withColumn("day", day_number()), latest_runs, ["day"])
        .groupBy(F.date_from_unix_date("day").alias("event_date"), "attempts", "run_id")
        .agg(
            F.count("*").alias("total_rows"), F.count_if(is_missed).alias("missed_rows")
        )
        .fillna(0, ["attempts"])
        .withColumn("status", status)
    )
