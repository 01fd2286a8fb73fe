"""Helpers for starting streaming queries and awaiting their termination."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlens.sources.inputs import stream_input
from feedlens.sources.warehouse import Warehouse

_PROGRESS_INTERVAL_SECONDS = 30

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available data and stops; the next run resumes from there.
    ``every_seconds`` keeps it running on a processing-time trigger. ``files_per_batch`` limits the
    number of files read per source in each batch.
    """

    every_seconds: int | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def stream_logs(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig
) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message logs as streaming DataFrames."""
    return (
        stream_input(spark, data_dir, "feed_actions", trigger.files_per_batch),
        stream_input(spark, data_dir, "message_actions", trigger.files_per_batch),
    )


def _await_termination(query: StreamingQuery, name: str) -> None:
    """Wait for the query to terminate, logging progress for each non-empty batch."""
    last_batch_id, has_stopped = -1, False
    while not has_stopped:
        has_stopped = query.awaitTermination(_PROGRESS_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and progress.numInputRows:
                last_batch_id = progress.batchId
                logger.info(
                    "%s: batch %d read %d rows",
                    name,
                    last_batch_id,
                    progress.numInputRows,
                )


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    name: str,
    trigger: TriggerConfig,
) -> None:
    """Call ``process_batch`` with each batch and its ID, resuming from the checkpoint ``name``."""
    writer = stream_df.writeStream.foreachBatch(process_batch)
    if trigger.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.every_seconds} seconds")
    query = writer.start(checkpointLocation=warehouse.checkpoint_location(name))
    try:
        _await_termination(query, name)
    finally:
        query.stop()
