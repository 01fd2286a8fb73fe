"""Helpers for collecting Spark job metrics from the event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from feedlens.sources.shared import generate_unique_name


@contextmanager
def _capture_event_log(spark: SparkSession, file: Path) -> Iterator[None]:
    """Log Spark events for the ``with`` block only; a full session log would take gigabytes."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        file.name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(file.parent.as_uri()),
        conf,
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()


@contextmanager
def shuffled_rows(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count shuffle records written in the ``with`` block, keyed by streaming batch ID.

    Non-streaming stages use key -1. The yielded counter is populated when the block exits.
    """
    log_file = folder / generate_unique_name()
    rows_by_batch = Counter()
    batch_by_stage = {}
    with _capture_event_log(spark, log_file):
        yield rows_by_batch
    with log_file.open(encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                batch_id = event["Properties"].get("streaming.sql.batchId", -1)
                batch_by_stage[event["Stage Info"]["Stage ID"]] = int(batch_id)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_written = event["Task Metrics"]["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                rows_by_batch[
                    batch_by_stage.get(event["Stage ID"], -1)
                ] += records_written


@contextmanager
def most_rows_in_a_task(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Record the maximum per-task row counts in the ``with`` block.

    ``read`` counts shuffle records read; ``made`` counts the output rows of a single operator.
    """
    log_file = folder / generate_unique_name()
    max_rows = Counter()
    with _capture_event_log(spark, log_file):
        yield max_rows
    with log_file.open(encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                max_rows["read"] = max(max_rows["read"], records_read)
                for metric in event["Task Info"]["Accumulables"]:
                    if metric.get("Name") == "number of output rows":
                        max_rows["made"] = max(max_rows["made"], int(metric["Update"]))
