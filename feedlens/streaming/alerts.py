"""Anomaly detection on closed buckets. History persists in a table across batches and restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.periods import BUCKET, DAY, utc_date
from feedlens.operators.bands import BandRule, flag_anomalies
from feedlens.plans.monitoring.alerts import ALERT, metric_series, publish_alerts
from feedlens.sources import outbox
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Warehouse
from feedlens.streaming.buckets import get_series_table, update_buckets

_BUCKETS_IN_CHART = 2 * (DAY // BUCKET)
_SCHEMA = """
    metric string, ts timestamp, value double, low double, up double, change double, date date
"""


class AlertMonitor:
    """Applies an anomaly rule to the given metrics and stores alerts in the table ``name``."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        rule: BandRule,
        metrics: Sequence[str],
        recipient: str,
    ):
        self.alerts = warehouse.table(name, _SCHEMA, ["date"])
        self._warehouse = warehouse
        self._series = f"{name}_buckets"
        self._rule = rule
        self._metrics = metrics
        self._recipient = recipient

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Evaluate the buckets closed or updated by a batch from ``select_bucket_inputs``."""
        update_buckets(self._warehouse, self._series, batch, batch_id, self._judge)

    def _judge(self, updated_buckets: DataFrame) -> None:
        """Evaluate the updated buckets and the later buckets whose bands depend on them."""
        rule = self._rule
        ts_seconds = F.unix_seconds("ts")
        min_ts, max_ts = updated_buckets.agg(
            F.min(ts_seconds), F.max(ts_seconds)
        ).first()
        history = get_series_table(self._warehouse, self._series).read()
        preceding = history.filter(ts_seconds < min_ts).orderBy(F.desc("ts"))
        following = history.filter(ts_seconds > max_ts).orderBy("ts")
        context_buckets = materialize(
            history.filter(ts_seconds.between(min_ts, max_ts))
            .union(preceding.limit(_BUCKETS_IN_CHART + rule.lookback))
            .union(following.limit(rule.lookback))
        )
        in_eval_range = ts_seconds.between(
            min_ts, context_buckets.agg(F.max(ts_seconds)).first()[0]
        )
        series = metric_series(context_buckets, self._metrics)
        anomalies = flag_anomalies(series, ["metric"], rule).filter(
            F.col("alert") & in_eval_range
        )
        current_alerts = materialize(anomalies.withColumn("date", utc_date("ts")))
        if not self.alerts.is_new():
            existing_alerts = self.alerts.read_near(context_buckets).filter(
                in_eval_range
            )
            self._withdraw(
                materialize(
                    existing_alerts.join(current_alerts, ["metric", "ts"], "left_anti")
                )
            )
        publish_alerts(current_alerts, series, rule, self._recipient, self._warehouse)
        self.alerts.upsert(current_alerts, ["metric", "ts"])

    def _withdraw(self, stale_alerts: DataFrame) -> None:
        entries = stale_alerts.selectExpr("metric AS subject", "ts")
        outbox.delete_entries(self._warehouse, ALERT, self._recipient, entries)
        self.alerts.delete(stale_alerts, ["metric", "ts"])
