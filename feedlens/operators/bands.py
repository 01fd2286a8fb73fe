"""Anomaly detection: flag values that fall outside a smoothed band and have changed sharply.

The functions take time series with ``ts`` and ``value`` columns, partitioned by ``keys``. Window
frames are row-based, not time-based.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BandRule:
    """The parameters of the alert rule.

    A raw band spans ``width`` standard deviations around the mean of the preceding ``history``
    values. Its bounds are averaged over a centred window of ``history`` rows, at least ``min_bands``
    of which must have a raw band. An alert also requires a relative change above ``min_change``.
    """

    history: int = 9
    width: float = 3.5
    min_bands: int = 5
    min_change: float = 0.3

    def __post_init__(self) -> None:
        if self.history < 2:
            raise ValueError(
                "a standard deviation needs a history of two values or more"
            )
        if not 1 <= self.min_bands <= self.history // 2 + 1:
            raise ValueError(
                f"min_bands must be from 1 to {self.history // 2 + 1}, "
                "or the latest row never has a band"
            )

    @property
    def lookback(self) -> int:
        """The number of preceding rows that a row's alert flag depends on."""
        return self.history + self.history // 2


DEFAULT_RULE = BandRule()


def _with_band(
    series: DataFrame,
    keys: Sequence[str],
    rule: BandRule,
    width: Column | float,
    rows_after: int,
) -> DataFrame:
    series_window = Window.partitionBy(*keys).orderBy("ts")
    trailing_window = series_window.rowsBetween(-rule.history, -1)
    smoothing_window = series_window.rowsBetween(-(rule.history // 2), rows_after)
    has_full_history = F.count("value").over(trailing_window) == rule.history
    has_min_bands = F.count("mean").over(smoothing_window) >= rule.min_bands
    margin = F.col("std") * width
    return series.withColumns(
        {
            "mean": F.when(has_full_history, F.avg("value").over(trailing_window)),
            "std": F.when(
                has_full_history, F.stddev_samp("value").over(trailing_window)
            ),
        }
    ).withColumns(
        {
            "low": F.when(
                has_min_bands, F.avg(F.col("mean") - margin).over(smoothing_window)
            ),
            "up": F.when(
                has_min_bands, F.avg(F.col("mean") + margin).over(smoothing_window)
            ),
        }
    )


def with_centred_bands(
    series: DataFrame, keys: Sequence[str], rule: BandRule = DEFAULT_RULE
) -> DataFrame:
    """Add the trailing ``mean`` and ``std`` and the centred band ``low, up`` for charting.

    This band looks ahead, so it widens around a spike and masks it. Use ``flag_anomalies`` for
    alerting.
    """
    return _with_band(
        series, keys, rule, rule.width, rows_after=(rule.history - 1) // 2
    )


def flag_anomalies(
    series: DataFrame,
    keys: Sequence[str],
    rule: BandRule = DEFAULT_RULE,
    width: Column | None = None,
) -> DataFrame:
    """Add ``low``, ``up``, ``change`` and ``alert``, evaluating each row without lookahead.

    If the previous value is zero, ``change`` is null and any non-zero value counts as a sharp
    change. ``width`` overrides the rule's width per series.
    """
    value = F.col("value")
    previous = F.lag("value").over(Window.partitionBy(*keys).orderBy("ts"))
    change = F.abs(1 - F.try_divide(value, previous))
    is_sharp_change = F.when(previous == 0, value != 0).otherwise(
        change > rule.min_change
    )
    is_outside_band = (value < F.col("low")) | (value > F.col("up"))
    bands_df = _with_band(
        series, keys, rule, rule.width if width is None else width, rows_after=0
    )
    return bands_df.select(
        *series.columns,
        "low",
        "up",
        change.alias("change"),
        F.coalesce(is_outside_band & is_sharp_change, F.lit(False)).alias("alert"),
    )
