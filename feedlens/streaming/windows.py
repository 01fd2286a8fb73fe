"""Find the windows that a batch closes, and the closed windows it updates with late data.

Times are expressed as bucket numbers, and a window is identified by its exclusive end bucket.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.periods import BUCKET, DAY, LATE_THRESHOLD
from feedlens.streaming.state import CounterStore, is_in_set

# Watermark delay: a window closes once the maximum event time is this far past its end.
CLOSE_AFTER = 2 * LATE_THRESHOLD

_CLOSE_DELAY_BUCKETS = CLOSE_AFTER // BUCKET
_BUCKETS_PER_DAY = DAY // BUCKET


class DueWindows(NamedTuple):
    """A predicate on ``end`` selecting the windows to compute, and all their partial aggregates."""

    is_due: Column
    partials: DataFrame


def find_due_windows(
    state: CounterStore, updates_df: DataFrame, window_size: int
) -> DueWindows:
    """Return the windows of ``window_size`` buckets to compute or recompute for ``updates_df``.

    Add the batch to ``state`` only after writing the results: from then on, these windows are
    treated as already closed.
    """
    end, bucket = F.col("end"), F.col("bucket")
    batch_max = updates_df.agg(F.max(bucket)).first()[0]
    state_max = state.latest(bucket)
    if batch_max is None:
        return DueWindows(F.lit(False), updates_df)
    if state_max is None:
        return DueWindows(
            end <= batch_max - _CLOSE_DELAY_BUCKETS,
            updates_df.filter(bucket < batch_max - _CLOSE_DELAY_BUCKETS),
        )

    watermark = state_max - _CLOSE_DELAY_BUCKETS
    late_buckets = (
        updates_df.filter(bucket < watermark).agg(F.collect_set(bucket)).first()[0]
    )
    reopened_ends = {
        e
        for b in late_buckets
        for e in range(b + 1, min(b + window_size, watermark) + 1)
    }
    needed_buckets = {b for e in reopened_ends for b in range(e - window_size, e)}
    is_due = is_in_set("end", reopened_ends)
    is_needed = is_in_set("bucket", needed_buckets)
    date_filter = is_in_set(
        "unix_date(date)", {b // _BUCKETS_PER_DAY for b in needed_buckets}
    )
    if batch_max > state_max:
        first_bucket = watermark + 1 - window_size
        last_bucket = batch_max - _CLOSE_DELAY_BUCKETS - 1
        is_due |= end.between(watermark + 1, last_bucket + 1)
        is_needed |= bucket.between(first_bucket, last_bucket)
        date_filter |= F.unix_date("date").between(
            first_bucket // _BUCKETS_PER_DAY, last_bucket // _BUCKETS_PER_DAY
        )
    return DueWindows(
        is_due, updates_df.unionByName(state.on_days(date_filter)).filter(is_needed)
    )
