"""Non-expiring streaming state, stored as partial aggregates in a table partitioned by day."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import totals
from feedlens.operators.joins import join_selective
from feedlens.operators.sizing import min_partition_count, repartition_by_size
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Warehouse

_EPOCH_DAY_EXPR = "unix_date(date)"
_MAX_SLOTS = 64


class _Segment(NamedTuple):
    """A table partition that aggregates a day's updates numbered ``first`` through ``last``."""

    day: int
    slot: int
    first: int
    last: int


def is_in_set(int_expr: str, values: Iterable[int]) -> Column:
    """Build an IN predicate for an integer expression; faster than ``isin`` for large sets."""
    in_list = ", ".join(map(str, values))
    return F.expr(f"{int_expr} IN ({in_list})") if in_list else F.lit(False)


def _next_segment(day: int, live_segments: Sequence[_Segment]) -> _Segment:
    """Return the segment for a day's next update, merging in segments of equal or smaller size."""
    first = last = live_segments[0].last + 1 if live_segments else 0
    for segment in live_segments:
        if segment.last - segment.first > last - first:
            break
        first = segment.first
    used_slots = {segment.slot for segment in live_segments}
    return _Segment(
        day, next(slot for slot in count() if slot not in used_slots), first, last
    )


class CounterStore:
    """Stores sums of ``counters`` per ``date`` and ``keys``, as of the start of batch ``batch_id``.

    A batch writes one segment for each day it updates. Segments are compacted like carries in a
    binary counter, so a day updated by n batches has about log n segments, and each row is
    rewritten about log n times.

    A new segment only overwrites a slot that earlier batches have made obsolete, and a batch does
    not read its own segments. Replaying a batch is therefore idempotent, even after a partial write.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: str,
        counters: Sequence[str],
        batch_id: int,
    ):
        counter_ddl = ", ".join(f"{counter} bigint" for counter in counters)
        schema = f"{keys}, {counter_ddl}, batch bigint, first bigint, last bigint, date date, slot int"
        self._table = warehouse.table(name, schema, ["date", "slot"], large=True)
        self._keys = ["date", *(column.split()[0] for column in keys.split(","))]
        self._counters = list(counters)
        self._batch_id = batch_id

    def summed(self, *dfs: DataFrame) -> DataFrame:
        """Union the inputs and sum counters by key, dropping keys whose sums are all zero."""
        aligned_dfs = (df.select(*self._keys, *self._counters) for df in dfs)
        sums_df = (
            reduce(DataFrame.union, aligned_dfs)
            .groupBy(*self._keys)
            .agg(*totals(*self._counters))
        )
        return sums_df.filter(
            reduce(or_, (F.col(counter) != 0 for counter in self._counters))
        )

    def on_days(self, date_filter: Column) -> DataFrame:
        """Return the partial aggregates whose ``date`` satisfies ``date_filter``."""
        return self._read(
            segment
            for segments in self._live(date_filter).values()
            for segment in segments
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the partial aggregates that match a row of ``keys_df`` on ``date`` and keys.

        Other days are pruned, and unmatched keys are filtered out before any shuffle.
        """
        if self._table.is_new():
            return self._read([])
        stored_df = self.on_days(is_in_set(_EPOCH_DAY_EXPR, self._days_of(keys_df)))
        if keys_df.columns == ["date"]:
            return stored_df
        return join_selective(stored_df, keys_df, keys_df.columns)

    def latest(self, time_col: Column | str) -> int | None:
        """Return the maximum stored ``time_col``, which must be numeric and grow with ``date``."""
        if self._table.is_new():
            return None
        for day in sorted(
            self._days_of(self._table.partition_values("date")), reverse=True
        ):
            max_time = (
                self._table.read()
                .filter(is_in_set(_EPOCH_DAY_EXPR, [day]))
                .agg(F.max(time_col))
                .first()[0]
            )
            if max_time is not None:
                return max_time
        return None

    def add(self, df: DataFrame) -> None:
        """Write this batch's materialized sums for later batches; negative values decrement."""
        if not (days := self._days_of(df)):
            return
        live_by_day = self._live(is_in_set(_EPOCH_DAY_EXPR, days))
        new_segments = [_next_segment(day, live_by_day[day]) for day in days]
        if to_compact := [
            old
            for new in new_segments
            for old in live_by_day[new.day]
            if old.first >= new.first
        ]:
            combined_df = df.select(*self._keys, *self._counters).union(
                self._read(to_compact)
            )
            df = materialize(self.summed(repartition_by_size(combined_df, self._keys)))
        map_entries = ", ".join(
            "{}, array({}, {}, {})".format(*segment) for segment in new_segments
        )
        segment_col = F.expr(f"map({map_entries})[{_EPOCH_DAY_EXPR}]")
        metadata_cols = {
            name: segment_col[i] for i, name in enumerate(_Segment._fields[1:])
        }
        metadata_cols["batch"] = F.lit(self._batch_id)
        # Each task sorts its output. Range partitioning bounds the sort and limits days per task.
        partitioned_df = df.repartitionByRange(min_partition_count(df), *self._keys)
        self._table.replace(partitioned_df.withColumns(metadata_cols), arranged=True)

    def _days_of(self, df: DataFrame) -> list[int]:
        return df.selectExpr(f"collect_set({_EPOCH_DAY_EXPR})").first()[0]

    def _live(self, date_filter: Column) -> dict[int, list[_Segment]]:
        """Return, per day, the segments covering each earlier batch exactly once, newest first."""
        live_by_day = defaultdict(list)
        if self._table.is_new():
            return live_by_day
        stored_df = self._table.read().filter(
            date_filter & (F.col("batch") < self._batch_id)
        )
        segment_rows = stored_df.selectExpr(
            f"collect_set(struct({_EPOCH_DAY_EXPR}, slot, first, last))"
        ).first()[0]
        for segment in sorted(map(_Segment._make, segment_rows), key=lambda s: -s.last):
            newer_segments = live_by_day[segment.day]
            if not newer_segments or segment.last < newer_segments[-1].first:
                newer_segments.append(segment)
        return live_by_day

    def _read(self, segments: Iterable[_Segment]) -> DataFrame:
        partition_ids = (
            segment.day * _MAX_SLOTS + segment.slot for segment in segments
        )
        stored_df = self._table.read().filter(
            is_in_set(f"{_EPOCH_DAY_EXPR} * {_MAX_SLOTS}L + slot", partition_ids)
        )
        return stored_df.select(*self._keys, *self._counters)
