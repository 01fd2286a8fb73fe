"""Pack document pieces into as few sequences as possible without splitting them further."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import count
from math import gcd
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.packing.layout import Run, find_best_layout
from feedlens.operators.joins import prepare_lookup
from feedlens.operators.ordered import add_row_numbers
from feedlens.operators.skew import explode_range
from feedlens.sources.shared import materialize

GROUPS = 128
SMALL_PIECE_THRESHOLDS = (1 / 3, 1 / 4, 1 / 6)

_GOLDEN_SECTION = 0.381966


class _SlotRange(NamedTuple):
    """A range of slots for ``pieces`` of one ``length``, with ``copies`` slots per sequence.

    ``ranks`` is the total piece count for that length. Slot s gets rank ``s * rank_step % ranks``.
    """

    length: int
    ranks: int
    rank_step: int
    first_slot: int
    pieces: int
    first_sequence: int
    copies: int
    first_offset: int


def _rank_step(num_ranks: int) -> int:
    """Return a modular stride that visits every rank and maps adjacent ranks to distant slots."""
    slot_stride = next(
        n for n in count(round(num_ranks * _GOLDEN_SECTION)) if gcd(n, num_ranks) == 1
    )
    return pow(slot_stride, -1, num_ranks)


def _slot_ranges(
    runs: Iterable[Run], histogram: Mapping[int, int]
) -> Iterator[_SlotRange]:
    """Yield the slot range for each (length, copies) entry of each run."""
    rank_params = {
        length: (num_ranks, _rank_step(num_ranks))
        for length, num_ranks in histogram.items()
    }
    next_slot, sequence_id = Counter(), 0
    for run in runs:
        offset = 0
        for length, copies in run.content:
            num_pieces = run.sequences * copies
            yield _SlotRange(
                length,
                *rank_params[length],
                next_slot[length],
                num_pieces,
                sequence_id,
                copies,
                offset,
            )
            next_slot[length] += num_pieces
            offset += length * copies
        sequence_id += run.sequences


def pack(
    pieces: DataFrame,
    capacity: int,
    groups: int = GROUPS,
    small_shares: Sequence[float] = SMALL_PIECE_THRESHOLDS,
) -> DataFrame:
    """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Other columns
    pass through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Duplicate
    rows and rows with a null id each get a slot; empty input yields empty output. Pieces of equal
    length are ranked by a hash of their ids, so results are deterministic. Duplicate pieces go to
    distant slots, since a model learns nothing from text it has just seen; they can still share a
    sequence if few other sequences hold pieces of that length.

    Only the length histogram, at most ``capacity`` rows, is collected to the driver. Executors rank
    the pieces of each length over range partitions and join them one-to-one to the layout's slots.
    """
    if capacity < 1 or groups < 1 or not small_shares:
        raise ValueError(
            "capacity and groups must be positive, and small_shares not empty"
        )
    keyed_pieces = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.col("length").cast("long"),
            F.xxhash64("doc_id", "piece").alias("lot"),
            F.struct("*").alias("row"),
        )
    )
    lengths = materialize(keyed_pieces.drop("row"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    runs = find_best_layout(histogram, capacity, groups, small_shares)
    layout = [slot_range._asdict() for slot_range in _slot_ranges(runs, histogram)]
    ranges = pa.Table.from_pylist(
        layout, pa.schema((name, pa.int64()) for name in _SlotRange._fields)
    )
    slots = explode_range(
        pieces.sparkSession.createDataFrame(ranges), "pieces", "nth"
    ).selectExpr(
        "length",
        "bigint(cast(first_slot + nth AS decimal(18, 0)) * rank_step % ranks) AS rank",
        "first_sequence + nth div copies AS sequence_id",
        "first_offset + nth % copies * length AS offset",
    )
    assignments = (
        add_row_numbers(lengths, ["length"], ["lot", "row_id"], "rank")
        .join(slots.hint("merge"), ["length", "rank"])
        .select("row_id", "sequence_id", "offset")
    )
    row = F.col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, F.col(name))
    return (
        keyed_pieces.join(prepare_lookup(assignments), "row_id")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.expr(
                "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
