"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

A mix is a sequence of blocks split into shards. Each block is assigned to the source with the
highest quotient ``target / (2 * blocks assigned + 1)``, so any range of consecutive shards keeps
the source proportions. A source's blocks come from a seeded shuffle of its documents. Its last
block is truncated to the remaining target, so word targets are met exactly for any block size.

Texts are scanned once to count words and again to replicate rows, using one rule per source. Ranks
and offsets are computed over range partitions, so neither a very large source nor a very large
number of sources ends up in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.corpus import WORD_PATTERN, document_key, key_documents, extract_words
from feedlens.operators.joins import join_summary, join_lookup
from feedlens.operators.ordered import accumulate, add_row_numbers, total
from feedlens.operators.skew import explode_range
from feedlens.sources.shared import materialize

# Shrink blocks until the smallest target spans this many, or the mix reaches a million blocks.
_BLOCKS_IN_SMALLEST_TARGET = 100
_MOST_SHRUNK_BLOCKS = 1_000_000


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus word count, up to ``max_epochs`` per source.

    ``block_words`` is the maximum block size; mixes with small targets use smaller blocks.
    """

    scale: float = 1.5
    max_epochs: int = 2
    block_words: int = 2048
    blocks_per_shard: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.scale, self.max_epochs, self.block_words, self.blocks_per_shard)
            <= 0
        ):
            raise ValueError(
                "scale, max_epochs, block_words and blocks_per_shard must be positive"
            )


class MixPlan(NamedTuple):
    """The block and document allocations for a mix.

    ``quotas``: ``shard, source, blocks``.
    ``spans``: ``shard, source, block, doc_id, first_word, words``, the content of every block.
    ``documents``: ``key, doc_id, source, size, source_size, target, taken``, one per input row.
    """

    block_words: int
    quotas: DataFrame
    spans: DataFrame
    documents: DataFrame
    seed: int


def _source_id(source: Column | str) -> Column:
    """Return a fixed-size, null-safe join key for a source."""
    return F.coalesce(F.unhex(F.md5(source)), F.lit(b""))


def _shuffle_key(seed: int) -> Column:
    """Return a seeded hash of ``key``, used to order documents within a source."""
    return F.xxhash64(F.lit(seed), "key")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = add_row_numbers(sources, [], [F.asc_nulls_last("source")], "number")
    weights = F.lit([float(weight) for weight in weight_cycle])
    return numbered.select(
        "source", weights[F.col("number") % len(weight_cycle)].alias("weight")
    )


def _allocate_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any source's shortfall (water-filling).

    Sources are exhausted in order of supply per unit weight. Each source gives a candidate level
    of words per unit weight, assuming all earlier sources are exhausted. The true level is the
    maximum candidate.
    """
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_id("source").alias("source_id"))
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )
    sources = materialize(
        doc_sizes.groupBy("source_id", "source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights.hint("merge"), "source_id", "left")
        .withColumn("supply", F.col("source_size") * config.max_epochs)
    )
    budget = sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0] * config.scale
    running_totals = accumulate(
        sources.filter("weight IS NOT NULL"),
        [],
        [F.col("supply") / F.col("weight"), "source_id"],
        # Use decimals so the result does not depend on summation order.
        {
            "spent": total("supply"),
            "gone": total(F.col("weight").cast("decimal(28, 12)")),
        },
        {"all": total(F.col("weight").cast("decimal(28, 12)"))},
    )
    remaining_weight = (F.col("all") - F.col("gone")).cast("double")
    level = running_totals.agg(
        F.max(F.try_divide(budget - F.col("spent"), remaining_weight)).alias("level")
    )
    target = F.least("supply", F.zeroifnull(F.col("level") * F.col("weight")))
    return materialize(join_summary(sources, level).withColumn("target", target))


def _target_words() -> Column:
    """Return a source's ``target`` rounded to whole words."""
    return F.round("target").cast("long")


def _target_blocks(block_words: int) -> Column:
    """Return the block count for a source's ``target``, including any partial last block."""
    return F.ceil(_target_words() / block_words)


def _block_layout(targets: DataFrame, config: MixConfig) -> tuple[int, int]:
    """Return the block size in words and the total number of blocks."""
    decimal_target = F.col("target").cast("decimal(28, 6)")
    total_target, min_target = (
        targets.filter("target > 0")
        .agg(F.sum(decimal_target), F.min(decimal_target))
        .first()
    )
    if not total_target:
        return config.block_words, 0
    preferred_size = max(
        int(min_target) // _BLOCKS_IN_SMALLEST_TARGET,
        ceil(total_target / _MOST_SHRUNK_BLOCKS),
    )
    block_words = min(preferred_size, config.block_words)
    return block_words, targets.agg(F.sum(_target_blocks(block_words))).first()[0]


def apportion(
    targets: DataFrame,
    num_blocks: int,
    blocks_per_shard: int,
    max_blocks: Column | None = None,
) -> DataFrame:
    """Allocate ``num_blocks`` to ``source, target`` rows using the Sainte-Laguë method.

    Returns the ``blocks`` quota per ``shard`` and ``source``, with ``blocks_before`` counting the
    source's blocks in earlier shards. Ties are broken by source in code point order, nulls last.
    If given, ``max_blocks`` caps the number of blocks per source.
    """
    active_sources = targets.filter("target > 0")
    if max_blocks is None:
        total_target, num_sources = active_sources.agg(
            F.sum("target"), F.count("*")
        ).first()
        # Upper bound: a source's rounded share after adding half a block per source to the total.
        max_blocks = (
            F.floor(
                F.col("target") * ((num_blocks + num_sources / 2) / (total_target or 1))
                + 0.5
            )
            + 1
        )
    capped = active_sources.select("source", "target", max_blocks.alias("most")).filter(
        "most > 0"
    )
    quotients = explode_range(capped, "most", "won").select(
        "source", "won", (F.col("target") / (2 * F.col("won") + 1)).alias("quotient")
    )
    ranked = add_row_numbers(
        quotients, [], [F.desc("quotient"), F.asc_nulls_last("source")], "seat"
    )
    return (
        ranked.filter(F.col("seat") < num_blocks)
        .groupBy(F.expr(f"seat div {blocks_per_shard}").alias("shard"), "source")
        .agg(F.count("*").alias("blocks"), F.min("won").alias("blocks_before"))
    )


def _split_into_blocks(
    doc_sizes: DataFrame, block_words: int, config: MixConfig
) -> DataFrame:
    """Concatenate each source's documents in seeded order, once per epoch, and split into blocks."""
    order_by = [_shuffle_key(config.seed), "key", "row_id"]
    doc_offsets = accumulate(
        doc_sizes.filter("size > 0").drop("source"),
        ["source_id"],
        order_by,
        {"offset": total("size")},
        {"epoch_words": total("size")},
    )
    block_start = f"block * {block_words}"
    block_end = f"(block + 1) * {block_words}"
    overlapping_blocks = (
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    return (
        doc_offsets.withColumn(
            "epoch", F.expr(f"explode(sequence(0, {config.max_epochs - 1}))")
        )
        .withColumn("start", F.expr("epoch * epoch_words + offset"))
        .withColumn("block", F.explode(F.expr(overlapping_blocks)))
        .selectExpr(
            "source_id",
            "block",
            "row_id",
            "key.doc_id",
            f"greatest({block_start}, start) AS words_before",
            f"greatest({block_start} - start, 0) AS first_word",
            f"least({block_end}, start + size) - greatest({block_start}, start) AS words",
        )
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``doc_id, text, source`` rows using the ``source, weight`` rows in ``weights``.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Null or blank texts have size 0 and are never sampled. Duplicate rows and rows with a null id
    each count as a document. Other columns are ignored, and empty input yields an empty plan. At
    most one document per source is partially sampled. The plan depends on the seed, not on input
    order.
    """
    doc_sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            document_key().alias("key"),
            "source",
            _source_id("source").alias("source_id"),
            F.size(extract_words("text")).cast("long").alias("size"),
        )
    )
    targets = _allocate_targets(doc_sizes, weights, config)
    block_words, num_blocks = _block_layout(targets, config)
    quotas = materialize(
        apportion(
            targets, num_blocks, config.blocks_per_shard, _target_blocks(block_words)
        )
    )
    word_targets = targets.select("source_id", _target_words().alias("due"))
    quotas_with_targets = join_lookup(
        quotas.withColumn("source_id", _source_id("source")),
        word_targets,
        ["source_id"],
    )
    selected_blocks = quotas_with_targets.select(
        "shard",
        "source",
        "source_id",
        "due",
        F.expr("explode(sequence(blocks_before, blocks_before + blocks - 1))").alias(
            "block"
        ),
    )
    spans = (
        _split_into_blocks(doc_sizes, block_words, config)
        .join(selected_blocks.hint("merge"), ["source_id", "block"])
        .filter("words_before < due")
        .withColumn("words", F.expr("least(words, due - words_before)"))
    )
    sampled_word_counts = spans.groupBy("row_id").agg(F.sum("words").alias("taken"))
    documents = (
        join_lookup(
            doc_sizes,
            targets.select("source_id", "source_size", "target"),
            ["source_id"],
        )
        .join(sampled_word_counts.hint("merge"), "row_id", "left")
        .fillna({"taken": 0})
    )
    return MixPlan(
        block_words,
        quotas.select("shard", "source", "blocks"),
        spans.select("shard", "source", "block", "doc_id", "first_word", "words"),
        documents.select(
            "key", "key.doc_id", "source", "size", "source_size", "target", "taken"
        ),
        config.seed,
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Resample the rows that ``plan`` was built from to their planned counts, keeping all columns.

    Documents are never split: partial samples are rounded to the nearest number of copies.

    Each source is read in seeded order, so documents up to a cutoff get one more copy than the
    rest. Rows are joined to that cutoff, with no shuffle of the text as long as the per-source
    lookup is small enough to broadcast.
    """
    sort_key = F.struct(_shuffle_key(plan.seed).alias("lot"), "key")
    cutoffs = (
        plan.documents.filter("size > 0")
        .groupBy("key", _source_id("source").alias("source_id"))
        .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies"))
        .filter("copies > 0")
        .groupBy("source_id")
        .agg(F.max(F.struct("copies", sort_key.alias("place"))).alias("cut"))
    )
    non_blank_docs = key_documents(docs.filter(F.col("text").rlike(WORD_PATTERN)))
    copies = F.col("cut.copies") - (sort_key > F.col("cut.place")).cast("int")
    return (
        join_lookup(
            non_blank_docs.withColumn("source_id", _source_id("row.source")),
            cutoffs,
            ["source_id"],
        )
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies)))
        .select("row.*")
    )
