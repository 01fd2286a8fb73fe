"""Join helpers that choose a strategy based on actual row counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import get_shuffle_partitions
from feedlens.sources.shared import materialize

# Lookup tables have a few narrow columns, so this many rows take tens of megabytes per executor.
BROADCAST_SETTING = "spark.feedlens.broadcastRows"
BROADCAST_ROWS = 500_000

_CLASSES_PER_TASK = 16
_HEAVY_SHARE_OF_TASK = 0.5
# Maximum Bloom filter size, as rows and 64-bit words per row: 32 MB in total.
_SIEVE_ROWS, _SIEVE_WORDS = 250_000, 16
_BLOOM_FILTER_BITS = _SIEVE_ROWS * _SIEVE_WORDS * 64


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``df``, with at most ``max_rows`` narrow rows, can be broadcast."""
    return max_rows <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``max_rows`` is within the broadcast threshold.

    Otherwise hint a sort-merge join, so the planner does not broadcast either side based on an
    estimate. The hint propagates to derived DataFrames, so use the result only as a join input.
    """
    return df.hint("broadcast" if fits_broadcast(df, max_rows) else "merge")


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize and count the smaller side of a join, and broadcast it if it is small enough.

    A larger table is shuffled. Because it is read back from storage, both sides of the join are
    plain shuffles, which is the plan shape AQE needs to split skewed partitions.
    """
    materialized = materialize(lookup)
    return broadcast_if_small(materialized, materialized.count())


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join ``df`` to ``summary``, which has at most one row per ``keys`` group.

    Without keys, ``summary`` must be a single row and is attached as a scalar subquery.
    """
    if keys:
        return df.join(prepare_lookup(summary), list(keys), "left")
    summary_struct = summary.select(F.struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``df`` so that both sides hash identically."""
    return F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))


def find_skewed_buckets(
    df: DataFrame, keys: Sequence[str], min_tasks: int = 1
) -> tuple[Column, dict[int, int]]:
    """Return the hash bucket expression and the number of splits for each skewed bucket.

    A bucket is skewed if it holds more than half the average number of rows per task. Counting rows
    per hash bucket avoids shuffling the keys themselves. At most two buckets per task can be
    skewed, regardless of the data.
    """
    num_tasks = max(get_shuffle_partitions(df.sparkSession), min_tasks)
    hash_bucket = F.pmod(_key_hash(df, keys), F.lit(num_tasks * _CLASSES_PER_TASK))
    bucket_counts = df.groupBy(hash_bucket.alias("hash_class")).count()
    threshold = bucket_counts.agg(
        (F.sum("count") * _HEAVY_SHARE_OF_TASK / num_tasks).alias("limit")
    )
    skewed = join_summary(bucket_counts, threshold).filter(
        F.col("count") > F.col("limit")
    )
    return hash_bucket, dict(
        skewed.selectExpr("hash_class", "ceil(count / limit)").collect()
    )


def join_materialized_lookup(
    df: DataFrame,
    lookup: DataFrame,
    max_rows: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like ``join_lookup``, for an already materialized ``lookup`` of at most ``max_rows`` rows."""
    if fits_broadcast(lookup, max_rows):
        return df.join(lookup.hint("broadcast"), list(keys), how)
    hash_bucket, splits = find_skewed_buckets(df, keys)
    if not splits:
        return df.join(lookup.hint("merge"), list(keys), how)
    splits_map = F.expr(
        f"map({', '.join(f'{bucket}L, {count}L' for bucket, count in splits.items())})"
    )
    num_salts = F.coalesce(F.try_element_at(splits_map, hash_bucket), F.lit(1))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64("*"), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a narrow ``lookup`` table.

    A small lookup is broadcast. Otherwise rows with skewed keys are salted by a hash of all their
    columns, and their lookup rows are replicated per salt. This scans the keys of ``df`` twice.
    """
    materialized = materialize(lookup)
    return join_materialized_lookup(df, materialized, materialized.count(), keys, how)


def _split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup`` and rows that definitely do not."""
    key_hash = _key_hash(df, keys)
    position_cols = {
        "_mesh": F.pmod(F.shiftright(key_hash, 16), F.lit(_SIEVE_ROWS)),
        "_word": F.pmod(F.shiftright(key_hash, 6), F.lit(_SIEVE_WORDS)),
        "_bit": F.pmod(key_hash, F.lit(64)).cast("int"),
    }
    words = (
        f"bit_or(if(_word = {word}, shiftleft(1L, _bit), 0))"
        for word in range(_SIEVE_WORDS)
    )
    bits = F.array(*map(F.expr, words)).alias("_bits")
    bloom_filter = lookup.withColumns(position_cols).groupBy("_mesh").agg(bits)
    joined = df.withColumns(position_cols).join(
        bloom_filter.hint("broadcast"), "_mesh", "left"
    )
    is_set = F.expr("getbit(_bits[_word], _bit) = 1")
    candidates = joined.filter(is_set)
    unmatched = joined.filter(~is_set.eqNullSafe(True))
    return candidates.select(*df.columns), unmatched.select(*df.columns)


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows with no match in ``lookup``, without shuffling ``df``.

    Broadcasts a bounded-size Bloom filter of the lookup keys, so matching rows are never dropped.
    With 25 million keys, the false positive rate is about 10%.
    """
    return _split_by_bloom_filter(df, lookup, keys)[0]


def _join_prefiltered(
    filtered: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Sort-merge join rows that passed the Bloom filter.

    Semi and anti joins are rewritten because Spark would push them below the filter.
    """
    if how == "left_semi":
        return filtered.join(
            materialize(lookup.select(*keys).distinct()).hint("merge"), list(keys)
        )
    if how == "left_anti":
        match_flags = lookup.select(*keys, F.lit(True).alias("_found")).hint("merge")
        return (
            filtered.join(match_flags, list(keys), "left")
            .filter("_found IS NULL")
            .drop("_found")
        )
    return filtered.join(lookup.hint("merge"), list(keys), how)


def join_selective(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Semi or inner join ``df`` to a narrow ``lookup`` that matches only a few of its rows.

    A small lookup is broadcast. Otherwise a Bloom filter is applied first to reduce the shuffle.
    """
    materialized = materialize(lookup)
    if fits_broadcast(materialized, materialized.count()):
        return df.join(materialized.hint("broadcast"), list(keys), how)
    return _join_prefiltered(
        prefilter_by_keys(df, materialized, keys), materialized, keys, how
    )


def join_sparse(
    df: DataFrame,
    lookup: DataFrame,
    max_rows: int,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Left or anti join a wide ``df`` to a narrow ``lookup`` that most of its rows do not match.

    ``lookup`` must be materialized and have at most ``max_rows`` rows. A small lookup is broadcast.
    Otherwise ``df`` is scanned twice, and rows ruled out by a Bloom filter bypass the shuffle. If
    the lookup would saturate the filter, a plain sort-merge join is used instead.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"how must be left or left_anti, not {how!r}")
    if fits_broadcast(lookup, max_rows) or max_rows > _BLOOM_FILTER_BITS:
        return df.join(broadcast_if_small(lookup, max_rows), list(keys), how)
    candidates, unmatched = _split_by_bloom_filter(df, lookup, keys)
    joined = _join_prefiltered(candidates, lookup, keys, how)
    return joined.unionByName(unmatched, allowMissingColumns=True)
