"""Rank unseen posts for each user.

User embeddings are built by propagating random vectors over the user-post like graph (Chen et al.,
2019), which needs only sums that combine on the map side. Users with similar embeddings are grouped
into taste clusters.

Engagement with a post decays within days, so its score for a cluster is its share of that cluster's
recent engagement, plus a down-weighted share of global engagement. All posts are ranked once per
cluster, and each user gets the top ones they have not seen. This keeps every post eligible without
a cross join of users and posts.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import is_like, sum_if
from feedlens.functions.periods import DAY, as_utc, seconds_between
from feedlens.operators.joins import (
    join_summary,
    join_materialized_lookup,
    join_lookup,
    join_selective,
)
from feedlens.operators.ordered import accumulate, max_aggregate, add_row_numbers, total
from feedlens.operators.ranges import between
from feedlens.plans.models.fitting import assign_clusters
from feedlens.sources.shared import materialize

NUM_TASTE_CLUSTERS = 10

_EMBEDDING_COLUMNS = [f"axis_{dim}" for dim in range(16)]
_SENTINEL_POSITION = 1 << 62
_EXTRA_CANDIDATES = 100
_HALF_LIFE = timedelta(hours=10)
_VIEW_WEIGHT = 0.2
_GLOBAL_POPULARITY_WEIGHT = 0.3


def build_interactions(feed: DataFrame, day: date) -> DataFrame:
    """Return ``liked`` and a time-decayed ``attention`` score per user and post before ``day``."""

    def time_decay(time: Column) -> Column:
        return F.pow(
            0.5, seconds_between(time, F.lit(as_utc(day))) / _HALF_LIFE.total_seconds()
        )

    last_like = F.max(F.when(is_like(), F.col("time")))
    attention = F.zeroifnull(time_decay(last_like)) + _VIEW_WEIGHT * time_decay(
        F.max("time")
    )
    pairs = (
        between(feed, end=day)
        .filter("post_id IS NOT NULL")
        .groupBy("user_id", "post_id")
    )
    # Fixed-point integer sums do not depend on row order, which keeps rankings deterministic.
    scaled_attention = (F.floor(attention * 1e6) + 1).alias("attention")
    return materialize(
        pairs.agg(last_like.isNotNull().alias("liked"), scaled_attention)
    )


def _average_embeddings(
    likes: DataFrame, embeddings: DataFrame, source_key: str, target_key: str
) -> DataFrame:
    """For each ``target_key``, average the embeddings of the ``source_key`` IDs linked by likes."""
    means = (F.round(F.avg(dim)).cast("long").alias(dim) for dim in _EMBEDDING_COLUMNS)
    return join_lookup(likes, embeddings, [source_key]).groupBy(target_key).agg(*means)


def _cluster_users_by_taste(
    interactions: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Assign a ``taste`` cluster to each user with at least one like."""
    likes = materialize(interactions.filter("liked").select("user_id", "post_id"))
    # Use integers so that the sums do not depend on row order.
    projections = (
        f"bigint(avg(xxhash64({seed}, '{dim}', post_id) % 100000)) AS {dim}"
        for dim in _EMBEDDING_COLUMNS
    )
    user_embeddings = likes.groupBy("user_id").agg(*map(F.expr, projections))
    post_embeddings = _average_embeddings(likes, user_embeddings, "user_id", "post_id")
    user_embeddings = _average_embeddings(likes, post_embeddings, "post_id", "user_id")
    user_embeddings = materialize(user_embeddings.sortWithinPartitions("user_id"))
    means = user_embeddings.agg(
        *(F.zeroifnull(F.avg(dim)) for dim in _EMBEDDING_COLUMNS)
    ).first()
    offsets = [f"({dim} - {mean}D)" for dim, mean in zip(_EMBEDDING_COLUMNS, means)]
    norm = f"sqrt(1 + {' + '.join(f'{offset} * {offset}' for offset in offsets)})"
    normalized = F.expr(
        f"array({', '.join(f'{offset} / length' for offset in offsets)})"
    )
    with_norm = user_embeddings.withColumn("length", F.expr(norm))
    return assign_clusters(with_norm, normalized, num_clusters, seed, "taste").select(
        "user_id", "taste"
    )


def _score_posts_by_taste(
    interactions: DataFrame, user_clusters: DataFrame, num_clusters: int
) -> DataFrame:
    """Compute the ``score`` of every post for every ``taste`` cluster."""
    post_attention = materialize(
        join_lookup(interactions, user_clusters, ["user_id"], "left")
        .groupBy("post_id", "taste")
        .agg(F.sum("attention").alias("attention"))
    )
    cluster_totals = dict(post_attention.groupBy("taste").sum("attention").collect())
    popularity = (
        _GLOBAL_POPULARITY_WEIGHT
        * F.sum("attention")
        / (sum(cluster_totals.values()) or 1)
    )
    scores = (
        sum_if(F.col("taste") == cluster, "attention") / cluster_totals.get(cluster, 1)
        + popularity
        for cluster in range(num_clusters)
    )
    post_scores = post_attention.groupBy("post_id").agg(
        F.array(*scores).alias("scores")
    )
    return post_scores.select("post_id", F.posexplode("scores").alias("taste", "score"))


def _unseen_from_top_posts(
    user_clusters: DataFrame, top_posts: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return up to ``k`` of the highest-ranked unseen ``top_posts`` per user, as ``offers``."""
    ranked_ids = F.expr(
        "sort_array(collect_list(struct(position, post_id))).post_id AS leaders"
    )
    seen_top_posts = (
        join_selective(seen, top_posts.select("post_id"), ["post_id"])
        .groupBy("user_id")
        .agg(F.collect_list("post_id").alias("known"))
    )
    unseen_ids = F.slice(
        F.array_except("leaders", F.coalesce("known", F.array())), 1, k
    )
    return join_lookup(
        user_clusters.join(seen_top_posts.hint("merge"), "user_id", "left"),
        top_posts.groupBy("taste").agg(ranked_ids),
        ["taste"],
    ).select("user_id", "taste", unseen_ids.alias("offers"))


def _unseen_from_full_ranking(
    user_clusters: DataFrame, ranking: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen posts from the full, materialized ``ranking``.

    Seen posts are mapped to positions in the ranking of the user's cluster, and the first ``k``
    positions in the gaps are selected. This avoids generating candidates only to filter them out.
    """
    ranking_size = ranking.count()
    seen_with_cluster = materialize(join_lookup(seen, user_clusters, ["user_id"]))
    seen_positions = join_materialized_lookup(
        seen_with_cluster, ranking.drop("score"), ranking_size, ["taste", "post_id"]
    ).drop("post_id")
    seen_positions = seen_positions.unionByName(
        user_clusters.withColumn("position", F.lit(_SENTINEL_POSITION))
    )
    running_aggs = {
        "marks_before": total(F.lit(1)),
        "last_mark": max_aggregate("position"),
    }
    unseen_positions = materialize(
        accumulate(seen_positions, ["user_id"], ["position"], running_aggs)
        .withColumn("first_rank", F.expr("nvl(last_mark, -1) - marks_before + 2"))
        .withColumn("last_rank", F.expr(f"least(position - marks_before, {k})"))
        .filter("first_rank <= last_rank")
        .withColumn(
            "rank", F.expr("explode(sequence(int(first_rank), int(last_rank)))")
        )
        .selectExpr("user_id", "taste", "rank", "rank + marks_before - 1 AS position")
    )
    top_k = join_materialized_lookup(
        unseen_positions, ranking, ranking_size, ["taste", "position"]
    )
    return top_k.select("user_id", "rank", "post_id", "score")


def top_k_unseen(
    user_clusters: DataFrame, scores: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return each user's ``k`` unseen posts with the highest scores in their ``taste`` cluster.

    The top of the ranking is enough for most users, which avoids shuffling the rest of their seen
    posts. The remaining users fall back to a search of the full ranking.
    """
    seen = seen.select("user_id", "post_id")
    ranking = materialize(
        add_row_numbers(scores, ["taste"], [F.desc("score"), "post_id"], "position")
    )
    top_posts = materialize(ranking.filter(F.col("position") < k + _EXTRA_CANDIDATES))
    candidates = materialize(_unseen_from_top_posts(user_clusters, top_posts, seen, k))
    has_k_posts = F.size("offers") == k
    exploded = candidates.filter(has_k_posts).select(
        "*", F.posexplode("offers").alias("place", "post_id")
    )
    top_k = join_lookup(
        exploded.drop("offers"), top_posts, ["taste", "post_id"]
    ).selectExpr("user_id", "place + 1 AS rank", "post_id", "score")
    fallback_users = candidates.filter(~has_k_posts).drop("offers")
    return (
        top_k
        if fallback_users.isEmpty()
        else top_k.unionByName(
            _unseen_from_full_ranking(fallback_users, ranking, seen, k)
        )
    )


def recommend(
    interactions: DataFrame, k: int, num_clusters: int, seed: int
) -> DataFrame:
    """Return ``k`` ranked posts for each user with a like in the ``build_interactions`` output."""
    user_clusters = materialize(
        _cluster_users_by_taste(interactions, num_clusters, seed)
    )
    return top_k_unseen(
        user_clusters,
        _score_posts_by_taste(interactions, user_clusters, num_clusters),
        interactions,
        k,
    )


def get_liked_pairs(feed: DataFrame, day: date) -> DataFrame:
    """Return the distinct user-post pairs with a like on ``day``."""
    return (
        between(feed, day, day + DAY)
        .filter(is_like())
        .select("user_id", "post_id")
        .distinct()
    )


def with_hits(recommended: DataFrame, liked_pairs: DataFrame) -> DataFrame:
    """Add a ``hit`` flag that is true when the user-post pair is in ``liked_pairs``."""
    joined = recommended.join(
        liked_pairs.withColumn("hit", F.lit(True)), liked_pairs.columns, "left"
    )
    return joined.select(*recommended.columns, F.col("hit").isNotNull().alias("hit"))


def evaluate(
    recommended: DataFrame, interactions: DataFrame, liked_pairs: DataFrame, k: int
) -> DataFrame:
    """Return one row comparing ``hits`` with a popularity baseline of most-liked unseen posts."""
    single_cluster = F.lit(0).alias("taste")
    # Only users with a like on the evaluation day can contribute baseline hits.
    eval_interactions = materialize(
        join_lookup(interactions, liked_pairs.select("user_id").distinct(), ["user_id"])
    )
    user_clusters = (
        eval_interactions.filter("liked").select("user_id", single_cluster).distinct()
    )
    scores = interactions.groupBy("post_id").agg(
        single_cluster, F.count_if("liked").alias("score")
    )
    baseline = with_hits(
        top_k_unseen(user_clusters, scores, eval_interactions, k), liked_pairs
    )
    report = recommended.selectExpr(
        "count(*) AS recommendations", "count_if(hit) AS hits"
    )
    return join_summary(report, baseline.selectExpr("count_if(hit) AS baseline_hits"))
