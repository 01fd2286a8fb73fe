"""Predict whether a user will like a post that they view."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.metrics import is_like, is_view, totals
from feedlens.functions.periods import utc_date
from feedlens.operators.joins import join_lookup
from feedlens.plans.models.fitting import fit_logistic_scorer
from feedlens.sources.shared import materialize

# Prior strength: at this many views, an entity's own like rate and the global rate weigh equally.
_PRIOR_VIEWS = 20
_REG_PARAM = 1e-4
_ENTITIES = ("user", "post")


def _log_odds_lift(entity: str, global_rate: float) -> str:
    """Return SQL for the log odds ratio of a user's or post's smoothed like rate to the global."""
    likes = f"(zeroifnull({entity}_likes) / {global_rate}D + {_PRIOR_VIEWS})"
    non_likes = f"(zeroifnull({entity}_views - {entity}_likes) / {1 - global_rate}D + {_PRIOR_VIEWS})"
    return f"ln({likes} / {non_likes})"


def _counts_before_week(pairs: DataFrame, entity: str) -> DataFrame:
    """Count each user's or post's viewed and liked pairs as of the start of each ``week``."""
    key = f"{entity}_id"
    deltas = (
        "stack(2, week, 1, 0, greatest(week, liked_in), 0, int(liked_in IS NOT NULL))"
    )
    window = (
        Window.partitionBy(key)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pairs.selectExpr(key, f"{deltas} AS (week, views, likes)")
        .groupBy(key, "week")
        .agg(*totals("views", "likes"))
        .withColumns(
            {
                f"{entity}_{name}": F.sum(name).over(window)
                for name in ("views", "likes")
            }
        )
        .drop("views", "likes")
    )


def score_views(feed: DataFrame, held_out_from: date) -> DataFrame:
    """Return a ``like_score`` for each user-post pair first viewed on or after ``held_out_from``.

    The features are the user's and the post's like rates as of the start of the pair's week. The
    model is trained on all weeks before ``held_out_from``, using only likes recorded before then.
    """

    def first_event_week(condition: Column) -> Column:
        """Return the first matching event's week relative to ``held_out_from``, capped at 0."""
        days = F.datediff(
            utc_date(F.min(F.when(condition, F.col("time")))), F.lit(held_out_from)
        )
        return F.when(days >= 0, 0).otherwise(F.floor(days / 7))

    pairs = materialize(
        feed.filter("post_id IS NOT NULL")
        .groupBy("user_id", "post_id")
        .agg(
            first_event_week(is_view()).alias("week"),
            first_event_week(is_like()).alias("liked_in"),
        )
        .filter("week IS NOT NULL")
    )
    views, likes = (
        pairs.filter("week < 0")
        .selectExpr("count(*)", "count_if(liked_in < 0)")
        .first()
    )
    features = {
        entity: _log_odds_lift(entity, (likes + 1) / (views + 2))
        for entity in _ENTITIES
    }
    examples = pairs
    for entity in _ENTITIES:
        join_keys = [f"{entity}_id", "week"]
        examples = materialize(
            join_lookup(examples, _counts_before_week(pairs, entity), join_keys)
        )

    score = fit_logistic_scorer(
        examples.filter("week < 0"), features, "nvl(liked_in, 0) < 0", _REG_PARAM
    )
    return examples.filter("week = 0").select(
        "user_id",
        "post_id",
        F.expr("liked_in IS NOT NULL AS liked"),
        score.alias("like_score"),
    )
