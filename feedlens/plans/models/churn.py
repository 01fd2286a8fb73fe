"""Churn prediction: which of a week's active users will be inactive the following week."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.metrics import totals
from feedlens.functions.periods import WEEK
from feedlens.operators.events import app_events, aggregate_user_days
from feedlens.operators.joins import join_summary
from feedlens.operators.ranges import between
from feedlens.plans.models import quality
from feedlens.plans.models.fitting import fit_logistic_scorer
from feedlens.sources.shared import materialize

_REG_PARAM = 1e-3

_ACTIVE_DAY_SHARE = "history_days / (known_for + 2)"
_FEATURES = {
    "active days": "ln(active_days)",
    "days since last seen": "idle_for",
    "share of days active": _ACTIVE_DAY_SHARE,
    "log share of days active": f"ln({_ACTIVE_DAY_SHARE})",
    "visits missed since last seen": f"{_ACTIVE_DAY_SHARE} * (idle_for - 1)",
    "time known": "ln(known_for)",
    "is new": "known_for <= 7",
    # Every user appears new in the first week of the logs.
    "logs have just begun": "week = first_week",
    "views": "log1p(views)",
    "likes": "log1p(likes)",
    "messages": "log1p(messages)",
}


def build_weekly_snapshots(user_days: DataFrame, scoring_day: date) -> DataFrame:
    """Return end-of-week activity features and a churn label per user and active ``week``.

    Weeks are numbered relative to ``scoring_day``, so the week just before it is week -1.
    """
    user_window = Window.partitionBy("user_id").orderBy("week")
    week = F.col("week")
    week_end = (F.col("week") + 1) * 7
    return (
        user_days.withColumn("day", F.datediff("date", F.lit(scoring_day)))
        .repartition("user_id")
        .groupBy("user_id", F.floor(F.col("day") / 7).alias("week"))
        .agg(
            F.count("*").alias("active_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            *totals("views", "likes", "messages"),
        )
        .withColumns(
            {
                "history_days": F.sum("active_days").over(user_window),
                "idle_for": week_end - F.col("last_day"),
                "known_for": week_end - F.min("first_day").over(user_window),
                "churned": ~F.lead(week).over(user_window).eqNullSafe(week + 1),
            }
        )
        .filter(week < 0)
    )


def score_users(feed: DataFrame, messages: DataFrame, scoring_day: date) -> DataFrame:
    """Return ``churn_score`` and the label for each user active in the week before ``scoring_day``.

    The model is trained on the snapshots of all earlier weeks, whose labels are already known.
    """
    events = app_events(
        *(between(log, end=scoring_day + WEEK) for log in (feed, messages))
    )
    weekly = materialize(
        build_weekly_snapshots(aggregate_user_days(events), scoring_day)
    )
    weekly = weekly.withColumn(
        "first_week", F.lit(weekly.agg(F.min("week")).first()[0])
    )
    score = fit_logistic_scorer(
        weekly.filter("week < -1"), _FEATURES, "churned", _REG_PARAM
    )
    return weekly.filter("week = -1").select(
        "user_id", "active_days", "churned", score.alias("churn_score")
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Compute calibration and ROC AUC, plus a baseline AUC from ranking by fewest active days."""
    aucs = quality.compute_roc_auc(
        scores, "churned", auc="churn_score", baseline_auc="-active_days"
    )
    return join_summary(
        quality.compute_calibration(scores, "churned", "churn_score"), aucs
    )
