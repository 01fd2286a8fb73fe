"""Model job entry points. Prediction jobs store their evaluation metrics as ``<job>_quality``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlens.defaults import HELD_OUT_DAY, HELD_OUT_WEEK, SEED, TEST_END, TEST_START
from feedlens.operators.events import app_events
from feedlens.plans.experiments.units import arm_units, compared_units, count_actions
from feedlens.plans.models import (
    churn,
    forecast,
    likes,
    mixture,
    quality,
    recommendations,
    segments,
    shrinkage,
    uplift,
)
from feedlens.sources.inputs import read_feed, read_logs
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Warehouse


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    scoring_day: date = HELD_OUT_WEEK,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Score last week's active users by their probability of churning next week."""
    scores = churn.score_users(*read_logs(spark, data_dir), scoring_day)
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.store("churn_prediction_quality", churn.evaluate(scores))
    return scores


def like_prediction(
    spark: SparkSession,
    data_dir: str,
    held_out_from: date = HELD_OUT_WEEK,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict each view's like probability, as an expected CTR to compare with the observed CTR."""
    scores = materialize(likes.score_views(read_feed(spark, data_dir), held_out_from))
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.store(
        "like_prediction_quality",
        quality.compute_calibration(scores, "liked", "like_score"),
    )
    return scores


def post_recommendations(
    spark: SparkSession,
    data_dir: str,
    day: date = HELD_OUT_DAY,
    k: int = 10,
    tastes: int = recommendations.NUM_TASTE_CLUSTERS,
    seed: int = SEED,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rank unseen posts for each user and evaluate them offline against the likes on ``day``."""
    feed = read_feed(spark, data_dir)
    interactions = recommendations.build_interactions(feed, day)
    liked_pairs = recommendations.get_liked_pairs(feed, day)
    ranked = recommendations.recommend(interactions, k, tastes, seed)
    ranked_with_hits = materialize(recommendations.with_hits(ranked, liked_pairs))
    report = recommendations.evaluate(ranked_with_hits, interactions, liked_pairs, k)
    (warehouse or Warehouse.scratch(spark)).store(
        "post_recommendations_quality", report
    )
    return ranked_with_hits


def user_segments(
    spark: SparkSession,
    data_dir: str,
    kinds: int = 5,
    seed: int = SEED,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Cluster users by feed and messaging activity, and store the ``segment_profiles`` table."""
    segmented = segments.segment_users(
        app_events(*read_logs(spark, data_dir)), kinds, seed
    )
    (warehouse or Warehouse.scratch(spark)).store(
        "segment_profiles", segments.summarize_segments(segmented)
    )
    return segmented


def metric_forecast(
    spark: SparkSession,
    data_dir: str,
    week_start: date = HELD_OUT_WEEK,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast a week of views, likes and messages per 15 minutes, as a baseline for alerts."""
    forecasts = materialize(
        forecast.forecast_week(*read_logs(spark, data_dir), week_start)
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.store("metric_forecast_quality", forecast.evaluate(forecasts))
    return forecasts.drop("week_earlier")


def ctr_mixture(
    spark: SparkSession, data_dir: str, start: date = TEST_START, end: date = TEST_END
) -> DataFrame:
    """Quantify a bimodal CTR distribution by fitting low and high mixture components per arm."""
    return mixture.fit_mixtures(arm_units(read_feed(spark, data_dir), start, end))


def smoothed_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each user's CTR toward the prior mean, more strongly for users with fewer views."""
    return shrinkage.smooth_ctr(
        count_actions(read_feed(spark, data_dir), ["user_id"]).drop("ctr")
    )


def treatment_uplift(
    spark: SparkSession,
    data_dir: str,
    start: date = TEST_START,
    end: date = TEST_END,
    control: int = 1,
    treatment: int = 2,
    seed: int = SEED,
    warehouse: Warehouse | None = None,
    confidence: float = uplift.CONFIDENCE,
) -> DataFrame:
    """Fit an uplift model on an A/B test and score every user for the treatment's rollout."""
    feed, messages = read_logs(spark, data_dir)
    units = compared_units(feed, start, end, control, treatment)
    scores = uplift.score_users(
        app_events(feed, messages), units, start, seed, confidence
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.store("treatment_uplift_quality", uplift.evaluate(scores))
    return scores
