"""Guardrail checks for regressions outside an experiment's target metric."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.distributions import normal_p_value
from feedlens.functions.periods import utc_date
from feedlens.operators.significance import pivot_by_role
from feedlens.plans.experiments.units import experiment_units, join_to_periods


def churn_test(
    feed: DataFrame, messages: DataFrame, experiments: DataFrame, days: int = 7
) -> DataFrame:
    """Compare churn rates between arms with a two-proportion z-test.

    A user has churned if they have no activity in the ``days`` days after the experiment ends.
    Experiments whose follow-up period is not yet fully covered by the feed are excluded.
    """
    latest_date = feed.agg(utc_date(F.max("time"))).first()[0]
    eligible_experiments = experiments.filter(
        F.date_add("end_date", days) <= F.lit(latest_date)
    )
    follow_up = eligible_experiments.select(
        "experiment",
        F.date_add("end_date", 1).alias("start_date"),
        F.date_add("end_date", days).alias("end_date"),
    )
    join_keys = ["experiment", "user_id"]
    feed_users, message_users = (
        join_to_periods(log, follow_up).select(*join_keys) for log in (feed, messages)
    )
    retained_users = (
        feed_users.union(message_users).distinct().withColumn("stayed", F.lit(True))
    )
    arm_counts = (
        experiment_units(feed, eligible_experiments)
        .join(retained_users, join_keys, "left")
        .groupBy("experiment", "role")
        .agg(
            F.count("*").alias("n"), F.count_if(F.col("stayed").isNull()).alias("gone")
        )
    )
    return (
        pivot_by_role(arm_counts, ["experiment"])
        .dropna()
        .selectExpr(
            "experiment",
            "n_control",
            "n_treatment",
            "gone_control / n_control AS churn_control",
            "gone_treatment / n_treatment AS churn_treatment",
            "(gone_control + gone_treatment) / (n_control + n_treatment) AS churn",
            """try_divide(
                churn_treatment - churn_control,
                sqrt(churn * (1 - churn) * (1 / n_control + 1 / n_treatment))
            ) AS z""",
        )
        .drop("churn")
        .withColumn("p_value", normal_p_value(F.col("z")))
    )
