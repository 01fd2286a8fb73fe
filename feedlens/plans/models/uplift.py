"""Uplift modeling: estimate the per-user treatment effect on CTR from an A/B test.

One regression per arm predicts a user's experiment CTR from their profile and pre-experiment
activity. Uplift is the difference between the predictions (the T-learner of Künzel et al., 2019).
"""

from collections.abc import Iterable, Mapping
from datetime import date
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import IOS, sum_if
from feedlens.functions.periods import as_utc
from feedlens.operators.significance import ROLES, welch_test
from feedlens.sources.shared import materialize

# Simultaneous confidence level that every user selected for rollout has positive uplift.
CONFIDENCE = 0.95

_FOLDS = 3
_REG_PARAM = 0.02

_FEATURES = {
    "constant": "1",
    "is male": "male",
    "is on iOS": "ios",
    "is under 25": "zeroifnull(int(age < 25))",
    "age": "ln(nvl(age, 25))",
    "is new": "views + messages = 0",
    "earlier views": "log1p(views)",
    "earlier messages": "log1p(messages)",
    "earlier CTR": "(least(likes, views) + 2) / (views + 10)",
}


class _RidgeModel(NamedTuple):
    """Ridge regression weights and their covariance matrix."""

    weights: np.ndarray
    covariance: np.ndarray


def _pre_experiment_covariates(events: DataFrame, start: date) -> DataFrame:
    """Build each user's feature vector from their earliest profile and pre-experiment activity."""
    is_pre_period = F.col("time") < as_utc(start)
    profile = f"""min(struct(
        time, int(gender <=> 1) AS male, int(os <=> '{IOS}') AS ios,
        if(age BETWEEN 5 AND 100, age, NULL) AS age
    )) AS first"""
    activity = (
        sum_if(is_pre_period, name).alias(name)
        for name in ("views", "likes", "messages")
    )
    users = (
        events.groupBy("user_id").agg(F.expr(profile), *activity).select("*", "first.*")
    )
    features = ", ".join(f"double({formula})" for formula in _FEATURES.values())
    return users.selectExpr("user_id", f"array({features}) AS x")


def _cross_products(users: DataFrame) -> dict[tuple[str, int], np.ndarray]:
    """Collect feature and outcome cross-products (the sufficient statistics) per arm and fold."""
    terms = [*(f"x[{i}]" for i in range(len(_FEATURES))), "least(ctr, 1)"]
    sums = ", ".join(f"sum({left} * {right})" for left in terms for right in terms)
    stats = (
        users.filter("role IS NOT NULL")
        .groupBy("role", "fold")
        .agg(F.expr(f"array({sums})"))
    )
    return {
        (arm, fold): np.reshape(flat, (len(terms), -1))
        for arm, fold, flat in stats.collect()
    }


def _fit_ridge(products: np.ndarray) -> _RidgeModel:
    gram = products[:-1, :-1]
    moments = products[-1, :-1]
    n_samples = products[0, 0]
    centred_ss = gram.diagonal() - gram[0] ** 2 / n_samples
    inverse = np.linalg.pinv(
        gram + _REG_PARAM * np.diag(centred_ss), rcond=1e-10, hermitian=True
    )
    weights = inverse @ moments
    squared_error = products[-1, -1] - 2 * weights @ moments + weights @ gram @ weights
    residual_variance = max(squared_error, 0) / (n_samples - len(weights))
    return _RidgeModel(weights, residual_variance * inverse)


def _dot_product_sql(weights: Iterable[float | str]) -> str:
    return " + ".join(f"double({weight}) * x[{i}]" for i, weight in enumerate(weights))


def _predict_uplift(
    products: Mapping[tuple[str, int], np.ndarray], held_out_fold: int | None = None
) -> Column:
    """Return a struct of the predicted CTR per arm, the uplift and its standard error.

    Fits on all folds except ``held_out_fold``. Null unless each arm has more users than features.
    """
    arm_products = [
        sum(
            products.get((arm, fold), 0)
            for fold in range(_FOLDS)
            if fold != held_out_fold
        )
        for arm in ROLES
    ]
    schema = "struct<control_ctr double, treatment_ctr double, uplift double, uplift_error double>"
    if any(np.ravel(sums)[0] <= len(_FEATURES) for sums in arm_products):
        return F.lit(None).cast(schema)
    control, treatment = map(_fit_ridge, arm_products)
    means = [
        _dot_product_sql(f"{weight}D" for weight in arm.weights)
        for arm in (control, treatment)
    ]
    covariance = control.covariance + treatment.covariance
    variance = _dot_product_sql(
        _dot_product_sql(f"{cell}D" for cell in row) for row in covariance
    )
    fields_sql = (
        f"{means[0]}, {means[1]}, {means[1]} - ({means[0]}), sqrt(abs({variance}))"
    )
    return F.expr(f"struct({fields_sql})").cast(schema)


def _scheffe_critical_value(confidence: float) -> float:
    """Return the critical value for simultaneous bounds on all users' uplifts (Scheffé, 1953).

    This is the square root of a chi-square quantile, using the Wilson-Hilferty approximation.
    """
    variance = 2 / (9 * len(_FEATURES))
    cube_root = 1 - variance + NormalDist().inv_cdf(confidence) * variance**0.5
    return (len(_FEATURES) * cube_root**3) ** 0.5


def score_users(
    events: DataFrame,
    units: DataFrame,
    start: date,
    seed: int,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Predict every user's CTR under each arm, their ``uplift`` and its standard error.

    ``roll_out`` is true if the uplift's lower bound at ``confidence`` is positive. The models are
    trained on all users with views in exactly one arm of ``units``. Those users also get their
    observed ``role`` and ``ctr``, and ``held_out_roll_out``, the rollout decision based on
    out-of-fold predictions.
    """
    outcomes = (
        units.filter("views > 0")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("arms"),
            F.max("role").alias("role"),
            F.max("ctr").alias("ctr"),
        )
        .filter("arms = 1")
        .withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(_FOLDS)))
    )
    users = materialize(
        _pre_experiment_covariates(events, start).join(outcomes, "user_id", "left")
    )
    products = _cross_products(users)
    by_fold = (
        F.when(F.col("fold") == fold, _predict_uplift(products, fold))
        for fold in range(_FOLDS)
    )
    out_of_fold = F.coalesce(*by_fold)
    critical_value = _scheffe_critical_value(confidence)
    return users.withColumns(
        {"fit": _predict_uplift(products), "unseen": out_of_fold}
    ).selectExpr(
        "user_id",
        "fit.*",
        f"nvl(fit.uplift > {critical_value}D * fit.uplift_error, false) AS roll_out",
        "role",
        "ctr",
        f"unseen.uplift > {critical_value}D * unseen.uplift_error AS held_out_roll_out",
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Run Welch's t-test on CTR, grouping users by their out-of-fold rollout decision."""
    held_out = scores.selectExpr(
        "held_out_roll_out AS roll_out", "role", "ctr"
    ).dropna()
    tests = welch_test(held_out, ["roll_out"], "ctr")
    return tests.select(
        "roll_out", "n_control", "n_treatment", "mean_diff", "t", "p_value"
    )
