"""Fit a two-component binomial mixture of low-CTR and high-CTR users to each experiment arm.

The likelihood has several local maxima, so it is optimized from many starting points at once. For
every start, each pass over the data tries an EM step, which never decreases the likelihood, and a
few damped Newton steps (Louis, 1982), which converge much faster near a maximum. A model is the
parameter vector ``weight_low, rate_low, rate_high``.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.plans.models.fitting import StatisticsFn, sum_statistics
from feedlens.sources.shared import materialize

_SCHEMA = """
    exp_group int, users bigint, weight_low double, rate_low double, rate_high double,
    log_likelihood double
"""

_STARTS = 16
_DAMPINGS = (0.5, 0.8, 0.95, 1.0)
_EPSILON = 1e-12
_TOLERANCE = 1e-5
# A start that would need more iterations than this to match the best one does not delay stopping.
_MAX_ITERATIONS = 200


def _clip_params(models: np.ndarray) -> np.ndarray:
    return np.clip(models, _EPSILON, 1 - _EPSILON)


def _estimate_params(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Estimate mixture parameters from each component's ``users, likes, views`` totals (M-step)."""
    weight = low[:, 0] / (low[:, 0] + high[:, 0])
    rates = (
        component[:, 1] / np.maximum(component[:, 2], _EPSILON)
        for component in (low, high)
    )
    return _clip_params(np.column_stack([weight, *rates]))


def _initial_models(bin_totals: np.ndarray) -> np.ndarray:
    """Initialize models by splitting users at CTR thresholds, given totals by ascending CTR bin."""
    if len(bin_totals) == 1:
        return _clip_params(
            _estimate_params(bin_totals, bin_totals) * [1, 0.999, 1.001]
        )
    split_indices = np.unique(np.linspace(0, len(bin_totals) - 2, _STARTS).astype(int))
    low_totals = bin_totals.cumsum(axis=0)[split_indices]
    return _estimate_params(low_totals, bin_totals.sum(axis=0) - low_totals)


def _make_statistics_fn(models: dict[int, np.ndarray]) -> StatisticsFn:
    """Build the E-step function for the given models.

    For each model, it returns the log-likelihood, both components' expected totals and the missing
    information matrix.
    """

    def compute_statistics(arm: int, histogram: pd.DataFrame) -> np.ndarray:
        users, likes, views = histogram[["users", "likes", "views"]].to_numpy(float).T
        weight, rate_low, rate_high = models[arm].T[:, :, None]
        non_likes = views - likes
        log_low = (
            np.log(weight) + likes * np.log(rate_low) + non_likes * np.log1p(-rate_low)
        )
        log_high = (
            np.log1p(-weight)
            + likes * np.log(rate_high)
            + non_likes * np.log1p(-rate_high)
        )
        log_lik = np.logaddexp(log_low, log_high)
        p_low = np.exp(log_low - log_lik)
        p_high = np.exp(log_high - log_lik)
        counts = np.column_stack([users, users * likes, users * views])
        score_diffs = [
            np.ones_like(log_lik),
            likes - views * rate_low,
            views * rate_high - likes,
        ]
        missing_info = [
            (users * p_low * p_high * a * b).sum(axis=1)
            for a in score_diffs
            for b in score_diffs
        ]
        return np.column_stack(
            [log_lik @ users, p_low @ counts, p_high @ counts, *missing_info]
        )

    return compute_statistics


def _candidate_models(models: np.ndarray, stats: np.ndarray) -> np.ndarray:
    """Return the EM and damped Newton updates, ordered by step type and then by starting point."""
    low = stats[:, 1:4]
    high = stats[:, 4:7]
    missing_info = stats[:, 7:].reshape(-1, 3, 3)
    trials = np.column_stack([low[:, 0] + high[:, 0], low[:, 2], high[:, 2]])
    gradient = np.column_stack([low[:, 0], low[:, 1], high[:, 1]]) - trials * models
    complete_info = (trials * models * (1 - models))[:, :, None] * np.eye(3)
    candidates = [_estimate_params(low, high)]
    for damping in _DAMPINGS:
        step = (
            np.linalg.pinv(complete_info - damping * missing_info)
            @ gradient[:, :, None]
        )[:, :, 0]
        odds = models / (1 - models) * np.exp(np.clip(step, -5, 5))
        candidates.append(_clip_params(odds / (1 + odds)))
    return np.concatenate(candidates)


def _maximize_likelihood(
    histogram: DataFrame,
    initial_models: dict[int, np.ndarray],
    user_counts: dict[int, int],
) -> dict[int, tuple[np.ndarray, float]]:
    """Return each arm's best model and its mean log-likelihood."""
    best_fits, candidates = {}, dict(initial_models)
    prev_log_liks = dict.fromkeys(initial_models, -np.inf)
    while candidates:
        unconverged_df = histogram.where(F.col("exp_group").isin(*candidates))
        for arm, stats in sum_statistics(
            unconverged_df, "exp_group", _make_statistics_fn(candidates)
        ).items():
            num_starts = len(initial_models[arm])
            best_idx = stats[:, 0].reshape(-1, num_starts).argmax(
                axis=0
            ) * num_starts + np.arange(num_starts)
            models = candidates.pop(arm)[best_idx]
            log_liks = stats[best_idx, 0] / user_counts[arm]
            best_fits[arm] = models[log_liks.argmax()], float(log_liks.max())
            if any(
                log_liks - prev_log_liks[arm]
                > _TOLERANCE + (log_liks.max() - log_liks) / _MAX_ITERATIONS
            ):
                candidates[arm] = _candidate_models(models, stats[best_idx])
            prev_log_liks[arm] = log_liks
    return best_fits


def fit_mixtures(units: DataFrame) -> DataFrame:
    """Fit the maximum-likelihood mixture for each arm, capping each unit's likes at its views."""
    histogram = materialize(
        units.where("views > 0")
        .groupBy("exp_group", F.least("likes", "views").alias("likes"), "views")
        .agg(F.count("*").alias("users"))
    )
    # About 300 bins per arm, narrowest near a CTR of 0 or 1.
    ctr_bin = F.expr("floor(200 * asin(sqrt(likes / views))) AS band")
    binned_df = histogram.groupBy("exp_group", ctr_bin).agg(
        *(F.expr(f"sum(users * {count})") for count in ("1", "likes", "views"))
    )
    bin_totals = {
        int(arm): rows.sort_values("band").iloc[:, 2:].to_numpy(float)
        for arm, rows in binned_df.toArrow().to_pandas().groupby("exp_group")
    }
    user_counts = {arm: int(rows[:, 0].sum()) for arm, rows in bin_totals.items()}
    best_fits = _maximize_likelihood(
        histogram,
        {arm: _initial_models(rows) for arm, rows in bin_totals.items()},
        user_counts,
    )

    results = []
    for arm, (model, log_lik) in best_fits.items():
        weight, rate_a, rate_b = model.tolist()
        params = (
            (weight, rate_a, rate_b)
            if rate_a <= rate_b
            else (1 - weight, rate_b, rate_a)
        )
        results.append((arm, user_counts[arm], *params, log_lik))
    return units.sparkSession.createDataFrame(results, _SCHEMA)
