"""Empirical Bayes shrinkage of per-user CTR, using a beta prior fitted to all users."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.errors import ConvergenceError
from feedlens.plans.models.fitting import StatisticsFn, sum_statistics
from feedlens.sources.shared import materialize

# Symmetric search bounds for the prior's log odds and the log of its strength, a + b.
_SEARCH_BOUNDS = np.array([25.0, 20.0])
_INITIAL_LOG_STRENGTH = 3.0
_INITIAL_GRID_SPACING = np.array([0.4, 3.0])
_GRID_OFFSETS = np.arange(-5, 6)
_TOLERANCE = 1e-5
MAX_PASSES = 200


def _beta_shape_params(points: np.ndarray) -> np.ndarray:
    """Convert (log odds, log strength) points to an array with rows ``a``, ``b`` and ``a + b``."""
    odds, strength = np.exp(points.T)
    return np.array([strength * odds / (1 + odds), strength / (1 + odds), strength])


def _log_rising_factorials(shapes: np.ndarray) -> StatisticsFn:
    """Build a function that evaluates one log-likelihood term at each grid point.

    A term is the sum over users of ``log_gamma(shape + n) - log_gamma(shape)``.
    """

    def log_gamma(x: np.ndarray) -> np.ndarray:
        """Approximate log-gamma via Stirling's series at ``x + 10``, accurate to 12 digits."""
        z = x + 10
        tail = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / z**2) / z**2) / z**2) / z
        shift_correction = np.log(math.prod(x + i for i in range(10)))
        return (
            (z - 0.5) * np.log(z)
            - z
            + math.log(2 * math.pi) / 2
            + tail
            - shift_correction
        )

    def compute_statistics(term: int, counts: pd.DataFrame) -> np.ndarray:
        shape = shapes[term][:, None]
        log_ratios = log_gamma(shape + counts["n"].to_numpy()) - log_gamma(shape)
        return log_ratios @ counts[["users"]].to_numpy()

    return compute_statistics


def _maximize_by_grid_search(
    objective: Callable[[np.ndarray], np.ndarray], start: np.ndarray
) -> np.ndarray:
    """Maximize ``objective`` with an adaptive grid search.

    Each pass recentres the grid on its best point. Along each axis, the spacing grows if that
    point is on the edge of the grid and shrinks otherwise.
    """
    grid = np.array([(i, j) for i in _GRID_OFFSETS for j in _GRID_OFFSETS])
    centre, spacing = start, _INITIAL_GRID_SPACING
    for _ in range(MAX_PASSES):
        points = np.clip(centre + grid * spacing, -_SEARCH_BOUNDS, _SEARCH_BOUNDS)
        values = objective(points)
        best_idx = values.argmax()
        centre = points[best_idx]
        neighbour_mask = np.abs(grid - grid[best_idx]).max(axis=1) <= 1
        if values[best_idx] - values[neighbour_mask].min() < _TOLERANCE:
            return centre
        spacing = spacing * np.where(
            np.abs(grid[best_idx]) == _GRID_OFFSETS[-1], 2, 0.25
        )
    raise ConvergenceError("the prior", MAX_PASSES)


def fit_prior(users: DataFrame) -> tuple[float, float]:
    """Return the maximum-likelihood beta-binomial ``a, b`` for ``hits`` out of ``views``.

    The log-likelihood splits into three terms that depend only on hits, misses and views
    respectively, so their histograms are sufficient. Falls back to ``1, 1`` if there are no views.
    """
    viewers = users.where("views > 0")
    num_viewers, ctr_sum = viewers.selectExpr("count(*)", "sum(hits / views)").first()
    if num_viewers == 0:
        return 1.0, 1.0
    histograms = materialize(
        viewers.selectExpr("posexplode(array(hits, views - hits, views)) AS (term, n)")
        .groupBy("term", "n")
        .agg(F.count("*").alias("users"))
    )

    def mean_log_likelihoods(points: np.ndarray) -> np.ndarray:
        terms = sum_statistics(
            histograms, "term", _log_rising_factorials(_beta_shape_params(points))
        )
        return (terms[0] + terms[1] - terms[2]).ravel() / num_viewers

    mean_log_odds = math.log((ctr_sum + 0.01) / (num_viewers - ctr_sum + 0.01))
    optimum = _maximize_by_grid_search(
        mean_log_likelihoods, np.array([mean_log_odds, _INITIAL_LOG_STRENGTH])
    )
    a, b, _ = _beta_shape_params(optimum).tolist()
    return a, b


def smooth_ctr(users: DataFrame) -> DataFrame:
    """Add the fitted ``prior_a, prior_b`` and ``smoothed_ctr`` to per-user like and view counts."""
    users = materialize(users).withColumn("hits", F.least("likes", "views"))
    a, b = fit_prior(users)
    posterior_mean = (F.col("hits") + a) / (F.col("views") + a + b)
    new_cols = {
        "prior_a": F.lit(a),
        "prior_b": F.lit(b),
        "smoothed_ctr": posterior_mean,
    }
    return users.withColumns(new_cols).drop("hits")
