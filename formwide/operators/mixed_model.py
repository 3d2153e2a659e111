"""Linear mixed models with a random intercept per subject, fitted by maximum likelihood.

For subjects with the same number of observations, the likelihood depends only on their between-subject and pooled
within-subject moments. Spark therefore aggregates each series to one row per observation count, and the optimizer
never rescans the observations.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formwide.scale.scratch import materialize
from formwide.scale.small import broadcast_if_small, localize_if_small

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ESTIMATES = ("intercept", "slope", "slope_se", "subject_variance", "residual_variance")

# Search grid for the subject-to-residual variance ratio. It covers the full range possible with 30-digit numbers.
_VARIANCE_RATIO_GRID = np.concatenate([[0.0], np.logspace(-10, 70, 2_001)])
_BISECTION_STEPS = 60


def fit_random_intercepts(observations: DataFrame) -> DataFrame:
    """Fit ``y`` on ``x`` per ``series``, returning ``n_observations``, ``n_subjects`` and the ``ESTIMATES``.

    ``observations`` has at most one decimal ``y`` per ``series``, ``subject`` and integer time ``x``, which bounds
    the rows per subject. If parallel lines fit all subjects exactly, the likelihood has no maximum and the estimates
    are null.
    """
    observations = materialize(observations.select("series", "subject", "x", "y"))
    initial_slopes = broadcast_if_small(
        localize_if_small(_estimate_initial_slopes(observations))
    )
    # Detrend first so that small residuals are not lost to floating-point rounding when the slope is steep.
    detrended_y = F.col("y").cast("double") - F.col("rough_slope") * F.col("x")
    series_keys = ("series", "rough_slope", "has_scatter")
    subject_moments = (
        observations.join(initial_slopes, "series")
        .withColumn("y", detrended_y)
        .groupBy(*series_keys, "subject")
        .agg(F.count("*").alias("size"), *_moment_aggregates("within"))
    )
    pooled_sums = (
        F.sum(name).alias(name) for name in ("within_xx", "within_xy", "within_yy")
    )
    by_size = subject_moments.groupBy(*series_keys, "size").agg(
        F.count("*").alias("n_subjects"), *_moment_aggregates("between"), *pooled_sums
    )
    estimate_fields = ", ".join(f"{name} double" for name in ESTIMATES)
    schema = (
        f"series bigint, n_observations bigint, n_subjects bigint, {estimate_fields}"
    )
    return by_size.groupBy("series").applyInArrow(_fit_series, schema)


def _estimate_initial_slopes(observations: DataFrame) -> DataFrame:
    """Estimate each series' slope from first differences, and flag whether their exact slopes vary."""
    time_window = Window.partitionBy("series", "subject").orderBy("x")
    dx, dy = F.col("run"), F.col("rise")
    differences = observations.select(
        "series",
        (F.col("x").cast("bigint") - F.lag("x").over(time_window))
        .cast("decimal(10,0)")
        .alias("run"),
        (F.col("y") - F.lag("y").over(time_window)).alias("rise"),
    )
    return differences.groupBy("series").agg(
        F.coalesce(F.sum(dy.cast("double")) / F.sum(dx), F.lit(0.0)).alias(
            "rough_slope"
        ),
        (~F.min(dy / dx).eqNullSafe(F.max(dy / dx))).alias("has_scatter"),
    )


def _moment_aggregates(prefix: str) -> list[Column]:
    """Return aggregates for the means of ``x`` and ``y`` and their centered sums of squares and cross products."""
    sums = [
        (F.covar_pop(a, b) * F.count("*")).alias(f"{prefix}_{a}{b}")
        for a, b in ("xx", "xy", "yy")
    ]
    return [F.avg("x").alias("x"), F.avg("y").alias("y"), *sums]


class _ProfileLikelihood(NamedTuple):
    """The best-fit line at each variance ratio, with the deviance and its ``gradient`` with respect to the ratio."""

    intercept: np.ndarray
    slope: np.ndarray
    slope_variance: np.ndarray
    residual_variance: np.ndarray
    deviance: np.ndarray
    gradient: np.ndarray


def _compute_profile_likelihood(
    moments: dict[str, np.ndarray], ratios: np.ndarray
) -> _ProfileLikelihood:
    """Fit generalized least squares at each ratio of subject variance to residual variance."""
    size = moments["size"]
    n_subjects = moments["n_subjects"]
    weight = size / (1 + np.outer(ratios, size))
    total_weight = weight @ n_subjects
    n_observations = size @ n_subjects
    mean = {axis: weight @ (n_subjects * moments[axis]) / total_weight for axis in "xy"}
    deviation = {axis: moments[axis] - mean[axis][:, None] for axis in "xy"}
    between = {
        a + b: moments[f"between_{a}{b}"] + n_subjects * deviation[a] * deviation[b]
        for a, b in ("xx", "xy", "yy")
    }
    xx, xy, yy = (
        moments[f"within_{pair}"].sum() + (weight * sums).sum(axis=1)
        for pair, sums in between.items()
    )
    slope = xy / xx
    variance = (yy - slope * xy) / n_observations
    between_rss = (
        between["yy"]
        - 2 * slope[:, None] * between["xy"]
        + slope[:, None] ** 2 * between["xx"]
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        deviance = (
            n_observations * np.log(variance)
            + np.log1p(np.outer(ratios, size)) @ n_subjects
        )
        gradient = total_weight - (weight**2 * between_rss).sum(axis=1) / variance
    return _ProfileLikelihood(
        mean["y"] - slope * mean["x"],
        slope,
        variance / xx,
        variance,
        deviance,
        gradient,
    )


def _find_optimal_ratio(moments: dict[str, np.ndarray]) -> float:
    """Return the ratio with the lowest deviance, comparing all local minima since unbalanced data can have several."""
    is_decreasing = (
        _compute_profile_likelihood(moments, _VARIANCE_RATIO_GRID).gradient < 0
    )
    bracket_indices = np.flatnonzero(is_decreasing[:-1] & ~is_decreasing[1:])
    low = _VARIANCE_RATIO_GRID[bracket_indices]
    high = _VARIANCE_RATIO_GRID[bracket_indices + 1]
    for _ in range(_BISECTION_STEPS):
        midpoint = (low + high) / 2
        is_decreasing = _compute_profile_likelihood(moments, midpoint).gradient < 0
        low = np.where(is_decreasing, midpoint, low)
        high = np.where(is_decreasing, high, midpoint)
    candidates = np.append(0.0, low)
    return float(
        candidates[np.argmin(_compute_profile_likelihood(moments, candidates).deviance)]
    )


def _fit_series(by_size: pa.Table) -> pa.Table:
    sorted_table = by_size.sort_by("size")
    moments = {
        name: sorted_table[name].to_numpy() for name in sorted_table.column_names
    }
    estimates = [None] * len(ESTIMATES)
    if moments["has_scatter"][0]:
        ratio = _find_optimal_ratio(moments)
        intercept, slope, slope_variance, variance, *_ = np.ravel(
            _compute_profile_likelihood(moments, np.array([ratio]))
        )
        # A residual variance too small for double precision is treated as an exact fit.
        if variance > 0:
            estimates = [
                intercept,
                slope + moments["rough_slope"][0],
                slope_variance**0.5,
                ratio * variance,
                variance,
            ]
    counts = {
        "series": moments["series"][:1],
        "n_observations": [moments["size"] @ moments["n_subjects"]],
        "n_subjects": [moments["n_subjects"].sum()],
    }
    return pa.table(
        counts
        | {
            name: pa.array([value], pa.float64())
            for name, value in zip(ESTIMATES, estimates)
        }
    )
