"""Tests for trend estimates against the full likelihood, and for survival curves against hand-computed values."""

from collections import defaultdict
from contextlib import nullcontext
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from formwide.conventions import MISSING_CODES
from formwide.functions.values import NUMBER_TYPE
from formwide.operators.mixed_model import fit_random_intercepts
from formwide.operators.survival import kaplan_meier
from formwide.plans.models.trends import fit_measurement_trends
from formwide.scale.small import create_local_df
from tests.sql_comparison import run_sql_file
from tests.support import force_large_table_paths, rows

SubjectObservations = list[list[tuple]]


def fit(spark, *series: SubjectObservations) -> list[tuple]:
    """Return the five random-intercept model estimates for each series, given as (x, y) points per subject."""
    records = [
        (series_id, subject_id, x, Decimal(str(y)))
        for series_id, subjects in enumerate(series)
        for subject_id, visits in enumerate(subjects)
        for x, y in visits
    ]
    observations_df = create_local_df(
        spark, records, f"series bigint, subject bigint, x int, y {NUMBER_TYPE}"
    )
    return [row[3:] for row in rows(fit_random_intercepts(observations_df))]


def fit_generalized_least_squares(
    subjects: SubjectObservations, variance_ratio: float
) -> tuple[float, list[float]]:
    """Return the deviance and five estimates at a fixed variance ratio, using each subject's full covariance matrix."""
    whitened, log_determinant = [], 0.0
    for visits in subjects:
        cholesky_factor = np.linalg.cholesky(np.eye(len(visits)) + variance_ratio)
        whitened.append(
            np.linalg.solve(cholesky_factor, [(1, x, y) for x, y in visits])
        )
        log_determinant += 2 * np.log(np.diag(cholesky_factor)).sum()
    design = np.vstack(whitened)[:, :2]
    targets = np.vstack(whitened)[:, 2]
    coefficients = np.linalg.lstsq(design, targets)[0]
    residual_variance = np.mean((targets - design @ coefficients) ** 2)
    slope_se = np.sqrt(residual_variance * np.linalg.inv(design.T @ design)[1, 1])
    return len(targets) * np.log(residual_variance) + log_determinant, [
        *coefficients,
        slope_se,
        variance_ratio * residual_variance,
        residual_variance,
    ]


def has_identical_slopes(subjects: SubjectObservations) -> bool:
    pairs = (pair for visits in subjects for pair in combinations(visits, 2))
    return (
        len(
            {
                (Fraction(str(y2)) - Fraction(str(y1))) / (x2 - x1)
                for (x1, y1), (x2, y2) in pairs
            }
        )
        <= 1
    )


def assert_maximizes_likelihood(
    subjects: SubjectObservations, estimates: tuple
) -> None:
    variance_ratio = estimates[3] / estimates[4]
    deviance, expected = fit_generalized_least_squares(subjects, variance_ratio)
    assert list(estimates) == pytest.approx(expected, rel=1e-7, abs=1e-10)
    candidate_ratios = [
        0,
        0.999 * variance_ratio,
        1.001 * variance_ratio,
        *np.logspace(-3, 6, 40),
    ]
    assert (
        deviance
        <= min(
            fit_generalized_least_squares(subjects, ratio)[0]
            for ratio in candidate_ratios
        )
        + 1e-8
    )


@pytest.mark.parametrize("study", ["realistic", "awkward"])
def test_each_trend_maximizes_full_likelihood(spark, data_dir, awkward_folder, study):
    folder = awkward_folder if study == "awkward" else str(data_dir / "sf0.01")
    observations = defaultdict(lambda: defaultdict(list))
    for row in run_sql_file("change_from_baseline", folder):
        if row["number"] not in MISSING_CODES:
            observations[row["input_id"], row["name"]][row["patient_id"]].append(
                (row["visit_month"], row["number"])
            )
    with force_large_table_paths(spark) if study == "awkward" else nullcontext():
        trends = rows(fit_measurement_trends(spark, folder))
    assert trends and [trend[:2] for trend in trends] == sorted(observations)
    for trend in trends:
        subjects = list(observations[trend[:2]].values())
        assert trend[2:4] == (sum(map(len, subjects)), len(subjects))
        if has_identical_slopes(subjects):
            assert trend[4:] == (None,) * 5
        else:
            assert_maximizes_likelihood(subjects, trend[4:])


def test_exactly_parallel_lines_return_null_estimates(spark):
    single_visits = [[(3, 1)], [(6, 5)], [(9, 2)]]
    single_slope = [[(3, 1), (6, 2)], [(6, 7)]]
    parallel = [[(3, 70.1), (6, 70.2), (12, 70.4)], [(0, 0.7), (9, 1.0)], [(5, 3)]]
    nearly_parallel = [
        [(3, 70.1), (6, 70.2), (12, 70.4000001)],
        [(0, 0.7), (9, 1.0)],
        [(5, 3)],
    ]
    *degenerate_fits, nearly_parallel_fit = fit(
        spark, single_visits, single_slope, parallel, nearly_parallel
    )
    assert degenerate_fits == [(None,) * 5] * 3
    assert (
        nearly_parallel_fit[1] == pytest.approx(0.1 / 3)
        and 0 < nearly_parallel_fit[4] < 1e-14
    )


def test_fit_finds_global_maximum_and_allows_zero_subject_variance(spark):
    equal_means = [[(0, 1), (1, -1)], [(0, -1), (1, 1)]]
    # The within-subject slope is negative and the between-subject slope is positive; each gives a local maximum.
    opposing_slopes = [[(0, 1), (1, 0)], [(10, 11), (11, 10.01)], [(20, 21), (21, 20)]]
    noisy = [[(0, 1), (1, 0)], [(10, 11), (11, 10.5)], [(20, 21), (21, 20)]]
    fits = fit(spark, equal_means, opposing_slopes, noisy)
    for subjects, estimates in zip((equal_means, opposing_slopes, noisy), fits):
        assert_maximizes_likelihood(subjects, estimates)
    assert [estimates[3] > 0 for estimates in fits] == [False, True, False]


def test_censored_subject_is_at_risk_on_censoring_day(spark):
    outcomes = [
        (None, 2, True),
        (None, 2, False),
        (None, 5, False),
        (None, 7, True),
        (1, 4, False),
    ]
    curves_df = kaplan_meier(
        create_local_df(spark, outcomes, "arm int, day int, is_event boolean"), "arm"
    )
    greenwood_se = pytest.approx(0.75 / 12**0.5)
    assert rows(curves_df) == [
        (None, 2, 4, 1, 1, 0.75, greenwood_se),
        (None, 5, 2, 0, 1, 0.75, greenwood_se),
        (None, 7, 1, 1, 0, 0.0, None),
        (1, 4, 1, 0, 1, 1.0, 0.0),
    ]
