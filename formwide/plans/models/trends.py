"""Longitudinal trends in follow-up measurements."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import FOLLOW_UP, MISSING_CODES
from formwide.operators.dictionary import TEXT, select_kind
from formwide.operators.measurements import parse_numeric_cells
from formwide.operators.mixed_model import ESTIMATES, fit_random_intercepts
from formwide.operators.visits import kept_forms
from formwide.scale.small import broadcast_if_small
from formwide.study import Source, Study

_OUTPUT_COLUMN_RENAMES = {
    "n_observations": "n_numbers",
    "n_subjects": "n_patients",
    "subject_variance": "patient_variance",
}


def fit_measurement_trends(
    spark: SparkSession,
    source: Source,
    missing_codes: Collection[float] = MISSING_CODES,
) -> DataFrame:
    """Estimate the monthly slope of each follow-up measurement, with a random intercept per patient.

    Returns one row per input, fitted on the numeric values of each visit's latest form, excluding ``missing_codes``.
    Estimates use full maximum likelihood. They are null if there is no residual variance, e.g. no patient has two visits.
    """
    study = Study.of(spark, source)
    text_entries = select_kind(study.entries(FOLLOW_UP), TEXT)
    numeric_cells = parse_numeric_cells(
        study.cells(text_entries, kept_forms(study.forms_of(FOLLOW_UP)))
    )
    measurements = numeric_cells.where(~F.col("number").isin(list(missing_codes)))
    observations = measurements.select(
        "input_id", "patient_id", "visit_month", "number"
    )
    fits = fit_random_intercepts(observations.toDF("series", "subject", "x", "y"))
    named_fits = fits.join(
        broadcast_if_small(text_entries), F.col("series") == F.col("input_id")
    )
    return named_fits.select(
        "input_id", "name", "n_observations", "n_subjects", *ESTIMATES
    ).withColumnsRenamed(_OUTPUT_COLUMN_RENAMES)
