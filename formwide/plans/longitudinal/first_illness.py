"""Survival analysis of the cohort's time from enrolment to first illness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import BASELINE, HISTORY
from formwide.operators.choices import single_answers, single_choice_options
from formwide.operators.survival import kaplan_meier
from formwide.operators.visits import get_baseline_forms
from formwide.plans.longitudinal.episodes import merged_episode_spells
from formwide.scale.scratch import materialize
from formwide.study import Source, Study


def illness_free_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Kaplan-Meier curves of days to first illness, per single-choice baseline answer and overall.

    Each patient is observed from their baseline visit to their latest history form. A spell already in progress
    at baseline does not count as an event. The overall curve has a null ``input_id``.
    """
    study = Study.of(spark, source)
    periods = materialize(_get_observation_periods(study))
    start = F.col("start_date")
    onsets = (
        merged_episode_spells(spark, study)
        .join(periods, "patient_id")
        .where((start > F.col("enrolled_on")) & (start <= F.col("last_seen_on")))
        .groupBy("patient_id")
        .agg(F.min(start).alias("ill_on"))
    )
    choices = study.cells(
        single_choice_options(study.entries(BASELINE)),
        periods.select("form_id", "form_type_id"),
    )
    answers = (
        single_answers(choices)
        .groupBy("form_id")
        .agg(F.collect_list("input_id").alias("options"))
    )
    overall_stratum = F.array(F.lit(None).cast("bigint"))
    outcomes = (
        periods.join(onsets, "patient_id", "left")
        .join(answers, "form_id", "left")
        .select(
            F.explode(
                F.coalesce(F.concat(overall_stratum, "options"), overall_stratum)
            ).alias("input_id"),
            F.datediff(F.coalesce("ill_on", "last_seen_on"), "enrolled_on").alias(
                "day"
            ),
            F.col("ill_on").isNotNull().alias("is_event"),
        )
    )
    return kaplan_meier(outcomes, "input_id")


def _get_observation_periods(study: Study) -> DataFrame:
    """Return the baseline form, enrolment date and last-seen date of cohort patients with a later history form."""
    enrolment_dates = study.forms_of(BASELINE).select(
        "form_id", F.col("form_date").alias("enrolled_on")
    )
    last_seen_dates = (
        study.forms_of(HISTORY)
        .groupBy("patient_id")
        .agg(F.max("form_date").alias("last_seen_on"))
    )
    return (
        get_baseline_forms(study.forms)
        .join(study.subjects.select("patient_id"), "patient_id")
        .join(last_seen_dates, "patient_id")
        .join(enrolment_dates, "form_id")
        .where(F.col("last_seen_on") > F.col("enrolled_on"))
    )
