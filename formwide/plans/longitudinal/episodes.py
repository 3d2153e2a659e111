"""Build and analyse the illness episodes reported on history forms."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formwide.conventions import FOLLOW_UP
from formwide.functions.text import is_blank
from formwide.functions.values import parse_date
from formwide.operators.timelines import as_of_join, merge_intervals
from formwide.study import Source, Study

# History form variables that describe an episode.
AILMENT_VARIABLE = "epi_name"
SIGN_VARIABLE = "epi_signe"
START_DATE_VARIABLE = "epi_date_debut"
END_DATE_VARIABLE = "epi_date_fin"
TREATED_VARIABLE = "epi_soin"
TREATMENT_VARIABLE = "epi_soin_nom"


def _collect_slot_values(variable: str) -> Column:
    return F.sort_array(
        F.collect_list(F.when(F.col("variable") == variable, F.struct("slot", "value")))
    )["value"]


def _first_slot_value(variable: str) -> Column:
    return F.max(
        F.when((F.col("variable") == variable) & (F.col("slot") == 1), F.col("value"))
    )


def episode_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return one typed row per reported episode with its ailments, signs, dates, duration and treatment."""
    study = Study.of(spark, source)
    slot_values = study.filled_slots(study.slots()).where(~is_blank(F.col("value")))
    episodes = slot_values.groupBy("form_id", "idx", "patient_id").agg(
        _collect_slot_values(AILMENT_VARIABLE).alias("ailments"),
        _collect_slot_values(SIGN_VARIABLE).alias("signs"),
        parse_date(
            _first_slot_value(START_DATE_VARIABLE), study.options.date_format
        ).alias("start_date"),
        parse_date(
            _first_slot_value(END_DATE_VARIABLE), study.options.date_format
        ).alias("end_date"),
        _first_slot_value(TREATED_VARIABLE).alias("treated"),
        _first_slot_value(TREATMENT_VARIABLE).alias("treatment"),
    )
    n_days = F.when(
        F.col("start_date") <= F.col("end_date"),
        F.datediff("end_date", "start_date") + 1,
    )
    *leading_cols, treated, treatment = episodes.columns
    return episodes.select(*leading_cols, n_days.alias("n_days"), treated, treatment)


def _get_dated_episodes(study: Study) -> DataFrame:
    return episode_table(study.spark, study).dropna(subset=["patient_id", "n_days"])


def merged_episode_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each patient's overlapping or adjacent episodes, across all forms, into continuous illness spells."""
    bounds = (
        F.unix_date("start_date").alias("start"),
        F.unix_date("end_date").alias("end"),
    )
    episodes = _get_dated_episodes(Study.of(spark, source)).select(
        "patient_id", *bounds, F.lit(1).alias("weight")
    )
    return merge_intervals(episodes, "patient_id", max_gap=1).select(
        "patient_id",
        F.date_from_unix_date("start").alias("start_date"),
        F.date_from_unix_date("end").alias("end_date"),
        (F.col("end") - F.col("start") + 1).alias("n_days"),
        F.col("weight").alias("n_episodes"),
        (F.col("start") - F.col("previous_end") - 1).alias("gap_days"),
    )


def visits_during_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Count active and ended episodes at each follow-up visit, and the days since the last one ended.

    Uses an as-of join against running episode totals to avoid joining each visit to every episode.
    """
    study = Study.of(spark, source)

    def build_event(event_date: Column, active_delta: int, ended_on: Column) -> Column:
        return F.struct(
            event_date.alias("form_date"),
            F.lit(active_delta).alias("active"),
            ended_on.alias("ended_on"),
        )

    onset = build_event(F.col("start_date"), 1, F.lit(None).cast("date"))
    recovery = build_event(F.date_add("end_date", 1), -1, F.col("end_date"))
    cumulative_window = Window.partitionBy("patient_id").orderBy("form_date")
    running_totals = (
        _get_dated_episodes(study)
        .select("patient_id", F.inline(F.array(onset, recovery)))
        .groupBy("patient_id", "form_date")
        .agg(
            F.sum(F.sum("active")).over(cumulative_window).alias("n_active"),
            F.sum(F.count("ended_on")).over(cumulative_window).alias("n_ended"),
            F.max(F.max("ended_on")).over(cumulative_window).alias("last_end"),
        )
    )
    visits = (
        study.forms_of(FOLLOW_UP).select("form_id", "patient_id", "form_date").dropna()
    )
    joined = as_of_join(
        visits, running_totals, "patient_id", "form_date", spread_by="form_id"
    ).fillna(0)
    days_since_last = F.datediff("form_date", "last_end").alias("days_since_last")
    return joined.select(
        "form_id", "patient_id", "n_active", "n_ended", days_since_last
    )
