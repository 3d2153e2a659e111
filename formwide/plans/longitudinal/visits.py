"""Repeated-measures analyses. Visits entered more than once are deduplicated to a single form."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formwide.conventions import (
    BASELINE,
    BASELINE_MONTH,
    FOLLOW_UP,
    LABORATORY,
    SCHEDULED_MONTHS,
)
from formwide.functions.text import is_blank
from formwide.operators.cells import CELL_KEY
from formwide.operators.choices import single_answers, single_choice_options
from formwide.operators.dictionary import TEXT, select_form_type, select_kind
from formwide.operators.measurements import parse_numeric_cells
from formwide.operators.pivot import (
    pack_columns,
    pivot_and_join,
    expand_cells_to_columns,
)
from formwide.operators.timelines import as_of_join
from formwide.operators.visits import kept_forms
from formwide.scale.scratch import resolve_output_folder, save_table
from formwide.scale.small import collect_small, nested_literal, count_small
from formwide.study import Source, Study


def _scheduled_months() -> Column:
    return nested_literal(list(SCHEDULED_MONTHS), "array<int>")


def subject_visit_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one row per patient, with the selected variables of each scheduled visit as ``<name>_m<month>``.

    Skipped answers are empty strings and missed visits are null. Returns the stored table with these columns
    packed into a ``cells`` array.
    """
    study = Study.of(spark, source)
    entries = study.selected_entries(FOLLOW_UP)
    variables = [
        name
        for _, name in sorted(
            collect_small(entries.select("ordinal", "column_name"), "variables")
        )
    ]
    forms = kept_forms(
        study.forms_of(FOLLOW_UP).where(F.col("visit_month").isin(*SCHEDULED_MONTHS))
    )
    cells = study.cells(entries).withColumnRenamed("ordinal", "column_no")
    visits = pivot_and_join(forms, cells, "form_id", len(variables))
    patients = visits.groupBy("patient_id").agg(
        F.count("*").cast("int").alias("n_visits"),
        F.map_from_entries(F.collect_list(F.struct("visit_month", "cells"))).alias(
            "by_month"
        ),
    )
    nulls = F.array_repeat(F.lit(None).cast("string"), len(variables))
    visit_cells = F.transform(
        _scheduled_months(),
        lambda month: F.coalesce(F.try_element_at("by_month", month), nulls),
    )
    leading_cols = ["patient_id", "n_visits"]
    value_cols = [
        f"{variable}_m{month}" for month in SCHEDULED_MONTHS for variable in variables
    ]
    wide = expand_cells_to_columns(
        patients.withColumn("cells", F.flatten(visit_cells)), leading_cols, value_cols
    )
    stored = save_table(
        wide, f"{resolve_output_folder(spark, output, 'visits')}/visits"
    )
    return stored.select(
        *leading_cols, pack_columns(stored.columns[len(leading_cols) :]).alias("cells")
    )


def carry_forward_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill each patient's free-text answers across the scheduled months, recording the source month."""
    study = Study.of(spark, source)
    month = F.col("visit_month")
    forms = kept_forms(study.forms_of(FOLLOW_UP).where(month <= max(SCHEDULED_MONTHS)))
    observations = study.cells(
        select_kind(study.entries(FOLLOW_UP), TEXT), forms
    ).where(~is_blank(F.col("value")))
    window = Window.partitionBy("patient_id", "input_id").orderBy(month)
    intervals = observations.withColumn(
        "until", F.lead(month, default=max(SCHEDULED_MONTHS) + 1).over(window)
    )
    fill_months = F.filter(
        _scheduled_months(),
        lambda scheduled: (scheduled >= month) & (scheduled < F.col("until")),
    )
    filled = intervals.select(
        "patient_id",
        "input_id",
        F.explode(fill_months).alias("visit_month"),
        "value",
        month.alias("source_month"),
    )
    return filled.withColumn("carried", F.col("source_month") < month)


def change_from_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each follow-up measurement with the patient's baseline measurement of the same name."""
    study = Study.of(spark, source)
    is_baseline = (F.col("form_type_id") == BASELINE) & (
        F.col("visit_month") == BASELINE_MONTH
    )
    forms = kept_forms(
        study.forms.where(is_baseline | (F.col("form_type_id") == FOLLOW_UP))
    )
    measurements = parse_numeric_cells(
        study.cells(select_kind(study.entries(BASELINE, FOLLOW_UP), TEXT), forms)
    )
    # Deduplication leaves one form per patient and month, which bounds the window partition size.
    baseline_ordinal = F.when(F.col("form_type_id") == BASELINE, F.col("ordinal"))
    baseline = F.min_by("number", baseline_ordinal).over(
        Window.partitionBy("patient_id", "name")
    )
    changes = measurements.withColumn("baseline", baseline).withColumn(
        "change", F.col("number") - F.col("baseline")
    )
    numeric_cols = (
        F.col(name).cast("double") for name in ("number", "baseline", "change")
    )
    return select_form_type(changes, FOLLOW_UP).select(
        *CELL_KEY, "patient_id", "visit_month", "name", *numeric_cols
    )


def attach_latest_lab(spark: SparkSession, source: Source) -> DataFrame:
    """Join each follow-up form to the patient's most recent laboratory form on or before its date."""
    study = Study.of(spark, source)
    entries = study.entries(LABORATORY)
    lab_forms = (
        study.forms_of(LABORATORY)
        .groupBy("patient_id", "form_date")
        .agg(F.max("form_id").alias("form_id"))
    )
    cells = study.cells(entries).withColumnRenamed("ordinal", "column_no")
    labs = (
        pivot_and_join(lab_forms, cells, "form_id", count_small(entries))
        .withColumnsRenamed({"form_id": "lab_form_id", "cells": "lab_values"})
        .withColumn("lab_date", F.col("form_date"))
    )
    visits = as_of_join(
        study.forms_of(FOLLOW_UP), labs, "patient_id", "form_date", spread_by="form_id"
    )
    days_since = F.datediff("form_date", "lab_date").alias("days_since")
    return visits.select(
        "form_id", "patient_id", "lab_form_id", days_since, "lab_values"
    )


def answer_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between the options of each single-choice question across a patient's consecutive visits."""
    study = Study.of(spark, source)
    visit_no = F.row_number().over(
        Window.partitionBy("patient_id").orderBy("visit_month")
    )
    visits = kept_forms(study.forms_of(FOLLOW_UP)).withColumn("visit_no", visit_no)
    choices = study.cells(single_choice_options(study.entries(FOLLOW_UP)), visits)
    window = Window.partitionBy("patient_id", "elem_id").orderBy("visit_no")
    counts = (
        single_answers(choices, "patient_id", "visit_no")
        .withColumn("earlier", F.lag(F.struct("visit_no", "input_id")).over(window))
        .where(F.col("earlier.visit_no") == F.col("visit_no") - 1)
        .groupBy(
            "elem_id",
            F.col("earlier.input_id").alias("from_input_id"),
            F.col("input_id").alias("to_input_id"),
        )
        .agg(
            F.count("*").alias("n_steps"),
            F.count_distinct("patient_id").alias("n_patients"),
        )
    )
    return counts.withColumn(
        "share",
        F.col("n_steps") / F.sum("n_steps").over(Window.partitionBy("from_input_id")),
    )


def visit_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cohort attendance and retention per enrolment quarter and scheduled visit."""
    study = Study.of(spark, source)
    month = F.col("visit_month")
    follow_up_month = F.when(F.col("form_type_id") == FOLLOW_UP, month)
    enrolled_on = F.min(F.when(F.col("form_type_id") == BASELINE, F.col("form_date")))
    patients = (
        study.forms_of(BASELINE, FOLLOW_UP)
        .groupBy("patient_id")
        .agg(
            F.trunc(enrolled_on, "quarter").alias("enrol_quarter"),
            F.collect_set(F.when(month.isin(*SCHEDULED_MONTHS), follow_up_month)).alias(
                "attended"
            ),
            F.max(follow_up_month).alias("last_month"),
        )
        .dropna(subset="enrol_quarter")
        .join(study.subjects.select("patient_id"), "patient_id")
    )
    visits = patients.withColumn("visit_month", F.explode(_scheduled_months())).groupBy(
        "enrol_quarter", month
    )
    counts = visits.agg(
        F.count("*").alias("n_enrolled"),
        F.count_if(F.array_contains("attended", month)).alias("n_attended"),
        F.count_if(F.col("last_month") >= month).alias("n_retained"),
    )
    return counts.withColumn("retention", F.col("n_retained") / F.col("n_enrolled"))
