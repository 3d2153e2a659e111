"""Audit a delivery for omitted patients and altered text, neither of which is visible in the delivered files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import BASELINE
from formwide.functions.text import (
    clean_text,
    count_unconvertible,
    escape_controls,
    escape_separator,
    is_blank,
)
from formwide.operators.cohort import parse_cohort_entries, select_all_patients
from formwide.operators.layout import build_output_columns
from formwide.scale.skew import lookup_join
from formwide.scale.small import broadcast_if_small, localize_if_small
from formwide.study import Source, Study


def cohort_list_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the cohort list, returning one ``finding`` per invalid line or unlisted patient.

    A line is flagged as ``malformed``, ``repeated``, ``unknown_subject`` or ``shared_id`` (matches several patients).
    A patient who has a baseline form but appears in no extract is flagged as ``not_listed``.
    """
    study = Study.of(spark, source)
    patient_counts = study.patients.groupBy("idsubj").agg(
        F.count("*").alias("n_patients")
    )
    listed_subjects = study.cohort.join(patient_counts, "idsubj", "left")
    entries = parse_cohort_entries(study.table("cohort_lines")).withColumnRenamed(
        "entry", "idsubj"
    )
    finding = (
        F.when(F.col("first_line_no").isNull(), "malformed")
        .when(F.col("first_line_no") < F.col("line_no"), "repeated")
        .when(F.col("n_patients").isNull(), "unknown_subject")
        .when(F.col("n_patients") > 1, "shared_id")
    )
    lines = lookup_join(
        entries, listed_subjects, ["idsubj"], spread_by="line_no", how="left"
    ).withColumn("finding", finding)
    enrolled = select_all_patients(study.patients).join(
        study.forms_of(BASELINE).select("patient_id").distinct(), "patient_id"
    )
    unlisted_patients = enrolled.join(
        study.subjects, "patient_id", "left_anti"
    ).withColumn("finding", F.lit("not_listed"))
    findings = lines.dropna(subset="finding").unionByName(
        unlisted_patients, allowMissingColumns=True
    )
    return findings.select("finding", "idsubj", "line_no", "patient_id")


def export_text_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the columns that lose text on export, with counts of the affected cells.

    Stripping prompts and colons is intended for labels but also truncates free text (``n_shortened``), sometimes
    leaving it blank (``n_emptied``). Characters outside Latin-1 are replaced with question marks (``n_garbled``).
    """
    study = Study.of(spark, source)
    columns = localize_if_small(
        build_output_columns(study.dictionary).select(
            "form_type_id", "input_id", "is_detail", "column_name"
        )
    )
    cells = study.cells(study.dictionary).select("input_id", "value", "detail")
    text, cleaned = F.col("text"), F.col("cleaned")
    # Labels repeat on every form, so aggregate first and clean each distinct text only once.
    text_counts = (
        cells.join(broadcast_if_small(columns), "input_id")
        .withColumn(
            "text",
            F.when(F.col("is_detail"), F.col("detail")).otherwise(F.col("value")),
        )
        .where(~is_blank(text))
        .groupBy(*columns.columns, text)
        .count()
        .withColumn("cleaned", clean_text(text))
    )

    def count_cells_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    losses = text_counts.groupBy(*columns.columns).agg(
        F.sum("count").alias("n_filled"),
        count_cells_if(cleaned != escape_controls(escape_separator(text))).alias(
            "n_shortened"
        ),
        count_cells_if(is_blank(cleaned)).alias("n_emptied"),
        count_cells_if(count_unconvertible(cleaned) > 0).alias("n_garbled"),
    )
    return losses.where((F.col("n_shortened") > 0) | (F.col("n_garbled") > 0))
