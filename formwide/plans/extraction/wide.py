"""Build wide-format tables of answers as raw strings."""

from pyspark.sql import DataFrame, SparkSession

from formwide.conventions import BASELINE
from formwide.extracts import (
    RECORD_COLUMNS,
    extract_form,
    extract_history,
    extract_subset,
)
from formwide.operators.cohort import select_all_patients
from formwide.operators.pivot import pack_columns
from formwide.scale.scratch import resolve_output_folder, save_table
from formwide.sources.reports import write_report
from formwide.study import Source, Study


def full_extract_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cohort's baseline questionnaires with one named column per variable and detail."""
    return extract_form(Study.of(spark, source)).to_wide()


def subset_extract_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cohort's follow-up questionnaires with one named column per selected variable and detail."""
    return extract_subset(Study.of(spark, source)).to_wide()


def history_extract_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cohort's illness histories with one named column per variable, episode and slot."""
    return extract_history(Study.of(spark, source)).to_wide()


def wide_answer_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    form_type: int = BASELINE,
) -> DataFrame:
    """Write one questionnaire for all patients as a wide Parquet table.

    Returns the stored table with the answer columns packed into a ``cells`` array.
    """
    study = Study.of(spark, source)
    extract = extract_form(
        study, form_type, subjects=select_all_patients(study.patients)
    )
    folder = f"{resolve_output_folder(spark, output, 'wide')}/answers"
    stored = save_table(extract.to_wide(), folder)
    write_report(spark, folder, problems=extract.layout.name_problems())
    return stored.select(
        *RECORD_COLUMNS,
        pack_columns(stored.columns[len(RECORD_COLUMNS) :]).alias("cells"),
    )
