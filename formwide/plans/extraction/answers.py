"""Resolve answers to long-format cells, and clean, transliterate and parse their values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import BASELINE
from formwide.functions.text import (
    clean_text,
    count_unconvertible,
    null_to_empty,
    to_latin1,
)
from formwide.functions.values import date_status, parse_date
from formwide.operators.cells import CELL_KEY, build_current_cells
from formwide.operators.dictionary import DATE, select_kind
from formwide.operators.pivot import fill_missing_cells, pivot_cells, unpivot_cells
from formwide.operators.visits import attach_forms
from formwide.scale.small import broadcast_if_small, count_small
from formwide.study import Source, Study


def answer_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current answer per form and input: the option label or entered value, plus its detail text."""
    study = Study.of(spark, source)
    cells = build_current_cells(study.responses, study.dictionary, study.forms)
    return cells.select(
        *CELL_KEY, "form_type_id", "column_name", "response_id", "value", "detail"
    )


def type_date_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the cells of date variables, with a status that distinguishes skipped from invalid values."""
    study = Study.of(spark, source)
    value = F.col("value")
    date_format = study.options.date_format
    return study.cells(select_kind(study.dictionary, DATE)).select(
        *CELL_KEY,
        "column_name",
        value,
        date_status(value, date_format).alias("status"),
        parse_date(value, date_format).alias("date_value"),
    )


def _unpivot_response_texts(study: Study) -> DataFrame:
    text_cols = ["val", "resp_precision"]
    deduplicated = (
        study.responses.select("response_id", *text_cols)
        .dropna(how="all", subset=text_cols)
        .distinct()
    )
    return deduplicated.unpivot("response_id", text_cols, "field", "text").dropna(
        subset="text"
    )


def clean_answer_text(spark: SparkSession, source: Source) -> DataFrame:
    """Sanitise each response text for delimited output and flag the values that changed."""
    cleaned = _unpivot_response_texts(Study.of(spark, source)).withColumn(
        "cleaned", clean_text(F.col("text"))
    )
    return cleaned.withColumn("changed", F.col("cleaned") != F.col("text")).drop("text")


def transliterate_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Transliterate each response text to Latin-1 and count the characters that cannot be converted."""
    text = F.col("text")
    conversions = {"converted": to_latin1(text), "n_lost": count_unconvertible(text)}
    return (
        _unpivot_response_texts(Study.of(spark, source))
        .withColumns(conversions)
        .drop("text")
    )


def subject_input_grid(
    spark: SparkSession, source: Source, form_type: int = BASELINE
) -> DataFrame:
    """Return one row per extract record and input, distinguishing missing forms from missing or blank answers.

    The grid is exploded after the last shuffle, so only existing answers are shuffled.
    """
    study = Study.of(spark, source)
    entries = study.entries(form_type)
    n_columns = count_small(entries)
    cells = study.cells(entries).withColumns(
        {"column_no": F.col("ordinal"), "value": F.struct("value", "detail")}
    )
    pivoted = pivot_cells(cells, "form_id", n_columns, blank=None)
    records = fill_missing_cells(
        attach_forms(study.subjects, study.forms, [form_type], pivoted), n_columns, None
    )
    inputs = broadcast_if_small(entries.select("input_id", "ordinal", "column_name"))
    grid = (
        unpivot_cells(records)
        .withColumnRenamed("column_no", "ordinal")
        .join(inputs, "ordinal")
    )
    return grid.select(
        "patient_id",
        *CELL_KEY,
        "idsubj",
        "ordinal",
        "column_name",
        "form_exists",
        F.col("value").isNotNull().alias("answered"),
        null_to_empty(F.col("value.value")).alias("value"),
        null_to_empty(F.col("value.detail")).alias("detail"),
    )
