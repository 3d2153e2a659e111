"""Detect duplicate answers and duplicate visit forms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import HISTORY
from formwide.operators.cells import (
    CELL_KEY,
    join_entries_and_forms,
    filter_responses_by_entries,
)
from formwide.operators.visits import VISIT_KEYS, kept_forms
from formwide.scale.scratch import materialize, materialize_if_large
from formwide.scale.skew import lookup_join
from formwide.study import Source, Study


def conflicting_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inputs with multiple responses on the same form.

    A single version indicates a duplicate submission; multiple versions indicate an edit.
    History forms are excluded because they repeat inputs by design.
    """
    study = Study.of(spark, source)
    entries = study.dictionary.where(F.col("form_type_id") != HISTORY)
    responses = filter_responses_by_entries(study.responses, entries)
    # Find the few duplicated cells from ids alone, so that text is compared only for those.
    id_ranges = responses.groupBy(*CELL_KEY).agg(
        F.min("response_id").alias("first_id"), F.max("response_id").alias("last_id")
    )
    duplicate_cells = join_entries_and_forms(
        id_ranges.where(F.col("first_id") < F.col("last_id")), entries, study.forms
    )
    duplicate_responses = lookup_join(
        responses,
        duplicate_cells.select(*CELL_KEY),
        CELL_KEY,
        spread_by="response_id",
        sized_by=study.responses,
    )
    return (
        duplicate_responses.select(*CELL_KEY, "response_id", "val", "resp_precision")
        .distinct()
        .groupBy(*CELL_KEY)
        .agg(
            F.count("*").alias("n_responses"),
            F.count_distinct(F.struct("val", "resp_precision")).alias("n_versions"),
            F.min("response_id").alias("first_id"),
            F.max("response_id").alias("last_id"),
            F.min_by("val", "response_id").alias("first_val"),
            F.max_by("val", "response_id").alias("last_val"),
        )
    )


def _array_size_or_zero(items: Column) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0))


def duplicate_visit_forms(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each superseded form, cell by cell, with the latest form for the same visit."""
    study = Study.of(spark, source)
    visit_forms = study.forms.select("form_id", *VISIT_KEYS).dropna()
    latest_forms = kept_forms(study.forms).withColumnRenamed("form_id", "kept_form_id")
    form_pairs = lookup_join(visit_forms, latest_forms, VISIT_KEYS, spread_by="form_id")
    superseded = materialize_if_large(
        form_pairs.where(F.col("form_id") != F.col("kept_form_id"))
    )
    affected_form_ids = superseded.select(
        F.explode(F.array("form_id", "kept_form_id")).alias("form_id")
    ).distinct()

    cells = study.cells(
        study.dictionary, study.forms.join(affected_form_ids, "form_id")
    )
    cells_by_form = materialize(
        cells.groupBy("form_id").agg(
            F.collect_list(F.struct("input_id", "value", "detail")).alias("cells")
        )
    )
    compared = lookup_join(
        superseded,
        cells_by_form.toDF("kept_form_id", "kept"),
        ["kept_form_id"],
        "form_id",
        "left",
    )
    compared = compared.join(cells_by_form.toDF("form_id", "here"), "form_id", "left")

    n_superseded = _array_size_or_zero(F.col("here"))
    n_latest = _array_size_or_zero(F.col("kept"))
    n_common = _array_size_or_zero(F.array_intersect("here.input_id", "kept.input_id"))
    n_equal = _array_size_or_zero(F.array_intersect("here", "kept"))
    return compared.select(
        "form_id",
        "kept_form_id",
        *VISIT_KEYS,
        n_equal.alias("n_equal"),
        (n_common - n_equal).alias("n_different"),
        (n_superseded - n_common).alias("n_only_here"),
        (n_latest - n_common).alias("n_only_kept"),
    )
