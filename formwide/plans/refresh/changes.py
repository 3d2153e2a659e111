"""Snapshot diffs and version history for answers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import HISTORY
from formwide.functions.values import utc_midnight
from formwide.operators.cells import (
    CELL_KEY,
    build_current_cells,
    filter_responses_by_entries,
)
from formwide.scale.ordering import OrderedGroups
from formwide.scale.scratch import resolve_output_folder, save_table
from formwide.scale.skew import lookup_join
from formwide.scale.small import broadcast_if_small
from formwide.study import Source, Study


def diff_against_snapshot(snapshot: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the ``cells`` that are absent from ``snapshot`` or supersede one of its cells with a different value or detail."""
    old = snapshot.select(*CELL_KEY, "response_id", "value", "detail").toDF(
        *CELL_KEY, "old_id", "old_value", "old_detail"
    )
    new = cells.select(*CELL_KEY, "response_id", "value", "detail").toDF(
        *CELL_KEY, "new_id", "new_value", "new_detail"
    )
    has_changed = (F.col("new_value") != F.col("old_value")) | (
        F.col("new_detail") != F.col("old_detail")
    )
    change_type = F.when(F.col("old_id").isNull(), "added").when(
        (F.col("new_id") > F.col("old_id")) & has_changed, "changed"
    )
    snapshot_forms = (
        snapshot.select("form_id").distinct().withColumn("form_was_frozen", F.lit(True))
    )
    return (
        new.join(snapshot_forms, "form_id", "left")
        .join(old, list(CELL_KEY), "left")
        .select(
            *CELL_KEY,
            change_type.alias("change"),
            "old_value",
            "old_detail",
            "new_value",
            "new_detail",
            "form_was_frozen",
        )
        .dropna(subset="change")
        .fillna({"form_was_frozen": False})
    )


def freeze_differences(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    frozen_on: date = date(2022, 7, 1),
) -> DataFrame:
    """Write a snapshot of the cells as of 00:00 UTC on ``frozen_on``, and return the cells added or changed since."""
    study = Study.of(spark, source)
    is_after_freeze = F.col("saved_at") >= utc_midnight(frozen_on)
    cells_before, cells_after = (
        build_current_cells(
            study.responses.where(condition), study.dictionary, study.forms
        )
        for condition in (
            F.col("saved_at").isNull() | ~is_after_freeze,
            is_after_freeze,
        )
    )
    folder = f"{resolve_output_folder(spark, output, 'freeze')}/cells_{frozen_on}"
    # Only responses saved after the freeze can change a snapshot cell, so each response is processed once.
    return diff_against_snapshot(
        save_table(
            cells_before.select(*CELL_KEY, "response_id", "value", "detail"), folder
        ),
        cells_after,
    )


def answer_audit_trail(spark: SparkSession, source: Source) -> DataFrame:
    """Return every version of every answer with its validity period (SCD Type 2).

    Saving an answer again unchanged does not create a new version.
    History forms are excluded because they repeat inputs by design.
    """
    study = Study.of(spark, source)
    entries = study.dictionary.where(F.col("form_type_id") != HISTORY).select(
        "input_id", "form_type_id"
    )
    responses = filter_responses_by_entries(study.responses, entries).drop("var_name")
    forms = study.forms.select("form_id", "form_type_id")
    save_events = lookup_join(
        responses.distinct(),
        forms,
        ["form_id"],
        spread_by="response_id",
        sized_by=responses,
    )
    save_events = save_events.join(
        broadcast_if_small(entries), ["input_id", "form_type_id"]
    )

    tracked_columns = ("val", "resp_precision")
    versions = (
        OrderedGroups.of(save_events, CELL_KEY, ["response_id"], sized_by=responses)
        .row_number("save_no")
        .group_sum("all_saves", F.lit(1))
        .lag("previous", *tracked_columns)
        .where(~F.struct(*tracked_columns).eqNullSafe(F.col("previous")))
        .row_number("version_no")
        .lead("next", "save_no", "saved_at")
    )
    return versions.rows().select(
        *CELL_KEY,
        F.col("version_no").cast("int"),
        *tracked_columns,
        F.col("response_id").alias("first_id"),
        (F.coalesce("next.save_no", F.col("all_saves") + 1) - F.col("save_no")).alias(
            "n_saves"
        ),
        F.col("saved_at").alias("valid_from"),
        F.col("next.saved_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )
