"""Check referential integrity between tables and how answers map to the columns of an extract."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import BASELINE, HISTORY
from formwide.operators.cells import CELL_KEY, filter_responses_by_entries
from formwide.operators.history import (
    select_named_responses,
    rank_values,
    build_slot_groups,
)
from formwide.operators.layout import build_output_columns
from formwide.operators.visits import attach_forms
from formwide.scale.skew import lookup_join
from formwide.scale.small import (
    broadcast_if_small,
    filter_by_keys,
    create_local_df,
    localize_if_small,
)
from formwide.study import Source, Study

# Child table -> {foreign key column: parent table whose ``id`` it references}.
FOREIGN_KEYS = {
    "form_parts": {"form_type_id": "form_types"},
    "form_part_elems": {"form_part_id": "form_parts"},
    "form_part_elem_inputs": {"form_part_elem_id": "form_part_elems"},
    "forms": {"form_type_id": "form_types", "patient_id": "patients"},
    "form_responses": {
        "form_id": "forms",
        "form_part_elem_input_id": "form_part_elem_inputs",
    },
}


def study_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, dangling and unreferenced ids for each foreign key: the rows that inner joins silently drop.

    Child and parent ids are unioned and aggregated rather than joined, so hot keys do not cause skew.
    """
    study = Study.of(spark, source)
    group_keys = ("child_table", "child_column")
    # A zero-count placeholder row keeps each foreign key in the report even when both of its tables are empty.
    placeholders = [
        (child, column, None, 0, False)
        for child, keys in FOREIGN_KEYS.items()
        for column in keys
    ]
    schema = "child_table string, child_column string, id bigint, n_children int, is_parent boolean"
    id_dfs = [create_local_df(spark, placeholders, schema)]
    for child, keys in FOREIGN_KEYS.items():
        rows = study.table(child).select("id", *keys)
        rows = rows.distinct() if child == "form_responses" else rows
        references = rows.unpivot([], list(keys), "child_column", "target")
        id_dfs.append(
            references.select(
                F.lit(child), "child_column", "target", F.lit(1), F.lit(False)
            )
        )
        for column, parent in keys.items():
            id_dfs.append(
                study.table(parent).select(
                    F.lit(child), F.lit(column), "id", F.lit(0), F.lit(True)
                )
            )
    id_counts = (
        reduce(DataFrame.union, id_dfs)
        .groupBy(*group_keys, "id")
        .agg(
            F.sum("n_children").alias("n_children"),
            F.bool_or("is_parent").alias("is_parent"),
        )
    )
    n_children = F.col("n_children")
    is_dangling = F.col("id").isNotNull() & ~F.col("is_parent")
    return id_counts.groupBy(*group_keys).agg(
        F.sum(n_children).alias("n_rows"),
        F.sum(F.when(F.col("id").isNull(), n_children).otherwise(0)).alias("n_null"),
        F.sum(F.when(is_dangling, n_children).otherwise(0)).alias("n_dangling"),
        F.count_if(is_dangling).alias("n_missing_ids"),
        F.count_if(F.col("is_parent") & (n_children == 0)).alias("n_childless"),
    )


def column_name_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the output columns whose names collide or are too long, with the number of affected cells."""
    study = Study.of(spark, source)
    columns = build_output_columns(study.dictionary, study.options.naming.max_length)
    invalid_columns = localize_if_small(
        columns.where(F.col("clashes") | F.col("too_long"))
    )
    cells = study.cells(filter_by_keys(study.dictionary, invalid_columns, "input_id"))
    cell_counts = cells.groupBy("input_id").agg(F.count("*").alias("n_cells"))
    column_metadata = invalid_columns.select(
        "input_id", "is_detail", "form_type_id", "column_name", "clashes", "too_long"
    )
    return column_metadata.join(cell_counts, "input_id", "left").fillna({"n_cells": 0})


def history_lost_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return history values that get no slot because their group is full (``overflow``) or unknown (``no_group``)."""
    study = Study.of(spark, source)
    named_responses = select_named_responses(study.responses)
    ranked_values = rank_values(study.responses).join(
        build_slot_groups(study.slots()), "group_key", "left"
    )
    unassigned_values = ranked_values.where(
        F.col("value_no") > F.coalesce("max_occ", F.lit(0))
    )
    forms = study.forms_of(HISTORY).select("form_id")
    dropped_values = lookup_join(
        unassigned_values,
        forms,
        ["form_id"],
        spread_by="response_id",
        sized_by=named_responses,
    )
    reason = F.when(F.col("max_occ").isNull(), "no_group").otherwise("overflow")
    return dropped_values.select(
        "response_id", "form_id", "var_name", "val", "value_no", reason.alias("reason")
    )


def shifted_record_audit(
    spark: SparkSession, source: Source, form_type: int = BASELINE
) -> DataFrame:
    """Return the subjects whose columns were misaligned in files that concatenated all their answers into one line.

    In those files, a duplicate form or response added fields (``n_surplus``) and a null text value dropped its
    fields (``n_lost``). Analyses based on such files are incorrect for these subjects.
    """
    study = Study.of(spark, source)
    entries = study.entries(form_type).withColumn(
        "width", 1 + F.col("has_detail").cast("bigint")
    )
    n_expected = entries.agg(F.sum("width")).first()[0] or 0
    has_null_text = (~F.col("nominal") & F.col("val").isNull()) | (
        F.col("has_detail") & F.col("resp_precision").isNull()
    )
    responses = filter_responses_by_entries(study.responses, entries).join(
        broadcast_if_small(entries), "input_id"
    )
    responses = responses.select(
        *CELL_KEY, "response_id", "width", has_null_text.alias("lost")
    ).distinct()
    # Each answered input should have one response. The collected set is bounded by the size of the questionnaire.
    answered_inputs = F.collect_set(F.struct("input_id", "width"))
    expected_width = F.aggregate(
        answered_inputs, F.lit(0).cast("bigint"), lambda acc, cell: acc + cell["width"]
    )
    form_counts = responses.groupBy("form_id").agg(
        (F.sum("width") - expected_width).alias("n_repeated"),
        F.sum(F.when(F.col("lost"), F.col("width"))).alias("n_lost"),
    )
    records = attach_forms(
        study.subjects, study.forms, [form_type], form_counts
    ).fillna(0, ["n_repeated", "n_lost"])
    subjects = records.groupBy("idsubj").agg(
        F.count("*").alias("n_records"),
        F.lit(n_expected).cast("bigint").alias("n_expected"),
        ((F.count("*") - 1) * n_expected + F.sum("n_repeated")).alias("n_surplus"),
        F.sum("n_lost").alias("n_lost"),
    )
    return subjects.where((F.col("n_surplus") > 0) | (F.col("n_lost") > 0))
