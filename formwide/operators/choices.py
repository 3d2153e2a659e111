"""Aggregate the selected options of choice questions into one answer per question or one basket per form."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwide.functions.names import SINGLE_CHOICE
from formwide.scale.small import (
    TableTooLargeError,
    broadcast_if_small,
    collect_small,
    create_local_df,
)

# Cross-tabulation holds a square co-occurrence matrix in each task, which takes 200 MB at this limit.
MAX_OPTIONS = 5_000


def collapse_choices(option_cells: DataFrame) -> DataFrame:
    """Return one row per form and answered question, listing its selected options in column order."""
    # Most groups have a single row, which a window processes twice as fast as an aggregate that collects lists.
    ordered_window = Window.partitionBy("form_id", "elem_id").orderBy("ordinal")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    selected_options = F.collect_list(
        F.struct("input_id", "option_code", "label")
    ).over(unbounded_window)
    ranked = option_cells.withColumns(
        {"chosen": selected_options, "place": F.row_number().over(ordered_window)}
    )
    n_chosen = F.size("chosen")
    is_single_choice = F.col("question_type") == SINGLE_CHOICE
    return ranked.where(F.col("place") == 1).select(
        "form_id",
        "elem_id",
        "question_type",
        n_chosen.alias("n_chosen"),
        F.col("chosen.input_id").alias("input_ids"),
        F.col("chosen.option_code").alias("option_codes"),
        F.col("chosen.label").alias("labels"),
        F.when(
            is_single_choice & (n_chosen == 1), F.col("chosen")[0]["input_id"]
        ).alias("single_input_id"),
        (is_single_choice & (n_chosen > 1)).alias("is_violation"),
    )


def single_choice_options(entries: DataFrame) -> DataFrame:
    """Return the options of single-choice questions."""
    return entries.where(F.col("nominal") & (F.col("question_type") == SINGLE_CHOICE))


def single_answers(option_cells: DataFrame, *form_cols: str) -> DataFrame:
    """Return the ``input_id`` of each question with exactly one selected option, retaining ``form_cols``."""
    answers = option_cells.groupBy("form_id", "elem_id", *form_cols).agg(
        F.count("*").alias("n_chosen"), F.min("input_id").alias("input_id")
    )
    return answers.where(F.col("n_chosen") == 1).drop("n_chosen")


def number_options(options: DataFrame) -> DataFrame:
    """Assign each option of one questionnaire a zero-based matrix index, ``option_no``, in column order."""
    rows = collect_small(
        options.select("ordinal", "input_id", "elem_id", "column_name"), "options"
    )
    indexed_rows = [(option_no, *row[1:]) for option_no, row in enumerate(sorted(rows))]
    schema = "option_no int, input_id bigint, elem_id bigint, column_name string"
    return create_local_df(options.sparkSession, indexed_rows, schema)


def build_option_baskets(
    option_cells: DataFrame, indexed_options: DataFrame
) -> DataFrame:
    """Collect each form's selected option indices into a sorted ``options`` array."""
    joined = option_cells.select("form_id", "input_id").join(
        broadcast_if_small(indexed_options), "input_id"
    )
    return joined.groupBy("form_id").agg(
        F.sort_array(F.collect_list("option_no")).alias("options")
    )


def cross_tabulate(baskets: DataFrame, n_options: int) -> DataFrame:
    """Count the forms (``n_forms``) in which ``option_a`` and ``option_b`` co-occur, including self-pairs.

    Each task multiplies its indicator matrix by its transpose and emits partial counts. This produces at most
    one square matrix per task instead of thousands of pair rows per form.
    """
    if n_options > MAX_OPTIONS:
        raise TableTooLargeError(f"expected at most {MAX_OPTIONS:,} options")

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_options, n_options), np.int64)
        for batch in batches:
            options = batch.column("options")
            indicators = np.zeros((len(options), n_options))
            indicators[
                options.value_parent_indices().to_numpy(), options.flatten().to_numpy()
            ] = 1
            counts += (indicators.T @ indicators).astype(np.int64)
        row_idx, col_idx = np.nonzero(counts)
        yield pa.record_batch(
            {
                "option_a": row_idx,
                "option_b": col_idx,
                "n_forms": counts[row_idx, col_idx],
            }
        )

    partial_counts = baskets.select("options").mapInArrow(
        count_cooccurrences, "option_a bigint, option_b bigint, n_forms bigint"
    )
    return partial_counts.groupBy("option_a", "option_b").agg(
        F.sum("n_forms").alias("n_forms")
    )
