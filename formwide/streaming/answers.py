"""Incrementally maintain the current cells and history slots of every form."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formwide.conventions import HISTORY
from formwide.operators.cells import CELL_KEY, build_current_cells, repartition_by_form
from formwide.operators.history import select_first_values
from formwide.scale.small import push_down_key_filter
from formwide.sources.store import Table, Transaction
from formwide.streaming.runner import rename_response_keys, start_store_stream
from formwide.study import Study

CURRENT_CELLS = Table(
    "cells",
    "form_id bigint, input_id bigint, response_id bigint, value string, detail string, saved_at timestamp",
    CELL_KEY,
)

# ``leading`` holds a group's first ``max_occ + 1`` responses. That is enough to position late-arriving
# responses and detect overflow, while keeping state bounded however many values the group receives.
CURRENT_SLOTS = Table(
    "slots",
    "form_id bigint, group_name string, slots array<string>, overflow boolean, max_occ int, "
    "leading array<struct<response_id:bigint, val:string>>",
    ("form_id", "group_name"),
)


def maintain_cells(
    responses: DataFrame, study: Study, folder: str, trigger: str | None = None
) -> StreamingQuery:
    """Maintain ``CURRENT_CELLS``: the latest response (highest id) for each form and input."""

    def upsert_cells(txn: Transaction, batch_df: DataFrame) -> None:
        cells = build_current_cells(
            repartition_by_form(batch_df),
            study.dictionary,
            push_down_key_filter(study.forms, batch_df, "form_id"),
        )
        changes = cells.select(*CELL_KEY, "response_id", "value", "detail", "saved_at")
        txn.upsert(CURRENT_CELLS, changes, version="response_id")

    return start_store_stream(
        rename_response_keys(responses), folder, upsert_cells, trigger
    )


def _merge_slots(stored: DataFrame, values: DataFrame) -> DataFrame:
    group_cols = ("form_id", "group_name", "max_occ")
    combined = stored.select(*group_cols, F.inline("leading")).unionByName(values)
    max_occ = F.col("max_occ")
    first_responses = F.slice(
        F.sort_array(F.collect_set(F.struct("response_id", "val"))), 1, max_occ + 1
    )
    slots = F.slice(
        F.concat("leading.val", F.array_repeat(F.lit(""), max_occ)), 1, max_occ
    )
    merged = combined.groupBy(*group_cols).agg(first_responses.alias("leading"))
    return merged.withColumns({"slots": slots, "overflow": F.size("leading") > max_occ})


def maintain_slots(
    responses: DataFrame, study: Study, folder: str, trigger: str | None = None
) -> StreamingQuery:
    """Maintain ``CURRENT_SLOTS``: the values with the lowest ids per history form and group, padded with blanks."""
    slots = study.slots()

    def upsert_slots(txn: Transaction, batch_df: DataFrame) -> None:
        forms = push_down_key_filter(study.forms_of(HISTORY), batch_df, "form_id")
        first_values = select_first_values(batch_df, slots, spare=1).join(
            forms, "form_id"
        )
        changes = first_values.select(
            "form_id", "group_name", "max_occ", "response_id", "val"
        )
        txn.merge(CURRENT_SLOTS, changes, _merge_slots)

    return start_store_stream(
        rename_response_keys(responses), folder, upsert_slots, trigger
    )
