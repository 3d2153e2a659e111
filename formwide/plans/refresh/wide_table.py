"""A persisted wide table that is updated incrementally by upserting new and corrected answers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import FOLLOW_UP
from formwide.functions.names import quoted
from formwide.functions.values import period_number
from formwide.operators.cells import place_answers
from formwide.operators.layout import (
    Layout,
    collect_columns,
    build_layouts,
    build_output_columns,
    make_unique_names,
)
from formwide.operators.pivot import (
    fill_missing_cells,
    pack_columns,
    pivot_cells,
    expand_cells_to_columns,
)
from formwide.scale.scratch import resolve_output_folder
from formwide.scale.small import push_down_key_filter, localize_if_small
from formwide.sources.store import Store, Table
from formwide.study import Source, Study

# ``response_ids`` tracks the source response of each variable column, so an older response cannot overwrite it.
_METADATA_COLUMNS = {
    "form_id": "bigint",
    "patient_id": "bigint",
    "last_batch": "int",
    "response_ids": "array<bigint>",
}


class WideTable:
    """A table in ``folder`` with one row per form of a questionnaire and one string column per variable and detail."""

    def __init__(self, study: Study, folder: str, form_type: int = FOLLOW_UP):
        self.store = Store(study.spark, folder)
        self._forms = study.forms_of(form_type).select("form_id", "patient_id")
        self._columns = localize_if_small(
            build_output_columns(study.entries(form_type))
        )
        layout = build_layouts(collect_columns(self._columns)).get(form_type, Layout())
        self._names = make_unique_names(layout.names, taken=_METADATA_COLUMNS)
        fields = _METADATA_COLUMNS | {quoted(name): "string" for name in self._names}
        self._table = Table(
            "answers", ", ".join(map(" ".join, fields.items())), ("form_id",)
        )

    def read(self) -> DataFrame:
        """Read the stored table."""
        return self.store.read(self._table)

    def read_packed(self) -> DataFrame:
        """Read the table with its variable columns packed into the array column ``cells``."""
        return self.read().select(
            "form_id",
            "patient_id",
            pack_columns(self._names).alias("cells"),
            "last_batch",
        )

    def merge(
        self, responses: DataFrame, batch_id: int, add_unanswered_forms: bool = False
    ) -> None:
        """Atomically upsert a batch of responses. Batches may be replayed or arrive out of order."""
        empty_cell = F.struct(
            F.lit("").alias("value"), F.lit(None).cast("bigint").alias("response_id")
        )
        cells = place_answers(responses, self._columns).withColumn(
            "value", F.struct("value", "response_id")
        )
        pivoted = pivot_cells(
            cells, "form_id", len(self._names), empty_cell
        ).withColumn("last_batch", F.lit(batch_id))
        if add_unanswered_forms:
            changes = self._forms.join(pivoted, "form_id", "left")
        else:
            changes = push_down_key_filter(self._forms, responses, "form_id").join(
                pivoted, "form_id"
            )
        with self.store.update() as update:
            update.merge(
                self._table,
                fill_missing_cells(changes, len(self._names), empty_cell),
                self._combine,
            )

    def _combine(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        def pick_latest(old: Column, new: Column) -> Column:
            return F.when(
                old["response_id"].isNull() | (new["response_id"] > old["response_id"]),
                new,
            ).otherwise(old)

        cells = F.arrays_zip(
            pack_columns(self._names).alias("value"),
            F.col("response_ids").alias("response_id"),
        )
        existing = stored.select(
            "form_id", "patient_id", "last_batch", cells.alias("cells")
        )
        merged = (
            existing.alias("old")
            .join(changes.alias("new"), "form_id", "full")
            .select(
                "form_id",
                F.coalesce("new.patient_id", "old.patient_id").alias("patient_id"),
                F.greatest("old.last_batch", "new.last_batch", F.lit(0)).alias(
                    "last_batch"
                ),
                F.coalesce(
                    F.zip_with("old.cells", "new.cells", pick_latest),
                    "old.cells",
                    "new.cells",
                ).alias("cells"),
            )
        )
        unzipped = merged.withColumns(
            {"response_ids": F.col("cells.response_id"), "cells": F.col("cells.value")}
        )
        return expand_cells_to_columns(unzipped, list(_METADATA_COLUMNS), self._names)


def upsert_wide_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch_starts: Sequence[date] = (date(2023, 1, 1), date(2024, 1, 1)),
    arrival_order: Sequence[int] = (0, 1, 2, 1),
) -> DataFrame:
    """Build the wide follow-up table incrementally from responses batched by ``saved_at``.

    ``arrival_order`` lists the batches in delivery order; by default the second batch is replayed at the
    end. The result still matches a full rebuild. Returns the table with its variable columns packed into an array.
    """
    study = Study.of(spark, source)
    table = WideTable(study, resolve_output_folder(spark, output, "wide"))
    response_batch_id = period_number(F.col("saved_at"), batch_starts)
    for i, batch_id in enumerate(arrival_order):
        table.merge(
            study.responses.where(response_batch_id == batch_id),
            batch_id,
            add_unanswered_forms=i == 0,
        )
    return table.read_packed()
