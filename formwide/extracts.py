"""Build the three extract types: a full questionnaire, a subset of its variables, or a history pivoted into slots."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from formwide.conventions import BASELINE, FOLLOW_UP, HISTORY, LEADING_COLUMNS
from formwide.functions.text import export_text
from formwide.operators.cells import narrow_to_forms, place_answers, responses_on
from formwide.operators.history import fill_slots
from formwide.operators.layout import (
    Layout,
    collect_columns,
    build_layouts,
    build_output_columns,
)
from formwide.operators.pivot import pivot_cells, expand_cells_to_columns
from formwide.operators.ticks import MAX_MASK_BITS, is_bit_set, build_checkbox_masks
from formwide.operators.visits import attach_forms, join_forms_to_subjects
from formwide.scale.scratch import materialize
from formwide.scale.small import nested_literal, is_broadcastable, create_local_df
from formwide.study import Study

RECORD_COLUMNS = ("patient_id", "form_id", *LEADING_COLUMNS)


@dataclass(frozen=True)
class PackedRecords:
    """Records with sparsely encoded answers, and the expression that expands them into the ``cells`` array."""

    packed: DataFrame
    cells: Column

    def unfold(
        self, pre_transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the records with ``cells`` expanded. Sorts and shuffles are cheaper if done in ``pre_transform``."""
        return (
            pre_transform(self.packed)
            .withColumn("cells", self.cells)
            .drop("texts", "ticks")
        )


@dataclass(frozen=True)
class Extract:
    """A questionnaire extract with one record per subject and form. Subjects with no forms get one blank record.

    Attributes:
        variables: Data dictionary entries or history slots that define the columns.
        layout: The variable and detail columns.
        answers: The packed records, before expansion to wide format.
    """

    variables: DataFrame
    layout: Layout
    answers: PackedRecords

    @property
    def records(self) -> DataFrame:
        """The ``RECORD_COLUMNS`` plus a ``cells`` array with one string per layout column."""
        return self.answers.unfold()

    def to_wide(self) -> DataFrame:
        """Return the records in wide format, with one named string column per variable and detail."""
        return expand_cells_to_columns(self.records, RECORD_COLUMNS, self.layout.names)


def extract_form(
    study: Study,
    form_type: int = BASELINE,
    subjects: DataFrame | None = None,
    clean: bool = False,
) -> Extract:
    """Extract all variables of a questionnaire for ``subjects``, which defaults to the study cohort.

    If ``clean`` is true, text values are sanitized for export; otherwise they are left as entered.
    """
    entries = study.entries(form_type)
    layouts, records = _build_layouts_and_records(
        study, entries, place_answers, [form_type], subjects, clean
    )
    return Extract(entries, layouts[form_type], records)


def extract_subset(
    study: Study,
    form_type: int = FOLLOW_UP,
    subjects: DataFrame | None = None,
    clean: bool = False,
) -> Extract:
    """Extract the variables that match the study's name prefix table. See :func:`extract_form`."""
    entries = study.selected_entries(form_type)
    layouts, records = _build_layouts_and_records(
        study, entries, place_answers, [form_type], subjects, clean
    )
    return Extract(entries, layouts[form_type], records)


def extract_history(
    study: Study,
    form_type: int = HISTORY,
    subjects: DataFrame | None = None,
    clean: bool = False,
) -> Extract:
    """Extract a history with one column per variable, episode and slot. See :func:`extract_form`."""
    slots = study.slots(form_type)
    layouts, records = _build_layouts_and_records(
        study, slots, fill_slots, [form_type], subjects, clean
    )
    return Extract(slots, layouts[form_type], records)


def extract_questionnaires(
    study: Study, subjects: DataFrame | None = None, clean: bool = False
) -> tuple[dict[int, Layout], PackedRecords]:
    """Return layouts and records for all listed questionnaires that have variables, at the cost of one extract."""
    return _build_layouts_and_records(
        study, study.entries(*study.form_codes), place_answers, [], subjects, clean
    )


def _build_layouts_and_records(
    study: Study,
    variables: DataFrame,
    assign_cells: Callable[[DataFrame, DataFrame, bool], DataFrame],
    form_types: Sequence[int],
    subjects: DataFrame | None,
    clean: bool,
) -> tuple[dict[int, Layout], PackedRecords]:
    """Build layouts and records for every form type in ``variables``, always including ``form_types``.

    Each form's answers are stored in two parts that are merged only in the final projection: a bitmask of
    checked options, and an array of the text values that ``assign_cells`` maps to the remaining columns.
    """
    strict = study.options.strict
    columns_df = build_output_columns(variables, study.options.naming.max_length)
    columns = collect_columns(columns_df, study.options.dialect)
    layouts = dict.fromkeys(form_types, Layout()) | build_layouts(columns)
    if strict and (
        invalid_names := [
            column.column_name
            for column in columns
            if column.clashes or column.too_long
        ]
    ):
        raise ValueError(f"unusable column names: {invalid_names}")

    if subjects is None:
        subjects = (
            study.subjects
            if is_broadcastable(study.patients)
            else materialize(study.subjects)
        )

    # Strict mode must fail only on exported forms (exact filter) and must detect options checked twice (no bitmask).
    filter_responses = responses_on if strict else narrow_to_forms
    responses = filter_responses(
        study.responses, join_forms_to_subjects(study.forms_of(*layouts), subjects)
    )
    use_mask = (
        not strict and sum(column.only_ticked for column in columns) <= MAX_MASK_BITS
    )
    mask_columns = [column for column in columns if use_mask and column.only_ticked]
    text_columns = [
        column for column in columns if not (use_mask and column.only_ticked)
    ]

    renumbered = (
        column.asDict() | {"column_no": column_no}
        for column_no, column in enumerate(text_columns, start=1)
    )
    cells_df = assign_cells(
        responses, create_local_df(study.spark, renumbered, columns_df.schema), strict
    )
    if clean:
        cells_df = cells_df.withColumn(
            "value", export_text(F.col("value"), study.options.dialect)
        )
    texts_df = pivot_cells(cells_df, "form_id", len(text_columns)).withColumnRenamed(
        "cells", "texts"
    )
    masks_df = build_checkbox_masks(
        responses, [column.input_id for column in mask_columns]
    )
    records_df = attach_forms(subjects, study.forms, list(layouts), texts_df, masks_df)
    return layouts, PackedRecords(
        records_df, _merge_cells(layouts, mask_columns, text_columns, clean)
    )


def _merge_cells(
    layouts: dict[int, Layout],
    mask_columns: list[Row],
    text_columns: list[Row],
    clean: bool,
) -> Column:
    """Merge a record's ``ticks`` and ``texts`` into one array in column order, with ``''`` for missing values."""
    sources = {
        form_type: [None] * layout.width for form_type, layout in layouts.items()
    }
    for index, column in enumerate(text_columns):
        sources[column.form_type_id][column.column_no - 1] = {"at": index}
    for index, column in enumerate(mask_columns):
        label = column.exported_label if clean else column.label
        sources[column.form_type_id][column.column_no - 1] = {
            "at": index,
            "label": label,
        }

    def resolve_cell(source: Column) -> Column:
        index, label = source["at"], source["label"]
        return F.coalesce(
            F.when(label.isNull(), F.get("texts", index)).when(
                is_bit_set(index), label
            ),
            F.lit(""),
        )

    sources_by_form_type = nested_literal(
        sources, "map<string, array<struct<at:int, label:string>>>"
    )
    return F.transform(
        F.try_element_at(sources_by_form_type, F.col("form_type_id").cast("string")),
        resolve_cell,
    )
