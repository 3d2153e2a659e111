"""Access to a study's tables and the derived views shared by most jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from formwide.conventions import HISTORY, SUBJECT_ID_PATTERN, Dialect
from formwide.functions.names import NamingRules
from formwide.operators.cells import build_cell_values, narrow_to_forms
from formwide.operators.cohort import filter_patients_by_cohort, build_valid_cohort
from formwide.operators.dictionary import (
    build_dictionary,
    select_by_prefix,
    select_form_type,
)
from formwide.operators.history import build_slots, fill_slots
from formwide.scale.small import collect_small, filter_by_keys, localize_if_small
from formwide.sources import files, tables


@dataclass(frozen=True)
class Options:
    """Study-wide configuration.

    Attributes:
        naming: Rules for deriving column names.
        dialect: Format settings for exported files.
        subject_id_pattern: Regular expression that each cohort entry must match in full.
        collated_ids: Ignore case, accents and trailing spaces when matching cohort entries to patients.
        date_format: Pattern for parsing user-entered dates that are not in ISO format.
        code_blanks: Encode a blank value as the first code of its column instead of treating it as missing.
        strict: Fail an extract on duplicate responses, excess history values and invalid column names
            instead of resolving and reporting them.
    """

    naming: NamingRules = field(default_factory=NamingRules)
    dialect: Dialect = field(default_factory=Dialect)
    subject_id_pattern: str = SUBJECT_ID_PATTERN
    collated_ids: bool = False
    date_format: str | None = None
    code_blanks: bool = False
    strict: bool = False


@dataclass(frozen=True)
class Study:
    """A study's tables, read from ``<folder>/<name>.parquet`` unless provided as DataFrames in ``frames``."""

    spark: SparkSession
    folder: str | None = None
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    options: Options = field(default_factory=Options)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Study:
        """Return ``source`` if it is already a ``Study``; otherwise create one from the folder path."""
        return source if isinstance(source, Study) else cls(spark, str(source))

    def table(self, name: str) -> DataFrame:
        """Load a table and conform it to its declared schema."""
        if name in self.frames:
            return tables.conform_to_schema(self.frames[name], name)
        if self.folder is None:
            raise tables.MissingInputError(f"table {name} was not given")
        return tables.load_table(self.spark, self.folder, name)

    def require(self, names: Iterable[str]) -> None:
        """Fail fast if a table or column is missing. A scan would otherwise read a missing column as nulls."""
        for name in names:
            if name in self.frames or self.folder is None:
                self.table(name)
            elif files.exists(self.spark, path := tables.table_path(self.folder, name)):
                tables.conform_to_schema(self.spark.read.parquet(path), name)
            else:
                raise tables.MissingInputError(f"table {name} does not exist at {path}")

    @cached_property
    def patients(self) -> DataFrame:
        """Patient registrations, keyed by ``patient_id``."""
        return tables.rename_key_columns(self.table("patients"), "patients")

    @cached_property
    def forms(self) -> DataFrame:
        """Filled-in forms, keyed by ``form_id``."""
        return tables.rename_key_columns(self.table("forms"), "forms")

    @cached_property
    def responses(self) -> DataFrame:
        """Saved form responses. Rows with the same ``response_id`` are exact duplicates."""
        return tables.rename_key_columns(self.table("form_responses"), "form_responses")

    @cached_property
    def cohort(self) -> DataFrame:
        """Valid subject IDs from the cohort list."""
        return build_valid_cohort(
            self.table("cohort_lines"), self.options.subject_id_pattern
        )

    @cached_property
    def subjects(self) -> DataFrame:
        """Patients that appear in the cohort list."""
        return filter_patients_by_cohort(
            self.patients, self.cohort, self.options.collated_ids
        )

    @cached_property
    def form_codes(self) -> dict[int, str]:
        """Mapping from form type ID to short code, falling back to the ID when the code is null."""
        form_types = collect_small(self.table("form_types"), "form types")
        return {
            row.id: str(row.id) if row.code is None else row.code for row in form_types
        }

    @cached_property
    def dictionary(self) -> DataFrame:
        """Data dictionary entries for all form types, computed once."""
        definition_dfs = map(
            self.table, ("form_parts", "form_part_elems", "form_part_elem_inputs")
        )
        return localize_if_small(build_dictionary(*definition_dfs, self.options.naming))

    def entries(self, *form_types: int) -> DataFrame:
        """Return the dictionary entries for the given form types."""
        return select_form_type(self.dictionary, *form_types)

    def selected_entries(self, form_type: int) -> DataFrame:
        """Return the dictionary entries for a form type that match the name prefixes in ``std_vars``."""
        return localize_if_small(
            select_by_prefix(self.entries(form_type), self.table("std_vars"))
        )

    def slots(self, form_type: int = HISTORY) -> DataFrame:
        """Return the slots for a form type with repeating groups."""
        return localize_if_small(
            build_slots(
                self.entries(form_type), self.table("idxs"), self.options.naming
            )
        )

    def forms_of(self, *form_types: int) -> DataFrame:
        """Return the forms of the given form types."""
        return select_form_type(self.forms, *form_types)

    def cells(self, entries: DataFrame, forms: DataFrame | None = None) -> DataFrame:
        """Return the latest response values for ``entries``, optionally restricted to ``forms``."""
        if forms is None:
            return build_cell_values(
                self.responses,
                entries,
                filter_by_keys(self.forms, entries, "form_type_id"),
            )
        return build_cell_values(narrow_to_forms(self.responses, forms), entries, forms)

    def filled_slots(self, slots: DataFrame) -> DataFrame:
        """Return the history form values for ``slots``, joined with their slot and form columns."""
        return fill_slots(self.responses, slots).join(
            self.forms_of(HISTORY).drop("form_type_id"), "form_id"
        )


Source = str | Study
