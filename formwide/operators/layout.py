"""Column layout of a wide table, derived from the form definition regardless of which responses exist."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from formwide.conventions import (
    DETAIL_SUFFIX,
    LEADING_COLUMNS,
    MAX_NAME_LENGTH,
    TERMINATOR,
    Dialect,
)
from formwide.functions.text import export_text
from formwide.operators.dictionary import TEXT, variable_kind
from formwide.scale.small import collect_small


def build_output_columns(
    variables: DataFrame, max_length: int = MAX_NAME_LENGTH
) -> DataFrame:
    """Return one row per output column for dictionary entries or history slots, numbered from 1 per form type.

    A variable with a "please specify" text is followed by a detail column. Names that the statistics
    package would reject are flagged as ``clashes`` (duplicate or reserved, ignoring case) or ``too_long``.
    """
    is_detail = F.col("is_detail")
    name = F.col("column_name")
    detail_flags = F.when(F.col("has_detail"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    order_window = Window.partitionBy("form_type_id").orderBy("ordinal", "is_detail")
    columns = variables.withColumn("is_detail", F.explode(detail_flags)).withColumns(
        {
            "column_no": F.row_number().over(order_window),
            "column_name": F.when(
                is_detail, F.concat(name, F.lit(DETAIL_SUFFIX))
            ).otherwise(name),
            "kind": F.when(is_detail, TEXT).otherwise(variable_kind()),
            "variable_label": F.when(~is_detail, F.col("qualified_name")),
        }
    )
    reserved_names = [reserved.lower() for reserved in (*LEADING_COLUMNS, TERMINATOR)]
    name_count = F.count("*").over(Window.partitionBy("form_type_id", F.lower(name)))
    has_collision = (name_count > 1) | F.lower(name).isin(reserved_names)
    return columns.withColumns(
        {"clashes": has_collision, "too_long": F.char_length(name) > max_length}
    )


class OutputColumn(NamedTuple):
    """A variable or detail column. ``header_name`` is its name in the exported file's header."""

    name: str
    header_name: str
    kind: str
    label: str | None
    clashes: bool
    too_long: bool


@dataclass(frozen=True)
class Layout:
    """The ordered variable and detail columns of one wide table."""

    columns: tuple[OutputColumn, ...] = ()

    @property
    def width(self) -> int:
        """The number of variable and detail columns."""
        return len(self.columns)

    @property
    def names(self) -> list[str]:
        """The computed column names, which may contain duplicates."""
        return [column.name for column in self.columns]

    @property
    def header_names(self) -> list[str]:
        """The column names as written in the exported file's header."""
        return [column.header_name for column in self.columns]

    def numbers_of(self, kind: str) -> list[int]:
        """Return the 1-based positions of the columns of the given kind."""
        return [
            column_no
            for column_no, column in enumerate(self.columns, start=1)
            if column.kind == kind
        ]

    def name_problems(self) -> dict[str, list[str]]:
        """Return the names that the statistics package would reject, grouped by reason."""
        return {
            "clashing_names": [
                column.name for column in self.columns if column.clashes
            ],
            "over_long_names": [
                column.name for column in self.columns if column.too_long
            ],
        }


def collect_columns(columns: DataFrame, dialect: Dialect = Dialect()) -> list[Row]:
    """Collect the rows of :func:`build_output_columns` in order, adding the name and label formatted for export."""
    exported_texts = F.transform(
        F.array("column_name", "label"), lambda text: export_text(text, dialect)
    )
    exported = columns.withColumn("exported", exported_texts)
    with_headers = exported.selectExpr(
        "*", "exported[0] AS header_name", "exported[1] AS exported_label"
    )
    return sorted(
        collect_small(with_headers.drop("exported"), "columns"),
        key=lambda row: (row.form_type_id, row.column_no),
    )


def build_layouts(columns: Iterable[Row]) -> dict[int, Layout]:
    """Build a layout for each form type in the result of :func:`collect_columns`."""
    get_fields = itemgetter(
        "column_name", "header_name", "kind", "variable_label", "clashes", "too_long"
    )
    return {
        form_type: Layout(
            tuple(OutputColumn(*get_fields(column)) for column in form_type_columns)
        )
        for form_type, form_type_columns in groupby(
            columns, key=lambda column: column.form_type_id
        )
    }


def make_unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Make column names unique, ignoring case, by appending the column number to empty or duplicate names."""
    seen = {"", *(name.casefold() for name in taken)}
    result = []
    for column_no, name in enumerate(names, start=1):
        while name.casefold() in seen:
            name = f"{name}_col{column_no}"
        seen.add(name.casefold())
        result.append(name)
    return result
