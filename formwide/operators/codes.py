"""Assign integer codes to the categories of each column and encode text values with them.

A code table has the columns ``column_no``, ``value`` and ``code``. The cardinality of a free-text column can
approach the row count, so this module never assumes that a code table is small.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from formwide.functions.text import is_blank
from formwide.operators.pivot import pivot_and_join
from formwide.scale.ordering import OrderedGroups
from formwide.scale.scratch import materialize
from formwide.scale.skew import lookup_join
from formwide.scale.small import nested_literal

CATEGORY_KEY = ("column_no", "value")

# A code table within both limits is embedded in the query plan as a literal instead of being joined.
MAX_EMBEDDED_CODES = 20_000
MAX_EMBEDDED_BYTES = 1024 * 1024

# Spark map lookups are linear scans, so each column's codes are hashed into buckets of about this size.
_CODES_PER_MAP = 4


@dataclass(frozen=True)
class CodeTable:
    """A materialized code table."""

    frame: DataFrame

    @cached_property
    def rows_if_small(self) -> list[Row] | None:
        """The collected rows, or ``None`` if the table is too large to embed in the query plan."""
        n_codes, n_bytes = self.frame.agg(
            F.count("*"), F.sum(F.octet_length("value"))
        ).first()
        if n_codes > MAX_EMBEDDED_CODES or (n_bytes or 0) > MAX_EMBEDDED_BYTES:
            return None
        return self.frame.select(*CATEGORY_KEY, "code").collect()


def to_category(text: Column) -> Column:
    """Normalize blank values to the empty string so that they form a single category."""
    return F.when(is_blank(text), "").otherwise(text)


def assign_category_codes(categories: DataFrame, group_col: str) -> DataFrame:
    """Add ``code``, numbering the distinct values within each ``group_col`` from 1 in code point order."""
    numbered = (
        OrderedGroups.of(categories, [group_col], ["value"]).row_number("code").rows()
    )
    return numbered.withColumn("code", F.col("code").cast("int"))


def _explode_categories(
    records: DataFrame, column_numbers: Sequence[int], include_blanks: bool
) -> DataFrame:
    """Return one row per selected cell. Most cells are discarded, so the array is filtered before exploding."""
    numbers = nested_literal(list(column_numbers), "array<int>")
    selected_numbers = (
        numbers
        if include_blanks
        else F.filter(numbers, lambda number: ~is_blank(F.element_at("cells", number)))
    )

    def to_category_struct(number: Column) -> Column:
        return F.struct(
            number.alias("column_no"),
            to_category(F.element_at("cells", number)).alias("value"),
        )

    return records.select(
        "*", F.inline(F.transform(selected_numbers, to_category_struct))
    ).drop("cells")


def fit_codes(
    records: DataFrame, column_numbers: Sequence[int], code_blanks: bool = False
) -> DataFrame:
    """Build the code table for the given positions in ``cells`` in a single pass.

    Blanks get code 1 if ``code_blanks`` is set and are treated as missing otherwise.
    """
    values = _explode_categories(records.select("cells"), column_numbers, code_blanks)
    return assign_category_codes(values.distinct(), "column_no")


def assign_new_codes(
    existing_codes: DataFrame, values: DataFrame, group_col: str
) -> DataFrame:
    """Assign codes to ``values`` missing from ``existing_codes``, continuing the numbering per ``group_col``."""
    new_values = (
        values.select(group_col, "value")
        .distinct()
        .join(existing_codes, [group_col, "value"], "left_anti")
    )
    max_codes = existing_codes.groupBy(group_col).agg(F.max("code").alias("highest"))
    numbered = lookup_join(
        assign_category_codes(new_values, group_col),
        max_codes,
        [group_col],
        spread_by="value",
        how="left",
    )
    return numbered.select(
        group_col,
        "value",
        (F.col("code") + F.coalesce("highest", F.lit(0))).alias("code"),
    )


def apply_codes(
    records: DataFrame, codes: CodeTable, column_numbers: Sequence[int], width: int
) -> DataFrame:
    """Add a ``codes`` array aligned with ``cells``, with nulls for values missing from the code table."""
    if codes.rows_if_small is None:
        return _join_codes(records, codes.frame, column_numbers, width)
    codebooks: list[dict[str, int]] = [{} for _ in range(width)]
    for column_no, value, code in codes.rows_if_small:
        codebooks[column_no - 1][value] = code
    maps_by_column = nested_literal(
        list(map(_build_lookup_maps, codebooks)), "array<array<map<string,int>>>"
    )

    def lookup_code(text: Column, maps: Column) -> Column:
        value = to_category(text)
        return F.try_element_at(
            maps[(F.crc32(value) % F.size(maps)).cast("int")], value
        )

    return records.withColumn("codes", F.zip_with("cells", maps_by_column, lookup_code))


def _build_lookup_maps(book: dict[str, int]) -> list[dict[str, int]]:
    maps: list[dict[str, int]] = [{} for _ in range(len(book) // _CODES_PER_MAP + 1)]
    for value, code in book.items():
        maps[zlib.crc32(value.encode()) % len(maps)][value] = code
    return maps


def _join_codes(
    records: DataFrame, codes: DataFrame, column_numbers: Sequence[int], width: int
) -> DataFrame:
    records_with_id = materialize(
        records.withColumn("_record", F.monotonically_increasing_id())
    )
    has_blank_codes = not codes.where(F.col("value") == "").isEmpty()
    values = _explode_categories(
        records_with_id.select("_record", "cells"), column_numbers, has_blank_codes
    )
    encoded = lookup_join(
        values, codes.select(*CATEGORY_KEY, "code"), CATEGORY_KEY, spread_by="_record"
    )
    cell_codes = encoded.select("_record", "column_no", F.col("code").alias("value"))
    pivoted = pivot_and_join(
        records_with_id.withColumnRenamed("cells", "_texts"),
        cell_codes,
        "_record",
        width,
        blank=None,
    )
    return (
        pivoted.withColumnRenamed("cells", "codes")
        .withColumnRenamed("_texts", "cells")
        .drop("_record")
    )
