"""Pivot and unpivot between long and wide format.

Only existing cells are shuffled. Missing cells are filled in afterwards, and each record stays a single ``cells``
array until the final projection, so the query plan does not grow with the number of columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.functions.names import quoted
from formwide.operators.layout import make_unique_names

# The value used when a record has no cell for a column.
FillValue = Column | str | float | None


def pivot_cells(
    long_df: DataFrame, key: str, width: int, blank: FillValue = ""
) -> DataFrame:
    """Pivot ``column_no`` and ``value`` rows into one ``cells`` array of length ``width`` per key.

    Each key must have at most one row per column, which also bounds the group size.
    """
    sorted_cells = F.sort_array(F.collect_list(F.struct("column_no", "value")))
    grouped = long_df.groupBy(key).agg(sorted_cells.alias("filled"))

    def left_pad_cell(cell: Column, index: Column) -> Column:
        previous_column_no = F.coalesce(
            F.get("filled", index - 1)["column_no"], F.lit(0)
        )
        return F.array_append(
            F.array_repeat(F.lit(blank), cell["column_no"] - previous_column_no - 1),
            cell["value"],
        )

    trailing_padding = F.array_repeat(
        F.lit(blank), width - F.element_at("filled", -1)["column_no"]
    )
    cells = F.concat(F.flatten(F.transform("filled", left_pad_cell)), trailing_padding)
    return grouped.select(key, cells.alias("cells"))


def fill_missing_cells(
    records: DataFrame, width: int, blank: FillValue = ""
) -> DataFrame:
    """Replace the null ``cells`` left by an outer join with an array of ``blank`` values."""
    return records.withColumn(
        "cells", F.coalesce("cells", F.array_repeat(F.lit(blank), width))
    )


def pivot_and_join(
    records: DataFrame, long_df: DataFrame, key: str, width: int, blank: FillValue = ""
) -> DataFrame:
    """Left join the pivoted ``cells`` onto ``records``, filling unmatched records with ``blank`` values."""
    pivoted = pivot_cells(long_df, key, width, blank)
    return fill_missing_cells(records.join(pivoted, key, "left"), width, blank)


def unpivot_cells(records: DataFrame) -> DataFrame:
    """Explode ``cells`` into ``column_no`` and ``value``, one row per record and column, including blanks."""
    exploded = records.select(
        "*", F.posexplode("cells").alias("column_no", "value")
    ).drop("cells")
    return exploded.withColumn("column_no", F.col("column_no") + 1)


def expand_cells_to_columns(
    records: DataFrame, leading_columns: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Select ``leading_columns`` followed by one named column per element of ``cells``."""
    unique_names = make_unique_names(names, taken=leading_columns)
    return records.selectExpr(
        *leading_columns,
        *(
            f"cells[{index}] AS {quoted(name)}"
            for index, name in enumerate(unique_names)
        ),
    )


def pack_columns(names: Sequence[str], element_type: str = "string") -> Column:
    """Pack the named columns of a wide table into one array; the inverse of :func:`expand_cells_to_columns`."""
    return F.expr(f"array({', '.join(map(quoted, names))})").cast(
        f"array<{element_type}>"
    )
