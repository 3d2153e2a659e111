"""Parse measurements entered as text and compute their exact order statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.functions.values import parse_number
from formwide.scale.ordering import OrderedGroups


def parse_numeric_cells(cells: DataFrame) -> DataFrame:
    """Parse each cell's value into the exact decimal column ``number``, dropping non-numeric cells."""
    return cells.withColumn("number", parse_number(F.col("value"))).dropna(
        subset="number"
    )


def sort_value_counts(value_counts: DataFrame) -> OrderedGroups:
    """Sort the ``n_cells`` counts per ``input_id`` and ``number`` for use with :func:`value_at_rank`.

    Adds ``n_numbers``, the total count per input. Unlike Spark's exact percentile, this never loads all of
    an input's distinct values into one task.
    """
    by_input = OrderedGroups.of(value_counts, ["input_id"], ["number"])
    return by_input.running_sum("last_position", F.col("n_cells")).group_sum(
        "n_numbers", F.col("n_cells")
    )


def value_at_rank(rank: Column) -> Column:
    """Aggregate :func:`sort_value_counts` output to the value at a 1-based rank, rounding fractional ranks up."""
    return F.min(F.when(F.col("last_position") >= rank, F.col("number")))
