"""Helpers for small DataFrames. Data is collected or broadcast only after its size has been checked here."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SMALL_TABLE_ROWS = 100_000
MAX_SMALL_TABLE_BYTES = 32 * 1024 * 1024

# Maximum number of integer keys pushed down to a scan as an IN list.
MAX_IN_LIST_SIZE = 10_000


class TableTooLargeError(ValueError):
    """Raised when a table that must fit in driver memory, such as a list of columns, exceeds its row limit."""


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's ``autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if estimate_size_bytes(df) <= MAX_SMALL_TABLE_BYTES else df


def collect_if_small(
    df: DataFrame, max_rows: int = MAX_SMALL_TABLE_ROWS
) -> list[Row] | None:
    """Collect ``df``, or return ``None`` if it has more than ``max_rows`` rows."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect a DataFrame whose size depends on the form definition, not the answers. Raises above ``max_rows``."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise TableTooLargeError(f"expected at most {max_rows:,} {description}")
    return rows


def count_small(df: DataFrame) -> int:
    """Count the rows of a local DataFrame without the job that ``count`` would trigger."""
    return len(collect_small(df.select(), "rows"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, which gives exact size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def localize_if_small(df: DataFrame) -> DataFrame:
    """Evaluate a small DataFrame once and return it as a local relation. A large one is returned unchanged."""
    rows = collect_if_small(df)
    return df if rows is None else create_local_df(df.sparkSession, rows, df.schema)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a literal from a small nested value, passing it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def isin_integers(col_name: str, values: Iterable[int]) -> Column:
    """Build the equivalent of ``Column.isin`` for many integers in one JVM call instead of one per value."""
    in_list = ", ".join(f"{value:d}" for value in sorted(set(values)))
    return F.expr(f"{col_name} IN ({in_list})" if in_list else "false")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose integer ``key`` appears in ``keys_df``. A small key set is pushed down as an IN filter."""
    keys = keys_df.select(key).dropna()
    key_rows = collect_if_small(keys, MAX_IN_LIST_SIZE)
    if key_rows is None:
        return df.join(broadcast_if_small(keys), key, "left_semi")
    return df.where(isin_integers(key, (value for (value,) in key_rows)))


def push_down_key_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prune the scan of ``df`` with an IN filter on the integer keys of ``keys_df``, or a range filter if too many.

    This is only an optimization. Callers must still join on the keys afterwards.
    """
    key_rows = collect_if_small(
        keys_df.select(key).dropna().distinct(), MAX_IN_LIST_SIZE
    )
    if key_rows is None:
        return df.where(
            F.col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
        )
    return df.where(isin_integers(key, (value for (value,) in key_rows)))
