"""Column expressions for documents, and helpers for joining results back to the input rows."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = "document"
DOCUMENT_KEY_TYPE = "struct<rank: bigint, digest: bigint>"

_MAX_RANK = 2**63 - 1


def text_or_empty() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes for use in tasks, which avoids decoding and invalid-encoding errors."""
    return text_or_empty().cast("binary")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The regex skips single spaces, the common case."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def document_key(*extra_cols: str) -> Column:
    """Build a row's join key for intermediate tables: its id as ``rank``, plus a ``digest`` to break ties."""
    doc_id = F.col("doc_id").cast("bigint")
    digest = F.xxhash64(doc_id, text_or_empty(), *extra_cols)
    # Match the stored key's type exactly, so joins need no cast and the next step can reuse the partitioning.
    return F.struct(F.coalesce(doc_id, F.lit(_MAX_RANK)), digest).cast(
        DOCUMENT_KEY_TYPE
    )


def rank_to_id(rank: Column) -> Column:
    """Convert a rank back to a document id. The rank must not exceed that of the current row."""
    return F.when(rank < _MAX_RANK, rank).otherwise(F.col("doc_id").cast("bigint"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    temp_name = temp_column_name()
    with_struct = docs.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_by_document_key(
    docs: DataFrame,
    lookup_df: DataFrame,
    build_result: Callable[[Column], Column] = lambda match: match,
    key: Column | None = None,
) -> DataFrame:
    """Left join ``lookup_df`` on :func:`document_key` and add the fields of ``build_result(match)`` as columns.

    ``lookup_df`` must have at most one row per key. ``match`` is a struct of its non-key columns, or null for
    unmatched rows.
    """
    key_name = temp_column_name()
    match_name = temp_column_name()
    packed = lookup_df.select(
        F.col(DOCUMENT_KEY).alias(key_name),
        F.struct(*lookup_df.drop(DOCUMENT_KEY).columns).alias(match_name),
    )
    joined = docs.withColumn(key_name, document_key() if key is None else key).join(
        packed, key_name, "left"
    )
    return with_struct_fields(joined, build_result(F.col(match_name))).drop(
        key_name, match_name
    )
