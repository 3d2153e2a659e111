r"""Read and write tab-delimited dumps of the study's tables.

A dump is UTF-8 text with one row per line and tabs between fields. Null is ``\N``, and backslashes, tabs and
line breaks inside strings are escaped. No row spans multiple lines, so even a single large file is splittable.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from formwide.functions.text import escape_controls, unescape_controls
from formwide.sources.tables import table_schema

DELIMITER = "\t"
NULL_MARKER = r"\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX"


def _format_field(field: StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return escape_controls(column)
    return (
        F.date_format(column, TIMESTAMP_FORMAT)
        if isinstance(field.dataType, TimestampType)
        else column.cast("string")
    )


def write_dump(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder in the dump format."""
    fields = (
        F.coalesce(_format_field(field), F.lit(NULL_MARKER)) for field in df.schema
    )
    df.select(F.concat_ws(DELIMITER, *fields)).write.text(folder)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of a dump into the column ``line``."""
    return spark.read.text(path).toDF("line")


def parse_dump(lines: DataFrame, table_name: str) -> DataFrame:
    """Add typed columns parsed with the table's schema, plus an error code in ``fault`` for malformed lines."""
    schema = table_schema(table_name)
    parsed_cols, cast_failures = {}, []
    for index, field in enumerate(schema):
        raw_value = F.nullif(F.get("_fields", index), F.lit(NULL_MARKER))
        if isinstance(field.dataType, StringType):
            parsed_cols[field.name] = unescape_controls(raw_value)
        else:
            parsed_cols[field.name] = raw_value.try_cast(field.dataType)
            cast_failures.append(raw_value.isNotNull() & F.col(field.name).isNull())
    error_code = (
        F.when(~F.is_valid_utf8("line"), "bad_encoding")
        .when(F.size("_fields") != len(schema), "field_count")
        .when(reduce(or_, cast_failures, F.lit(False)), "bad_type")
    )
    parsed = lines.withColumn("_fields", F.split("line", DELIMITER)).withColumns(
        parsed_cols
    )
    return parsed.withColumn("fault", error_code).drop("_fields")
