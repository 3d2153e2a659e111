"""Parse previously delivered extract files from a table of lines. Each file has its own header, which may be missing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.conventions import LEADING_COLUMNS, SEPARATOR, TERMINATOR
from formwide.scale.scratch import materialize_if_large
from formwide.scale.skew import lookup_join

# ``extr_<form code>_<day>_<time>.csv``
FILE_NAME_PATTERN = r"(?s)\Aextr_(.+)_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})_([01][0-9]|2[0-3])~([0-5][0-9])~([0-5][0-9])\.csv\z"

# Record rejection reasons, in order of precedence.
NO_HEADER = "no_header"
BAD_TERMINATOR = "bad_terminator"
FIELD_COUNT = "field_count"

# Reason for excluding a file from a questionnaire's delivery history.
IRREGULAR_NAME = "irregular_file_name"


@dataclass(frozen=True)
class Archive:
    """Archived lines, validated against the header of their file.

    Attributes:
        files: One row per ``file_name``, with ``column_names`` (the header fields), ``form_code`` and ``run_at``.
        records: One row per non-empty, non-header line, with the ``line``, its ``fields``, ``idsubj``, the
            rejection ``reason`` (null if valid) and the file-level columns.
    """

    files: DataFrame
    records: DataFrame

    def accepted(self) -> DataFrame:
        """Return the records that passed validation."""
        return self.records.where(F.col("reason").isNull())

    def rejected(self) -> DataFrame:
        """Return the records that failed validation, with only the columns needed for quarantine."""
        return self.records.dropna(subset="reason").select(
            "line_id", "file_name", "line_no", "line", "reason"
        )


def run_time(file_name: Column) -> Column:
    """Parse the UTC timestamp from a file name, or return null if the name is invalid."""
    timestamp = F.regexp_replace(file_name, FILE_NAME_PATTERN, "$2T$3:$4:$5Z").try_cast(
        "timestamp"
    )
    return F.when(file_name.rlike(FILE_NAME_PATTERN), timestamp)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.char_length(line) - 1)).otherwise(
        line
    )


def parse_archive(lines: DataFrame) -> Archive:
    """Find each file's header by aggregation and validate its lines in a join, so no file has to fit in one task."""
    line = F.col("line")
    file_name = F.col("file_name")
    lines = lines.withColumn("line", _strip_carriage_return(F.col("raw_line"))).drop(
        "raw_line"
    )
    first_line = F.min_by(line, F.when(line != "", F.struct("line_no", "line_id")))
    is_header = line.startswith(LEADING_COLUMNS[0] + SEPARATOR) & line.endswith(
        SEPARATOR + TERMINATOR
    )
    files = materialize_if_large(
        lines.groupBy(file_name)
        .agg(first_line.alias("line"))
        .select(
            file_name,
            F.when(is_header, line).alias("header"),
            run_time(file_name).alias("run_at"),
        )
        .withColumns(
            {
                "column_names": F.split("header", SEPARATOR),
                "form_code": F.when(
                    F.col("run_at").isNotNull(),
                    F.regexp_extract(file_name, FILE_NAME_PATTERN, 1),
                ),
            }
        )
    )
    rejection_reason = (
        F.when(F.col("header").isNull(), NO_HEADER)
        .when(F.substring_index(line, SEPARATOR, -1) != TERMINATOR, BAD_TERMINATOR)
        .when(F.size("fields") != F.size("column_names"), FIELD_COUNT)
    )
    records = (
        lookup_join(
            lines.where(line != ""),
            files,
            ["file_name"],
            spread_by="line_id",
            sized_by=lines,
        )
        .where(~line.eqNullSafe(F.col("header")))
        .withColumn("fields", F.split(line, SEPARATOR))
        .withColumns(
            {
                "idsubj": F.substring_index(line, SEPARATOR, 1),
                "reason": rejection_reason,
            }
        )
    )
    return Archive(files, records)


def explode_inner_fields(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode an array of fields, skipping the subject id and the terminator. ``field_no`` starts at 2."""
    inner_fields = F.slice(array_col, 2, F.size(array_col) - 2)
    exploded = df.select("*", F.posexplode(inner_fields).alias("field_no", output_col))
    return exploded.withColumn("field_no", F.col("field_no") + 2)


def explode_non_empty_values(records: DataFrame) -> DataFrame:
    """Explode accepted records into one row per non-empty inner field, with its ``value`` and ``column_name``."""
    values = explode_inner_fields(records, "fields", "value").where(
        F.col("value") != ""
    )
    return values.withColumn(
        "column_name", F.element_at("column_names", F.col("field_no"))
    )
