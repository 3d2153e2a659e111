"""Audit and load archived extract files, and rename their columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import SEPARATOR
from formwide.operators.archive import (
    BAD_TERMINATOR,
    FIELD_COUNT,
    NO_HEADER,
    Archive,
    explode_non_empty_values,
    explode_inner_fields,
    parse_archive,
)
from formwide.operators.renames import RenameMap
from formwide.scale.scratch import resolve_output_folder, save_table
from formwide.sources.files import publishing
from formwide.sources.reports import write_report
from formwide.sources.text_files import write_archive_folder
from formwide.study import Source, Study


def archive_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each archived file's file name metadata, field count, and counts of valid and malformed records."""
    archive = parse_archive(Study.of(spark, source).table("archive_lines"))
    reason = F.col("reason")
    record_counts = archive.records.groupBy("file_name").agg(
        F.count_if(reason.isNull()).alias("n_accepted"),
        *(
            F.count_if(reason == reason_code).alias(f"n_{reason_code}")
            for reason_code in (NO_HEADER, BAD_TERMINATOR, FIELD_COUNT)
        ),
        F.count_distinct(F.when(reason.isNull(), F.col("idsubj"))).alias("n_subjects"),
    )
    file_metadata = archive.files.select(
        "file_name",
        "form_code",
        "run_at",
        F.array_size("column_names").alias("n_fields"),
    )
    return file_metadata.join(record_counts, "file_name", "left").fillna(
        0, subset=record_counts.columns
    )


def load_archived_extracts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write archived records as one row per value, and quarantine malformed records with the rejection reason."""
    archive = parse_archive(Study.of(spark, source).table("archive_lines"))
    output = resolve_output_folder(spark, output, "archive")
    archive.rejected().write.parquet(f"{output}/quarantine")
    values = explode_non_empty_values(archive.accepted())
    return save_table(
        values.select(
            "line_id", "field_no", "file_name", "idsubj", "column_name", "value"
        ),
        f"{output}/values",
    )


def rename_archived_columns(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rewrite each archived file's valid records with short column names, in a folder named after the file.

    Returns every header field with its old name, new name and count of non-empty values.
    """
    study = Study.of(spark, source)
    archive = parse_archive(study.table("archive_lines"))
    renames = RenameMap.of(study.table("rename_vars"), study.options.strict)
    with publishing(
        spark, f"{resolve_output_folder(spark, output, 'archive')}/renamed"
    ) as staging_dir:
        write_archive_folder(_prepend_renamed_headers(archive, renames), staging_dir)
        write_report(
            spark, staging_dir, problems={"conflicting_renames": renames.conflicts}
        )
    fields = explode_inner_fields(
        archive.files.dropna(subset="header"), "column_names", "old_name"
    )
    name_mapping = fields.select(
        "file_name",
        "field_no",
        "old_name",
        renames.apply(F.col("old_name")).alias("new_name"),
    )
    filled_counts = (
        explode_non_empty_values(archive.accepted())
        .groupBy("file_name", "field_no")
        .agg(F.count("*").alias("n_filled"))
    )
    return name_mapping.join(filled_counts, ["file_name", "field_no"], "left").fillna(
        {"n_filled": 0}
    )


def _prepend_renamed_headers(archive: Archive, renames: RenameMap) -> DataFrame:
    def rename_inner_field(name: Column, index: Column) -> Column:
        return F.when(
            index.between(1, F.size("column_names") - 2), renames.apply(name)
        ).otherwise(name)

    new_header = F.array_join(
        F.transform("column_names", rename_inner_field), SEPARATOR
    )
    # Headers have a null line number, so they sort first within their file.
    headers = archive.files.dropna(subset="header").select(
        "file_name", new_header.alias("line")
    )
    records = archive.accepted().select("file_name", "line_no", "line_id", "line")
    return records.unionByName(headers, allowMissingColumns=True)
