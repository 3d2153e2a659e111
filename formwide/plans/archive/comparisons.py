"""Diff consecutive deliveries of a questionnaire."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import SEPARATOR
from formwide.operators.archive import (
    IRREGULAR_NAME,
    NO_HEADER,
    Archive,
    explode_inner_fields,
    parse_archive,
)
from formwide.operators.renames import RenameMap
from formwide.scale.ordering import OrderedGroups
from formwide.scale.scratch import materialize, resolve_output_folder, save_table
from formwide.scale.skew import lookup_join
from formwide.sources.files import publishing
from formwide.sources.reports import write_report
from formwide.sources.text_files import to_partition_value, read_archive_folder
from formwide.study import Source, Study

RECORD_KEYS = ("idsubj", "mois_visite", "record_no")
DIFF_COLUMNS = (
    "new_file",
    "change",
    *RECORD_KEYS,
    "column_name",
    "old_file",
    "old_value",
    "new_value",
)
CHANGE_TYPES = (
    "record_added",
    "record_removed",
    "column_added",
    "column_removed",
    "cell_changed",
)

_FILE_PAIR_KEYS = ("new_file", "old_file")


def compare_deliveries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    delivered: str | None = None,
) -> DataFrame:
    """Return the record, column and cell differences between consecutive files of each questionnaire.

    Reads the study's archive or, if ``delivered`` is set, the extracts that export jobs wrote under that folder.
    Records are matched by subject, visit month and row number within that group; columns are matched by short name.

    Writes to ``<output>/comparison``: the ``differences`` partitioned by delivery, a ``summary`` that also includes
    unchanged deliveries, and the input that could not be compared (``skipped_files`` and ``rejected_lines``).
    """
    study = Study.of(spark, source)
    folder = f"{resolve_output_folder(spark, output, 'archive')}/comparison"
    encoding = study.options.dialect.encoding
    lines = (
        read_archive_folder(spark, str(delivered), encoding)
        if delivered
        else study.table("archive_lines")
    )
    archive = parse_archive(lines)
    renames = RenameMap.of(study.table("rename_vars"), study.options.strict)
    deliveries = materialize(_link_consecutive_files(archive.files))
    diffs = _diff_deliveries(archive, deliveries, renames).withColumn(
        "delivery", to_partition_value(F.col("new_file"))
    )
    with publishing(spark, folder) as staging_dir:
        sorted_diffs = diffs.hint("rebalance", "delivery").sortWithinPartitions(
            "delivery", *RECORD_KEYS, "column_name"
        )
        saved_diffs = save_table(
            sorted_diffs, f"{staging_dir}/differences", partition_by="delivery"
        )
        _summary(deliveries, saved_diffs).write.parquet(f"{staging_dir}/summary")
        excluded = {
            "skipped_files": _get_skipped_files(archive.files),
            "rejected_lines": archive.rejected(),
        }
        counts = {
            name: save_table(df, f"{staging_dir}/{name}").count()
            for name, df in excluded.items()
        }
        write_report(
            spark,
            staging_dir,
            problems={**counts, "conflicting_renames": renames.conflicts},
        )
    return (
        spark.read.schema(diffs.schema)
        .parquet(f"{folder}/differences")
        .select(*DIFF_COLUMNS)
    )


def _get_skipped_files(files: DataFrame) -> DataFrame:
    reason = F.when(F.col("run_at").isNull(), IRREGULAR_NAME).when(
        F.col("header").isNull(), NO_HEADER
    )
    return files.select("file_name", reason.alias("reason")).dropna(subset="reason")


def _link_consecutive_files(files: DataFrame) -> DataFrame:
    """Return the comparable files, each with the ``previous`` and ``next`` file of the same questionnaire."""
    valid_files = files.dropna(subset=["header", "run_at"]).drop("header")
    linked = (
        OrderedGroups.of(valid_files, ["form_code"], ["run_at"])
        .lag("previous", "file_name")
        .lead("next", "file_name")
    )
    adjacent_file_cols = (
        F.col(direction)["file_name"].alias(direction)
        for direction in ("previous", "next")
    )
    return linked.rows().select("file_name", "column_names", *adjacent_file_cols)


def _align_old_and_new(
    df: DataFrame, keys: tuple[str, ...], value_col: str
) -> DataFrame:
    """Full outer join consecutive files on ``keys``, giving ``old`` and ``new`` values that are null if missing."""
    new_df = (
        df.dropna(subset="previous")
        .select("file_name", "previous", *keys, value_col)
        .toDF(*_FILE_PAIR_KEYS, *keys, "new")
    )
    old_df = (
        df.dropna(subset="next")
        .select("next", "file_name", *keys, value_col)
        .toDF(*_FILE_PAIR_KEYS, *keys, "old")
    )
    return new_df.join(old_df, [*_FILE_PAIR_KEYS, *keys], "full")


def _find_added_and_removed(aligned_df: DataFrame, entity: str) -> DataFrame:
    change = F.when(F.col("old").isNull(), f"{entity}_added").when(
        F.col("new").isNull(), f"{entity}_removed"
    )
    return aligned_df.withColumn("change", change).dropna(subset="change")


def _get_column_positions(deliveries: DataFrame, renames: RenameMap) -> DataFrame:
    """Return the first ``field_no`` of each short name in each file."""
    fields = explode_inner_fields(deliveries, "column_names", "name").withColumn(
        "column_name", renames.apply(F.col("name"))
    )
    return fields.groupBy("file_name", "previous", "next", "column_name").agg(
        F.min("field_no").alias("field_no")
    )


def _number_records(archive: Archive, deliveries: DataFrame) -> DataFrame:
    """Deduplicate each file's valid lines and number them within each subject and visit month."""
    month_index = F.array_position("column_names", "mois_visite").cast("int") - 1
    month = F.coalesce(F.get("fields", month_index), F.lit("")).alias("mois_visite")
    valid_records = archive.accepted().dropna(subset="run_at")
    first_position = F.min(F.struct("line_no", "line_id")).alias("place")
    deduplicated = materialize(
        valid_records.groupBy("file_name", "idsubj", month, "line").agg(first_position)
    )
    linked = lookup_join(
        deduplicated, deliveries.drop("column_names"), ["file_name"], spread_by="place"
    )
    visits = OrderedGroups.of(
        linked, ["file_name", "idsubj", "mois_visite"], ["place"], sized_by=deduplicated
    )
    return materialize(
        visits.row_number("record_no")
        .rows()
        .withColumn("record_no", F.col("record_no").cast("int"))
    )


def _find_changed_cells(
    records: DataFrame, columns: DataFrame, sized_by: DataFrame
) -> DataFrame:
    """Return one row per changed cell. Matched records are joined as raw lines; only changed fields are exploded."""
    positions = F.collect_list(F.struct("column_name", "old", "new")).alias("shared")
    shared_columns = materialize(
        columns.dropna(subset=["old", "new"]).groupBy("new_file").agg(positions)
    )
    matched = lookup_join(
        records.dropna(subset=["old", "new"]),
        shared_columns,
        ["new_file"],
        "new",
        sized_by=sized_by,
    )

    def build_cell_pair(column: Column) -> Column:
        values = (
            F.element_at(side, column[side]).alias(f"{side}_value")
            for side in ("old", "new")
        )
        return F.struct(column["column_name"].alias("column_name"), *values)

    changed_cells = F.filter(
        F.transform("shared", build_cell_pair),
        lambda pair: pair["old_value"] != pair["new_value"],
    )
    split_records = matched.withColumns(
        {side: F.split(side, SEPARATOR) for side in ("old", "new")}
    )
    return split_records.select(
        *_FILE_PAIR_KEYS,
        *RECORD_KEYS,
        F.lit("cell_changed").alias("change"),
        F.inline(changed_cells),
    )


def _diff_deliveries(
    archive: Archive, deliveries: DataFrame, renames: RenameMap
) -> DataFrame:
    numbered = _number_records(archive, deliveries)
    records = _align_old_and_new(numbered, RECORD_KEYS, "line")
    columns = _align_old_and_new(
        _get_column_positions(deliveries, renames), ("column_name",), "field_no"
    )
    unmatched_records = _find_added_and_removed(records, "record").withColumnsRenamed(
        {"old": "old_value", "new": "new_value"}
    )
    unmatched_columns = _find_added_and_removed(columns, "column").drop("old", "new")
    return (
        _find_changed_cells(
            records,
            columns,
            sized_by=numbered.withColumnRenamed("file_name", "new_file"),
        )
        .unionByName(unmatched_records, allowMissingColumns=True)
        .unionByName(unmatched_columns, allowMissingColumns=True)
        .select(*DIFF_COLUMNS)
    )


def _summary(deliveries: DataFrame, differences: DataFrame) -> DataFrame:
    file_pairs = (
        deliveries.dropna(subset="previous")
        .select("file_name", "previous")
        .toDF(*_FILE_PAIR_KEYS)
    )
    counts = (
        F.count_if(F.col("change") == change).alias(f"n_{change}")
        for change in CHANGE_TYPES
    )
    return file_pairs.join(
        differences.groupBy("new_file").agg(*counts), "new_file", "left"
    ).fillna(0)
