"""Read and write line-oriented text files: cohort lists, rename maps, archived extracts and scripts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formwide.conventions import ENCODING
from formwide.scale.ordering import OrderedGroups
from formwide.scale.scratch import materialize, materialize_if_large
from formwide.scale.skew import lookup_join
from formwide.sources import files
from formwide.sources.tables import conform_to_schema

_UTF8 = "UTF-8"

# Matches the scripts and analysis tables that are delivered alongside the extracts.
_NON_EXTRACT_PATTERN = r"\.(?:sps|parquet)\z"


def read_numbered_lines(
    spark: SparkSession, path: str, encoding: str = _UTF8
) -> DataFrame:
    """Read all text files under a path, of any size, as ``line_id``, ``file_name``, ``line_no`` and ``raw_line``.

    A folder of part files is treated as a single file named after the folder, with its lines numbered in part order.
    """
    folder = F.regexp_replace("_metadata.file_path", r"/[^/]*\z", "")
    part_no = F.regexp_extract("_metadata.file_name", r"\Apart-([0-9]+)-", 1).try_cast(
        "int"
    )
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    with_metadata = raw_df.where(
        ~F.col("_metadata.file_name").rlike(_NON_EXTRACT_PATTERN)
    ).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.when(part_no.isNull(), F.col("_metadata.file_path"))
        .otherwise(folder)
        .alias("file"),
        F.struct(part_no, "_metadata.file_name", "_metadata.file_block_start").alias(
            "block"
        ),
        _decode_line(F.col("value"), folder, encoding).alias("raw_line"),
    )
    # Ids increase monotonically within each file block. Materialize them so they cannot change on recomputation.
    lines = materialize(with_metadata)
    numbered = (
        OrderedGroups.of(lines, ["file"], ["block", "line_id"], sized_by=lines)
        .row_number("line_no")
        .rows()
    )
    return numbered.select(
        "line_id",
        _file_name_from_uri(F.col("file")).alias("file_name"),
        "line_no",
        "raw_line",
    )


def _decode_line(line: Column, folder: Column, encoding: str) -> Column:
    is_utf8 = F.lit(encoding == _UTF8) | folder.contains(f"/encoding={_UTF8}/file=")
    # An invalid byte in a hand-edited file should affect only its own line rather than fail the job.
    return F.when(is_utf8, F.make_valid_utf8(line)).otherwise(
        F.decode(line.cast("binary"), encoding)
    )


def _file_name_from_uri(uri: Column) -> Column:
    """URL-decode a URI's last segment. Partition folders from :func:`write_archive_folder` need two extra passes."""

    def url_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    name = url_decode(F.substring_index(uri, "/", -1))
    return F.when(
        name.startswith("file="),
        url_decode(url_decode(F.substring_index(name, "=", -1))),
    ).otherwise(name)


def read_cohort_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file with one subject id per line as the ``cohort_lines`` table."""
    return conform_to_schema(read_numbered_lines(spark, path), "cohort_lines")


def read_archive_folder(
    spark: SparkSession, path: str, encoding: str = ENCODING
) -> DataFrame:
    """Read the delivered extracts under a folder (single files or folders of part files) as ``archive_lines``."""
    return conform_to_schema(
        read_numbered_lines(spark, path, encoding), "archive_lines"
    )


def to_partition_value(file_name: Column) -> Column:
    """URL-encode a file name as a partition value, falling back to its MD5 hash if too long for a file system."""
    encoded = F.replace(F.url_encode(file_name), F.lit("+"), F.lit("%20"))
    partition_value = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    within_limit = (
        F.length(partition_value) + 2 * F.regexp_count(partition_value, F.lit(r"[%*]"))
        <= 240
    )
    return F.when(within_limit, partition_value).otherwise(F.md5(file_name))


def write_archive_folder(lines: DataFrame, folder: str) -> None:
    """Write each ``file_name``'s ``line`` values in ``line_no`` order to ``encoding=<encoding>/file=<name>/part-*``.

    A large file is split into several parts; concatenating them in name order restores it. Files use the archive
    encoding, falling back to UTF-8 if they contain a character that it cannot represent.
    """
    non_latin1_files = (
        lines.where(F.col("line").rlike(r"[^\x00-\xFF]")).select("file_name").distinct()
    )
    utf8_files = materialize_if_large(
        non_latin1_files.withColumn("encoding", F.lit(_UTF8))
    )
    with_encoding = lookup_join(
        lines, utf8_files, ["file_name"], "line_id", "left"
    ).fillna({"encoding": ENCODING})
    with_partition = with_encoding.withColumn(
        "file", to_partition_value(F.col("file_name"))
    )
    # The text writer passes bytes through unchanged, so they can be in any encoding.
    encoded_line = F.encode("line", ENCODING).cast("string")
    line = F.when(F.col("encoding") == _UTF8, F.col("line")).otherwise(encoded_line)
    sorted_df = with_partition.orderBy("encoding", "file", "line_no", "line_id").select(
        "encoding", "file", line
    )
    sorted_df.write.partitionBy("encoding", "file").text(folder)


def read_rename_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file of tab-separated long and short names as the ``rename_vars`` table."""
    names = F.split("value", "\t")
    return spark.read.text(path).select(
        F.get(names, 0).alias("long_name"), F.get(names, 1).alias("short_name")
    )


def write_script(lines: DataFrame, path: str) -> None:
    """Write ``line`` values in ``line_no`` order to one new UTF-8 file. Its size is bounded by the form definition."""
    spark = lines.sparkSession
    with files.publishing(spark, path) as staging_path:
        lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(
            f"{staging_path}.parts"
        )
        (part_file,) = files.list_names(spark, f"{staging_path}.parts")
        files.move_path(spark, f"{staging_path}.parts/{part_file}", staging_path)


def read_script(spark: SparkSession, path: str) -> DataFrame:
    """Read a script as ``line_no`` and ``line``. Its size is bounded by the form definition."""
    lines = spark.read.text(path).select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start", "line_id")
    with_ids = lines.withColumn("line_id", F.monotonically_increasing_id())
    return with_ids.select(
        F.row_number().over(file_window).alias("line_no"), F.col("value").alias("line")
    )
