"""Build analysis tables from delivered extracts, as the Spark equivalent of the delivered scripts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.operators.codes import CodeTable, fit_codes
from formwide.operators.datasets import (
    CODE_TABLE,
    build_analysis_table,
    describe_columns,
    list_cases,
    pack_by_kind,
)
from formwide.operators.dictionary import CODE
from formwide.operators.layout import Layout
from formwide.plans.delivery.exports import deliver_extract
from formwide.plans.delivery.modes import FULL, HISTORY, MODES, SUBSET, Mode
from formwide.scale.scratch import resolve_output_folder, save_table
from formwide.scale.small import broadcast_if_small, collect_small, create_local_df
from formwide.scale.threads import in_background, map_concurrently
from formwide.sources import files
from formwide.sources.extract_files import read_extract
from formwide.sources.reports import write_report
from formwide.study import Source, Study


@dataclass(frozen=True)
class Dataset:
    """A stored analysis ``table`` and its ``codes`` lookup, which maps each column's codes to their text values."""

    table: DataFrame
    codes: DataFrame

    def value_labels(self, column: str) -> DataFrame:
        """Return the ``code`` to ``value`` mapping for an encoded column of the table."""
        column_no = self.table.schema[column].metadata["value_labels"]["column_no"]
        return self.codes.where(F.col("column_no") == column_no).select("code", "value")


def read_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Read a stored dataset. Types, labels and levels all come from its files."""
    return Dataset(
        spark.read.parquet(f"{folder}/table"),
        spark.read.parquet(f"{folder}/{CODE_TABLE}"),
    )


def write_dataset(
    records: DataFrame,
    layout: Layout,
    folder: str,
    date_format: str | None = None,
    code_blanks: bool = False,
    keys: Sequence[str] = (),
) -> Dataset:
    """Fit category codes on the text ``records``, then write the typed and labelled table with its code table."""
    spark = records.sparkSession
    names_df = create_local_df(
        spark,
        enumerate(layout.header_names, start=1),
        "column_no int, column_name string",
    )
    fitted_codes = fit_codes(records, layout.numbers_of(CODE), code_blanks).join(
        broadcast_if_small(names_df), "column_no"
    )
    with files.publishing(spark, folder) as staging_dir:
        codes = save_table(
            fitted_codes.select("column_no", "column_name", "code", "value"),
            f"{staging_dir}/{CODE_TABLE}",
        )
        with in_background(
            spark, lambda: _count_codes_per_column(codes, layout)
        ) as counts_future:
            build_analysis_table(
                records, layout, CodeTable(codes), date_format, keys
            ).write.parquet(f"{staging_dir}/table")
        metrics = {
            "code_table": f"{folder}/{CODE_TABLE}",
            "codes_per_column": counts_future.result(),
        }
        write_report(spark, staging_dir, layout.name_problems(), metrics)
    return read_dataset(spark, folder)


def _count_codes_per_column(codes: DataFrame, layout: Layout) -> list[tuple[str, int]]:
    counts = dict(collect_small(codes.groupBy("column_no").count(), "columns"))
    return [
        (layout.columns[column_no - 1].header_name, counts.get(column_no, 0))
        for column_no in layout.numbers_of(CODE)
    ]


def load_dataset(
    study: Study, extract_folder: str, layout: Layout, folder: str
) -> Dataset:
    """Load a delivered extract into a dataset, validating each line's terminator and field count."""
    records = read_extract(
        study.spark, extract_folder, layout.header_names, study.options.dialect
    )
    return write_dataset(
        records, layout, folder, study.options.date_format, study.options.code_blanks
    )


def build_dataset(study: Study, mode: Mode, output: str | None = None) -> Dataset:
    """Export a mode's extract and load it into ``<output>/<mode>_dataset``, so the two always match."""
    output = resolve_output_folder(study.spark, output, "dataset")
    extract, extract_folder = deliver_extract(study, mode, output)
    return load_dataset(
        study, extract_folder, extract.layout, f"{output}/{mode.name}_dataset"
    )


def analysis_dataset_full(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the baseline analysis table and return its records with the variables packed into arrays by kind."""
    return pack_by_kind(build_dataset(Study.of(spark, source), FULL, output).table)


def analysis_dataset_subset(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the analysis table for the follow-up subset, with codes that are consistent across visits."""
    return pack_by_kind(build_dataset(Study.of(spark, source), SUBSET, output).table)


def analysis_dataset_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the analysis table for illness histories, in which every slot is a code or a date."""
    return pack_by_kind(
        build_dataset(Study.of(spark, source), HISTORY, output).table
    ).drop("texts")


def dataset_codebook(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all three analysis tables and return the kind, label, level and counts of each stored column."""
    study = Study.of(spark, source)

    def build_codebook(mode: Mode) -> DataFrame:
        dataset = build_dataset(study, mode, output)
        return describe_columns(dataset.table, dataset.codes).select(
            F.lit(mode.name).alias("mode"), "*"
        )

    return reduce(DataFrame.unionByName, map_concurrently(spark, build_codebook, MODES))


def labelled_case_listing(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all three analysis tables, and a human-readable listing of each to ``<output>/<mode>_listing``.

    Columns are identified by label, codes are decoded to their original text, and dates use their display format.
    This metadata is read from the stored tables, so the listing matches what their recipients would see.
    """
    study, output = Study.of(spark, source), resolve_output_folder(
        spark, output, "dataset"
    )

    def write_listing(mode: Mode) -> DataFrame:
        dataset = build_dataset(study, mode, output)
        listing = save_table(
            list_cases(dataset.table, dataset.codes), f"{output}/{mode.name}_listing"
        )
        return listing.select(F.lit(mode.name).alias("mode"), "*")

    return reduce(DataFrame.unionByName, map_concurrently(spark, write_listing, MODES))
