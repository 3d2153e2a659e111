"""Reload a delivered extract using only its files."""

from pyspark.sql import DataFrame, SparkSession

from formwide.conventions import LEADING_COLUMNS, Dialect
from formwide.operators.pivot import expand_cells_to_columns
from formwide.operators.renames import RenameMap, rename_variables
from formwide.plans.delivery.exports import deliver_extract
from formwide.plans.delivery.modes import FULL
from formwide.scale.scratch import resolve_output_folder
from formwide.sources.extract_files import read_extract, read_names
from formwide.study import Source, Study


def load_extract_table(
    spark: SparkSession, folder: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read an extract as string columns named by its header. Each line's terminator is validated and dropped."""
    names = read_names(spark, folder, dialect)
    return expand_cells_to_columns(
        read_extract(spark, folder, names, dialect), LEADING_COLUMNS, names
    )


def reload_with_short_names(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the baseline extract and reload it as an analyst would, with the study's manually defined short names."""
    study = Study.of(spark, source)
    _, folder = deliver_extract(
        study, FULL, resolve_output_folder(spark, output, "export")
    )
    renames = RenameMap.of(study.table("rename_vars"), study.options.strict)
    return rename_variables(
        load_extract_table(spark, folder, study.options.dialect), renames
    )
