"""Write the SPSS scripts that analysts use to recode and label each delivered extract."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.operators.scripts import label_script, recode_script
from formwide.plans.delivery.modes import MODES, Mode
from formwide.scale.scratch import resolve_output_folder
from formwide.scale.threads import map_concurrently
from formwide.sources.text_files import read_script, write_script
from formwide.study import Source, Study


def _write_scripts(
    study: Study,
    output: str | None,
    kind: str,
    builder: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    output = resolve_output_folder(study.spark, output, "scripts")
    variables_by_mode = {mode: mode.variables(study) for mode in MODES}

    def write_mode_script(mode: Mode) -> DataFrame:
        path = f"{output}/{mode.name}_{kind}.sps"
        write_script(builder(variables_by_mode[mode]), path)
        return read_script(study.spark, path).select(
            F.lit(mode.name).alias("mode"), "*"
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(study.spark, write_mode_script, MODES)
    )


def write_recode_scripts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each mode's script for converting options to codes and strings to dates, and return the lines."""
    return _write_scripts(Study.of(spark, source), output, "recode", recode_script)


def write_label_scripts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each mode's script for labelling columns with their full names, and return the lines."""
    return _write_scripts(Study.of(spark, source), output, "labels", label_script)
