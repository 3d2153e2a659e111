"""Run an end-to-end delivery: write an extract with its recode and label scripts."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import Dialect
from formwide.operators.layout import Layout
from formwide.operators.scripts import label_script, recode_script
from formwide.plans.delivery.exports import (
    DEFAULT_RUN_TIME,
    deliver_extract,
    tag_extract,
)
from formwide.plans.delivery.modes import Mode, choose_mode
from formwide.scale.scratch import resolve_output_folder
from formwide.scale.threads import map_concurrently
from formwide.sources.extract_files import read_lines, split_fields
from formwide.sources.text_files import read_script, write_script
from formwide.study import Source, Study


@dataclass(frozen=True)
class Delivery:
    """Metadata and output paths of an extraction run."""

    mode: Mode
    layout: Layout
    dialect: Dialect
    output_name: str
    extract_folder: str
    recode_script: str
    label_script: str


def run_extraction(
    study: Study,
    output: str,
    do_subset: bool = False,
    do_history: bool = False,
    run_time: datetime | None = None,
    form_type: int | None = None,
    n_files: int | None = None,
) -> Delivery:
    """Write the extract selected by the flags, along with its scripts. Inputs are validated before any write.

    ``form_type`` overrides the selected mode's default questionnaire.
    """
    mode = choose_mode(do_subset, do_history)
    if form_type is not None:
        mode = replace(mode, form_type=form_type)
    study.require(mode.tables)
    run_time = run_time or datetime.now()
    extract, folder = deliver_extract(study, mode, output, run_time, n_files)
    stem = folder.removesuffix(".csv")
    output_name = f"{tag_extract(study, mode.form_type, run_time)}.csv"
    script_paths = (f"{stem}_recode.sps", f"{stem}_labels.sps")
    delivery = Delivery(
        mode, extract.layout, study.options.dialect, output_name, folder, *script_paths
    )
    write_script(recode_script(extract.variables), delivery.recode_script)
    write_script(label_script(extract.variables), delivery.label_script)
    return delivery


def measure_delivery(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Read back a delivery's files and return a one-row summary of record, field and script line counts."""
    part = F.col("part")
    header_or_record = F.when(F.col("is_header"), "header").otherwise("record")
    line_dfs = [
        read_lines(spark, delivery.extract_folder, delivery.dialect).select(
            "line", header_or_record.alias("part")
        ),
        read_script(spark, delivery.recode_script).select(
            "line", F.lit("recode").alias("part")
        ),
        read_script(spark, delivery.label_script).select(
            "line", F.lit("label").alias("part")
        ),
    ]
    n_fields = F.size(split_fields(F.col("line"), delivery.dialect))
    return reduce(DataFrame.unionByName, line_dfs).agg(
        F.lit(delivery.mode.name).alias("mode"),
        F.lit(delivery.mode.form_type).cast("bigint").alias("form_type_id"),
        F.lit(delivery.output_name).alias("output_name"),
        F.count_if(part == "record").alias("n_records"),
        F.max(F.when(part.isin("header", "record"), n_fields)).alias("n_fields"),
        F.count_if(part == "recode").cast("int").alias("recode_lines"),
        F.count_if(part == "label").cast("int").alias("label_lines"),
    )


def run_extraction_by_settings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run :func:`run_extraction` for all four flag combinations and return one summary row per delivery."""
    study = Study.of(spark, source)
    output = resolve_output_folder(spark, output, "deliveries")

    def run_with_flags(flags: tuple[bool, bool]) -> DataFrame:
        do_subset, do_history = flags
        folder = f"{output}/subset-{do_subset:d}_history-{do_history:d}"
        delivery = run_extraction(study, folder, do_subset, do_history, run_time)
        flag_cols = (
            F.lit(do_subset).alias("do_subset"),
            F.lit(do_history).alias("do_history"),
        )
        return measure_delivery(spark, delivery).select(*flag_cols, "*")

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, run_with_flags, product([False, True], repeat=2)),
    )
