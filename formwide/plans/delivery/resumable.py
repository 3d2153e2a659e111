"""Write a long-running export in batches of subjects so that it can resume after an interruption."""

import logging
import math
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import FOLLOW_UP
from formwide.extracts import extract_form
from formwide.scale.scratch import resolve_output_folder
from formwide.scale.small import nested_literal, create_local_df
from formwide.sources import files
from formwide.sources.extract_files import (
    in_list_order,
    read_lines,
    record_lines,
    write_extract,
)
from formwide.sources.reports import read_report, write_report
from formwide.study import Source, Study

logger = logging.getLogger(__name__)


class ExportStoppedError(Exception):
    """Raised when a run aborts a batch because a stop was requested."""


@dataclass(frozen=True)
class BatchedExport:
    """A resumable export to ``<folder>/records/batch=<n>``, with batches in cohort list order.

    The first run pivots all answers once into ``<folder>/prepared``. Later runs read that snapshot, so
    they neither rescan the answers nor mix two states of the database. Each batch and its completion
    report are committed atomically with a single rename.
    """

    study: Study
    folder: str
    form_type: int = FOLLOW_UP
    min_batches: int = 4
    patients_per_batch: int = 10_000_000

    def run(self, should_stop: Callable[[], bool] = lambda: False) -> list[str]:
        """Write the pending batches and return their names.

        ``should_stop`` is called before each written batch is committed; if true, :class:`ExportStoppedError` is raised.
        """
        spark = self.study.spark
        prepared_dir = f"{self.folder}/prepared"
        if not files.exists(spark, prepared_dir):
            self._prepare(prepared_dir)
        column_names = read_report(spark, prepared_dir)["column_names"]
        finished = self.finished_batches()
        run_number = max(finished.values(), default=0) + 1
        pending = [
            batch
            for batch in files.list_names(spark, prepared_dir)
            if batch not in finished
        ]
        for n_finished, batch in enumerate(pending, start=len(finished) + 1):
            with files.publishing(
                spark, f"{self.folder}/records/{batch}", drafts=self.folder
            ) as staging_dir:
                lines = in_list_order(spark.read.parquet(f"{prepared_dir}/{batch}"))
                write_extract(
                    lines, column_names, staging_dir, self.study.options.dialect
                )
                if should_stop():
                    raise ExportStoppedError(batch)
                write_report(spark, staging_dir, figures={"run": run_number})
            logger.info(
                "delivered %d of %d batches", n_finished, len(finished) + len(pending)
            )
        return pending

    def finished_batches(self) -> dict[str, int]:
        """Map each committed batch to the number of the run that wrote it."""
        spark = self.study.spark
        records_dir = f"{self.folder}/records"
        return {
            batch: read_report(spark, f"{records_dir}/{batch}")["run"]
            for batch in files.list_names(spark, records_dir)
        }

    def records(self) -> DataFrame:
        """Return ``idsubj``, ``line`` and ``written_in_run`` for every exported record."""
        finished = self.finished_batches()
        dialect = self.study.options.dialect
        exported = create_local_df(
            self.study.spark, [], "line string, written_in_run int"
        )
        for run_number in sorted(set(finished.values())):
            folders = [
                f"{self.folder}/records/{batch}"
                for batch in finished
                if finished[batch] == run_number
            ]
            lines = read_lines(self.study.spark, folders, dialect).where(
                ~F.col("is_header")
            )
            exported = exported.unionByName(
                lines.select("line", F.lit(run_number).alias("written_in_run"))
            )
        return exported.select(
            F.substring_index("line", dialect.separator, 1).alias("idsubj"), "*"
        )

    def _prepare(self, prepared_dir: str) -> None:
        extract = extract_form(self.study, self.form_type, clean=True)
        batch = F.format_string("%05d", self._batch_number())
        lines = record_lines(extract.records, self.study.options.dialect).withColumn(
            "batch", batch
        )
        with files.publishing(self.study.spark, prepared_dir) as staging_dir:
            lines.write.parquet(staging_dir, partitionBy="batch")
            header = {"column_names": extract.layout.header_names}
            write_report(
                self.study.spark, staging_dir, extract.layout.name_problems(), header
            )

    def _batch_number(self) -> Column:
        """Range-partition the cohort list into batches with roughly equal numbers of patients."""
        n_batches = max(
            self.min_batches,
            math.ceil(self.study.subjects.count() / self.patients_per_batch),
        )
        probabilities = [i / n_batches for i in range(n_batches + 1)]
        quantiles = self.study.subjects.agg(
            F.percentile_approx("first_line_no", probabilities)
        ).first()[0] or [0]
        # Fall back to the first line as a boundary, so that multiple subjects always produce multiple batches.
        upper_bounds = set(quantiles[1:]) - {quantiles[-1]} or {quantiles[0]}
        return F.size(
            F.filter(
                nested_literal(sorted(upper_bounds), "array<bigint>"),
                lambda bound: bound < F.col("first_line_no"),
            )
        )


def resume_stopped_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Simulate a recovery: stop the follow-up export during its second batch, resume it, then rerun it.

    Returns each exported record with the run that wrote it.
    """
    export = BatchedExport(
        Study.of(spark, source), resolve_output_folder(spark, output, "batched-export")
    )
    with suppress(ExportStoppedError):
        export.run(should_stop=lambda: bool(export.finished_batches()))
    export.run()
    export.run()
    return export.records()
