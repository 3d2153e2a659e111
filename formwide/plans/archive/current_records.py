"""Merge archived files into one current record per questionnaire and subject."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import SEPARATOR
from formwide.functions.values import period_number
from formwide.operators.archive import IRREGULAR_NAME, parse_archive, run_time
from formwide.operators.renames import RenameMap
from formwide.scale.scratch import resolve_output_folder
from formwide.scale.skew import lookup_join
from formwide.sources.store import Store, Table
from formwide.study import Source, Study

SUBJECT_KEYS = ("form_code", "idsubj")

CURRENT_RECORDS = Table(
    "records",
    "form_code string, idsubj string, n_records bigint, run_at timestamp, line_no int, line_id bigint, "
    "file_name string, column_names array<string>, vals array<string>",
    keys=("idsubj", "form_code"),
)
MERGED_FILES = Table(
    "merged_files", "file_name string, new_names array<string>", keys=("file_name",)
)
QUARANTINE = Table(
    "quarantine",
    "line_id bigint, file_name string, line_no int, line string, reason string",
)

_RECENCY_COLUMNS = ("run_at", "line_no", "line_id")


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return the entire latest record for each questionnaire and subject, with ``n_records`` summed."""
    payload = F.struct(
        *(name for name in records.columns if name not in (*SUBJECT_KEYS, "n_records"))
    )
    latest = records.groupBy(*SUBJECT_KEYS).agg(
        F.sum("n_records").alias("n_records"),
        F.max_by(payload, F.struct(*_RECENCY_COLUMNS)).alias("winner"),
    )
    return latest.select(*SUBJECT_KEYS, "n_records", "winner.*")


def merge_archive(store: Store, lines: DataFrame, renames: RenameMap) -> None:
    """Upsert records from complete archived files. Files may arrive in any order; already merged ones are skipped."""
    archive = parse_archive(lines)
    renamed_headers = archive.files.select(
        "file_name", F.transform("column_names", renames.apply).alias("new_names")
    )
    reason = F.coalesce("reason", F.when(F.col("run_at").isNull(), IRREGULAR_NAME))
    with store.update() as update:
        new_files = update.append_new(MERGED_FILES, renamed_headers)
        records = lookup_join(
            archive.records,
            new_files,
            ["file_name"],
            "line_id",
            "left_semi",
            sized_by=lines,
        )
        records = records.withColumn("reason", reason)
        update.append(QUARANTINE, records.dropna(subset="reason"))

        # Shuffle records as raw lines; only the latest ones are split into fields and given column names.
        valid_records = records.where(F.col("reason").isNull()).withColumn(
            "n_records", F.lit(1)
        )
        latest = update.cache(
            _get_latest_records(
                valid_records.select(
                    *SUBJECT_KEYS, "n_records", *_RECENCY_COLUMNS, "file_name", "line"
                )
            )
        )
        with_headers = lookup_join(
            latest, new_files, ["file_name"], spread_by="line_id"
        )
        fields = F.arrays_zip("new_names", F.split("line", SEPARATOR).alias("texts"))
        non_empty_fields = F.filter(
            F.slice(fields, 2, F.size("new_names") - 2),
            lambda field: field["texts"] != "",
        )
        changes = with_headers.withColumns(
            {
                "column_names": non_empty_fields["new_names"],
                "vals": non_empty_fields["texts"],
            }
        )
        update.merge(
            CURRENT_RECORDS,
            changes.drop("line", "new_names"),
            lambda existing, incoming: _get_latest_records(
                existing.unionByName(incoming)
            ),
        )


def merge_archived_records(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch_starts: Sequence[date] = (date(2024, 1, 1),),
) -> DataFrame:
    """Write each subject's latest archived record with short column names, merging one batch of files per period."""
    study = Study.of(spark, source)
    lines = study.table("archive_lines")
    renames = RenameMap.of(study.table("rename_vars"), study.options.strict)
    store = Store(spark, resolve_output_folder(spark, output, "archive"))
    file_batch = period_number(run_time(F.col("file_name")), batch_starts)
    for batch in range(len(batch_starts) + 1):
        merge_archive(store, lines.where(file_batch == batch), renames)
    return store.read(CURRENT_RECORDS).select(
        *SUBJECT_KEYS, "file_name", "n_records", "column_names", "vals"
    )
