"""Test helpers for building small studies from rows and inspecting results."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, suppress
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from formwide import Options, Study
from formwide.scale.skew import HOT_KEY_ROWS_SETTING
from formwide.scale.small import create_local_df
from formwide.sources.tables import SCHEMAS, table_path, table_schema

Tables = Mapping[str, Sequence[tuple]]


def make_study(spark: SparkSession, tables: Tables, **options) -> Study:
    """Build a study from the given rows. Omitted tables are empty."""
    frames = {
        name: create_local_df(spark, tables.get(name, []), schema)
        for name, schema in SCHEMAS.items()
    }
    return Study(spark, frames=frames, options=Options(**options))


def write_table(path: Path | str, name: str, rows: Sequence[tuple]) -> None:
    """Write the rows of a study table to a single Parquet file."""
    schema = to_arrow_schema(table_schema(name))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_study(output_dir: Path, tables: Tables) -> str:
    """Write all study tables to ``output_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_table(table_path(output_dir, name), name, tables.get(name, []))
    return str(output_dir)


def create_embedded_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new, empty in-memory Derby database in the driver JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def create_database_table(url: str, name: str, df: DataFrame) -> None:
    """Write ``df`` to a new JDBC table, uppercasing column names so they can be referenced without quotes."""
    df.toDF(*map(str.upper, df.columns)).write.jdbc(url, name)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by all selected columns with nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate(
    spark: SparkSession, expression: Column, texts: Sequence[str | None]
) -> list:
    """Evaluate an expression over a ``text`` column and return one value per input text."""
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in df.select(expression).collect()]


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the metrics of its Spark stages."""
    sc = spark.sparkContext
    sc.setJobGroup(job_group := uuid.uuid4().hex, "measure an action")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = sc._jsc.sc().statusStore()
    stages = []
    job_ids = sc.statusTracker().getJobIdsForGroup(job_group)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        # Long sessions evict skipped stages first. The assertion below checks that no completed stage is missing.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    n_completed = sum(stage.status().toString() == "COMPLETE" for stage in stages)
    assert n_completed == sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    return stages


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_large_table_paths(spark: SparkSession) -> AbstractContextManager[None]:
    """Force small tables through the code paths for large and skewed tables, in a time zone far from UTC."""
    return settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            HOT_KEY_ROWS_SETTING: "4",
            "spark.sql.session.timeZone": "America/Montreal",
        },
    )
