"""Scratch folders on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from formwide.scale.small import is_broadcastable
from formwide.sources.files import resolve_hadoop_path

# Scratch paths of the innermost ``discarding_scratch`` block. Each thread tracks its own blocks.
_scratch_paths: ContextVar[list[str] | None] = ContextVar("block_tables", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``), which may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formwide-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the checkpoint folder."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_folder(spark)}/formwide-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a new temporary path."""
    return str(output).rstrip("/") if output else new_temp_path(spark, prefix)


def save_table(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Fails if ``folder`` already exists."""
    df.write.parquet(folder, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new path that is deleted when the enclosing :func:`discarding_scratch` block, if any, exits."""
    folder = new_temp_path(spark, "scratch")
    if (tracked_paths := _scratch_paths.get()) is not None:
        tracked_paths.append(folder)
    return folder


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage and giving Spark its actual size."""
    return save_table(df, new_scratch_path(df.sparkSession), partition_by)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """:func:`materialize` ``df`` unless it is small enough to broadcast, in which case recomputing is cheaper."""
    return df if is_broadcastable(df) else materialize(df)


@contextmanager
def discarding_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written inside the block on exit.

    DataFrames are lazy and may depend on those tables, so write or collect results inside the block.
    """
    tracked_paths: list[str] = []
    token = _scratch_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for folder in tracked_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)
