"""Checkpoint long-running jobs by materializing each step.

Each step is written as a Parquet table to the shared folder, so losing an executor only recomputes its part of the
current step, and only one step's shuffle files are on disk at a time.
"""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame

from formwide.scale.scratch import discarding_scratch, new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_partitions(frame: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def store(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, letting Spark clean up the upstream shuffle files."""
    return _write(frame, new_scratch_path(frame.sparkSession))


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate scratch tables."""

    @functools.wraps(step)
    def wrapper(frame: DataFrame, *args, **kwargs) -> DataFrame:
        folder = new_scratch_path(frame.sparkSession)
        with discarding_scratch(frame.sparkSession):
            return _write(step(frame, *args, **kwargs), folder)

    return wrapper


def _write(frame: DataFrame, folder: str) -> DataFrame:
    spark = frame.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(frame.schema).parquet(folder)
