"""File system helpers built on the Hadoop FileSystem API, for any storage that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def publishing(
    spark: SparkSession,
    target: str,
    keep_earlier_as: str | None = None,
    drafts: str | None = None,
) -> Iterator[str]:
    """Yield a hidden staging path, next to ``target`` or under ``drafts``, and move it to ``target`` on success.

    Staged output is deleted if the block fails; a killed process leaves only the hidden staging folder. An existing
    ``target`` is never overwritten: it is moved to ``keep_earlier_as`` if given, else ``FileExistsError`` is raised.
    """
    if keep_earlier_as is None and exists(spark, target):
        raise FileExistsError(target)
    parent, separator, name = target.rpartition("/")
    staging_dir = f"{drafts or parent}{separator}_draft-{uuid.uuid4().hex}"
    try:
        yield f"{staging_dir}/{name}"
        if keep_earlier_as is not None and exists(spark, target):
            move_path(spark, target, keep_earlier_as)
        move_path(spark, f"{staging_dir}/{name}", target)
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, staging_dir)
        file_system.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 text file."""
    with publishing(spark, path) as staging_path:
        file_system, hadoop_path = resolve_hadoop_path(spark, staging_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
