"""Helpers for listings, marker files and small documents on any Hadoop-compatible file system."""

import json
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, matching how Spark reports file paths."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a percent-encoded URI."""
    return _resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def iter_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a folder's direct children, or nothing if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if filesystem.exists(hadoop_path):
        for status in filesystem.listStatus(hadoop_path):
            yield status.getPath().getName()


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a folder's direct children. Only for folders with few entries."""
    return set(iter_names(spark, folder))


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of everything under a folder."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Create a folder that is deleted when the application exits. It must not already exist.

    Returns a cleanup function that deletes it earlier.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        if filesystem.cancelDeleteOnExit(hadoop_path):
            filesystem.delete(hadoop_path, True)

    return cleanup


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target) or not filesystem.rename(
        hadoop_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"cannot rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small JSON document, skipping the write if the content is unchanged."""
    text = json.dumps(document, ensure_ascii=False, indent=2, default=str) + "\n"
    if read_text(spark, path) != text:
        write_text(spark, path, text)


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``uri`` and ``length`` of the data files under a folder without reading them."""
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return listing_df.select(col("_metadata.file_path").alias("uri"), "length")


def summarize_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the count and total size of the data files under a folder."""
    return list_data_files(spark, folder).agg(
        count("*").alias("n_files"), coalesce(F.sum("length"), lit(0)).alias("n_bytes")
    )
