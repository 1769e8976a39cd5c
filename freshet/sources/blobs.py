"""Whole-file operations that run on executors: listing, checksumming, copying and writing.

Spark's built-in sources skip empty files, and its sinks generate their own file names. Delivered
files must all be listed and preserved exactly, so these operations use Arrow filesystems instead.
Every ``path`` column is relative to the accompanying folder argument.
"""

import gzip
import hashlib
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from freshet.sources import files

Batches = Iterator[pa.RecordBatch]

_CHUNK_BYTES = 1 << 20
_ROWS_PER_BATCH = 10_000


def resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


def _iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    while chunk := stream.read(_CHUNK_BYTES):
        yield chunk


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


class _HashingReader:
    """Stream wrapper that computes a SHA-256 digest as data is read, avoiding a second pass."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        chunk = self._stream.read(size)
        self._digest.update(chunk)
        return chunk

    def finish(self) -> str:
        for chunk in _iter_chunks(self._stream):
            self._digest.update(chunk)
        return self._digest.hexdigest()


class _ExecutorFolder:
    """Executor-side access to the files in a folder."""

    def __init__(self, uri: str) -> None:
        self.filesystem, self.root = resolve_filesystem(uri)

    def resolve(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError(f"path leaves its folder: {path!r}")
        return f"{self.root}/{path}".rstrip("/")

    def list(
        self, path: str, kind: arrow_fs.FileType, recursive: bool
    ) -> Iterator[str]:
        selector = arrow_fs.FileSelector(self.resolve(path), True, recursive)
        for entry in self.filesystem.get_file_info(selector):
            if entry.type == kind:
                yield entry.path.removeprefix(f"{self.root}/")

    def open(self, path: str) -> BinaryIO:
        return self.filesystem.open_input_file(self.resolve(path))

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write to a hidden temp file and rename it, so a failed task exposes no partial file."""
        target_path = self.resolve(path)
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
        self.filesystem.create_dir(parent_dir)
        with self.filesystem.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        self.filesystem.move(temp_path, target_path)

    def measure(self, path: str) -> tuple[str, int | None, int]:
        """Return a file's SHA-256, line count (None unless valid gzip) and mtime in microseconds."""
        file_info = self.filesystem.get_file_info(self.resolve(path))
        with self.open(path) as stream:
            reader = _HashingReader(stream)
            try:
                decompressed_chunks = _iter_chunks(
                    gzip.GzipFile(fileobj=reader, mode="rb")
                )
                line_count = (
                    sum(chunk.count(b"\n") for chunk in decompressed_chunks)
                    if file_info.size
                    else None
                )
            except (EOFError, gzip.BadGzipFile, zlib.error):
                line_count = None
            return reader.finish(), line_count, file_info.mtime_ns // 1000


def _repartition_paths(paths_df: DataFrame, column: str) -> DataFrame:
    """Set an explicit partition count so AQE does not coalesce tiny but costly path rows."""
    return paths_df.repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism, column
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every file in a folder's subfolders, including empty files."""
    uri = files.to_uri(spark, folder)

    def list_entries(
        parents_df: DataFrame, kind: arrow_fs.FileType, recursive: bool
    ) -> DataFrame:
        def list_partition(batches: Batches) -> Batches:
            source = _ExecutorFolder(uri)
            paths = (
                p
                for row in _rows(batches)
                for p in source.list(row["path"], kind, recursive)
            )
            for path_batch in batched(paths, _ROWS_PER_BATCH):
                yield pa.record_batch({"path": list(path_batch)})

        return _repartition_paths(
            parents_df.mapInArrow(list_partition, "path string"), "path"
        )

    # Parallelize the listing across second-level folders, such as the datasets in a bundle.
    root_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    first_level_dirs_df = list_entries(
        root_df, arrow_fs.FileType.Directory, recursive=False
    )
    second_level_dirs_df = list_entries(
        first_level_dirs_df, arrow_fs.FileType.Directory, recursive=False
    )
    first_level_files_df = list_entries(
        first_level_dirs_df, arrow_fs.FileType.File, recursive=False
    )
    return first_level_files_df.union(
        list_entries(second_level_dirs_df, arrow_fs.FileType.File, recursive=True)
    )


def compute_file_metadata(paths_df: DataFrame, folder: str) -> DataFrame:
    """Compute each file's ``sha256``, UTC ``modified_at`` and, for valid gzip files, ``lines``."""
    uri = files.to_uri(paths_df.sparkSession, folder)
    column_types = {
        "sha256": pa.string(),
        "lines": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }

    def compute_partition_metadata(batches: Batches) -> Batches:
        source = _ExecutorFolder(uri)
        for batch in batches:
            column_values = zip(*map(source.measure, batch["path"].to_pylist()))
            columns = map(pa.array, column_values, column_types.values())
            yield pa.record_batch([batch["path"], *columns], ["path", *column_types])

    schema = "path string, sha256 string, lines bigint, modified_at timestamp_ntz"
    return _repartition_paths(paths_df.select("path"), "path").mapInArrow(
        compute_partition_metadata, schema
    )


def read_lines(paths_df: DataFrame, folder: str) -> DataFrame:
    """Read UTF-8 text files into one row per ``line``, with the line terminator removed."""
    uri = files.to_uri(paths_df.sparkSession, folder)

    def read_partition(batches: Batches) -> Batches:
        source = _ExecutorFolder(uri)
        for row in _rows(batches):
            with io.TextIOWrapper(
                source.open(row["path"]), "utf-8", "replace"
            ) as text_stream:
                for line_batch in batched(text_stream, _ROWS_PER_BATCH):
                    lines = [line.removesuffix("\n") for line in line_batch]
                    yield pa.record_batch(
                        {"path": [row["path"]] * len(lines), "line": lines}
                    )

    return _repartition_paths(paths_df.select("path"), "path").mapInArrow(
        read_partition, "path string, line string"
    )


def copy_files(paths_df: DataFrame, source_folder: str, target_folder: str) -> int:
    """Copy each ``path`` unchanged to its ``target`` and return the file count. Idempotent."""
    source_uri = files.to_uri(paths_df.sparkSession, source_folder)
    target_uri = files.to_uri(paths_df.sparkSession, target_folder)

    def copy_partition(batches: Batches) -> Batches:
        source = _ExecutorFolder(source_uri)
        target = _ExecutorFolder(target_uri)
        for batch in batches:
            for row in batch.to_pylist():
                with source.open(row["path"]) as stream:
                    target.write(row["target"], _iter_chunks(stream))
            yield batch.select(["path"])

    repartitioned_df = _repartition_paths(paths_df.select("path", "target"), "path")
    return repartitioned_df.mapInArrow(copy_partition, "path string").count()


def write_files(payloads_df: DataFrame, folder: str) -> int:
    """Write each ``payload`` to its ``path`` and return the file count. Idempotent."""
    files.make_folder(payloads_df.sparkSession, folder)
    uri = files.to_uri(payloads_df.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        target = _ExecutorFolder(uri)
        for batch in batches:
            for path, payload in zip(batch["path"], batch["payload"]):
                target.write(path.as_py(), [payload.as_buffer()])
            yield batch.select(["path"])

    return (
        payloads_df.select("path", "payload")
        .mapInArrow(write_partition, "path string")
        .count()
    )
