"""Helpers for reading file streams and writing them to foreachBatch sinks."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from freshet.sources import files
from freshet.sources.datasets import SCHEMAS
from freshet.sources.workspace import scratch_scope

Sink = Callable[[DataFrame, int], object]


def watch_files(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that discovers files recursively and processes each one once.

    Files are tracked by path only. Files with old modification times are still processed, and a
    stream can resume from its checkpoint against a different folder.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_inbox_stream(
    spark: SparkSession, inbox: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from an inbox folder using an archive table's declared schema."""
    return watch_files(spark, SCHEMAS[table_name], files_per_batch).parquet(inbox)


def copy_to_inbox(df: DataFrame, inbox: str, num_batches: int) -> None:
    """Copy a table to an inbox, range-partitioned by arrival time.

    Rows are written unchanged, in enough files for ``num_batches`` micro-batches. A completed
    copy is never rewritten, so a restarted stream sees the same files.
    """
    spark = df.sparkSession
    if not files.exists(spark, f"{inbox}/_SUCCESS"):
        timestamp_columns = [
            name for name, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        num_files = num_batches * spark.sparkContext.defaultParallelism
        partitioned_df = df.repartitionByRange(
            num_files, *timestamp_columns, spark_partition_id()
        )
        partitioned_df.write.mode("overwrite").parquet(inbox)


def read_backfill_stream(
    spark: SparkSession, folder: str, table_name: str, num_batches: int
) -> DataFrame:
    """Stream a folder's existing files as a backfill of at most ``num_batches`` micro-batches."""
    files_per_batch = math.ceil(
        files.list_data_files(spark, folder).count() / num_batches
    )
    return read_inbox_stream(spark, folder, table_name, files_per_batch)


def start(
    stream_df: DataFrame,
    sink: Sink,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes each micro-batch to ``sink``.

    Triggers every ``trigger_interval`` (e.g. ``"1 minute"``), or uses ``availableNow`` by default.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            sink(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).start()


def get_checkpoint_path(spark: SparkSession, root: str) -> str:
    """Return the checkpoint path for the stream writing to ``root``, creating it on first use.

    Sinks identify batches by ID. A new checkpoint would restart IDs at 0 and its batches would be
    treated as already processed, so a lost checkpoint raises ``FileNotFoundError``.
    """
    checkpoint_path = f"{root}/checkpoint"
    marker_path = f"{root}/_started"
    if not files.exists(spark, marker_path):
        files.make_folder(spark, checkpoint_path)
        files.write_text(spark, marker_path, "")
    elif not files.exists(spark, checkpoint_path):
        raise FileNotFoundError(
            f"{root} has lost its checkpoint; start again in a new folder"
        )
    return checkpoint_path


def run_available_now(stream_df: DataFrame, sink: Sink, checkpoint_path: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    start(stream_df, sink, checkpoint_path).awaitTermination()
