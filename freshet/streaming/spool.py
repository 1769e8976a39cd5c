"""Ingest spool files, each a single JSON document written by a collector, into the raw lake."""

import logging
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    format_string,
    from_json,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_extract,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

from freshet.concurrency import run_in_parallel
from freshet.functions.json_text import (
    field,
    is_whole_object,
    parse_object_fields,
    decode_utf8,
)
from freshet.functions.values import prevent_filter_pushdown, null_to_zero
from freshet.operators.tables import union_by_name
from freshet.sources import files
from freshet.sources.datasets import JSON_KEYS, Dataset
from freshet.sources.lake import LAKE_DATASETS, RawLake, folder_columns
from freshet.streaming.deliveries import watch_files

logger = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LOG_SCHEMA = """
    run_id string, dataset string, files bigint, unreadable bigint, lines bigint, bytes_in bigint,
    bytes_out bigint, batch bigint
"""
# Each lake line is a JSON item with its 1-based position inserted as the first key.
_LINE_PREFIX = '{"item_no":'
_LINE_PATTERN = r'(?s)\A\{"item_no":(\d+),?(.*)\z'


def _build_path_pattern(dataset: Dataset) -> str:
    """Build a regex matching the dataset's completed files; groups capture the partition values."""
    series_pattern = "([^_/]+)_" * len(dataset.series)
    return rf"\A{dataset.name}/{series_pattern}(\d{{4}})\.json\z"


def read_spool_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    modified_times_df: DataFrame | None = None,
) -> DataFrame:
    """Stream the completed files in a spool folder as rows of relative ``path`` and ``content``.

    ``modified_at`` is the file's modification time, or is looked up by path in
    ``modified_times_df`` when that is given.
    """
    reader = watch_files(spark, _FILE_SCHEMA, files_per_batch).option(
        "pathGlobFilter", "*.json"
    )
    files_df = reader.load(folder, "binaryFile").select(
        substr("path", lit(len(files.qualify_path(spark, folder)) + 2)).alias("path"),
        "content",
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
    if modified_times_df is not None:
        files_df = files_df.drop("modified_at").join(modified_times_df, "path", "left")
    return files_df.filter(
        col("path").rlike("|".join(map(_build_path_pattern, LAKE_DATASETS)))
    )


def _format_lake_line(item: Column, index: Column) -> Column:
    members = (
        when(item == "{}", "}")
        .when(item.startswith("{"), concat(lit(","), substr(item, lit(2))))
        .otherwise(concat(lit(',"value":'), coalesce(item, lit("null")), lit("}")))
    )
    return concat(lit(_LINE_PREFIX), (index + 1).cast("string"), members)


def _parse_lake_lines(text: Column) -> Column:
    """Return one line per item, or null unless ``text`` is a complete object with an items array."""
    # Variants preserve any item type as JSON but reject duplicate keys, so fall back to strings.
    variant_items = from_json(text, "items array<variant>")["items"]
    string_items = from_json(text, "items array<string>")["items"]
    items = coalesce(transform(variant_items, lambda item: to_json(item)), string_items)
    return when(is_whole_object(text), transform(items, _format_lake_line))


class SpoolSink:
    """Writes spool files to ``lake``, quarantines unreadable files and logs per-batch metrics.

    Each file has its own lake partition, and each batch its own quarantine and log partitions.
    Writes overwrite only those partitions, so retrying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.lake = RawLake(spark, f"{root}/lake")
        self.run_id = uuid.uuid4().hex
        files.make_folder(spark, f"{root}/log")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = col("lines")
        documents_df = (
            batch_df.withColumn("text", decode_utf8(col("content")))
            .withColumn("lines", _parse_lake_lines(col("text")))
            .select(
                "path",
                substring_index("path", "/", 1).alias("dataset"),
                length("content").alias("bytes_in"),
                "modified_at",
                lines,
                when(lines.isNull(), col("content")).alias("content"),
            )
            .persist()
        )
        try:
            self._store(documents_df, batch_id)
        finally:
            documents_df.unpersist()

    def _store(self, documents_df: DataFrame, batch_id: int) -> None:
        metrics_df = self._figures(documents_df)
        metrics_by_dataset = {row["dataset"]: row for row in metrics_df.collect()}
        write_tasks = {
            dataset.name: partial(self._write_lines, dataset, documents_df)
            for dataset in LAKE_DATASETS
            if dataset.name in metrics_by_dataset
        }
        if any(row["unreadable"] for row in metrics_by_dataset.values()):
            quarantine_writer = (
                documents_df.filter("lines IS NULL").select("path", "content").write
            )
            quarantine_path = f"{self.root}/unreadable/batch={batch_id}"
            write_tasks["unreadable"] = lambda: quarantine_writer.parquet(
                quarantine_path, mode="overwrite"
            )
        run_in_parallel(self.spark, write_tasks)
        metrics_df.write.json(f"{self.root}/log/batch={batch_id}", mode="overwrite")
        logger.info("spool batch %d: %s", batch_id, list(metrics_by_dataset.values()))

    def _figures(self, documents_df: DataFrame) -> DataFrame:
        bytes_written = aggregate(
            "lines",
            lit(0).cast("bigint"),
            lambda acc, line: acc + octet_length(line) + 1,
        )
        is_readable = col("lines").isNotNull()
        return documents_df.groupBy(lit(self.run_id).alias("run_id"), "dataset").agg(
            count("*").alias("files"),
            count_if(~is_readable).alias("unreadable"),
            null_to_zero(F.sum(array_size("lines"))).alias("lines"),
            F.sum("bytes_in").alias("bytes_in"),
            null_to_zero(F.sum(bytes_written)).alias("bytes_out"),
        )

    def _write_lines(self, dataset: Dataset, documents_df: DataFrame) -> None:
        partition_columns = [
            regexp_extract("path", _build_path_pattern(dataset), group).alias(name)
            for group, name in enumerate(folder_columns(dataset), start=1)
        ]
        valid_df = documents_df.filter(
            (col("dataset") == dataset.name) & isnotnull("lines")
        )
        output_df = valid_df.select(*partition_columns, "lines", "modified_at")
        self.lake.write_lines(dataset, self._one_row_per_line(dataset, output_df))

    def _one_row_per_line(self, dataset: Dataset, documents_df: DataFrame) -> DataFrame:
        return documents_df.withColumn("line", explode("lines"))

    def run_log(self) -> DataFrame:
        """Return the file, line and byte totals for each run."""
        log_df = self.spark.read.schema(_LOG_SCHEMA).json(f"{self.root}/log")
        metric_columns = ("files", "unreadable", "lines", "bytes_in", "bytes_out")
        return log_df.groupBy("run_id").agg(
            *(F.sum(name).alias(name) for name in metric_columns)
        )

    def items(self) -> DataFrame:
        """Read every item in the lake with its partition values and source ``path``."""
        return union_by_name(self._items(dataset) for dataset in LAKE_DATASETS)

    def _items(self, dataset: Dataset) -> DataFrame:
        partition_columns = folder_columns(dataset)
        item_json = concat(lit("{"), regexp_extract("line", _LINE_PATTERN, 2))
        lines_df = self.lake.read_lines(dataset).withColumn(
            "fields", parse_object_fields(col("line"))
        )
        return lines_df.select(
            format_string(
                f"{dataset.name}/%s.json", concat_ws("_", *partition_columns)
            ).alias("path"),
            regexp_extract("line", _LINE_PATTERN, 1).cast("int").alias("item_no"),
            lit(dataset.name).alias("dataset"),
            *partition_columns,
            field(col("fields"), dataset.time_column).alias("time_text"),
            item_json.alias("item_json"),
        )


class RawRowSink(SpoolSink):
    """Writes spool items as raw rows with the dataset's column names and ``fetched_at``.

    A file with no items produces one blank line so that it still overwrites its partition.
    """

    def _one_row_per_line(self, dataset: Dataset, documents_df: DataFrame) -> DataFrame:
        items_df = documents_df.withColumn("item", explode_outer("lines"))
        items_df = items_df.withColumn(
            "fields", prevent_filter_pushdown(parse_object_fields(col("item")))
        )
        row_struct = struct(
            *(
                field(col("fields"), JSON_KEYS.get(name, name)).alias(name)
                for name in (dataset.time_column, *dataset.fields)
            ),
            col("modified_at").cast("string").alias("fetched_at"),
        )
        return items_df.withColumn("line", when(isnotnull("item"), to_json(row_struct)))
