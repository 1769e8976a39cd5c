"""The archive: a folder with one Parquet file or folder per raw table, reference table and log."""

from pyspark.sql import DataFrame, SparkSession

from freshet.sources import files
from freshet.sources.datasets import DATASETS, SCHEMAS, Dataset

# Below this size per core, Spark creates fewer scan tasks than cores. The upper limit is what one
# scan task may read anyway, so skew from repartitioning a table this small is harmless.
_SMALL_BYTES_PER_CORE = 2 << 20
_MAX_SMALL_BYTES = 128 << 20


class Archive:
    """Read-only access to the tables in an archive folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether a table exists in the archive."""
        return files.exists(self.spark, self.path(name))

    def size(self, name: str) -> int:
        """Return a table's size on disk in bytes."""
        return files.get_total_bytes(self.spark, self.path(name))

    def largest_raw_size(self) -> int:
        """Return the size in bytes of the largest existing raw table, or 0 if there is none."""
        table_names = (dataset.raw_table for dataset in DATASETS)
        return max(map(self.size, filter(self.has, table_names)), default=0)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with a table's schema, as a placeholder for a missing table."""
        return self.spark.read.schema(SCHEMAS[name]).parquet()

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's raw table."""
        return self.table(dataset.raw_table)

    def raw_tables(self) -> dict[Dataset, DataFrame]:
        """Read all raw tables, keyed by dataset."""
        return {dataset: self.raw(dataset) for dataset in DATASETS}

    def raw_on_all_cores(self, dataset: Dataset) -> DataFrame:
        """Read a raw table with enough partitions for CPU-bound per-row processing.

        Raw text compresses so well that a million rows can fit into one scan task. A table too
        small to use every core is repartitioned first; a larger one is not shuffled.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        if self.size(dataset.raw_table) >= min(
            num_cores * _SMALL_BYTES_PER_CORE, _MAX_SMALL_BYTES
        ):
            return self.raw(dataset)
        return self.raw(dataset).repartition(
            num_cores, dataset.time_column, "fetched_at"
        )
