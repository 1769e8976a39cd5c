"""Crash-safe overwrites of year partitions in a plain Parquet table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from freshet.sources import files
from freshet.sources.warehouse import COMPRESSION


class YearPartitionedTable:
    """A warehouse table partitioned by ``year``, compatible with any Parquet reader.

    New partitions are staged and journalled before they are copied into place. Until the copy
    completes, ``read`` serves those years from staging, so it never returns a partial update.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._staging = f"{path}/_merges/staging"
        self._journal = f"{path}/_merges/journal"

    def exists(self) -> bool:
        """Return whether a write to the table has completed, even an empty one."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given years."""
        df = self._scan(self.path)
        if self._is_publishing():
            names = files.list_names(self.spark, self._staging)
            staged_years = [
                int(name.removeprefix("year="))
                for name in names
                if name.startswith("year=")
            ]
            df = df.filter(~col("year").isin(staged_years)).union(
                self._scan(self._staging)
            )
        return df if years is None else df.filter(col("year").isin(list(years)))

    def replace_years(self, df: DataFrame) -> None:
        """Overwrite the year partitions present in ``df``, which may be derived from this table.

        Call ``recover`` before reading the data that ``df`` is derived from.
        """
        if self._is_publishing():
            raise RuntimeError(f"{self.path} has an unfinished change")
        sorted_df = df.sortWithinPartitions("year", *self.schema.names[:2])
        self._write(sorted_df, self._staging, "static")
        self._note_step()
        self.recover()

    def recover(self) -> None:
        """Finish publishing the staged change, if one is pending."""
        if self._is_publishing():
            self._write(self._scan(self._staging), self.path, "dynamic")
            self._note_step()

    def _steps_done(self) -> int:
        return len(files.list_names(self.spark, self._journal))

    def _note_step(self) -> None:
        files.write_text(self.spark, f"{self._journal}/{self._steps_done()}", "")

    def _is_publishing(self) -> bool:
        """Return whether a change is pending. Each journals two steps: staged and published."""
        return self._steps_done() % 2 == 1

    def _scan(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = (
            df.select(*self.schema.names).write.mode("overwrite").partitionBy("year")
        )
        writer.options(
            partitionOverwriteMode=overwrite_mode, compression=COMPRESSION
        ).parquet(path)
