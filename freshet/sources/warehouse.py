"""Named Parquet tables under a common root folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from freshet.sources import files

COMPRESSION = "zstd"


def cluster_for_write(
    df: DataFrame,
    partition_cols: Sequence[str],
    sort_cols: Sequence[str] = (),
    num_writers: int = 1,
) -> DataFrame:
    """Rebalance and sort so that a write partitioned by ``partition_cols`` makes few, sorted files.

    Each partition is split across ``num_writers`` tasks by a hash of the first sort column.
    Spark adds tasks when a partition exceeds the advisory partition size, so a skewed year or dam
    never ends up in a single task.
    """
    salt = pmod(xxhash64(sort_cols[0]), num_writers) if num_writers > 1 else lit(0)
    rebalanced_df = df.withColumn("_writer", salt).hint(
        "rebalance", *partition_cols, "_writer"
    )
    rebalanced_df = rebalanced_df.drop("_writer")
    return (
        rebalanced_df.sortWithinPartitions(*partition_cols, *sort_cols)
        if partition_cols or sort_cols
        else rebalanced_df
    )


class Warehouse:
    """A folder of tables, also registered in the session catalog if ``database`` is set."""

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = database
        if database:
            self._create_database()

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a table was fully written and has data files."""
        names = files.list_names(self.spark, self.path(name))
        return "_SUCCESS" in names and not all(name.startswith("_") for name in names)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. ``schema`` is required if the table may be empty."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_cols: Sequence[str] = (),
        sort_cols: Sequence[str] = (),
        num_writers: int = 1,
        shuffle: bool = True,
    ) -> DataFrame:
        """Overwrite the whole table and return it as read back from storage.

        Disable ``shuffle`` if ``df`` is already partitioned by series or time: each task then
        writes its own sorted file to each output partition.
        """
        if partition_cols and shuffle:
            df = cluster_for_write(df, partition_cols, sort_cols, num_writers)
        elif partition_cols:
            df = df.sortWithinPartitions(*partition_cols, *sort_cols)
        writer = (
            df.write.format("parquet")
            .mode("overwrite")
            .option("compression", COMPRESSION)
        )
        writer = writer.options(path=self.path(name), partitionOverwriteMode="static")
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        if self.database:
            writer.saveAsTable(f"`{self.database}`.`{name}`")
        else:
            writer.save()
        return self.read(name, df.schema)

    def _create_database(self) -> None:
        location = self.root.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{location}'"
        )
