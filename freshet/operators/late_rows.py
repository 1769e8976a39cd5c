"""Upsert late-arriving readings into the stored clean hourly table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, struct, when

from freshet.functions.values import null_to_false
from freshet.operators import cleaning
from freshet.operators.series import series_window, full_series_window
from freshet.operators.tables import union_by_name
from freshet.sources import files
from freshet.sources.partitioned import YearPartitionedTable
from freshet.sources.workspace import materialize

_MERGE_KEYS = ["damcode", "hidx"]


class DownloadLedger:
    """Tracks the downloads already merged into a clean table, by fetch time and row count.

    The ledger is stored in the table's directory, so rebuilding the table resets it.
    """

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self.spark = spark
        self._path = f"{table_path}/_merges/downloads"

    @staticmethod
    def downloads_of(raw_df: DataFrame) -> DataFrame:
        """Count raw rows per download. This reads only ``fetched_at`` and does no parsing."""
        return raw_df.groupBy("fetched_at").agg(count("*").alias("n_rows"))

    def news(self, raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the downloads that are new or whose row count changed, and their raw rows."""
        files.make_folder(self.spark, self._path)
        downloads_df = self.downloads_of(raw_df)
        ledger_df = self.spark.read.schema(downloads_df.schema).parquet(self._path)
        new_downloads_df = materialize(
            downloads_df.join(ledger_df, downloads_df.columns, "left_anti")
        )
        min_fetched_at = new_downloads_df.agg(
            F.min("fetched_at").cast("string")
        ).first()[0]
        recent_df = raw_df.filter(
            col("fetched_at") >= lit(min_fetched_at).cast("timestamp_ntz")
        )
        return new_downloads_df, recent_df.join(
            new_downloads_df, "fetched_at", "left_semi"
        )

    def add(self, downloads_df: DataFrame) -> None:
        """Record downloads after they are merged. The merge is idempotent, so a retry is safe."""
        downloads_df.write.parquet(self._path, mode="append")


def merge_hourly_readings(existing_df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Merge in late readings and return one clean row per dam and hour, with its ``merge_action``.

    One reading can change a dam's spike threshold or period of record, so each dam is fully
    recomputed. Rows from ``existing_df`` substitute for the original raw rows, and their values are
    carried through for change detection. The whole merge takes one shuffle.
    """
    row_values = struct(*existing_df.drop(*_MERGE_KEYS).columns)
    old_values = col("old_values")
    unioned_df = union_by_name(
        [cleaning.filter_observed_hours(existing_df), late_df]
    ).repartition("damcode")
    is_existing = col("is_gap").isNotNull()
    existing_values = first(when(is_existing, row_values), ignorenulls=True)
    same_hour_values = existing_values.over(series_window("damcode").rangeBetween(0, 0))
    readings_df = unioned_df.select(
        *cleaning.DAM_READING_COLUMNS, same_hour_values.alias("old_values")
    )
    merged_df = cleaning.build_dam_hourly_grid(
        cleaning.best_dam_readings(readings_df), kept=["old_values"]
    )

    existing_hidx = when(old_values.isNotNull(), col("hidx"))
    dam_window = full_series_window("damcode")
    first_hidx = F.min(existing_hidx).over(dam_window)
    last_hidx = F.max(existing_hidx).over(dam_window)
    merge_action = (
        when(~null_to_false(col("hidx").between(first_hidx, last_hidx)), "inserted")
        .when(col("is_gap") | old_values.eqNullSafe(row_values), "unchanged")
        .otherwise("updated")
    )
    return merged_df.select(*existing_df.columns, merge_action.alias("merge_action"))


def merge_late_rows(table: YearPartitionedTable, late_df: DataFrame) -> DataFrame:
    """Upsert late-arriving raw rows, rewriting only the year partitions that change.

    Returns the full table after the merge, with each row's ``merge_action``.
    """
    table.recover()
    readings_df = materialize(
        cleaning.best_dam_readings(cleaning.parse_dam_hourly(late_df))
    )
    if readings_df.isEmpty():
        return table.read().withColumn("merge_action", lit("unchanged"))
    affected_dams_df = materialize(readings_df.select("damcode").distinct())
    merged_df = materialize(
        merge_hourly_readings(
            table.read().join(affected_dams_df, "damcode", "left_semi"), readings_df
        )
    )
    changes_df = merged_df.filter("merge_action <> 'unchanged'")
    if changed_years := [
        year for (year,) in changes_df.select("year").distinct().collect()
    ]:
        unaffected_df = table.read(changed_years).join(
            affected_dams_df, "damcode", "left_anti"
        )
        table.replace_years(
            union_by_name(
                [unaffected_df, merged_df.filter(col("year").isin(changed_years))]
            )
        )
    actions_df = materialize(changes_df.select(*_MERGE_KEYS, "merge_action"))
    return (
        table.read()
        .join(actions_df, _MERGE_KEYS, "left")
        .fillna({"merge_action": "unchanged"})
    )
