"""Streaming sinks for gauge readings: the river level table and rolling rainfall sums."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, min_by, struct

from freshet.operators import cleaning, features
from freshet.operators.series import trailing_range_window, convert_hour_indexes
from freshet.operators.sites import find_test_gauges
from freshet.sources.layered import keep_latest_by
from freshet.sources.workspace import materialize
from freshet.streaming.days import ArrivalWindow, open_daily_table, with_day

_LEVELS_SCHEMA = """
    stn string, hidx int, damcode string, fetched_at timestamp_ntz, level_m double, flow double,
    fix_hour24 boolean, fix_comma boolean, first_fetched_at timestamp_ntz, n_received bigint
"""
_RAIN_SCHEMA = """
    stn string, hidx int, damcode string, fetched_at timestamp_ntz, rain_mm double, cum_mm double,
    fix_hour24 boolean, fix_comma boolean
"""
_SUMS_SCHEMA = """
    stn string, ts timestamp_ntz, rain_sum3 double, rain_sum6 double, rain_sum12 double,
    rain_sum24 double, n_readings_24 bigint, batch bigint
"""


class _GaugeSink:
    """Base sink that parses raw rows for one gauge type and filters out test gauges."""

    def __init__(self, catalog: DataFrame, kind: str) -> None:
        self.kind = kind
        self.trials = materialize(find_test_gauges(catalog, kind))

    def _arrivals(self, raw_df: DataFrame) -> DataFrame:
        parsed_df = cleaning.parse_gauge_hourly(raw_df, self.kind)
        return with_day(parsed_df.join(self.trials, "stn", "left_anti"))


class LevelSink(_GaugeSink):
    """Upserts one deduplicated reading per river gauge and hour, with a count of rows received."""

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame) -> None:
        super().__init__(catalog, "level")
        self.table = open_daily_table(
            spark, f"{root}/levels", _LEVELS_SCHEMA, "stn", self._combine
        )

    def __call__(self, raw_df: DataFrame, batch_id: int) -> None:
        audit_columns = {
            "first_fetched_at": col("fetched_at"),
            "n_received": lit(1).cast("bigint"),
        }
        self.table.append(
            batch_id, lambda: self._arrivals(raw_df).withColumns(audit_columns)
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        group_keys = ["stn", "hidx", "day", "year"]
        audit_aggs = (
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.sum("n_received").alias("n_received"),
        )
        latest_reading = F.max(
            struct(*cleaning.gauge_tiebreak_columns(self.kind))
        ).alias("reading")
        per_dam_df = df.groupBy(*group_keys, "damcode").agg(latest_reading, *audit_aggs)
        per_hour_df = per_dam_df.groupBy(*group_keys).agg(
            F.min("damcode").alias("damcode"),
            min_by("reading", "damcode").alias("reading"),
            *audit_aggs,
        )
        return per_hour_df.select("*", "reading.*").drop("reading")


class RainSumSink(_GaugeSink):
    """Maintains rolling rainfall sums per gauge, recomputing windows that contain new readings."""

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame) -> None:
        super().__init__(catalog, "rain")
        self._best = partial(cleaning.best_gauge_readings, kind=self.kind)
        self.readings = open_daily_table(
            spark, f"{root}/readings", _RAIN_SCHEMA, "stn", self._best
        )
        self.table = open_daily_table(
            spark, f"{root}/sums", _SUMS_SCHEMA, "stn", keep_latest_by("stn", "ts")
        )

    def __call__(self, raw_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(self._best(self._arrivals(raw_df)))
        self.readings.append(batch_id, lambda: updates_df, resolved=True)
        self.table.append(
            batch_id, lambda: self._sums(updates_df, batch_id), resolved=True
        )

    def _sums(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        hourly_df = ArrivalWindow(updates_df, "stn", reach=1).readings(self.readings)
        is_stale = bool_or("arrived").over(
            trailing_range_window(max(features.RAIN_HOURS), "stn")
        )
        sums_df = features.with_rolling_rain_sums(hourly_df).withColumn(
            "is_stale", is_stale
        )
        return convert_hour_indexes(sums_df.filter("is_stale")).withColumn(
            "batch", lit(batch_id)
        )
