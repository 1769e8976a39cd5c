"""Hourly time series tables from which a batch reads only the days around its incoming records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
)

from freshet.functions import clock
from freshet.functions.values import null_to_false
from freshet.operators.tables import union_by_name
from freshet.sources.layered import LayeredTable, Transform

_EPOCH_DAY = date.fromisoformat(clock.EPOCH).toordinal()


def open_daily_table(
    spark: SparkSession, root: str, schema: str, series: str, merge_fn: Transform
) -> LayeredTable:
    """Open a table partitioned by year and sorted by day. Rows need the ``with_day`` columns."""
    return LayeredTable(
        spark, root, f"{schema}, day int, year int", merge_fn, ["year"], ["day", series]
    )


def with_day(df: DataFrame, hidx_col: str = "hidx") -> DataFrame:
    """Add ``day`` and ``year`` columns derived from an hour index."""
    day = floor(col(hidx_col) / 24).cast("int")
    return df.withColumns({"day": day, "year": clock.hidx_to_year(hidx_col)})


def _day_to_year(day: int) -> int:
    """Return the year of a day index, allowing for hour 24 of ``date.max`` overflowing by a day."""
    ordinal = max(_EPOCH_DAY + day, 1)
    return (
        date.fromordinal(ordinal).year
        if ordinal <= date.max.toordinal()
        else date.max.year + 1
    )


class ArrivalWindow:
    """The days within ``reach`` days of each series' incoming records.

    The distinct days are collected to the driver; their number is bounded by the calendar.
    """

    def __init__(self, incoming_df: DataFrame, series: str, reach: int) -> None:
        self._arrivals = incoming_df
        self._series = series
        self._reach = reach
        incoming_days = incoming_df.select("day").distinct().collect()
        self._days = {
            day + offset
            for (day,) in incoming_days
            for offset in range(-reach, reach + 1)
        }

    def cut(self, df: DataFrame) -> DataFrame:
        """Filter a daily table's rows to this window and repartition them by series.

        Adds ``distance``, the number of days to the nearest incoming record, and ``arrived_hours``,
        a bitmask of the hours in the row's day that have an incoming record.
        """
        day_offset = explode(sequence(lit(-self._reach), lit(self._reach)))
        window_days_df = (
            self._arrivals.filter(isnotnull(self._series))
            .groupBy(self._series, "day")
            .agg(expr("bit_or(shiftleft(1, pmod(hidx, 24))) AS hours"))
            .withColumn("step", day_offset)
            .groupBy(self._series, (col("day") + col("step")).alias("day"))
            .agg(
                F.min(F.abs("step")).alias("distance"),
                F.max(when(col("step") == 0, col("hours"))).alias("arrived_hours"),
            )
        )
        for column, values in {
            "year": set(map(_day_to_year, self._days)),
            "day": self._days,
        }.items():
            df = df.filter(
                f"{column} IN ({', '.join(map(str, sorted(values))) or 'null'})"
            )
        # A union and window need only the partitioning by series, which later steps reuse. A join
        # would shuffle by day first.
        unioned_df = union_by_name(
            [df.withColumn("is_stored", lit(True)), window_days_df]
        )
        series_day_window = Window.partitionBy(self._series, "day")
        arrival_cols = {
            name: F.max(name).over(series_day_window)
            for name in ("distance", "arrived_hours")
        }
        annotated_df = unioned_df.repartition(self._series).withColumns(arrival_cols)
        return annotated_df.filter("is_stored AND distance IS NOT NULL").drop(
            "is_stored"
        )

    def readings(self, table: LayeredTable) -> DataFrame:
        """Read the stored readings in this window, flagging hours in the batch as ``arrived``."""
        has_arrived = null_to_false(bit_get("arrived_hours", pmod("hidx", 24)) == 1)
        return (
            table.read(self.cut)
            .withColumn("arrived", has_arrived)
            .drop("arrived_hours")
        )
