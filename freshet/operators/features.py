"""Feature engineering for inflow forecasts, per dam and hour.

The clean hourly table has a row for every hour, so an offset of n rows is always n hours. The
per-dam windows reuse its partitioning by dam and add no extra shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    lag,
    lead,
    lit,
    month,
    pmod,
    sequence,
)

from freshet.functions import clock
from freshet.functions.values import null_to_false, positive_or_null
from freshet.operators.series import (
    series_window,
    trailing_range_window,
    trailing_rows_window,
    full_series_window,
)
from freshet.operators.tables import alias_columns, union_by_name, get_task_count
from freshet.sources.workspace import materialize

SMOOTHING_HOURS = 3
INFLOW_LAGS = (1, 2, 3, 6, 12)
CHANGE_HOURS = (1, 3)
RAIN_HOURS = (3, 6, 12, 24)
HORIZONS = (3, 6, 12)
WEATHER_RAIN_DAYS = (3, 7, 30)
WEATHER_MEANS = ("temp_c", "humidity", "snow_cm")

INFLOW_FEATURES = (
    "s3",
    *(f"s3_lag{hours}" for hours in INFLOW_LAGS),
    *(f"s3_d{hours}" for hours in CHANGE_HOURS),
)
RAIN_FEATURES = tuple(f"rain_sum{hours}" for hours in RAIN_HOURS)
READING_FEATURES = ("rain_mm", "outflow", "storage_pct")
DAM_FEATURES = (*INFLOW_FEATURES, *RAIN_FEATURES, *READING_FEATURES, "month", "hour")
UPSTREAM_FEATURES = (
    "up_rain",
    *(f"up_rain_sum{hours}" for hours in RAIN_HOURS),
    *(f"up_dlev{hours}" for hours in CHANGE_HOURS),
    "up_flow",
    "up_flow_d3",
)
WEATHER_FEATURES = (*WEATHER_MEANS, *(f"rain_{days}d" for days in WEATHER_RAIN_DAYS))

# The weather aggregation needs extra partitions: each dam-hour has one grid row plus one row per
# station, and averaging them takes two hash tables.
_WEATHER_TASK_FACTOR = 4


def rolling_mean(value: Column, *keys: str) -> Column:
    """Return the mean over the current and previous two hours, ignoring nulls."""
    return avg(value).over(trailing_rows_window(SMOOTHING_HOURS, *keys))


def _change(col_name: str, hours: int) -> Column:
    return col(col_name) - lag(col_name, hours).over(series_window("damcode"))


def _rolling_rain_sums(rain_col: str, prefix: str) -> dict[str, Column]:
    return {
        f"{prefix}{n}": F.sum(rain_col).over(trailing_rows_window(n, "damcode"))
        for n in RAIN_HOURS
    }


def with_inflow_features(
    hourly_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add the smoothed inflow ``s3``, its lags and differences, and the targets ``y<h>``.

    Inflow is derived from storage changes, so it is noisy and sometimes negative; ``s3`` is the
    three-hour rolling mean of the positive readings.
    """
    dam_window = series_window("damcode")
    return hourly_df.withColumn(
        "s3", rolling_mean(positive_or_null("inflow"), "damcode")
    ).withColumns(
        {
            **{f"s3_lag{n}": lag("s3", n).over(dam_window) for n in INFLOW_LAGS},
            **{f"s3_d{n}": _change("s3", n) for n in CHANGE_HOURS},
            **{f"y{n}": lead("s3", n).over(dam_window) for n in horizons},
        }
    )


def with_dam_features(
    hourly_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add calendar features and the inflow and rainfall features from each dam's own readings."""
    calendar_cols = {
        "year": clock.hidx_to_year(),
        "month": month(clock.hidx_to_date()),
        "hour": pmod("hidx", 24),
    }
    rain_sums = _rolling_rain_sums("rain_mm", "rain_sum")
    return with_inflow_features(hourly_df, horizons).withColumns(
        rain_sums | calendar_cols
    )


def with_future_rain(
    hourly_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add ``future_rain<h>``, the observed rainfall over the next h hours."""
    dam_window = series_window("damcode")
    return hourly_df.withColumns(
        {
            f"future_rain{n}": F.sum("rain_mm").over(dam_window.rowsBetween(1, n))
            for n in horizons
        }
    )


def _aggregate_gauge_features(rain_df: DataFrame, level_df: DataFrame) -> DataFrame:
    """Aggregate rain and water level gauge readings to one row per dam and hour."""

    def level_change(hours: int) -> Column:
        lagged_level = F.max("level_m").over(
            series_window("stn").rangeBetween(-hours, -hours)
        )
        return col("level_m") - lagged_level

    level_changes = {f"up_dlev{hours}": level_change(hours) for hours in CHANGE_HOURS}
    readings_df = union_by_name(
        [
            rain_df.select("damcode", "hidx", "rain_mm"),
            level_df.select("damcode", "hidx", "flow", *alias_columns(level_changes)),
        ]
    )
    return readings_df.groupBy("damcode", "hidx").agg(
        avg("rain_mm").alias("up_rain"),
        F.sum(positive_or_null("flow")).alias("up_flow"),
        *(avg(name).alias(name) for name in level_changes),
        lit(True).alias("gauged"),
    )


def with_upstream_features(
    hourly_df: DataFrame,
    rain_df: DataFrame,
    level_df: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add upstream gauge features and a ``gauged`` flag for dams that have any gauges.

    If ``hourly_df`` is already partitioned by dam into ``num_partitions``, only the gauge features
    are shuffled.
    """
    # A union and a per-dam window avoid the shuffle that a join on dam and hour would need.
    # A gauge reading outside the dam's period of record still marks the dam as gauged.
    gauge_df = _aggregate_gauge_features(rain_df, level_df)
    if num_partitions:
        gauge_df = gauge_df.repartition(num_partitions, "damcode")
    unioned_df = union_by_name([hourly_df.withColumn("in_record", lit(True)), gauge_df])
    same_hour_window = series_window("damcode").rangeBetween(0, 0)
    gauge_cols = gauge_df.drop("damcode", "hidx", "gauged").columns
    enriched_df = unioned_df.withColumns(
        {
            **{name: F.max(name).over(same_hour_window) for name in gauge_cols},
            "gauged": null_to_false(
                F.max("gauged").over(full_series_window("damcode"))
            ),
        }
    )
    derived_cols = {
        **_rolling_rain_sums("up_rain", "up_rain_sum"),
        "up_flow_d3": _change("up_flow", 3),
    }
    return enriched_df.filter("in_record").drop("in_record").withColumns(derived_cols)


def get_record_spans(readings_df: DataFrame) -> DataFrame:
    """Return each dam's period of record as ``first_hidx`` and ``last_hidx``."""
    return readings_df.groupBy("damcode").agg(
        F.min("hidx").alias("first_hidx"), F.max("hidx").alias("last_hidx")
    )


def build_weather_features(
    spans_df: DataFrame, links_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Build station-averaged weather features for every hour in each linked dam's period of record.

    ``spans_df`` comes from ``get_record_spans``; ``links_df`` maps each dam to a few stations.
    """
    stations_df = links_df.groupBy("damcode").agg(
        collect_list("stnid").alias("stations")
    )
    dams_df = materialize(spans_df.join(stations_df, "damcode")).repartition(
        get_task_count(spans_df), "damcode"
    )
    start_hidx = col("first_hidx") - 24 * max(WEATHER_RAIN_DAYS) + 1
    end_hidx = col("last_hidx")
    grid_df = dams_df.withColumn("hidx", explode(sequence(start_hidx, end_hidx)))

    def to_day_index(hidx: Column) -> Column:
        return floor(hidx / 24)

    # Include the day in the join key to avoid skew from stations linked to many dams.
    readings_df = (
        dams_df.withColumn(
            "day", explode(sequence(to_day_index(start_hidx), to_day_index(end_hidx)))
        )
        .withColumn("stn", explode("stations"))
        .join(
            weather_df.withColumn("day", to_day_index(col("hidx"))).hint("merge"),
            ["stn", "day"],
        )
        .filter(col("hidx").between(start_hidx, end_hidx))
        .withColumn("reported", lit(True))
    )
    hourly_means_df = (
        union_by_name([grid_df, readings_df])
        .repartition(_WEATHER_TASK_FACTOR * get_task_count(spans_df), "damcode")
        .groupBy("damcode", "first_hidx", "hidx")
        .agg(
            count("reported").cast("int").alias("n_stations"),
            *(avg(name).alias(name) for name in (*WEATHER_MEANS, "rain_mm")),
        )
    )
    # Compute each n-day sum from the n 24-hour sums that end at the same hour of day. This takes
    # 24 + n additions instead of 24 * n and avoids the precision loss of subtracting running totals.
    daily_rain_df = hourly_means_df.withColumns(
        {
            "day_rain": F.sum("rain_mm").over(trailing_rows_window(24, "damcode")),
            "hour": pmod("hidx", 24),
        }
    )
    hour_of_day_window = series_window("damcode", "hour")
    rain_sums = {
        f"rain_{n}d": F.sum("day_rain").over(hour_of_day_window.rowsBetween(1 - n, 0))
        for n in WEATHER_RAIN_DAYS
    }
    in_record_df = daily_rain_df.withColumns(rain_sums).filter("hidx >= first_hidx")
    return in_record_df.select("damcode", "hidx", "n_stations", *WEATHER_FEATURES)


def with_rolling_rain_sums(rain_df: DataFrame) -> DataFrame:
    """Add per-gauge rolling rainfall sums over 3 to 24 hours and the 24-hour reading count."""
    rain_sums = {
        f"rain_sum{n}": F.sum("rain_mm").over(trailing_range_window(n, "stn"))
        for n in RAIN_HOURS
    }
    reading_count = count("rain_mm").over(trailing_range_window(24, "stn"))
    return rain_df.withColumns({**rain_sums, "n_readings_24": reading_count})
