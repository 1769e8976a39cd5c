"""Reservoir profiles: storage curves and threshold levels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    dayofmonth,
    element_at,
    expr,
    greatest,
    lit,
    median,
    month,
    nullif,
    percentile,
    posexplode,
    rank,
    size,
    sort_array,
    when,
)

from freshet.functions import clock
from freshet.functions.values import null_to_false, positive_or_null
from freshet.operators import cleaning
from freshet.operators.curves import MAX_CURVE_POINTS
from freshet.operators.features import rolling_mean, with_inflow_features
from freshet.operators.tables import union_by_name

# A curve has one point per storage bin and requires a minimum number of readings and bins.
CURVE_BINS = 40
MIN_CURVE_PAIRS = 500
MIN_CURVE_BINS = 4
# Floods can exceed the observed range, so extrapolate to this multiple of the last point's storage.
EXTENSION_FACTOR = 1.35
_MIN_STORAGE_STEP = 1e-6

# A dam spec is invalid if the 0.95 level quantile exceeds its design flood level by over 0.5 m.
USUAL_HIGH_QUANTILE = 0.95
SPEC_TOLERANCE_M = 0.5
SURGE_QUANTILE = 0.99
# Start and end of the flood season, encoded as month * 100 + day.
FLOOD_SEASON = (621, 920)

THRESHOLD_COLUMNS = (
    "damcode",
    "damnm",
    "kind",
    "judgeable",
    "basin",
    "river",
    "plan_m",
    "low_m",
    "limit_m",
    "normal_m",
    "crest_m",
    "max_outflow",
)


def reservoir_hours(hourly: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """Add smoothed inflow and release to hourly dam data, and remove level and storage spikes."""
    release = rolling_mean(col("outflow"), "damcode")
    smoothed = with_inflow_features(hourly).withColumn("release_now", release)
    return cleaning.remove_band_spikes(smoothed, limits).select(
        "damcode",
        "hidx",
        "is_gap",
        "inflow",
        "outflow",
        "rain_mm",
        "level_m",
        "storage",
        "storage_pct",
        "s3",
        "s3_d3",
        "release_now",
        "level_spike",
        "storage_spike",
    )


def _with_storage_bin(readings: DataFrame, bins: int) -> DataFrame:
    """Add an equal-frequency storage ``bin`` to each reading, dropping dams with too few readings.

    Bin j ends at the j/bins quantile, at index j(n - 1)/bins of the sorted storage values. A value
    exceeds that edge if and only if the count of smaller values exceeds the index, so bins are
    computed from ranks in integer arithmetic, without comparing interpolated edges. Values tied
    for the minimum go into the first bin whose upper edge is above the minimum.
    """
    storage_window = Window.partitionBy("damcode").orderBy("storage")
    full_window = storage_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = readings.withColumns(
        {
            "smaller": rank().over(storage_window).cast("bigint") - 1,
            "up_to": count("*").over(storage_window),
            "n": count("*").over(full_window),
        }
    )
    min_value_bin = expr(f"{bins} * (up_to - 1) div (n - 1) + 1")
    rank_bin = expr(f"({bins} * smaller + n - 2) div (n - 1)")
    return ranked.filter(col("n") >= MIN_CURVE_PAIRS).withColumn(
        "bin", when(col("smaller") == 0, min_value_bin).otherwise(rank_bin)
    )


def fit_storage_curves(
    hours: DataFrame, days: DataFrame, bins: int = CURVE_BINS
) -> DataFrame:
    """Fit a non-decreasing curve per dam, as the arrays ``curve_storage`` and ``curve_level``."""
    if not MIN_CURVE_BINS <= bins < MAX_CURVE_POINTS:
        raise ValueError(
            f"bins must be from {MIN_CURVE_BINS} to {MAX_CURVE_POINTS - 1}"
        )
    readings = union_by_name(
        df.select("damcode", "storage", "level_m") for df in (hours, days)
    )
    points = (
        _with_storage_bin(readings.filter("storage > 0 AND level_m > 0"), bins)
        .groupBy("damcode", "bin")
        .agg(median("storage").alias("storage"), median("level_m").alias("level_m"))
        .withColumn(
            "level_m",
            F.max("level_m").over(Window.partitionBy("damcode").orderBy("bin")),
        )
    )
    # Both coordinates are monotonic across bins, so the arrays stay aligned when sorted separately.
    curves = points.groupBy("damcode").agg(
        sort_array(collect_list("storage")).alias("storages"),
        sort_array(collect_list("level_m")).alias("levels"),
    )

    def last_element(array_col: str) -> Column:
        return element_at(array_col, -1)

    def tail_delta(array_col: str) -> Column:
        return last_element(array_col) - element_at(array_col, -MIN_CURVE_BINS)

    slope = tail_delta("levels") / greatest(
        tail_delta("storages"), lit(_MIN_STORAGE_STEP)
    )
    extrapolated_storage = EXTENSION_FACTOR * last_element("storages")
    extrapolated_level = last_element("levels") + slope * (
        extrapolated_storage - last_element("storages")
    )
    return curves.filter(size("storages") >= MIN_CURVE_BINS).select(
        "damcode",
        array_append("storages", extrapolated_storage).alias("curve_storage"),
        array_append("levels", extrapolated_level).alias("curve_level"),
    )


def explode_curve_points(curves: DataFrame) -> DataFrame:
    """Explode the curve arrays into one row per point."""
    points = curves.select("*", posexplode("curve_storage").alias("index", "storage"))
    point_no = col("index") + 1
    return points.select(
        "damcode",
        point_no.alias("point_no"),
        "storage",
        element_at("curve_level", point_no).alias("level_m"),
        (point_no == size("curve_level")).alias("is_extension"),
    )


def build_dam_profiles(
    directory: DataFrame, curves: DataFrame, hours: DataFrame, days: DataFrame
) -> DataFrame:
    """Return thresholds, curve and surge inflow for each dam whose spec agrees with its readings.

    Specs use 0 as a sentinel for levels that do not apply, so a guide level is only valid if it is
    above the lowest level and at or below the design flood level.
    """
    hourly_stats = hours.groupBy("damcode").agg(
        percentile("level_m", USUAL_HIGH_QUANTILE).alias("usual_high_m"),
        percentile(positive_or_null("inflow"), SURGE_QUANTILE).alias("surge_inflow"),
        F.max("outflow").alias("hourly_outflow"),
    )
    daily_stats = days.groupBy("damcode").agg(F.max("outflow").alias("daily_outflow"))
    observed_stats = hourly_stats.join(daily_stats, "damcode", "left")
    joined = directory.join(curves, "damcode").join(observed_stats, "damcode")

    plan_level = col("plan_m")
    low_level = coalesce(nullif("low_m", lit(0.0)), col("curve_level")[0])
    valid_guide_levels = {
        name: when((col(name) > low_level) & (col(name) <= plan_level), col(name))
        for name in ("limit_m", "normal_m")
    }
    is_spec_valid = plan_level.isNotNull() & ~null_to_false(
        col("usual_high_m") > plan_level + SPEC_TOLERANCE_M
    )
    max_outflow = greatest("hourly_outflow", "daily_outflow")
    return (
        joined.filter(is_spec_valid)
        .withColumns(
            {**valid_guide_levels, "low_m": low_level, "max_outflow": max_outflow}
        )
        .select(*THRESHOLD_COLUMNS, "surge_inflow", "curve_storage", "curve_level")
    )


def with_guide_level(hours: DataFrame) -> DataFrame:
    """Add the seasonal level operators aim to stay below (``guide_m``) and its ``guide_kind``."""
    date = clock.hidx_to_date()
    is_flood_season = (month(date) * 100 + dayofmonth(date)).between(*FLOOD_SEASON)
    seasonal_limit = when(is_flood_season, col("limit_m"))
    guide_kind = (
        when(seasonal_limit.isNotNull(), "limit")
        .when(col("normal_m").isNotNull(), "normal")
        .otherwise("plan")
    )
    return hours.withColumns(
        {
            "guide_m": coalesce(seasonal_limit, "normal_m", "plan_m"),
            "guide_kind": guide_kind,
        }
    )


def hot_hours(hours: DataFrame, profiles: DataFrame) -> DataFrame:
    """Flag observed hours of profiled dams that reach the surge inflow or the guide level."""
    profiled = with_guide_level(
        cleaning.filter_observed_hours(hours).join(profiles, "damcode")
    )
    is_surging = null_to_false(col("inflow") >= col("surge_inflow"))
    return profiled.select(
        "damcode",
        "hidx",
        "river",
        "guide_m",
        "guide_kind",
        is_surging.alias("surging"),
        (is_surging | null_to_false(col("level_m") >= col("guide_m"))).alias("hot"),
    )
