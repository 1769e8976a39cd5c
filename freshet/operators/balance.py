"""Project a reservoir's water balance over the next twelve hours.

Once a dam's current state is joined to its profile and an inflow forecast, its projected levels,
flood status and safe release are all computed within that row.

The level-storage curve gives a dam's typical level for a storage, which differs slightly from the
current reading. It is therefore only used for differences, offset to match the current state.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, greatest, isnotnull, least, when

from freshet.functions.paths import (
    array_sql,
    first_matching_hour_sql,
    interpolate_hourly_sql,
    cumulative_sums_sql,
)
from freshet.functions.values import clamp, prevent_filter_pushdown, null_to_false
from freshet.operators.curves import Curve
from freshet.operators.reservoirs import with_guide_level

LOOKAHEAD_HOURS = 12
FORECAST_HOURS = (3, 6, 9, 12)
DRAIN_HOURS = 24
SECONDS_PER_HOUR = 3600
# Storage change, in million cubic meters, from a flow of one cubic meter per second for one hour.
STORAGE_PER_FLOW_HOUR = 0.0036
# Absolute tolerance for comparing levels and flows.
TOLERANCE = 1e-9

STATE_COLUMNS = ("level_m", "storage", "release_now")

_HOURS = range(LOOKAHEAD_HOURS)
_LEVEL_BY_STORAGE = Curve("curve_storage", "curve_level")
_STORAGE_BY_LEVEL = Curve("curve_level", "curve_storage", slack=TOLERANCE)

# Maps each horizon in FORECAST_HOURS to a SQL expression for the predicted inflow.
Forecast = Mapping[int, str]

# Linear extrapolation of the smoothed inflow's three-hour trend, floored at zero.
TREND_FORECAST: Forecast = {
    hours: f"if(s3_d3 IS NULL, null, greatest(0, s3 + s3_d3 * {hours} / 3))"
    for hours in FORECAST_HOURS
}
# Predictions in wide format, with one column per horizon.
ATTACHED_FORECAST: Forecast = {hours: f"predicted_{hours}" for hours in FORECAST_HOURS}


def validate_forecast_horizons(forecasts: DataFrame) -> None:
    """Raise ``ValueError`` if a horizon has no predictions, since nothing could be projected."""
    valid_forecasts = forecasts.filter(
        col("horizon_h").isin(*FORECAST_HOURS) & isnotnull("predicted")
    )
    available_horizons = {
        horizon
        for (horizon,) in valid_forecasts.select("horizon_h").distinct().collect()
    }
    if missing := sorted(set(FORECAST_HOURS) - available_horizons):
        raise ValueError(f"the forecast has no predictions for {missing} hours ahead")


def attach_forecasts(
    states: DataFrame, forecasts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pivot ``predicted`` by ``horizon_h`` and join it to the states as ``ATTACHED_FORECAST``."""
    pivoted = forecasts.groupBy(*keys).agg(
        *(
            F.max(when(col("horizon_h") == h, col("predicted"))).alias(name)
            for h, name in ATTACHED_FORECAST.items()
        )
    )
    return states.join(pivoted, list(keys), "left")


def can_project(inflow_now: str, forecast: Forecast) -> Column:
    """Return whether all projection inputs in a row are non-null."""
    inputs = (*STATE_COLUMNS, inflow_now, *forecast.values())
    return F.expr(" AND ".join(f"({expr}) IS NOT NULL" for expr in inputs))


def _calibrated_level_sql(level: str) -> str:
    return f"level_m + ({level} - curve_now)"


def with_water_balance(states: DataFrame, inflows: str, release: str) -> DataFrame:
    """Compute the water balance from an array of hourly inflows and a release expression.

    ``release`` may contain an ``{hour}`` placeholder. Adds ``gains`` (cumulative storage change per
    hour), ``peak_level`` and the columns required by ``level_path``. The curve is non-decreasing,
    so the peak is the level at the maximum gain.
    """
    net_flows = (
        f"get({inflows}, {hour}) - {release.format(hour=hour)}" for hour in _HOURS
    )
    gains = cumulative_sums_sql(
        f"({flow}) * {STORAGE_PER_FLOW_HOUR}" for flow in net_flows
    )
    min_storage = "storage + array_min(gains)"
    max_storage = "storage + array_max(gains)"
    df = states.withColumn("gains", F.expr(gains))
    df = _LEVEL_BY_STORAGE.with_segment(df, "lowest_segment", min_storage)
    df = _LEVEL_BY_STORAGE.with_segment(df, "highest_segment", max_storage)
    peak = _calibrated_level_sql(
        _LEVEL_BY_STORAGE.value("highest_segment", max_storage)
    )
    return df.withColumn("peak_level", F.expr(peak))


def _level_path_sql() -> str:
    """Build SQL for the hourly levels, with a linear fast path: most rows stay on one segment."""
    is_single_segment = "lowest_segment = segment_now AND highest_segment = segment_now"
    linear_path = array_sql(
        f"level_m + slope_now * get(gains, {hour})" for hour in _HOURS
    )
    piecewise_level = _LEVEL_BY_STORAGE.value_between(
        "lowest_segment", "highest_segment", "storage + gain"
    )
    return f"if({is_single_segment}, {linear_path}, transform(gains, gain -> {_calibrated_level_sql(piecewise_level)}))"


def level_path() -> Column:
    """Return an array of the projected level after each hour."""
    return F.expr(_level_path_sql())


def project_levels(
    states: DataFrame, profiles: DataFrame, inflow_now: str, forecast: Forecast
) -> DataFrame:
    """Join states to ``judgeable`` dam profiles and add ``inflow_path`` and the water balance.

    The projection assumes a constant release and is null if any input is missing.
    """
    profiled = with_guide_level(states.join(profiles.filter("judgeable"), "damcode"))
    knots = {hour: f"inflow_after{hour}" for hour in forecast}
    prepared = _LEVEL_BY_STORAGE.with_segment(
        profiled, "segment_now", "storage"
    ).selectExpr(
        "*",
        f"{_LEVEL_BY_STORAGE.value('segment_now', 'storage')} AS curve_now",
        f"{_LEVEL_BY_STORAGE.slope('segment_now')} AS slope_now",
        *(f"{inflow} AS {knots[hour]}" for hour, inflow in forecast.items()),
    )
    inflow_path = when(
        can_project(inflow_now, knots),
        F.expr(interpolate_hourly_sql({0: inflow_now, **knots})),
    )
    return with_water_balance(
        prepared.withColumn("inflow_path", inflow_path), "inflow_path", "release_now"
    )


def _with_storage_at_level(
    projected: DataFrame, output_col: str, level: str
) -> DataFrame:
    curve_level = f"{level} - level_m + curve_now"
    segmented = _STORAGE_BY_LEVEL.with_segment(projected, output_col, curve_level)
    return segmented.withColumn(
        output_col, F.expr(_STORAGE_BY_LEVEL.value(output_col, curve_level))
    )


def _hours_until_threshold(comparison: str) -> Column:
    """Return the first hour the level satisfies ``comparison``: 0 if it does now, null if never.

    The full path is only evaluated for the few rows whose peak satisfies it.
    """
    first_hour = first_matching_hour_sql(_level_path_sql(), comparison)
    return F.expr(
        f"if(level_m {comparison}, 0, if(peak_level {comparison}, {first_hour}, null))"
    )


def assess_flood_risk(projected: DataFrame) -> DataFrame:
    """Add ``status`` and the hours until each threshold.

    Reaching the design flood level is ``danger``; exceeding the guide level is ``warn``.
    """
    with_lead_times = projected.withColumns(
        {
            "hours_to_plan": _hours_until_threshold(f">= plan_m - {TOLERANCE}"),
            "hours_to_guide": _hours_until_threshold(f"> guide_m + {TOLERANCE}"),
        }
    )
    status = (
        when(col("peak_level").isNull(), None)
        .when(col("hours_to_plan").isNotNull(), "danger")
        .when(col("hours_to_guide").isNotNull(), "warn")
        .otherwise("ok")
    )
    return with_lead_times.withColumn("status", prevent_filter_pushdown(status))


def recommend_release(assessed: DataFrame) -> DataFrame:
    """Add the minimum safe constant release and the release that drains to the guide level.

    A release is safe if the level never exceeds the design flood level, or the current level for a
    dam already there. Draining takes 24 hours, holding the last forecast inflow constant beyond
    the forecast horizon.
    """
    storage = col("storage")
    release = col("release_now")
    volumes = _with_storage_at_level(assessed, "at_plan", "plan_m")
    volumes = volumes.withColumn("room", greatest("at_plan", storage) - storage)
    volumes = _with_storage_at_level(volumes, "at_guide", "guide_m")

    overflows_per_hour = ", ".join(
        f"(get(gains, {hour}) - room) / {hour + 1}" for hour in _HOURS
    )
    required_release = (
        release + F.expr(f"greatest({overflows_per_hour})") / STORAGE_PER_FLOW_HOUR
    )
    upper_bound = when(col("status") != "danger", release)

    extrapolated_gain = (element_at("inflow_path", -1) - release) * (
        DRAIN_HOURS - LOOKAHEAD_HOURS
    )
    excess_storage = storage + element_at("gains", -1) - col("at_guide")
    drain_release = (
        release
        + (excess_storage / STORAGE_PER_FLOW_HOUR + extrapolated_gain) / DRAIN_HOURS
    )
    with_releases = volumes.withColumn(
        "needed", prevent_filter_pushdown(required_release)
    ).withColumns(
        {
            "safe_q": least(clamp(col("needed"), 0.0), upper_bound),
            "drain_q": drain_release,
        }
    )

    def exceeds(flow: Column, limit: Column) -> Column:
        return null_to_false(flow > limit + TOLERANCE)

    safe_release = col("safe_q")
    capacity = col("max_outflow")
    advised_release = greatest(safe_release, release)
    advised_drain = when(exceeds(col("drain_q"), advised_release), col("drain_q"))
    return with_releases.withColumns(
        {
            "enough": ~exceeds(safe_release, release),
            "over_capacity": exceeds(safe_release, capacity),
            "advised_q": advised_release,
            "total_m3": advised_release * (LOOKAHEAD_HOURS * SECONDS_PER_HOUR),
            "drain_q": advised_drain,
            "drain_over_capacity": exceeds(advised_drain, capacity),
        }
    )
