"""Nested documents for the result pages. Each row covers one dam, which keeps row size bounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    max_by,
    sort_array,
    struct,
)

from freshet.functions import clock
from freshet.operators.balance import Forecast
from freshet.operators.scenarios import LAST_ASSESSED_STEP, SERIES_KEYS
from freshet.operators.tables import alias_columns

# Maps each array column of a scenario pack to its source column in the series.
_PACK_ARRAY_COLUMNS = {
    "levels": "level_m",
    "storages": "storage",
    "inflows": "inflow_3h",
    "outflows": "outflow_3h",
    "rains": "rain_mm",
}


def _collect_sorted(order_col: str, *columns: Column | str) -> Column:
    """Collect rows into a sorted array of structs, preserving nulls ``collect_list`` would drop."""
    return sort_array(collect_list(struct(order_col, *columns)))


def _nest_as_struct(df: DataFrame, struct_name: str) -> DataFrame:
    return df.select("damcode", struct(*df.drop("damcode").columns).alias(struct_name))


def build_dam_summaries(
    directory: DataFrame,
    coverage: DataFrame,
    reactions: DataFrame,
    storm_hours: DataFrame,
    skill_scores: DataFrame,
    anomalies: DataFrame,
) -> DataFrame:
    """Build one row per directory dam with a nested column per analysis, null if it has no result."""
    sorted_hours = _collect_sorted("hidx", "rain_mm", "inflow")
    storms = storm_hours.groupBy("damcode", "lag_h").agg(
        clock.hidx_to_timestamp(F.min("hidx")).alias("start"),
        clock.hidx_to_timestamp(max_by("hidx", "is_rain_peak")).alias("rain_peak"),
        clock.hidx_to_timestamp(max_by("hidx", "is_inflow_peak")).alias("inflow_peak"),
        sorted_hours["rain_mm"].alias("rain_mm"),
        sorted_hours["inflow"].alias("inflow"),
    )
    skill_by_horizon = _collect_sorted("horizon_h", "skill", "skill_high").alias(
        "forecast"
    )
    sections = (
        _nest_as_struct(coverage, "quality"),
        _nest_as_struct(reactions, "reaction"),
        _nest_as_struct(storms, "event"),
        skill_scores.groupBy("damcode").agg(skill_by_horizon),
        _nest_as_struct(anomalies, "anomalies"),
    )
    summaries = directory.select("damcode", "damnm", "kind", "basin_km2")
    for section in sections:
        summaries = summaries.join(section, "damcode", "left")
    return summaries


def build_scenario_packs(series: DataFrame, forecast: Forecast) -> DataFrame:
    """Collect the series and forecasts of each scenario and dam into arrays ordered by step."""
    predictions = {
        f"after{horizon}": expr(inflow_sql) for horizon, inflow_sql in forecast.items()
    }
    packs = series.groupBy(*SERIES_KEYS).agg(
        clock.hidx_to_timestamp(F.min("hidx")).alias("start_ts"),
        _collect_sorted(
            "step", *_PACK_ARRAY_COLUMNS.values(), *alias_columns(predictions)
        ).alias("steps"),
    )
    steps = col("steps")
    assessed_steps = F.slice("steps", 1, LAST_ASSESSED_STEP + 1)
    return packs.select(
        *SERIES_KEYS,
        "start_ts",
        *(steps[column].alias(name) for name, column in _PACK_ARRAY_COLUMNS.items()),
        array(*(assessed_steps[name] for name in predictions)).alias("forecasts"),
    )
