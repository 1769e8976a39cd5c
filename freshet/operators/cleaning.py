"""Parse and deduplicate raw text into clean observation tables.

Every dataset is parsed and then deduplicated to one row per series and time. Tie-breaking uses
all of a row's values, so it never depends on row order, and cleaning a clean table together with
late-arriving rows gives the same result as a full recompute.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    greatest,
    lag,
    lead,
    lit,
    percentile,
    struct,
    when,
    year,
)

from freshet.functions import clock
from freshet.functions.text import has_comma, is_null_or_empty, number
from freshet.functions.values import (
    prevent_filter_pushdown,
    null_to_false,
    discrete_quantile,
)
from freshet.operators.series import (
    series_window,
    fill_missing_hours,
    deduplicate,
    full_series_window,
)
from freshet.operators.sites import find_test_gauges
from freshet.operators.tables import alias_columns
from freshet.sources import datasets
from freshet.sources.datasets import Dataset

# Clean measure columns mapped to their raw source fields, in deduplication tie-break order.
_RESERVOIR_MEASURES = {
    "outflow": "totdcwtrqy",
    "storage": "rsvwtqy",
    "storage_pct": "rsvwtrt",
    "level_m": "lowlevel",
}
DAM_HOURLY_MEASURES = {"inflow_raw": "inflowqy", **_RESERVOIR_MEASURES, "rain_mm": "rf"}
DAM_DAILY_MEASURES = {"inflow": "inflowqy", **_RESERVOIR_MEASURES, "rain_mm": "prcptqy"}
GAUGE_MEASURES = {
    "rain": {"rain_mm": "hourrf", "cum_mm": "acmtlrf"},
    "level": {"level_m": "hourwal", "flow": "flux"},
}
WEATHER_MEASURES = {
    "temp_c": "ta",
    "humidity": "hm",
    "wind_ms": "ws",
    "snow_cm": "dsnw",
    "ground_temp_c": "ts",
}
REPAIR_FLAGS = ("fix_hour24", "fix_comma")
DAM_READING_COLUMNS = ("damcode", "hidx", *DAM_HOURLY_MEASURES, *REPAIR_FLAGS)

# The weather service's quality flag for a missing reading.
MISSING_FLAG = "9"

# An inflow is an outlier if it exceeds the dam's baseline and both neighbours by this factor.
SPIKE_FACTOR = 10
SPIKE_BASELINE_QUANTILE = 0.999

# Level and storage may fall outside this quantile band by a fraction of its width plus a constant.
BAND_QUANTILES = (0.001, 0.999)
BAND_MARGIN_FRACTION = 0.2
BAND_MARGIN = 1
_BAND_FLAGS = {"level_m": "level_spike", "storage": "storage_spike"}


def _drop_null_times(parsed: DataFrame, time_col: str = "hidx") -> DataFrame:
    return parsed.withColumn(time_col, prevent_filter_pushdown(col(time_col))).filter(
        col(time_col).isNotNull()
    )


def _parse_measures(measures: Mapping[str, str]) -> list[Column]:
    return [number(col(raw_col)).alias(name) for name, raw_col in measures.items()]


def _desc_nulls_last_order(columns: Iterable[str]) -> list[Column]:
    return [desc_nulls_last(column) for column in columns]


def dam_hour() -> Column:
    """Return the hour index (``hidx``) of a raw hourly dam row."""
    return clock.parse_dam_hour(col("obsrdt"), col("q_from"))


def parse_dam_hourly(raw: DataFrame, *kept: Column) -> DataFrame:
    """Parse raw hourly dam rows, dropping those without a valid time. Duplicates are retained."""
    parsed = raw.select(
        col("q_damcode").alias("damcode"),
        dam_hour().alias("hidx"),
        *_parse_measures(DAM_HOURLY_MEASURES),
        col("obsrdt").contains(" 24시").alias("fix_hour24"),
        has_comma(*DAM_HOURLY_MEASURES.values()).alias("fix_comma"),
        *kept,
    )
    return _drop_null_times(parsed)


def best_dam_readings(parsed: DataFrame) -> DataFrame:
    """Deduplicate by dam and hour, keeping the highest inflow and breaking ties on other values."""
    order = _desc_nulls_last_order((*DAM_HOURLY_MEASURES, *REPAIR_FLAGS))
    return deduplicate(parsed, ["damcode", "hidx"], order)


def _inflow_spike_baseline() -> Column:
    return discrete_quantile(
        "if(inflow_raw > 0, inflow_raw, null)", SPIKE_BASELINE_QUANTILE
    )


def _band_aggregates() -> dict[str, Column]:
    return {
        f"{name}_band": percentile(name, list(BAND_QUANTILES)) for name in _BAND_FLAGS
    }


def compute_spike_limits(readings: DataFrame) -> DataFrame:
    """Compute each dam's inflow baseline and level and storage bands for validating later rows."""
    return readings.groupBy("damcode").agg(
        *alias_columns(
            {"usual_maximum": _inflow_spike_baseline(), **_band_aggregates()}
        )
    )


def build_dam_hourly_grid(
    readings: DataFrame, limits: DataFrame | None = None, kept: Sequence[str] = ()
) -> DataFrame:
    """Build the clean hourly table from deduplicated readings, nulling spikes and adding gap rows.

    Spike thresholds come from ``limits`` (see ``compute_spike_limits``) if given, otherwise from
    the readings. The ``kept`` columns are appended to the output and are null in gap rows.
    """
    inflow = col("inflow_raw")
    window = series_window("damcode")
    neighbours = {
        "before": lag(inflow).over(window),
        "after": lead(inflow).over(window),
    }
    readings = readings.withColumns(neighbours)
    if limits is None:
        # The previous window already sorted the rows by dam, so this one needs no extra sort.
        dam_window = Window.partitionBy("damcode")
        readings = readings.withColumn(
            "usual_maximum", _inflow_spike_baseline().over(dam_window)
        )
    else:
        readings = readings.join(
            limits.select("damcode", "usual_maximum"), "damcode", "left"
        )
    grid = fill_missing_hours(readings, ["damcode"])

    is_outlier = null_to_false(
        (inflow > SPIKE_FACTOR * col("usual_maximum"))
        & (inflow > SPIKE_FACTOR * greatest("before", "after", lit(0.0)))
    )
    return grid.select(
        "damcode",
        clock.hidx_to_timestamp().alias("ts"),
        "hidx",
        when(~is_outlier, inflow).alias("inflow"),
        *DAM_HOURLY_MEASURES,
        null_to_false(inflow <= 0).alias("inflow_le0"),
        is_outlier.alias("inflow_outlier"),
        "is_gap",
        *(null_to_false(col(flag)).alias(flag) for flag in REPAIR_FLAGS),
        clock.hidx_to_year().alias("year"),
        *kept,
    )


def clean_dam_hourly(raw: DataFrame) -> DataFrame:
    """Return one row per dam and hour, from each dam's first reading to its last."""
    return build_dam_hourly_grid(best_dam_readings(parse_dam_hourly(raw)))


def filter_observed_hours(hourly: DataFrame) -> DataFrame:
    """Drop the gap rows from an hourly grid."""
    return hourly.filter(~col("is_gap"))


def with_gap_rows(readings: DataFrame) -> DataFrame:
    """Rebuild the hourly grid from clean rows that were stored without gap rows."""
    grid = fill_missing_hours(readings, ["damcode"]).fillna(False)
    return grid.withColumns(
        {"ts": clock.hidx_to_timestamp(), "year": clock.hidx_to_year()}
    )


def remove_band_spikes(hourly: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """Null and flag level and storage values far outside their dam's quantile band.

    Bands come from ``limits`` (see ``compute_spike_limits``) if given, otherwise from the input.
    """
    bands = _band_aggregates()
    if limits is None:
        dam_window = full_series_window("damcode")
        with_bands = hourly.withColumns(
            {name: band.over(dam_window) for name, band in bands.items()}
        )
    else:
        with_bands = hourly.join(limits.select("damcode", *bands), "damcode", "left")
    columns = {}
    for name, flag in _BAND_FLAGS.items():
        value, band = col(name), col(f"{name}_band")
        margin = BAND_MARGIN_FRACTION * (band[1] - band[0]) + BAND_MARGIN
        is_spike = null_to_false(
            (value < band[0] - margin) | (value > band[1] + margin)
        )
        columns |= {name: when(~is_spike, value), flag: is_spike}
    return with_bands.withColumns(columns).drop(*bands)


def clean_dam_daily(raw: DataFrame) -> DataFrame:
    """Parse and deduplicate daily dam readings to one row per dam and observed day."""
    parsed = raw.select(
        col("q_damcode").alias("damcode"),
        clock.parse_day(col("obsryymtde")).alias("obs_date"),
        *_parse_measures(DAM_DAILY_MEASURES),
        has_comma(*DAM_DAILY_MEASURES.values()).alias("fix_comma"),
    )
    order = _desc_nulls_last_order((*DAM_DAILY_MEASURES, "fix_comma"))
    return deduplicate(
        _drop_null_times(parsed, "obs_date"), ["damcode", "obs_date"], order
    ).select(
        "damcode",
        "obs_date",
        *DAM_DAILY_MEASURES,
        null_to_false(col("inflow") <= 0).alias("inflow_le0"),
        "fix_comma",
        year("obs_date").alias("year"),
    )


def parse_gauge_hourly(raw: DataFrame, kind: str, *kept: Column) -> DataFrame:
    """Parse raw ``rain`` or ``level`` rows that have a valid time. Duplicates are retained."""
    measures = GAUGE_MEASURES[kind]
    parsed = raw.select(
        col("q_stn").alias("stn"),
        clock.parse_station_hour(col("obsrdt")).alias("hidx"),
        col("q_damcode").alias("damcode"),
        "fetched_at",
        *_parse_measures(measures),
        col("obsrdt").contains(" 24:").alias("fix_hour24"),
        has_comma(*measures.values()).alias("fix_comma"),
        *kept,
    )
    return _drop_null_times(parsed)


def gauge_tiebreak_columns(kind: str) -> tuple[str, ...]:
    """Return the columns that rank duplicates of a gauge, hour and dam, in descending order."""
    return ("fetched_at", *GAUGE_MEASURES[kind], *REPAIR_FLAGS)


def best_gauge_readings(parsed: DataFrame, kind: str) -> DataFrame:
    """Deduplicate by gauge and hour, preferring the lowest dam code, then the latest download."""
    order = [asc("damcode"), *_desc_nulls_last_order(gauge_tiebreak_columns(kind))]
    return deduplicate(parsed, ["stn", "hidx"], order)


def clean_gauge_hourly(raw: DataFrame, catalog: DataFrame, kind: str) -> DataFrame:
    """Return one row per ``rain`` or ``level`` gauge and observed hour, excluding test gauges."""
    readings = best_gauge_readings(parse_gauge_hourly(raw, kind), kind)
    return readings.join(find_test_gauges(catalog, kind), "stn", "left_anti").select(
        "stn",
        clock.hidx_to_timestamp().alias("ts"),
        "damcode",
        "hidx",
        *GAUGE_MEASURES[kind],
        *REPAIR_FLAGS,
        clock.hidx_to_year().alias("year"),
    )


def clean_weather_hourly(raw: DataFrame) -> DataFrame:
    """Parse and deduplicate weather readings to one row per station and observed hour.

    The service leaves rain blank both when it is dry and when the reading is missing; only the
    quality flag distinguishes the two.
    """
    rain, flag = col("rn"), col("rnqcflg")
    is_missing = null_to_false(flag == MISSING_FLAG)
    is_dry = is_null_or_empty(rain) & is_null_or_empty(flag)
    parsed = raw.select(
        col("q_stn").alias("stn"),
        clock.parse_station_hour(col("tm")).alias("hidx"),
        "fetched_at",
        when(is_dry, 0.0).when(~is_missing, number(rain)).alias("rain_mm"),
        *_parse_measures(WEATHER_MEASURES),
        is_missing.alias("rain_missing"),
        is_dry.alias("rain_blank_zero"),
    )
    keys = ["stn", "hidx"]
    order = _desc_nulls_last_order(parsed.drop(*keys).columns)
    return deduplicate(_drop_null_times(parsed), keys, order).select(
        "stn",
        clock.hidx_to_timestamp().alias("ts"),
        "hidx",
        "rain_mm",
        "rain_missing",
        "rain_blank_zero",
        *WEATHER_MEASURES,
        clock.hidx_to_year().alias("year"),
    )


GAUGE_KINDS = {datasets.RAIN_HOURLY: "rain", datasets.LEVEL_HOURLY: "level"}
_CLEANERS = {
    datasets.DAM_HOURLY: clean_dam_hourly,
    datasets.DAM_DAILY: clean_dam_daily,
    datasets.WEATHER_HOURLY: clean_weather_hourly,
}


def clean(
    dataset: Dataset, raw: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Build the clean table for any dataset. The two gauge datasets require ``catalog``."""
    if dataset in GAUGE_KINDS:
        return clean_gauge_hourly(raw, catalog, GAUGE_KINDS[dataset])
    return _CLEANERS[dataset](raw)


def deduplicate_raw(dataset: Dataset, raw: DataFrame) -> DataFrame:
    """Deduplicate hourly dam or gauge rows by the cleaning rules, preserving their raw values."""
    raw_row = struct(*raw.columns).alias("delivered")
    if kind := GAUGE_KINDS.get(dataset):
        deduplicated = best_gauge_readings(parse_gauge_hourly(raw, kind, raw_row), kind)
    else:
        deduplicated = best_dam_readings(parse_dam_hourly(raw, raw_row))
    return deduplicated.select("delivered.*")


def clean_table_key(dataset: Dataset) -> tuple[str, str]:
    """Return the series and time columns that form the primary key of a dataset's clean table."""
    series_col = "damcode" if dataset in datasets.DAM_DATASETS else "stn"
    return series_col, "obs_date" if dataset is datasets.DAM_DAILY else "ts"
