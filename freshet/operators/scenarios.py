"""Flood scenarios: the largest widespread floods and each dam's time series during them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    lit,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from freshet.functions import clock
from freshet.functions.values import null_to_zero, positive_or_null
from freshet.operators.balance import LOOKAHEAD_HOURS
from freshet.operators.features import rolling_mean
from freshet.operators.ranking import top_n_per_group
from freshet.operators.series import fill_missing_hours, full_series_window
from freshet.sources.datasets import HOURLY_YEARS

SURGE_HOURS = 12
FLOOD_COUNT = 6
# A selected peak excludes other peaks from nine days before it to just under ten days after it.
EXCLUSION_BEFORE_HOURS = 216
EXCLUSION_AFTER_HOURS = 239

# A scenario is assessed from 48 hours before its peak to 24 hours after it. The series extends
# further to cover the lookahead period of the last assessment.
PEAK_STEP = 48
LAST_ASSESSED_STEP = 72
LAST_STEP = LAST_ASSESSED_STEP + LOOKAHEAD_HOURS
MAX_MISSING_SHARE = 0.3

RIVER_WINDOW_HOURS = 12
TOP_RIVERS = 3

SERIES_KEYS = ("scenario_id", "damcode")


def compute_surge_index(inflow_flags: DataFrame) -> DataFrame:
    """Count the dams with surging inflow per hour, and add a 12-hour rolling sum of that count."""
    hourly_counts = inflow_flags.groupBy("hidx").agg(
        F.count("*").alias("n_dams"), count_if("surging").alias("n_surging")
    )
    # Explode each hour into the rolling sums it contributes to, avoiding an unpartitioned window.
    exploded = hourly_counts.withColumn("age", explode(lit(list(range(SURGE_HOURS)))))
    current = {
        name: when(col("age") == 0, col(name)) for name in ("n_dams", "n_surging")
    }
    return (
        exploded.groupBy((col("hidx") + col("age")).alias("hidx"))
        .agg(
            *(F.max(value).alias(name) for name, value in current.items()),
            F.sum("n_surging").alias("surge_12h"),
        )
        .filter("n_dams IS NOT NULL")
    )


def select_peaks(surge_index: DataFrame, count: int = FLOOD_COUNT) -> DataFrame:
    """Greedily select the ``count`` highest-surge hours, enforcing a minimum separation.

    Every skipped hour falls in the exclusion window of an already selected peak, so only the
    top ``(count - 1) * span + 1`` hours need to be considered.
    """
    span = EXCLUSION_BEFORE_HOURS + 1 + EXCLUSION_AFTER_HOURS
    candidates = (
        surge_index.filter(clock.hidx_to_year() <= HOURLY_YEARS[-1])
        .select(struct((-col("surge_12h")).alias("calm"), "hidx").alias("hour"))
        .orderBy("hour")
        .limit((count - 1) * span + 1)
    )

    def append_if_eligible(acc: Column, hour: Column) -> Column:
        def excludes_hour(peak: Column) -> Column:
            return (hour["hidx"] - peak["hidx"]).between(
                -EXCLUSION_BEFORE_HOURS, EXCLUSION_AFTER_HOURS
            )

        is_eligible = (size(acc) < count) & ~exists(acc, excludes_hour)
        return when(is_eligible, array_append(acc, hour)).otherwise(acc)

    ranked = candidates.agg(sort_array(collect_list("hour")).alias("hours"))
    selected = ranked.select(
        aggregate("hours", F.slice("hours", 1, 1), append_if_eligible).alias("picks")
    )
    peak_hidx = col("pick.hidx")
    return selected.select("picks", posexplode("picks").alias("index", "pick")).select(
        replace(clock.hidx_to_date(peak_hidx).cast("string"), lit("-")).alias(
            "scenario_id"
        ),
        peak_hidx.alias("peak_hidx"),
        (-col("pick.calm")).alias("surge_12h"),
        (col("index") + 1).alias("pick_no"),
        array_position(sort_array("picks.hidx"), peak_hidx)
        .cast("int")
        .alias("time_no"),
    )


def _filter_near_peaks(
    df: DataFrame, peaks: DataFrame, hours_before: int, hours_after: int
) -> DataFrame:
    """Keep the rows near a selected peak. The set of matching hours is small, so it is broadcast."""
    peak_hidx = col("peak_hidx")
    hours = explode(sequence(peak_hidx - hours_before, peak_hidx + hours_after)).alias(
        "hidx"
    )
    return df.join(broadcast(peaks.select("scenario_id", "peak_hidx", hours)), "hidx")


def build_scenario_series(
    hourly: DataFrame, profiles: DataFrame, peaks: DataFrame
) -> DataFrame:
    """Return one row per scenario, profiled dam and ``step``, dropping series with too many nulls."""
    near_peak = _filter_near_peaks(
        hourly, peaks, PEAK_STEP, LAST_STEP - PEAK_STEP
    ).select(
        *SERIES_KEYS,
        (col("peak_hidx") - PEAK_STEP).alias("start_hidx"),
        "hidx",
        "level_m",
        "storage",
        "inflow",
        "outflow",
        "rain_mm",
        "s3",
        "s3_d3",
    )
    keys = (*SERIES_KEYS, "start_hidx")
    start = col("start_hidx")
    # Use an inner join: Spark would push a semi join below the peak filter and shuffle all history.
    profiled = near_peak.join(profiles.select("damcode").distinct(), "damcode")
    padded = fill_missing_hours(profiled, keys, start, start + LAST_STEP)
    step = col("hidx") - start

    def has_enough_data(name: str, last_step: int) -> Column:
        null_count = count_if(col(name).isNull() & (step <= last_step)).over(
            full_series_window(*keys)
        )
        return null_count <= MAX_MISSING_SHARE * (last_step + 1)

    is_usable = has_enough_data("s3", LAST_ASSESSED_STEP) & has_enough_data(
        "level_m", LAST_STEP
    )
    series = padded.select(
        *SERIES_KEYS,
        step.alias("step"),
        "hidx",
        "level_m",
        "storage",
        rolling_mean(positive_or_null("inflow"), *keys).alias("inflow_3h"),
        rolling_mean(col("outflow"), *keys).alias("outflow_3h"),
        "rain_mm",
        "s3",
        "s3_d3",
        is_usable.alias("is_usable"),
    )
    return series.filter("is_usable").drop("is_usable")


def build_scenario_catalog(
    peaks: DataFrame, series: DataFrame, inflow_flags: DataFrame
) -> DataFrame:
    """Return each scenario's time window, dam count and most affected rivers."""
    dam_counts = (
        series.filter("step = 0")
        .groupBy("scenario_id")
        .agg(F.count("*").alias("n_dams"))
    )
    high_inflow = inflow_flags.filter("hot AND river IS NOT NULL")
    near_peak = _filter_near_peaks(
        high_inflow, peaks, RIVER_WINDOW_HOURS, RIVER_WINDOW_HOURS
    )
    river_counts = near_peak.groupBy("scenario_id", "river").agg(
        F.count("*").alias("hot_hours")
    )
    top_rivers = (
        top_n_per_group(
            river_counts, ["scenario_id"], [desc("hot_hours"), "river"], TOP_RIVERS
        )
        .groupBy("scenario_id")
        .agg(
            sort_array(collect_list(struct("place", "river", "hot_hours"))).alias("top")
        )
    )
    start = col("peak_hidx") - PEAK_STEP
    enriched = peaks.join(dam_counts, "scenario_id", "left").join(
        top_rivers, "scenario_id", "left"
    )
    return enriched.select(
        "scenario_id",
        "peak_hidx",
        start.alias("start_hidx"),
        (start + LAST_ASSESSED_STEP).alias("end_hidx"),
        null_to_zero("n_dams").alias("n_dams"),
        coalesce("top.river", array()).alias("top_rivers"),
        coalesce("top.hot_hours", array()).alias("top_counts"),
    )
