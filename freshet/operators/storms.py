"""Storm detection and the lag between rainfall and dam inflow."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    median,
    min_by,
    month,
    percentile,
    posexplode,
    row_number,
    sequence,
    when,
)

from freshet.functions import clock
from freshet.functions.values import value_at_max, safe_corr, positive_or_null
from freshet.operators.inflow import fill_gaps
from freshet.operators.series import (
    series_window,
    deduplicate,
    sessionize,
    trailing_range_window,
)
from freshet.operators.tables import get_task_count

# A storm is a run of wet hours at most 6 hours apart. It is heavy if it totals at least 30 mm.
STORM_GAP_HOURS = 6
HEAVY_STORM_MM = 30
# A gauge is in a burst while its trailing 6-hour rainfall is at least 20 mm.
BURST_HOURS = 6
BURST_MM = 20
# The search for the inflow peak ends 72 hours after the rain. The peak must exceed base flow (the
# median of the 24 hours before the storm) by both a factor and an absolute amount in m^3/s.
RESPONSE_HOURS = 72
BASE_FLOW_HOURS = 24
MIN_PEAK_FACTOR = 1.5
MIN_PEAK_RISE = 5
# Minimum number of storms required to report a typical reaction time for a dam.
MIN_STORMS = 5
# A storm is displayed from 12 hours before its start until 35 hours after its inflow peak.
DISPLAY_BEFORE_HOURS = 12
DISPLAY_AFTER_HOURS = 35
# Rain and inflow are cross-correlated over June to September, with lags of up to two days.
RAINY_MONTHS = (6, 9)
MAX_LAG_HOURS = 48
AGREEMENT_HOURS = 3

# Sums and means are rounded to this many decimals before comparison, so that results do not
# depend on floating-point summation order.
DECIMALS = 6


def find_storms(
    hourly: DataFrame,
    max_gap_hours: int = STORM_GAP_HOURS,
    min_rain: float = HEAVY_STORM_MM,
) -> DataFrame:
    """Return one row per heavy storm. ``rain_centre`` is the rainfall centroid in hours from its start."""
    rain = col("rain_mm")
    wet_hours = sessionize(hourly.filter(rain > 0), "damcode", max_gap_hours)
    storms = wet_hours.groupBy("damcode", "start_hidx").agg(
        F.max("hidx").alias("end_hidx"),
        count("*").alias("wet_hours"),
        F.round(F.sum(rain), DECIMALS).alias("rain_total"),
        F.max(rain).alias("peak_rain"),
        value_at_max("hidx", rain).alias("rain_peak_hidx"),
        (F.sum(rain * (col("hidx") - col("start_hidx"))) / F.sum(rain)).alias(
            "rain_centre"
        ),
    )
    return storms.filter(col("rain_total") >= min_rain)


def find_bursts(
    rain: DataFrame, window_hours: int = BURST_HOURS, min_rain: float = BURST_MM
) -> DataFrame:
    """Return one row per contiguous run in which a gauge's rolling rainfall reaches ``min_rain``."""
    rolling_rain = F.round(
        F.sum("rain_mm").over(trailing_range_window(window_hours, "stn")), DECIMALS
    )
    burst_hours = rain.withColumn("recent", rolling_rain).filter(
        col("recent") >= min_rain
    )
    return (
        sessionize(burst_hours, "stn", max_step=1)
        .groupBy("stn", "start_hidx")
        .agg(
            F.max("hidx").alias("end_hidx"),
            min_by("damcode", "hidx").alias("damcode"),
            count("*").alias("n_hours"),
            F.max("recent").alias(f"peak_{window_hours}h_mm"),
            value_at_max("hidx", col("recent")).alias("peak_hidx"),
        )
    )


def flow_hours(hourly: DataFrame) -> DataFrame:
    """Return rain, inflow and the ``centred`` three-hour mean of positive inflow per dam and hour."""
    centred_mean = avg(positive_or_null("inflow")).over(
        series_window("damcode").rowsBetween(-1, 1)
    )
    return hourly.select(
        "damcode",
        "hidx",
        "rain_mm",
        "inflow",
        F.round(centred_mean, DECIMALS).alias("centred"),
    )


def compute_reaction_times(flow: DataFrame) -> DataFrame:
    """Compute the lag of each heavy storm in ``flow_hours`` output that has a clear inflow peak."""
    storms = find_storms(flow)
    hour_range = sequence(
        col("start_hidx") - BASE_FLOW_HOURS, col("end_hidx") + RESPONSE_HOURS
    )
    inflow = flow.select("damcode", "hidx", "centred").filter("centred IS NOT NULL")
    storm_hours = storms.withColumn("hidx", explode(hour_range)).join(
        inflow.hint("merge"), ["damcode", "hidx"]
    )
    has_started = col("hidx") >= col("start_hidx")
    response_inflow = when(has_started, col("centred"))
    responses = storm_hours.groupBy(
        "damcode", "start_hidx", "rain_peak_hidx", "rain_total", "rain_centre"
    ).agg(
        value_at_max("hidx", response_inflow).alias("inflow_peak_hidx"),
        F.max(response_inflow).alias("peak_inflow"),
        median(when(~has_started, col("centred"))).alias("base_inflow"),
    )
    peak = col("peak_inflow")
    base = col("base_inflow")
    peak_hidx = col("inflow_peak_hidx")
    lag = peak_hidx - col("rain_peak_hidx")
    has_clear_peak = (
        (peak >= MIN_PEAK_FACTOR * base) & (peak >= base + MIN_PEAK_RISE) & (lag >= 0)
    )
    return responses.filter(has_clear_peak).select(
        "damcode",
        "start_hidx",
        "rain_peak_hidx",
        "inflow_peak_hidx",
        lag.alias("lag_h"),
        (peak_hidx - col("start_hidx") - col("rain_centre")).alias("lag_centroid_h"),
        "rain_total",
        "peak_inflow",
        "base_inflow",
    )


def summarize_reaction_times(reactions: DataFrame) -> DataFrame:
    """Compute the median and quartiles of reaction time for each dam with enough storms."""
    per_dam = reactions.groupBy("damcode").agg(
        count("*").alias("n_events"),
        median("lag_h").alias("median_h"),
        percentile("lag_h", 0.25).alias("q1_h"),
        percentile("lag_h", 0.75).alias("q3_h"),
        median("lag_centroid_h").alias("median_centroid_h"),
    )
    return per_dam.filter(col("n_events") >= MIN_STORMS)


def select_representative_storms(reactions: DataFrame, flow: DataFrame) -> DataFrame:
    """Return the hourly series of one representative storm per dam.

    Among storms in the top quartile of peak inflow, select the one closest to the dam's median lag.
    """
    dam_window = Window.partitionBy("damcode")
    scored = reactions.withColumns(
        {
            "n_events": count("*").over(dam_window),
            "is_large": col("peak_inflow")
            >= percentile("peak_inflow", 0.75).over(dam_window),
            "oddness": F.abs(col("lag_h") - percentile("lag_h", 0.5).over(dam_window)),
        }
    )
    candidates = scored.filter(col("is_large") & (col("n_events") >= MIN_STORMS))
    order_by = [asc("oddness"), desc("peak_inflow"), asc("start_hidx")]
    hidx = col("hidx")
    in_display_range = hidx.between(
        col("start_hidx") - DISPLAY_BEFORE_HOURS,
        col("inflow_peak_hidx") + DISPLAY_AFTER_HOURS,
    )
    storm_hours = flow.join(
        deduplicate(candidates, ["damcode"], order_by), "damcode"
    ).filter(in_display_range)
    return storm_hours.select(
        "damcode",
        "hidx",
        "rain_mm",
        "inflow",
        (hidx == col("rain_peak_hidx")).alias("is_rain_peak"),
        (hidx == col("inflow_peak_hidx")).alias("is_inflow_peak"),
        "lag_h",
    )


def find_best_lags(
    flow: DataFrame, dams: DataFrame, max_lag: int = MAX_LAG_HOURS
) -> DataFrame:
    """Find the lag that maximizes the rain-inflow cross-correlation for each of the given dams.

    The rainy seasons of all years are concatenated into a single series.
    """
    window = series_window("damcode")
    season = flow.filter(month(clock.hidx_to_date()).between(*RAINY_MONTHS))
    season = season.join(dams, "damcode", "left_semi").repartition(
        get_task_count(flow), "damcode"
    )
    filled = fill_gaps(season.withColumn("hidx", row_number().over(window)))
    future_inflows = collect_list("inflow_filled").over(window.rowsBetween(0, max_lag))
    pairs = filled.select(
        "damcode",
        coalesce("rain_mm", lit(0.0)).alias("rain"),
        future_inflows.alias("ahead"),
    ).select("damcode", "rain", posexplode("ahead").alias("xcorr_h", "inflow"))
    correlations = pairs.groupBy("damcode", "xcorr_h").agg(
        coalesce(safe_corr("rain", "inflow"), lit(-1.0)).alias("best_corr")
    )
    # Treat correlations that differ only by floating-point noise as ties, and prefer the smaller lag.
    return deduplicate(
        correlations, ["damcode"], [F.round("best_corr", 12).desc(), asc("xcorr_h")]
    )


def summarize_overall_reaction(reactions: DataFrame, best_lags: DataFrame) -> DataFrame:
    """Return one row with the median reaction time across dams and how often both methods agree."""
    n_events = count("*")
    per_dam = reactions.groupBy("damcode").agg(
        n_events.alias("n_events"),
        when(n_events >= MIN_STORMS, median("lag_h")).alias("median_h"),
    )
    methods_agree = F.abs(col("median_h") - col("xcorr_h")) <= AGREEMENT_HOURS
    # Per-dam medians are whole or half hours, so an exact median only tracks a few distinct values.
    return per_dam.join(best_lags, "damcode", "left").agg(
        coalesce(F.sum("n_events"), lit(0)).alias("events_total"),
        count("median_h").alias("dams_with_lag"),
        median("median_h").alias("median_of_medians"),
        count("xcorr_h").alias("dams_compared"),
        count_if(methods_agree).alias("dams_agreeing"),
    )
