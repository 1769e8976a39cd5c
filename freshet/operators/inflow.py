"""Summary statistics, gap filling and naive baseline forecasts for hourly inflow."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    lag,
    last,
    lead,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from freshet.functions.values import discrete_quantile, positive_or_null
from freshet.operators.cleaning import filter_observed_hours
from freshet.operators.series import series_window, cumulative_window

FILL_LIMIT_HOURS = 6
FIRST_FORECAST_HOURS = 6
HIGH_WATER_QUANTILE = 0.9

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000


def filter_period(hourly_df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the rows in ``[start, end)``, pruning year partitions outside that range."""
    start_ts, end_ts = (
        lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
    )
    year_filter = col("year").between(start.year, (end - timedelta.resolution).year)
    return hourly_df.filter(
        year_filter & (col("ts") >= start_ts) & (col("ts") < end_ts)
    )


def compute_yearly_stats(hourly_df: DataFrame) -> DataFrame:
    """Compute the observed hour count and the mean and maximum inflow per dam and year."""
    return (
        filter_observed_hours(hourly_df)
        .groupBy("damcode", "year")
        .agg(
            count("*").alias("n_hours"),
            avg("inflow").alias("avg_inflow"),
            F.max("inflow").alias("max_inflow"),
        )
    )


def estimate_quantiles(hourly_df: DataFrame, per_mille: Sequence[int]) -> DataFrame:
    """Estimate quantiles of positive raw inflow, using one mergeable sketch per dam."""
    probabilities = [q / 1000 for q in per_mille]
    quantiles_df = (
        hourly_df.filter("inflow_raw > 0")
        .groupBy("damcode")
        .agg(
            count("*").alias("n"),
            lit(list(per_mille)).alias("per_mille"),
            percentile_approx("inflow_raw", probabilities, _SKETCH_ACCURACY).alias(
                "estimate"
            ),
        )
    )
    exploded_df = quantiles_df.select(
        "damcode", "n", inline(arrays_zip("per_mille", "estimate"))
    )
    return exploded_df.select("damcode", "per_mille", "n", "estimate")


def fill_gaps(hourly_df: DataFrame, limit: int = FILL_LIMIT_HOURS) -> DataFrame:
    """Add the non-null ``inflow_filled`` and ``fill_kind``, the fill method used.

    The first ``limit`` hours after a positive inflow are linearly interpolated to the next positive
    value, or forward-filled if there is none. All other hours without a positive inflow become 0.
    """
    hidx = col("hidx")
    inflow = positive_or_null("inflow")
    known_cols = {"known_inflow": inflow, "known_hidx": when(inflow.isNotNull(), hidx)}
    # lead() with IGNORE NULLS runs in the same window pass as last(), so rows are sorted only once.
    lead_window_sql = "IGNORE NULLS OVER (PARTITION BY damcode ORDER BY hidx)"
    neighbour_cols = {}
    for name in ("inflow", "hidx"):
        neighbour_cols |= {
            f"earlier_{name}": last(f"known_{name}", ignorenulls=True).over(
                cumulative_window("damcode")
            ),
            f"later_{name}": expr(f"lead(known_{name}) {lead_window_sql}"),
        }
    prev_inflow = col("earlier_inflow")
    next_inflow = col("later_inflow")
    elapsed_hours = hidx - col("earlier_hidx")
    interpolated = prev_inflow + (next_inflow - prev_inflow) * elapsed_hours / (
        col("later_hidx") - col("earlier_hidx")
    )
    fill_kind = (
        when(elapsed_hours == 0, "observed")
        .when((elapsed_hours <= limit) & next_inflow.isNotNull(), "line")
        .when(elapsed_hours <= limit, "carried")
        .otherwise("zero")
    )
    filled_inflow = (
        when(fill_kind == "line", interpolated)
        .when(fill_kind == "zero", 0.0)
        .otherwise(prev_inflow)
    )
    neighbours_df = hourly_df.withColumns(known_cols).withColumns(neighbour_cols)
    filled_df = neighbours_df.withColumns(
        {"inflow_filled": filled_inflow, "fill_kind": fill_kind}
    )
    return filled_df.drop(*known_cols, *neighbour_cols)


def build_forecast_pairs(
    hourly_df: DataFrame, horizon: int = FIRST_FORECAST_HOURS
) -> DataFrame:
    """Pair each hour's inflow and trailing three-hour mean with the inflow ``horizon`` hours later.

    Rows are dropped if any of those four inflow readings is null.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least one hour")
    dam_window = series_window("damcode")
    inflow = col("inflow")
    trailing_sum = (
        inflow + lag(inflow, 1).over(dam_window) + lag(inflow, 2).over(dam_window)
    )
    return hourly_df.select(
        "damcode",
        "year",
        lit(horizon).alias("horizon_h"),
        "inflow",
        (trailing_sum / 3).alias("mean3"),
        lead(inflow, horizon).over(dam_window).alias("future"),
    ).filter("mean3 IS NOT NULL AND future IS NOT NULL")


def count_pairs_per_year(pairs_df: DataFrame) -> DataFrame:
    """Count the rows from ``build_forecast_pairs`` per dam and year."""
    return pairs_df.groupBy("damcode", "year").agg(count("*").alias("n_pairs"))


def score_baselines(pairs_df: DataFrame) -> DataFrame:
    """Compute the MAE of persistence and the three-hour mean per dam, overall and for high water."""
    actual = col("future")
    high_water_threshold = discrete_quantile("future", HIGH_WATER_QUANTILE)
    flagged_df = pairs_df.withColumn(
        "is_high", actual >= high_water_threshold.over(Window.partitionBy("damcode"))
    )
    scopes = when(col("is_high"), lit(["all", "high_water"])).otherwise(lit(["all"]))
    errors_df = (
        flagged_df.withColumn("scope", explode(scopes))
        .groupBy("damcode", "horizon_h", "scope")
        .agg(
            count("*").alias("n"),
            avg(F.abs(actual - col("inflow"))).alias("mae_persist"),
            avg(F.abs(actual - col("mean3"))).alias("mae_mean3"),
        )
    )
    return errors_df.withColumn(
        "improve_pct", 100 * (1 - try_divide("mae_mean3", "mae_persist"))
    )
