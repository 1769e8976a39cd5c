"""Detection of anomalous episodes in which inflow deviates unusually far from the forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, percentile, when

from freshet.functions import clock
from freshet.functions.values import value_at_max
from freshet.operators.forecasting import VALIDATION_YEAR
from freshet.operators.series import series_window, label_runs, full_series_window

ANOMALY_HORIZON = 6
THRESHOLD_QUANTILE = 0.995
CONTEXT_HOURS = 36


def flag_residuals(forecasts: DataFrame) -> DataFrame:
    """Return test-period rows, ``flagged`` where ``abs(actual - predicted)`` exceeds a threshold.

    The threshold is a per-dam quantile of the validation year's absolute residuals. Consecutive
    flagged rows share a ``start_hidx``; hours without a forecast do not break a run.
    """
    residual = F.round(col("actual") - col("predicted"), 6)
    abs_residual = F.abs("residual")
    year = clock.hidx_to_year()
    threshold = percentile(
        when(year == VALIDATION_YEAR, abs_residual), THRESHOLD_QUANTILE
    )
    test_residuals = (
        forecasts.select("damcode", "hidx", "actual", "predicted")
        .filter(col("actual").isNotNull() & col("predicted").isNotNull())
        .filter(year >= VALIDATION_YEAR)
        .withColumn("residual", residual)
        .withColumn("threshold", threshold.over(full_series_window("damcode")))
        .filter((year > VALIDATION_YEAR) & (col("threshold") > 0))
        .withColumn("flagged", abs_residual > col("threshold"))
    )
    flag_unchanged = col("flagged") == lag("flagged").over(series_window("damcode"))
    return label_runs(test_residuals, "damcode", flag_unchanged)


def find_anomaly_episodes(residuals: DataFrame) -> DataFrame:
    """Return one row per run of flagged hours, with its largest-magnitude residual as ``worst``."""
    return (
        residuals.filter("flagged")
        .groupBy("damcode", "start_hidx")
        .agg(
            F.max("hidx").alias("end_hidx"),
            count("*").alias("n_hours"),
            value_at_max("residual", F.abs("residual")).alias("worst"),
            F.max("threshold").alias("threshold"),
        )
    )


def build_anomaly_report(residuals: DataFrame) -> DataFrame:
    """Return each dam's threshold and its counts of test hours, flagged hours and episodes."""
    is_episode_start = col("flagged") & (col("hidx") == col("start_hidx"))
    return residuals.groupBy("damcode").agg(
        F.max("threshold").alias("threshold"),
        count("*").alias("test_hours"),
        count_if("flagged").alias("flagged_hours"),
        count_if(is_episode_start).alias("episodes"),
    )


def get_worst_episode_context(
    residuals: DataFrame, horizon: int = ANOMALY_HORIZON
) -> DataFrame:
    """Return the rows of each dam's worst episode, plus ``CONTEXT_HOURS`` on either side."""
    dam_window = full_series_window("damcode")
    worst_start = value_at_max(
        "start_hidx", when(col("flagged"), F.abs("residual"))
    ).over(dam_window)
    worst_episode_hidx = when(col("start_hidx") == col("worst_start"), col("hidx"))
    is_in_context = col("hidx").between(
        col("worst_start") - CONTEXT_HOURS, col("worst_end") + CONTEXT_HOURS
    )
    return (
        residuals.withColumn("worst_start", worst_start)
        .withColumn("worst_end", F.max(worst_episode_hidx).over(dam_window))
        .filter(is_in_context)
        .select(
            "damcode",
            clock.hidx_to_timestamp().alias("ts"),
            clock.hidx_to_timestamp("worst_start").alias("episode_start"),
            clock.hidx_to_timestamp(col("hidx") + horizon).alias("target_ts"),
            "actual",
            "predicted",
            "flagged",
        )
    )
