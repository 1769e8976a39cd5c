"""Aggregate daily data into annual flood metrics and test them for trends over twenty years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile,
    try_divide,
    when,
)

from freshet.operators.ranking import compute_exact_medians
from freshet.operators.statistics import classify_trend, compute_yearly_trends
from freshet.operators.tables import create_label_df, union_by_name
from freshet.sources.workspace import materialize

MIN_DAYS_PER_YEAR = 330
HEAVY_DAY_MM = 50
# A long record has at least 17 years with sufficient coverage and starts in 2008 or earlier.
LONG_RECORD_YEARS = 17
LONG_RECORD_START = 2008

INDEX_METRICS = ["flood_index", "median_rain", "mean_heavy_days"]


def summarize_annual(daily: DataFrame) -> DataFrame:
    """Aggregate rain and peak inflow per dam and well-covered year, and flag ``long_record``."""
    annual = daily.groupBy("damcode", "year").agg(
        count("*").alias("n_days"),
        coalesce(F.round(F.sum("rain_mm"), 6), lit(0.0)).alias("rain_total"),
        F.max("inflow").alias("max_inflow"),
        count_if(col("rain_mm") >= HEAVY_DAY_MM).alias("heavy_days"),
    )
    dam_window = Window.partitionBy("damcode")
    is_long_record = (count("*").over(dam_window) >= LONG_RECORD_YEARS) & (
        F.min("year").over(dam_window) <= LONG_RECORD_START
    )
    return annual.filter(col("n_days") >= MIN_DAYS_PER_YEAR).withColumn(
        "long_record", is_long_record
    )


def compute_flood_index(annual: DataFrame) -> DataFrame:
    """Compute the yearly median across long-record dams of peak inflow / the dam's median peak."""
    median_peak = percentile("max_inflow", 0.5).over(Window.partitionBy("damcode"))
    dam_years = materialize(
        annual.filter("long_record").select(
            "year",
            "heavy_days",
            try_divide("max_inflow", median_peak).alias("flood_index"),
            col("rain_total").alias("median_rain"),
        )
    )
    median_metrics = ["flood_index", "median_rain"]
    values = dam_years.unpivot("year", median_metrics, "metric", "value")
    medians = (
        compute_exact_medians(values, ["year", "metric"], "value")
        .groupBy("year")
        .agg(
            *(
                F.max(when(col("metric") == m, col("median"))).alias(m)
                for m in median_metrics
            )
        )
    )
    totals = dam_years.groupBy("year").agg(
        count("*").alias("n_dams"), avg("heavy_days").alias("mean_heavy_days")
    )
    return totals.join(medians, "year").select("year", "n_dams", *INDEX_METRICS)


def compute_index_trends(flood_index: DataFrame) -> DataFrame:
    """Run a trend test for each metric from ``compute_flood_index``, even if the input is empty."""
    values = flood_index.unpivot("year", INDEX_METRICS, "metric", "value")
    values = union_by_name(
        [values, create_label_df(flood_index.sparkSession, "metric", INDEX_METRICS)]
    )
    trends = compute_yearly_trends(
        values.withColumn("value", F.round("value", 9)), "metric", "value"
    )
    return trends.withColumn("p_value", F.round("p_value", 3)).select(
        *trends.drop("top_year").columns, classify_trend().alias("verdict"), "top_year"
    )


def compute_dam_trends(annual: DataFrame) -> DataFrame:
    """Test each long-record dam's annual peak inflow for a trend and count the dams per verdict."""
    trends = compute_yearly_trends(
        annual.filter("long_record"), "damcode", "max_inflow"
    ).drop("top_year")
    classified = materialize(
        trends.withColumns(
            {"verdict": classify_trend(), "p_value": F.round("p_value", 3)}
        )
    )
    verdict_counts = classified.groupBy("verdict").agg(
        count("*").alias("dams_with_verdict")
    )
    return classified.join(broadcast(verdict_counts), "verdict").select(
        *classified.columns, "dams_with_verdict"
    )
