"""Data quality jobs for the raw and cleaned datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from freshet.operators import cleaning, quality
from freshet.operators.ranking import top_n
from freshet.operators.tables import union_with_labels
from freshet.plans.study import Source, Study, open_output
from freshet.sources import datasets

_CAST_CHECKED_COLUMNS = ("inflowqy", "rsvwtqy", "totdcwtrqy", "rf")
_STATION_MEASURES = {
    datasets.RAIN_HOURLY: "rain_mm",
    datasets.LEVEL_HOURLY: "level_m",
    datasets.WEATHER_HOURLY: "rain_mm",
}


def raw_column_presence(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing, empty and populated values per raw column to detect renamed fields."""
    raw_tables = Study.of(spark, source).archive.raw_tables()
    return union_with_labels(
        "dataset",
        {
            dataset.name: quality.column_presence(dataset, df)
            for dataset, df in raw_tables.items()
        },
    )


def naive_cast_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Count the dam readings that a plain numeric cast would silently lose."""
    raw_df = Study.of(spark, source).archive.raw_on_all_cores(datasets.DAM_HOURLY)
    return quality.naive_cast_loss(raw_df, _CAST_CHECKED_COLUMNS)


def trace_raw_to_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Join each raw hourly dam row to its cleaned row and label the cleaning outcome."""
    study = Study.of(spark, source)
    return quality.trace_raw_rows(study.archive.raw(datasets.DAM_HOURLY), study.hourly)


def top_impossible_inflows(
    spark: SparkSession, source: Source, count: int = 20
) -> DataFrame:
    """Return the largest inflows that cleaning rejected as outliers."""
    outliers_df = Study.of(spark, source).hourly.filter("inflow_outlier")
    sort_order = [desc("inflow_raw"), "damcode", "ts"]
    return top_n(outliers_df.select("damcode", "ts", "inflow_raw"), sort_order, count)


def dam_quality_report(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write a per-dam report of hourly data completeness and the effect of each cleaning rule."""
    study = Study.of(spark, source)
    report_df = quality.dam_quality(
        study.hourly,
        study.archive.raw(datasets.DAM_HOURLY),
        study.archive.table("dam_codes"),
    )
    return open_output(spark, out).write("dam_quality_report", report_df)


def quality_summary(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write the row and repair counts of all datasets as one long-format table."""
    study = Study.of(spark, source)
    clean_tables = {dataset: study.clean(dataset) for dataset in datasets.DATASETS}
    summary_df = quality.quality_summary(
        study.archive.raw_tables(), clean_tables, study.archive.table("gauge_catalog")
    )
    return open_output(spark, out).write("quality_summary", summary_df)


def dam_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report each dam's coverage of the study period and its rates of invalid readings."""
    return quality.dam_coverage(Study.of(spark, source).hourly)


def station_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the time range, outages and missing readings of each gauge and weather station."""
    study = Study.of(spark, source)
    reports = {
        dataset.name: quality.station_quality(study.clean(dataset), measure)
        for dataset, measure in _STATION_MEASURES.items()
    }
    return union_with_labels("dataset", reports)


def remove_band_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Null out and flag level and storage values far outside their dam's normal range."""
    despiked_df = cleaning.remove_band_spikes(
        cleaning.filter_observed_hours(Study.of(spark, source).hourly)
    )
    return despiked_df.select(
        "damcode", "ts", "level_m", "storage", "level_spike", "storage_spike"
    )
