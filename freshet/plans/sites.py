"""Reference data jobs for dams, gauges, weather stations and the mappings between them."""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import sites
from freshet.plans.study import Source, Study


def flatten_gauge_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Map each dam to its upstream gauges and flag the test gauges."""
    return sites.build_gauge_links(
        Study.of(spark, source).archive.table("gauge_catalog")
    )


def dam_directory(spark: SparkSession, source: Source) -> DataFrame:
    """List each facility with its type, basin and size specifications."""
    return Study.of(spark, source).directory.drop(*sites.SPEC_LEVEL_COLUMNS)


def nearest_weather_stations(spark: SparkSession, source: Source) -> DataFrame:
    """Map each dam that has coordinates to its three nearest weather stations."""
    return Study.of(spark, source).station_links
