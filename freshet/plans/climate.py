"""Jobs that analyze flood and rainfall trends over twenty years of daily readings."""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import climate
from freshet.plans.study import Source, Study
from freshet.sources import datasets


def annual_flood_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each dam and year with sufficient coverage, and flag dams with long records."""
    return climate.summarize_annual(Study.of(spark, source).clean(datasets.DAM_DAILY))


def flood_index_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a yearly flood index across long-record dams: 1 is a typical year, 2 is twice that."""
    return climate.compute_flood_index(annual_flood_summary(spark, source))


def flood_trend_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Test for trends in flood magnitude, rainfall and the number of heavy-rain days."""
    return climate.compute_index_trends(flood_index_by_year(spark, source))


def dam_trend_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Test each long-record dam for a trend in its yearly peak inflow."""
    return climate.compute_dam_trends(annual_flood_summary(spark, source))
