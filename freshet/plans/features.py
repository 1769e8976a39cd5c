"""Feature engineering jobs for the forecast models."""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import features
from freshet.operators.series import convert_hour_indexes
from freshet.plans.storing import store_feature_mart
from freshet.plans.study import Source, Study, open_output


def upstream_gauge_features(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the rain and river gauges upstream of each dam into hourly features."""
    gauged_hours = Study.of(spark, source).upstream_hours.filter("gauged")
    return convert_hour_indexes(
        gauged_hours.select("damcode", "hidx", *features.UPSTREAM_FEATURES)
    )


def weather_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return recent rain, temperature, humidity and snow from nearby stations per dam and hour."""
    return convert_hour_indexes(Study.of(spark, source).weather_hours)


def build_feature_mart(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write the forecast features and targets for every dam and hour, partitioned by year.

    The upstream columns are null if the archive has no gauge tables.
    """
    return store_feature_mart(
        open_output(spark, out), Study.of(spark, source).upstream_hours
    )
