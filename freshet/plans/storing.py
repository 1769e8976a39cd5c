"""Partitioning and sort order for warehouse tables that multiple jobs write."""

from pyspark.sql import DataFrame

from freshet.operators import cleaning, features
from freshet.operators.series import convert_hour_indexes
from freshet.sources import datasets
from freshet.sources.datasets import Dataset
from freshet.sources.warehouse import Warehouse

_MART_COLUMNS = (
    "damcode",
    "hidx",
    *features.READING_FEATURES,
    *features.INFLOW_FEATURES,
    *features.RAIN_FEATURES,
    *(f"y{horizon}" for horizon in features.HORIZONS),
    "year",
    "month",
    "hour",
    *features.UPSTREAM_FEATURES,
)
_HOURLY_WRITERS_PER_YEAR = 3


def store_clean_table(
    warehouse: Warehouse, dataset: Dataset, clean_df: DataFrame
) -> DataFrame:
    """Write a clean table partitioned by year, sorted for data skipping on per-series lookups."""
    num_writers = 1 if dataset is datasets.DAM_DAILY else _HOURLY_WRITERS_PER_YEAR
    sort_columns = cleaning.clean_table_key(dataset)
    is_partitioned_by_dam = dataset is datasets.DAM_HOURLY
    return warehouse.write(
        dataset.clean_table,
        clean_df,
        ["year"],
        sort_columns,
        num_writers,
        shuffle=not is_partitioned_by_dam,
    )


def store_feature_mart(
    warehouse: Warehouse, upstream_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Write hourly dam features, forecast targets and ``extra_columns``, partitioned by year."""
    features_df = features.with_dam_features(upstream_df)
    mart_df = convert_hour_indexes(features_df.select(*_MART_COLUMNS, *extra_columns))
    return warehouse.write(
        "feature_mart", mart_df, ["year"], ["damcode", "ts"], shuffle=False
    )
