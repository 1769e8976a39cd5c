"""Repartition raw rows by dam or gauge so that all downstream steps share a single shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, least, lit, struct, when

from freshet.functions.values import null_to_false, null_to_zero
from freshet.operators.cleaning import deduplicate_raw
from freshet.sources.datasets import Dataset

# Target raw rows per task. Fits twenty years of one series, even if downloaded twice.
ROWS_PER_TASK = 500_000


def repartition_by_series(dataset: Dataset, raw: DataFrame) -> tuple[DataFrame, int]:
    """Repartition raw hourly rows by dam or gauge, returning them with the partition count.

    Partitions are sized by row count, since size on disk is a poor estimate of memory use. Skewed
    series above ``ROWS_PER_TASK`` are deduplicated first, which bounds them to one row per hour.
    There are never more skewed series than partitions.
    """
    series_key = col(dataset.series[-1])
    count = col("count")
    series_counts = raw.groupBy(series_key).count()
    n_rows, skewed_series = series_counts.agg(
        null_to_zero(F.sum(least(count, lit(ROWS_PER_TASK)))),
        collect_list(when(count > ROWS_PER_TASK, struct(series_key))),
    ).first()
    if skewed_keys := [key for (key,) in skewed_series]:
        is_skewed = series_key.isin(skewed_keys) | (
            series_key.isNull() & lit(None in skewed_keys)
        )
        deduplicated = deduplicate_raw(dataset, raw.filter(is_skewed))
        raw = raw.filter(~null_to_false(is_skewed)).union(deduplicated)
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_rows / ROWS_PER_TASK))
    return raw.repartition(n_partitions, series_key), n_partitions
