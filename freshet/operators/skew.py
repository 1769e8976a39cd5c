"""Skew-tolerant joins of group aggregates back onto their input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    struct,
    when,
)

from freshet.sources.workspace import materialize

MAX_BROADCAST_GROUPS = 10_000


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    aggregate: Column,
    largest: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Add a group aggregate to each row, like a window partitioned by the non-null ``keys``.

    Aggregates of the ``largest`` groups are broadcast, and their rows stay spread across partitions.
    Any other group holds at most ``1 / largest`` of all rows and uses a regular join on the keys.
    """
    keys = list(keys)
    aggregates = materialize(
        df.groupBy(*keys).agg(
            struct(aggregate.alias(name)).alias("_value"),
            count("*").alias("_size"),
            lit(-1).alias("_lane"),
        )
    )
    by_size = aggregates.orderBy(desc("_size")).select(
        *keys, col("_value").alias("_large")
    )
    with_large = df.join(broadcast(by_size.limit(largest)), keys, "left")
    # Aggregates all have salt -1. Rows resolved by the broadcast get other salts and match nothing.
    salt = when(col("_large").isNull(), -1).otherwise(spark_partition_id())
    joined = with_large.withColumn("_lane", salt).join(
        aggregates, [*keys, "_lane"], "left"
    )
    return joined.select(*df.columns, coalesce("_large", "_value")[name].alias(name))
