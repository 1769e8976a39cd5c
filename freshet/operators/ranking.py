"""Distributed row numbers, ranks and medians for groups too large for a single task.

A plain window or ``percentile`` processes each group in one task. That works for one dam's hourly
rows, but not for groups such as all dams or all files of a dataset, which grow with the archive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from freshet.sources.workspace import materialize


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows overall, with their 1-based rank in ``place``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``. The limit applies pre-shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add each group's inclusive cumulative sum of ``weight`` (``running``) and its ``total``.

    Rows are range-partitioned by the sort order and summed in parallel; per-partition subtotals
    then give each partition its offset. Range boundaries are sampled, so the partitioned data is
    materialized to ensure that both reads see the same partitioning.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    partition_keys = [*group_cols, "_range"]

    offset_window = Window.partitionBy(*group_cols).orderBy("_range")
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*partition_keys).agg(F.sum(weight).alias("_weight"))
    offsets = subtotals.select(
        *partition_keys,
        (F.sum("_weight").over(offset_window) - col("_weight")).alias("_before"),
        F.sum("_weight").over(total_window).alias("total"),
    )
    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    local_sum = F.sum(weight).over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, partition_keys).select(
        *df.columns, (col("_before") + local_sum).alias("running"), "total"
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must have no ties.

    Rows are shuffled once into sorted range partitions, assigned increasing IDs and materialized.
    One offset per group and partition then converts the IDs to row numbers.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    id_cols = {"_range": spark_partition_id(), "_number": monotonically_increasing_id()}
    partitioned = materialize(sorted_df.withColumns(id_cols))
    partition_keys = [*group_cols, "_range"]

    row_count = count("*").alias("_size")
    first_id = F.min("_number").alias("_first")
    rows_before = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("_size")
    partition_stats = partitioned.groupBy(*partition_keys).agg(row_count, first_id)
    offsets = materialize(
        partition_stats.select(
            *partition_keys, (rows_before + 1 - col("_first")).alias("_shift")
        )
    )
    row_number = col("_number") + col("_shift")
    return partitioned.join(offsets, partition_keys).select(
        *df.columns, row_number.alias(output_col)
    )


def compute_value_rank_ranges(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``first`` and ``last`` rank of each distinct non-null value per group.

    Duplicate values are pre-aggregated before the shuffle, so frequent values cause no skew.
    """
    counts = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    return with_running_total(counts, group_cols, [value_col], col("count")).select(
        *group_cols,
        value_col,
        (col("running") - col("count") + 1).alias("first"),
        col("running").alias("last"),
        "total",
    )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` and ``upper_median`` of each group with a non-null value."""

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(rank.between(col("first"), col("last")), col(value_col)))

    lower = value_at_rank(expr("(total + 1) div 2"))
    upper = value_at_rank(expr("total div 2 + 1"))
    rank_ranges = compute_value_rank_ranges(df, group_cols, value_col)
    return rank_ranges.groupBy(*group_cols).agg(
        ((lower + upper) / 2).alias("median"), upper.alias("upper_median")
    )
