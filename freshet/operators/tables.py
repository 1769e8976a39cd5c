"""Helpers to union, label and compare DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
)

from freshet.functions.values import null_to_zero
from freshet.session import get_shuffle_partitions

TOTAL_LABEL = "all"


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_labels(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a column with the label of each row's source table."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*") for label, df in tables.items()
    )


def create_label_df(
    spark: SparkSession, label_col: str, values: Sequence[object]
) -> DataFrame:
    """Create a DataFrame with one row per value, for reports that must include empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(label_col)
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that expands each input row into one row per record."""
    return inline(array(*(struct(*alias_columns(record)) for record in records)))


def with_total_group(df: DataFrame, group_col: str) -> DataFrame:
    """Emit each row twice: once with its original ``group_col`` value and once with ``all``."""
    return df.withColumn(group_col, explode(array(group_col, lit(TOTAL_LABEL))))


def compare_row_counts(
    original: DataFrame, copies: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each distinct row's occurrences per table, as ``in_original`` and one column per copy.

    All tables are scanned once and share one shuffle. The comparison is null-safe.
    """
    tables = {"in_original": original, **copies}
    tagged = union_by_name(
        df.select(*original.columns, lit(index).alias("_table"))
        for index, df in enumerate(tables.values())
    )
    counts = {
        name: count_if(col("_table") == index) for index, name in enumerate(tables)
    }
    return tagged.groupBy(*original.columns).agg(*alias_columns(counts))


def count_extra_rows(left_col: str, right_col: str) -> Column:
    """Aggregate ``compare_row_counts`` output to count the left table's rows missing from the right."""
    return null_to_zero(F.sum(greatest(col(left_col) - col(right_col), lit(0))))


def get_task_count(df: DataFrame, tasks_per_core: int = 1) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size.

    Spark coalesces shuffle partitions by byte size unless given an explicit count.
    """
    spark = df.sparkSession
    return max(
        get_shuffle_partitions(spark),
        tasks_per_core * spark.sparkContext.defaultParallelism,
    )
