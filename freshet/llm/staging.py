"""Helpers for multi-join jobs: skew handling and cleanup of intermediate data."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from freshet.sources.workspace import materialize, create_scratch_folder, scratch_scope

_ENABLED_SPARK_CONFS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)
_arithmetic_lock = threading.RLock()


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def wrapping_arithmetic(spark: SparkSession) -> Iterator[None]:
    """Disable ANSI mode so that integer overflow wraps around in columns added within this block.

    Spark fixes an expression's evaluation mode when it is added to a DataFrame, so this still
    applies if the action runs after the block exits.
    """
    with _arithmetic_lock, _override_spark_conf(
        spark, {"spark.sql.ansi.enabled": "false"}
    ):
        yield


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to rows whose join keys may be skewed.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its key and would skip that shuffle unless passed through a generator.
    """
    return aggregated.select(inline(array(struct("*"))))


def materialize_compact(df: DataFrame) -> DataFrame:
    """Materialize narrow rows as one file per core to avoid a small file per shuffle partition."""
    return materialize(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


def run_staged(spark: SparkSession, pipeline: Callable[[], DataFrame]) -> DataFrame:
    """Run ``pipeline``, write its result to the shared folder, and clean up intermediate data.

    Each step materializes a table from which work can be recomputed after executor loss, so Spark
    can delete a step's shuffle files as soon as it finishes. The intermediate tables are deleted
    once the result has been written.
    """
    path = f"{create_scratch_folder(spark)}/rows"
    with _override_spark_conf(
        spark, dict.fromkeys(_ENABLED_SPARK_CONFS, "true")
    ), scratch_scope():
        result = pipeline()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
