"""Working space for jobs, inside the shared folder named by ``spark.checkpoint.dir``."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from freshet.sources import files

logger = logging.getLogger(__name__)

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="freshet-"))
    return sc.getCheckpointDir()


def _generate_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/freshet/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when its ``scratch_scope`` or the application ends."""
    folder = _generate_unique_path(spark, "scratch")
    cleanup = files.make_temp_folder(spark, folder)
    if scope := _scope.get():
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def resolve_output_folder(spark: SparkSession, requested_folder: str | None) -> str:
    """Return the requested output folder, defaulting to a new path in the shared folder."""
    folder = (
        requested_folder.rstrip("/")
        if requested_folder
        else _generate_unique_path(spark, "output")
    )
    logger.info("results go to %s", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, allows column pruning for each reader and
    gives the planner accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like ``materialize``, but bucketed so windows, groups and joins on ``key`` need no shuffle.

    Input that is already hash-partitioned by ``key`` into ``num_buckets`` is not shuffled again.
    """
    spark = df.sparkSession
    table_name = f"freshet_scratch_{uuid.uuid4().hex}"
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(
        table_name, "parquet", path=f"{create_scratch_folder(spark)}/rows"
    )
    # Bucketing metadata requires a catalog table. The DataFrame and its files survive the drop.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
