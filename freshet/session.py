"""Spark configuration tuned for these jobs, for both new and existing sessions."""

import logging
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_RAW_BYTES_PER_PARTITION = 4 << 20

# Readings compress to a few bytes per row. Spark sizes tasks by compressed bytes, so its defaults
# would give a single task ten million rows to sort.
_TASK_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
TASK_SETTINGS = {
    **_TASK_SIZE_LIMITS,
    # Fit 20 years of one series in the in-memory window buffer to avoid a spillable one per dam.
    "spark.sql.windowExec.buffer.in.memory.threshold": "200000",
    "spark.sql.files.openCostInBytes": "128k",
}
RECOMMENDED_SETTINGS = {
    **TASK_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs share most of their stages, so a larger codegen cache lets them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a call site for every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``8m``, ``128MB`` or ``4096``, to bytes."""
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(amount) * 1024 ** "bkmgtp".index(unit or "b")


def configure_task_sizes(spark: SparkSession, raw_bytes: int) -> None:
    """Configure the session for small tasks, given the size of the largest raw table in bytes.

    The settings are not restored afterwards, because jobs return lazily evaluated DataFrames.
    ``TASK_SETTINGS`` override Spark's defaults. For values already set on the session, scan and
    shuffle partition sizes are only ever lowered, and the initial shuffle partition count is only
    ever raised.
    """
    for key, value in TASK_SETTINGS.items():
        current_value = spark.conf.get(key, None)
        if current_value is None:
            spark.conf.set(key, value)
        elif key in _TASK_SIZE_LIMITS and _parse_byte_size(
            current_value
        ) > _parse_byte_size(value):
            logger.warning(
                "lowering %s from %s to %s, to keep tasks small",
                key,
                current_value,
                value,
            )
            spark.conf.set(key, value)
    required_partitions = raw_bytes // _RAW_BYTES_PER_PARTITION
    if required_partitions > get_shuffle_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS_KEY, required_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, before AQE coalesces small partitions."""
    conf = spark.conf
    return int(
        conf.get(INITIAL_PARTITIONS_KEY, None)
        or conf.get("spark.sql.shuffle.partitions")
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, Spark's own setting is used."""
    builder = SparkSession.builder.appName("freshet")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
