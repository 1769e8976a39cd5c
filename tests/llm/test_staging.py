"""Tests for skew join handling and intermediate table cleanup in staged jobs."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from freshet.llm.staging import prepare_for_skew_join, run_staged
from freshet.sources import files
from freshet.sources.workspace import materialize
from tests.builders import collect_records, settings

LARGE_DATA_CONF = {
    "autoBroadcastJoinThreshold": -1,
    "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "adaptive.skewJoin.skewedPartitionFactor": 2,
    "adaptive.advisoryPartitionSizeInBytes": "1k",
    "adaptive.coalescePartitions.enabled": False,
}


def test_join_with_aggregate_splits_skewed_key_across_tasks(spark):
    join_key = when(col("id") % 2 == 0, -1).otherwise(col("id") % 1000)
    skewed_df = spark.range(40_000, numPartitions=16).withColumn("key", join_key)

    def run_job():
        min_ids_df = prepare_for_skew_join(
            skewed_df.groupBy("key").agg(F.min("id").alias("lowest"))
        )
        return skewed_df.join(min_ids_df, "key").withColumn(
            "task", spark_partition_id()
        )

    with settings(spark, LARGE_DATA_CONF):
        rows = collect_records(run_staged(spark, run_job))
    assert len(rows) == 40_000 and all(
        row["lowest"] == max(row["key"], 0) for row in rows
    )
    assert len({row["task"] for row in rows if row["key"] == -1}) > 2


def test_deletes_intermediate_tables_and_restores_session_conf(spark):
    original_conf = spark.conf.getAll
    intermediate_files = []

    def run_job():
        df = materialize(spark.range(3))
        intermediate_files.extend(df.inputFiles())
        return df

    assert run_staged(spark, run_job).count() == 3
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )
    assert spark.conf.getAll == original_conf
