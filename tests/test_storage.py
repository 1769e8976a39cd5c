"""Storage tests: round trips, reruns and interrupted writes. Edge-case strings are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from freshet.operators import cleaning, inflow, late_rows
from freshet.plans import collection, features
from freshet.sources import files
from freshet.sources.layered import LayeredTable
from freshet.sources.partitioned import YearPartitionedTable
from freshet.sources.workspace import create_scratch_folder, scratch_scope
from tests.builders import (
    HOUR,
    JULY_START,
    collect_column,
    make_dam_row,
    make_df,
    explain_plan,
    collect_records,
    table,
    write_archive,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "0100",
    'a,"b"',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    "\\N",
    "#",
    "가나 ",
]
DST_GAP_HOUR = datetime(2023, 3, 12, 2)


@pytest.fixture
def url(spark, tmp_path):
    # Derby runs embedded in the test JVM; discard its output so it does not write a log file.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path):
    outer_folder = create_scratch_folder(spark)
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark)
    with pytest.raises(FileExistsError):
        files.make_temp_folder(spark, str(tmp_path))
    assert scoped_folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert (
        files.exists(spark, outer_folder)
        and tmp_path.exists()
        and not files.exists(spark, scoped_folder)
    )


def test_readers_see_complete_partitions_after_interrupted_publish(
    spark, tmp_path, monkeypatch
):
    initial_df = make_df(spark, "n bigint, year int", [(1, 2022), (1, 2023)])
    initial_df.write.parquet(str(tmp_path / "counts"), partitionBy="year")
    counts_table = YearPartitionedTable(
        spark, str(tmp_path / "counts"), initial_df.schema
    )
    untouched_files = list(tmp_path.glob("counts/year=2022/*"))

    def truncate_partition_and_fail(self):
        initial_df.select("n").limit(0).write.parquet(
            f"{self.path}/year=2023", mode="overwrite"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(YearPartitionedTable, "recover", truncate_partition_and_fail)
        counts_table.replace_years(
            counts_table.read([2023]).withColumn("n", col("n") + 1)
        )
    assert collect_column(counts_table.read(), "n", "year") == [1, 2]

    for _ in range(2):
        counts_table.recover()
        assert collect_column(spark.read.parquet(counts_table.path), "n", "year") == [
            1,
            2,
        ]
    assert list(tmp_path.glob("counts/year=2022/*")) == untouched_files


def test_layer_appends_are_atomic_idempotent_and_compacted(
    spark, tmp_path, monkeypatch
):
    def sum_by_year(df):
        return df.groupBy("year").agg(F.sum("n").alias("n"))

    counts_table = LayeredTable(
        spark, str(tmp_path), "n bigint, year int", sum_by_year, ["year"], fan_in=2
    )

    def append_layer(change_id):
        counts_table.append(
            change_id, lambda: make_df(spark, "n bigint, year int", [(1, 2023)])
        )

    append_layer(0)
    snapshot_df = counts_table.read()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("freshet.sources.files.rename", lambda *_: 1 / 0)
        append_layer(1)
    assert collect_column(counts_table.read(), "n", "year") == [1]

    for change_id in (1, 1, 2, 3, 0, 4):
        append_layer(change_id)
    assert collect_column(counts_table.read(), "n", "year") == [5]
    assert collect_column(snapshot_df, "n", "year") == [1]
    assert (
        len(list(tmp_path.glob("layers/*"))) - len(counts_table.unused_folders()) == 2
    )


def test_late_neighbouring_reading_restores_inflow_flagged_as_outlier(spark, tmp_path):
    def make_raw_df(inflow_by_hour):
        rows = [
            make_dam_row(JULY_START + hour * HOUR, inflowqy=value)
            for hour, value in inflow_by_hour.items()
        ]
        return table(spark, "raw_dam_hourly", rows)

    initial_df = cleaning.clean_dam_hourly(
        make_raw_df(dict.fromkeys(range(3000), "5") | {3000: "900"})
    )
    hourly_table = YearPartitionedTable(
        spark, str(tmp_path / "hourly"), initial_df.schema
    )
    initial_df.write.parquet(hourly_table.path, partitionBy="year")
    assert hourly_table.read().filter("inflow_outlier").count() == 1

    merged_df = late_rows.merge_late_rows(
        hourly_table, make_raw_df({0: "4", 3002: "800"})
    )
    changed_rows = collect_records(
        merged_df.filter("merge_action <> 'unchanged'"), "hidx"
    )
    assert [
        (row["merge_action"], row["inflow"], row["is_gap"]) for row in changed_rows
    ] == [
        ("updated", 900, False),
        ("inserted", None, True),
        ("inserted", 800, False),
    ]


def test_feature_mart_without_gauge_tables_has_null_upstream_columns(spark, tmp_path):
    missing_tables = ["raw_rain_hourly", "raw_level_hourly", "gauge_catalog"]
    archive = write_archive(
        tmp_path,
        missing_tables,
        raw_dam_hourly=[make_dam_row(JULY_START, inflowqy="3")],
    )
    (row,) = collect_records(features.build_feature_mart(spark, archive))
    assert (row["s3"], row["up_rain"], row["up_flow_d3"]) == (3, None, None)


def test_status_file_is_not_rewritten_when_unchanged(spark, small_archive, tmp_path):
    rows = collect_records(
        collection.collection_progress(spark, small_archive, str(tmp_path))
    )
    status_path = tmp_path / "status.json"
    assert json.loads(status_path.read_text())["totals"]["have"] == sum(
        row["have"] for row in rows
    )
    original_mtime = status_path.stat().st_mtime_ns
    collection.collection_progress(spark, small_archive, str(tmp_path))
    assert status_path.stat().st_mtime_ns == original_mtime
