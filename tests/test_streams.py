"""Streaming tests for restarts, replayed batches and late data. All readings are synthetic."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, concat, concat_ws, explode, expr, lit, when
from freshet.plans import streams
from freshet.streaming import deliveries
from freshet.streaming.dams import StormSink
from freshet.streaming.gauges import LevelSink, RainSumSink
from freshet.streaming.ingest_status import IngestStatusSink
from tests.builders import (
    HOUR,
    JULY_START,
    collect_column,
    make_dam_row,
    make_fetched_at,
    make_gauge_row,
    profiles,
    collect_records,
    table,
    write_archive,
    write_table,
)


def test_restarted_job_reads_only_new_files_and_keeps_highest_inflow(spark, tmp_path):
    archive = write_archive(tmp_path / "archive")
    inbox = tmp_path / "inbox"

    def ingest_file(name, inflow):
        write_table(
            inbox / f"{name}.parquet",
            "raw_dam_hourly",
            [make_dam_row(JULY_START, inflowqy=inflow)],
        )
        cleaned_df = streams.stream_clean_dam_hourly(
            spark, archive, str(tmp_path / "out"), str(inbox)
        )
        return collect_column(cleaned_df, "inflow_raw", "ts")

    assert [ingest_file("a", "3"), ingest_file("b", "7"), ingest_file("c", "5")] == [
        [3],
        [7],
        [7],
    ]


def test_inbox_files_with_old_mtime_are_processed_after_backfill(spark, tmp_path):
    archive = write_archive(
        tmp_path / "archive", raw_level_hourly=[make_gauge_row(JULY_START, hourwal="1")]
    )
    output_dir = str(tmp_path / "out")
    late_file = tmp_path / "inbox/late.parquet"
    streams.stream_upsert_level_rows(spark, archive, output_dir)

    write_table(
        late_file, "raw_level_hourly", [make_gauge_row(JULY_START, day=2, hourwal="2")]
    )
    os.utime(late_file, (JULY_START.timestamp(), JULY_START.timestamp()))
    (row,) = collect_records(
        streams.stream_upsert_level_rows(
            spark, archive, output_dir, str(late_file.parent)
        )
    )
    assert (row["level_m"], row["n_received"]) == (2, 2)


def test_multi_file_table_is_streamed_in_place(spark, tmp_path):
    archive = write_archive(tmp_path / "archive", without=["raw_level_hourly"])
    for day in range(1, 7):
        part_file = tmp_path / f"archive/raw_level_hourly.parquet/{day}.parquet"
        write_table(
            part_file,
            "raw_level_hourly",
            [make_gauge_row(JULY_START, day=day, hourwal=str(day))],
        )

    (row,) = collect_records(
        streams.stream_upsert_level_rows(spark, archive, str(tmp_path), in_place=True)
    )
    assert (row["level_m"], row["n_received"]) == (6, 6)
    assert not (tmp_path / "live_levels/inbox").exists()
    assert len(list(tmp_path.glob("live_levels/checkpoint/commits/[0-9]*"))) == 3


def test_replaying_batch_that_failed_after_upsert_is_idempotent(spark, tmp_path):
    inbox = tmp_path / "inbox"
    checkpoint = str(tmp_path / "checkpoint")
    sink = LevelSink(spark, str(tmp_path / "out"), table(spark, "gauge_catalog"))

    def read_stream():
        return deliveries.read_inbox_stream(spark, str(inbox), "raw_level_hourly")

    def upsert_and_fail(batch_df, batch_id):
        sink(batch_df, batch_id)
        raise InterruptedError

    write_table(
        inbox / "a.parquet",
        "raw_level_hourly",
        [make_gauge_row(JULY_START, day=5, hourwal="")] * 2,
    )
    with pytest.raises(StreamingQueryException):
        deliveries.run_available_now(read_stream(), upsert_and_fail, checkpoint)
    write_table(
        inbox / "b.parquet",
        "raw_level_hourly",
        [make_gauge_row(JULY_START, day=2, hourwal="1.5")],
    )
    deliveries.run_available_now(read_stream(), sink, checkpoint)

    (row,) = collect_records(sink.table.read())
    assert (row["level_m"], row["n_received"]) == (None, 3)
    assert (row["first_fetched_at"], row["fetched_at"]) == (
        make_fetched_at(2),
        make_fetched_at(5),
    )


def test_late_readings_merge_and_split_storms(spark, tmp_path):
    sink = StormSink(spark, str(tmp_path))

    def process_batch(batch_id, inflow, rain_by_hour):
        rows = [
            make_dam_row(JULY_START + h * HOUR, inflowqy=inflow, rf=mm)
            for h, mm in rain_by_hour.items()
        ]
        sink(table(spark, "raw_dam_hourly", rows), batch_id)
        return collect_column(sink.table.read(), "rain_total", "start_ts")

    assert process_batch(0, "1", {0: "20", 12: "20"}) == []
    assert process_batch(1, "1", {6: "1", 12: "20"}) == [41]
    assert process_batch(2, "2", {6: "0"}) == []
    assert process_batch(3, "1", dict.fromkeys(range(18, 618, 6), "1")) == [120]
    assert process_batch(4, "1", {618: "1", 625: "30"}) == [121, 30]


def test_revised_reading_updates_rolling_sums_across_year_boundary(spark, tmp_path):
    sink = RainSumSink(spark, str(tmp_path), table(spark, "gauge_catalog"))
    year_end = datetime(2023, 12, 31, 23)

    def process_batch(batch_id, rain_by_hour):
        rows = [
            make_gauge_row(year_end + h * HOUR, day=batch_id + 1, hourrf=mm)
            for h, mm in rain_by_hour
        ]
        sink(table(spark, "raw_rain_hourly", rows), batch_id)
        return collect_column(sink.table.read(), "rain_sum24", "ts")

    assert process_batch(0, [(0, "1")]) == [1]
    assert process_batch(1, [(23, "2"), (24, "")]) == [1, 3, 2]
    assert process_batch(2, [(0, "10")]) == [10, 12, 2]


def test_patches_are_applied_in_log_order_not_arrival_order(spark, tmp_path):
    sink = IngestStatusSink(spark, str(tmp_path))

    def process_batch(batch_id, day, **metrics):
        keys = {"dataset": "rain_hourly", "file_name": "f", "log_no": day}
        sink(
            table(
                spark,
                "ingest_log",
                [keys | metrics | {"logged_at": make_fetched_at(day)}],
            ),
            batch_id,
        )
        (row,) = collect_records(sink.status())
        return row["n_records"], row["n_rows"]

    assert process_batch(0, day=5, edge_added=1) == (1, 0)
    assert process_batch(1, day=3, n_rows=10) == (2, 11)
    assert process_batch(2, day=7, n_rows=20) == (3, 20)


def test_deleted_checkpoint_raises_error(spark, tmp_path):
    checkpoint = deliveries.get_checkpoint_path(spark, str(tmp_path))
    assert deliveries.get_checkpoint_path(spark, str(tmp_path)) == checkpoint
    os.rmdir(checkpoint)
    with pytest.raises(FileNotFoundError):
        deliveries.get_checkpoint_path(spark, str(tmp_path))


def make_raw_hourly_df(spark, codes: list[str], start_hour: int, end_hour: int):
    """Build one row per code and hour (offset from 2021-01-01) with dam, gauge and log columns."""
    timestamp = expr("TIMESTAMP_NTZ '2021-01-01' + INTERVAL 1 HOUR * id")
    timestamp_str = timestamp.cast("string")
    rain = when(col("id") % 100 < 5, "9").otherwise("0")
    constant_columns = (
        "inflowqy",
        "totdcwtrqy",
        "rsvwtqy",
        "rsvwtrt",
        "lowlevel",
        "acmtlrf",
        "hourwal",
        "flux",
    )
    df = spark.range(start_hour, end_hour).withColumn("code", explode(lit(codes)))
    return df.withColumns(
        {
            **dict.fromkeys(("q_damcode", "q_stn"), col("code")),
            **dict.fromkeys(("fetched_at", "logged_at"), timestamp),
            **dict.fromkeys(("rf", "hourrf"), rain),
            **dict.fromkeys(constant_columns, lit("17")),
            "q_from": timestamp_str,
            "dam_time": concat(timestamp_str.substr(6, 8), lit("시")),
            "station_time": timestamp_str.substr(1, 16),
            "dataset": lit("dam_hourly"),
            "file_name": concat_ws("_", "code", "id"),
            **dict.fromkeys(("log_no", "n_rows"), col("id")),
            **dict.fromkeys(("n_pages", "edge_added"), lit(1)),
            "is_complete": lit(True),
        }
    )
