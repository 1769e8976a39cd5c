"""Tests for API quota usage and collection progress. All API keys and calls are synthetic."""

import json
from datetime import date

from freshet.operators import call_log, downloads, ingest_log, sites
from freshet.plans import collection
from tests.builders import (
    HOUR,
    JULY_START,
    collect_column,
    make_dam_row,
    make_fetched_at,
    collect_records,
    table,
    write_archive,
)


def make_api_call(
    key_no: int, day: int = 5, hour: int = 0, op: str = "hourlist", **fields: object
) -> dict:
    request = {
        "key_no": key_no,
        "op": op,
        "logged_at": make_fetched_at(day) + hour * HOUR,
    }
    return {**request, "sec": 1.0, "attempt": 1, **fields}


def test_quota_usage_reports_latest_block_per_key_and_resets_daily(spark):
    calls = [
        make_api_call(1, problem="unauthorized"),
        make_api_call(1, hour=1, problem="quota_exceeded"),
        make_api_call(1, hour=2, problem="empty_body"),
        make_api_call(1, day=6),
        make_api_call(2, problem="unauthorized"),
        make_api_call(2, problem="quota_exceeded"),
        *[make_api_call(3)] * 2,
        *[make_api_call(4)] * 80,
    ]
    usage_df = call_log.compute_quota_usage(table(spark, "call_log", calls), limit=76)
    rows = collect_records(usage_df, "key_no", "call_date")
    assert [(row["blocked"], row["calls_left"], row["may_start"]) for row in rows] == [
        ("quota_exceeded", 0, False),
        (None, 75, True),
        ("unauthorized", 0, False),
        (None, 74, False),
        (None, 0, False),
    ]


def test_call_stats_count_each_failure_in_one_category(spark):
    calls = [
        make_api_call(1, op="other", sec=4.0, n_rows=0, http_status=429),
        make_api_call(
            1, op="other", sec=3.0, http_status=429, problem="empty_body", attempt=2
        ),
        make_api_call(1, op="HOURLIST", sec=2.0, problem="URLError"),
        make_api_call(1, op="other", sec=1.0),
    ]
    assert collect_records(
        call_log.compute_call_stats(table(spark, "call_log", calls))
    ) == [
        {
            "dataset": "meta",
            "calls": 4,
            "ok_calls": 1,
            "retries": 1,
            "rate_limited": 1,
            "empty_body": 0,
            "network_errors": 1,
            "other_failures": 1,
            "median_sec": 3.0,
        }
    ]


def test_slowest_dataset_determines_eta(spark):
    expected_files_df = downloads.list_expected_files(
        table(spark, "dam_codes", [{"damcode": "0100"}]),
        sites.build_gauge_links(table(spark, "gauge_catalog")),
        table(spark, "weather_stations"),
    )
    log_entry = {
        "dataset": "dam_hourly",
        "file_name": "0100_2025",
        "n_rows": 9,
        "n_pages": 18,
    }
    log_df = table(
        spark,
        "ingest_log",
        [{"log_no": 1, "logged_at": make_fetched_at(5), **log_entry}],
    )
    calls_df = table(
        spark, "call_log", [*[make_api_call(1)] * 12, make_api_call(2, day=4)]
    )

    progress_df = downloads.compute_progress(
        expected_files_df, ingest_log.get_file_states(log_df), calls_df, limit=10
    )
    rows = {row["dataset"]: row for row in collect_records(progress_df)}
    metric_cols = ("calls_left", "left_today", "days_left")
    assert [rows["dam_hourly"][name] for name in metric_cols] == [90, 10, 4]
    assert [rows["dam_daily"][name] for name in metric_cols] == [20, 20, 0]
    assert {(r["eta"], r["run_state"]) for r in rows.values()} == {
        (date(2026, 3, 9), "running")
    }


def test_collection_period_can_extend_into_new_year(spark, tmp_path):
    existing_rows = [make_dam_row(JULY_START.replace(year=2025), rf="x" * 100_000)] * 2
    archive = write_archive(
        tmp_path, dam_codes=[{"damcode": "0100"}], raw_dam_hourly=existing_rows
    )
    period_df = collection.plan_collection_period(
        spark, archive, str(tmp_path), 2024, date(2026, 2, 3)
    )
    rows = collect_records(period_df.filter("op = 'hourlist'"), "year")
    assert [(row["date_to"], row["n_rows"], row["queue_pos"]) for row in rows] == [
        (date(2024, 12, 31), 0, 2),
        (date(2025, 12, 31), 2, None),
        (date(2026, 2, 3), 0, 1),
    ]
    assert [row["n_bytes"] // 1000 for row in rows] == [0, 200, 0]
    for name in ("audit.json", "status.json"):
        document = json.loads((tmp_path / name).read_text())
        assert (document["totals"]["expected"], document["totals"]["mb"]) == (6, 0.2)
        assert [dataset["mb"] for dataset in document["datasets"]] == [0, 0.2, 0, 0, 0]

    queue_df = collection.plan_missing_downloads(spark, archive, last_year=2026)
    assert (
        collect_column(queue_df.filter("queue_pos = 1"), "file_name", "dataset")
        == ["0100_2026"] * 2
    )
