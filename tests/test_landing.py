"""Tests for bundles, spool files and API responses. The corrupt files are synthetic."""

import gzip
import hashlib
import json
import os
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from freshet.operators import downloads, responses
from freshet.operators.gauge_files import GaugeFileStore
from freshet.plans import landing
from freshet.plans.collection import reconcile_logged_rows
from freshet.plans.features import build_feature_mart
from freshet.plans.sites import dam_directory
from freshet.sources import datasets
from freshet.sources.bundles import BundleStore
from freshet.sources.landing import restore_area
from tests.builders import (
    collect_column,
    make_gauge_row,
    explain_plan,
    collect_records,
    table,
    write_archive,
)


@pytest.fixture(scope="module")
def delivered(archive) -> dict[str, bytes]:
    rows = pq.read_table(f"{archive}/landing_files.parquet").to_pylist()
    return {row["file_path"]: row["payload"] for row in rows}


def write_files(directory: Path, contents: dict[str, bytes]) -> str:
    for name, payload in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(payload)
    return str(directory)


def read_files(directory: Path) -> dict[str, bytes]:
    return {
        str(p.relative_to(directory)): p.read_bytes()
        for p in directory.rglob("*")
        if p.is_file()
    }


def try_parse_json(payload: bytes):
    try:
        return json.loads(payload)
    except ValueError:
        return None


def count_gzip_lines(payload: bytes) -> int | None:
    try:
        return gzip.decompress(payload).count(b"\n")
    except EOFError:
        return None


def test_only_valid_bundles_are_loaded_into_store(spark, small_archive, tmp_path):
    valid_payload = gzip.compress(
        b'{"stnId": 108, "TM": "", "x": 1}\n\n[1]\n{"tm": "a"} trailing\n'
    )
    digest = hashlib.sha256(valid_payload).hexdigest()
    invalid_entries = {
        "gone": (4, digest),
        "cut": (4, digest),
        "long": (5, digest),
        "other": (4, "0"),
    }
    source_dir = write_files(
        tmp_path / "in box",
        {
            "a 1%/MANIFEST.tsv": f"weather_hourly/1.jsonl.gz\\t4\\t{digest}\r\n\n".encode(),
            "a 1%/weather_hourly/1.jsonl.gz": valid_payload,
            "a 1%/weather_hourly/extra.jsonl.gz": valid_payload[:-9],
            "bad/MANIFEST.tsv": "".join(
                f"meta/{name}.gz\t{n_lines}\t{sha}\n"
                for name, (n_lines, sha) in invalid_entries.items()
            ).encode(),
            "bad/meta/cut.gz": valid_payload[:-9],
            "bad/meta/long.gz": valid_payload,
            "bad/meta/other.gz": valid_payload,
            "bare/meta/dam_codes.jsonl.gz": valid_payload,
            "vague/MANIFEST.tsv": f"meta/a.gz\tmany\t{digest}\nmeta/b.gz\t0\t0".encode(),
            "vague/meta/a.gz": valid_payload,
            "vague/meta/b.gz": b"",
            "blank/MANIFEST.tsv": b"",
            "blank/meta/dam_codes.jsonl.gz": gzip.compress(b'{"damcode": "0100"}\n'),
        },
    )
    output_dir = tmp_path / "out"
    results = collect_records(
        landing.load_raw_bundles(spark, small_archive, str(output_dir), source_dir)
    )
    assert sorted(
        (row["bundle"], row["verdict"], row["loaded"]) for row in results
    ) == [
        ("a 1%", "ok", True),
        ("a 1%", "unlisted", True),
        *(
            ("bad", error, False)
            for error in ("bad_hash", "bad_lines", "missing", "unreadable")
        ),
        ("bare", "unlisted", False),
        ("blank", "unlisted", True),
        ("vague", "bad_lines", False),
        ("vague", "unreadable", False),
    ]
    stored_files = read_files(output_dir / "shelf")
    assert len(stored_files) == 3 and valid_payload in stored_files.values()

    counts = collect_records(
        landing.read_bundle_tables(spark, small_archive, str(output_dir), source_dir),
        "bundle",
    )
    assert [list(row.values()) for row in counts] == [
        ["a 1%", "weather_hourly", 2, 4, 4, 1, 1, True],
        ["blank", "meta", 1, 0, 1, 0, 0, False],
    ]
    assert collect_column(spark.table("shelf_dam_codes"), "damcode", "bundle") == [
        "0100"
    ]
    spark.sql("DROP VIEW shelf_dam_codes")
    assert read_files(output_dir / "shelf") == stored_files


def to_gzip_jsonl(*rows) -> bytes:
    return gzip.compress(
        "".join(json.dumps(row, default=str) + "\n" for row in rows).encode()
    )


def test_redelivered_bundle_replaces_previous_version(spark, tmp_path):
    def ingest_bundle(
        dir_name: str, bundle: str, manifest: bytes, **files: str
    ) -> list[str]:
        contents = {
            f"meta/dam_codes.{name}.gz": to_gzip_jsonl({"damcode": code})
            for name, code in files.items()
        }
        write_files(
            tmp_path / dir_name / bundle, {"MANIFEST.tsv": manifest, **contents}
        )
        source_dir = str(tmp_path / dir_name)
        counts = collect_records(
            landing.read_bundle_tables(
                spark, source_dir, str(tmp_path / "out"), source_dir
            )
        )
        assert [row["n_rows"] for row in counts] == ([] if manifest else [len(files)])
        return collect_column(spark.table("shelf_dam_codes"), "damcode", "damcode")

    assert ingest_bundle("other", "y", b"", a="0") == ["0"]
    assert ingest_bundle("first", "x", b"", a="1", b="2") == ["0", "1", "2"]
    assert ingest_bundle("fewer", "x", b"", a="3") == ["0", "3"]
    assert ingest_bundle("bad", "x", b"meta/dam_codes.a.gz\tmany\t0", a="4") == ["0"]


def test_sample_bundle_archive_has_no_nulls_in_required_columns(bundle_archive):
    required_cols = {
        dataset.raw_table: (*dataset.series, "q_from", "q_to", "fetched_at")
        for dataset in datasets.DATASETS
    }
    required_cols |= {
        "dam_codes": ["damcode"],
        "dam_specs": ["spec_no"],
        "gauge_catalog": ["q_damcode"],
        "weather_stations": ["stnid", "seen"],
        "ingest_log": ["log_no", "logged_at", "dataset", "file_name"],
    }
    for name in datasets.SCHEMAS:
        arrow_table = pq.read_table(f"{bundle_archive}/{name}.parquet")
        assert not any(
            arrow_table[column].null_count for column in required_cols.get(name, ())
        )
        assert len(arrow_table) or name not in (
            "raw_dam_hourly",
            "raw_rain_hourly",
            "ingest_log",
        )


def test_restore_area_prevents_path_traversal(spark, tmp_path):
    paths = ["spool/a/b.json", "spool/../escaped", "spool//twice", "bundle/c"]
    files_df = table(
        spark, "landing_files", [{"file_path": p, "payload": b"x"} for p in paths]
    )
    restore_area(files_df, "spool", str(tmp_path / "spool"))
    assert read_files(tmp_path) == {"spool/a/b.json": b"x"}


def make_landing_files(spark, texts):
    rows = [
        {
            "file_path": f"response/rain_hourly/{index:02d}.txt",
            "payload": text.encode("latin-1"),
        }
        for index, text in enumerate(texts)
    ]
    return table(spark, "landing_files", rows)


def make_api_response(code="00", **body):
    return json.dumps({"response": {"header": {"resultCode": code}, "body": body}})


def test_classifies_api_responses(spark):
    def make_gateway_error(code):
        return json.dumps(
            {responses.GATEWAY_KEY: {"cmmMsgHeader": {"returnReasonCode": code}}}
        )

    cases = {
        " \n": ("empty_body", None),
        "<a><returnReasonCode>22</a> SERVICE_ACCESS_DENIED": ("quota_exceeded", None),
        "SERVICE_KEY_IS_NULL": ("unauthorized", None),
        "<html>\xff": ("bad_json", None),
        make_api_response() + "}": ("bad_json", None),
        make_gateway_error(23): ("per_second_limit", None),
        make_gateway_error("31"): ("unauthorized", None),
        make_gateway_error("04"): ("gateway_04", None),
        make_api_response(22): ("quota_exceeded", None),
        make_api_response("99", totalCount=4): ("result_99", None),
        make_api_response("03", totalCount=4): (None, 0),
        make_api_response(0, totalCount="17"): (None, 17),
        make_api_response(totalCount=""): (None, 0),
        "{}": (None, 0),
    }
    rows = collect_records(
        responses.classify_responses(make_landing_files(spark, cases)), "file_path"
    )
    assert [(row["problem"], row["total_count"]) for row in rows] == list(
        cases.values()
    )


def test_extracts_items_from_every_envelope_shape(spark):
    item_a = {"obsrdt": "a", "hourrf": 1.5}
    item_b = {"tm": "b", "hourrf": "1,000"}
    non_empty = [[item_a, item_b], {"item": [item_b]}, {"item": item_a}]
    empty = ["", None, [], {}, {"item": ""}, {"item": {}}, {"item": []}]
    texts = [make_api_response(items=items) for items in non_empty + empty] + [
        make_api_response("03", items=[item_a])
    ]
    rows = collect_records(
        responses.extract_items(make_landing_files(spark, texts)),
        "file_path",
        "item_no",
    )
    assert [json.loads(row["item_json"]) for row in rows] == [
        item_a,
        item_b,
        item_b,
        item_a,
    ]
    readings = [(row["item_no"], row["time_text"], row["reading"]) for row in rows]
    assert readings == [(1, "a", 1.5), (2, "b", 1000), (1, "b", 1000), (1, "a", 1.5)]


def test_gauge_file_patch_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    last_hour = datetime(2023, 12, 31, 23)
    boundary_rows = [
        make_gauge_row(last_hour, day=day, obsrdt="2023-12-31 24:00")
        for day in (2, 2, 3)
    ]
    raw_df = table(
        spark, "raw_rain_hourly", [make_gauge_row(last_hour), *boundary_rows]
    )
    initial_df, patch_df = downloads.split_first_downloads(
        downloads.with_file_keys(datasets.RAIN_HOURLY, raw_df)
    )
    store = GaugeFileStore(spark, str(tmp_path))
    store.load(initial_df)
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr("freshet.sources.files.rename", lambda *_: 1 / 0)
        store.patch(patch_df)
    assert store.rows().count() == 1

    for _ in range(2):
        store.load(initial_df)
        store.patch(patch_df)
        assert store.rows().count() == 3
    assert [
        (row["edge_added"], row["edge_state"])
        for row in collect_records(store.states())
    ] == [(2, "patched")]
