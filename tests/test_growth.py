"""Tests that shuffle volume, storage and per-task data stay proportional to input size."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from freshet.operators import (
    cleaning,
    dealing,
    features,
    forecasting,
)
from freshet.operators.inflow import fill_gaps
from freshet.operators.tables import get_task_count
from freshet.plans.features import build_feature_mart
from freshet.plans.study import Study
from freshet.sources.archive import Archive
from freshet.sources.datasets import DAM_HOURLY, LEVEL_HOURLY
from tests import builders
from tests.builders import (
    HOUR,
    JULY_START,
    make_dam_row,
    make_df,
    to_hour_index,
    make_hourly_df,
    collect_records,
    settings,
    table,
)


def make_raw_dam_hourly(spark, n_hours, dams=("0100",)):
    rows = [
        make_dam_row(JULY_START + i * HOUR, dam, inflowqy=str(i))
        for dam in dams
        for i in range(n_hours)
    ]
    return table(spark, "raw_dam_hourly", rows)


def make_dam_records(n_hours, dams=("0100",)):
    def make_readings(i):
        return {
            "inflowqy": str(1 + i % 7),
            "rsvwtqy": str(1 + i),
            "lowlevel": str(50 + i / 100),
        }

    return [
        make_dam_row(JULY_START + i * HOUR, dam, **make_readings(i))
        for dam in dams
        for i in range(n_hours)
    ]


def test_task_count_scales_with_archive_size_and_keeps_configured_partition_size(
    spark, tmp_path, monkeypatch
):
    scan_size_key = "spark.sql.files.maxPartitionBytes"
    shuffle_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session = spark.newSession()
    archive = builders.write_archive(tmp_path)
    session.conf.set(scan_size_key, "3m")
    session.conf.unset(shuffle_size_key)
    for gigabytes in (1, 6):
        monkeypatch.setattr(Archive, "size", lambda *_, size=gigabytes << 30: size)
        assert get_task_count(Study(session, archive).hourly) == 256 * gigabytes
    assert (session.conf.get(scan_size_key), session.conf.get(shuffle_size_key)) == (
        "3m",
        "8m",
    )


def test_ablation_features_are_not_shuffled_after_lags_and_rolling_sums(
    spark, tmp_path
):
    archive = builders.write_archive(
        tmp_path, raw_dam_hourly=[make_dam_row(JULY_START, inflowqy="3")]
    )
    ablation_df = Study(spark, archive).ladder_hours()
    plan = builders.explain_plan(
        forecasting.forecast_test_years(ablation_df, forecasting.ABLATION_FEATURE_SETS)
    )
    assert "AS s3_lag12" in plan.partition("Exchange")[0]


def test_weather_features_use_more_partitions_than_default_task_count(spark):
    dams = [f"{index:04}" for index in range(400)]
    first_hidx = to_hour_index(JULY_START)
    spans = [(dam, first_hidx, first_hidx) for dam in dams]
    weather_df = make_hourly_df(
        spark, rain_mm=[2.0], **dict.fromkeys(features.WEATHER_MEANS, [1.0])
    )
    features_df = features.build_weather_features(
        make_df(spark, "damcode string, first_hidx int, last_hidx int", spans),
        make_df(spark, "damcode string, stnid string", [(dam, "0100") for dam in dams]),
        weather_df.withColumnRenamed("damcode", "stn"),
    )
    rows = collect_records(
        features_df.withColumn("task", spark_partition_id()), "damcode"
    )
    assert [(row["damcode"], row["rain_3d"]) for row in rows] == [
        (dam, 2.0) for dam in dams
    ]
    assert len({row["task"] for row in rows}) > get_task_count(features_df)


def test_fill_gaps_interpolates_with_single_sort(spark):
    filled_df = fill_gaps(
        make_hourly_df(spark, inflow=[None, 2.0, None, 0.0, -1.0, 10.0, None])
    )
    assert builders.explain_plan(filled_df).count("Sort [") == 1
    assert builders.collect_column(filled_df, "inflow_filled") == [
        0,
        2,
        4,
        6,
        8,
        10,
        10,
    ]


def test_spike_and_gap_detection_share_single_sort(spark):
    plan = builders.explain_plan(
        cleaning.clean_dam_hourly(make_raw_dam_hourly(spark, 10))
    )
    assert plan.partition("Exchange")[0].count("Sort [") == 1


@pytest.mark.parametrize("crowded", ["0100", None])
@pytest.mark.parametrize(
    "dataset", [DAM_HOURLY, LEVEL_HOURLY], ids=lambda dataset: dataset.name
)
def test_skewed_series_is_deduplicated_before_repartitioning(
    spark, monkeypatch, dataset, crowded
):
    def make_row(code, hour, value):
        if dataset is DAM_HOURLY:
            return make_dam_row(JULY_START + hour * HOUR, code, inflowqy=str(value))
        return builders.make_gauge_row(
            JULY_START + hour * HOUR, code, hourwal=str(value)
        )

    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    rows = [make_row(crowded, i % 3, i) for i in range(150)] + [
        make_row("0200", i % 5, i) for i in range(10)
    ]
    raw_df = table(spark, dataset.raw_table, rows)
    catalog_df = table(spark, "gauge_catalog")
    repartitioned_df, _ = dealing.repartition_by_series(dataset, raw_df)
    assert repartitioned_df.count() == 3 + 10
    actual, expected = (
        cleaning.clean(dataset, df, catalog_df).collect()
        for df in (repartitioned_df, raw_df)
    )
    assert len(actual) == 3 + 5 and Counter(actual) == Counter(expected)


def test_dam_cleaning_task_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 200)
    n_cores = spark.sparkContext.defaultParallelism
    for n_tasks in (2 * n_cores, 6 * n_cores):
        rows = make_dam_records(2, [f"{index:06}" for index in range(100 * n_tasks)])
        study = Study(
            spark, builders.write_archive(tmp_path / str(n_tasks), raw_dam_hourly=rows)
        )
        partition_ids_df = study.hourly.select(
            "inflow", spark_partition_id().alias("task")
        )
        partition_sizes = Counter(
            row["task"] for row in collect_records(partition_ids_df)
        )
        assert (
            len(partition_sizes) == n_tasks and max(partition_sizes.values()) < 2 * 200
        )


def test_scan_partition_size_stays_constant_when_session_uses_large_splits(
    spark, tmp_path
):
    session = spark.newSession()
    # With this open cost, Spark packs each small file into partitions as if it were 4 MB.
    scan_conf = {
        "maxPartitionBytes": "128m",
        "openCostInBytes": "4m",
        "minPartitionNum": "2",
    }
    for name, value in scan_conf.items():
        session.conf.set(f"spark.sql.files.{name}", value)
    for n_files in (6, 24):
        archive = tmp_path / str(n_files)
        for index in range(n_files):
            path = archive / f"raw_dam_hourly.parquet/{index}.parquet"
            builders.write_table(
                path, "raw_dam_hourly", make_dam_records(5, [f"{index:04}"])
            )
        raw_df = Study(session, str(archive)).archive.raw(DAM_HOURLY)
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in raw_df.select(spark_partition_id()).collect()
        )
        assert list(partition_sizes.values()) == [2 * 5] * (n_files // 2)


@pytest.mark.parametrize(
    ("chosen", "in_force"),
    [
        ("128MB", "8m"),
        ("1g", "8m"),
        ("134217728", "8m"),
        ("900k", "900k"),
        ("4096b", "4096b"),
    ],
)
def test_configured_partition_sizes_are_capped_but_never_raised(
    spark, tmp_path, chosen, in_force
):
    session = spark.newSession()
    conf_keys = ("files.maxPartitionBytes", "adaptive.advisoryPartitionSizeInBytes")
    with settings(session, dict.fromkeys(conf_keys, chosen)):
        Study(session, builders.write_archive(tmp_path))
        assert [session.conf.get(f"spark.sql.{key}") for key in conf_keys] == [
            in_force
        ] * 2
