"""Tests that operators built for large inputs return exact results and keep their plan shape."""

import math
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from freshet.operators import nearest, ranking
from freshet.operators.skew import with_group_aggregate
from tests.builders import make_df, explain_plan, collect_records, settings, table

# The JVM never JIT-compiles a method whose bytecode exceeds this many bytes; it stays interpreted.
JIT_HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    conf_overrides = {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf_overrides):
        yield


def get_largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_row_numbers_and_medians_are_exact_across_partitions(spark, as_if_large):
    rng = random.Random(7)
    rows = [
        (i, rng.choice("aab"), rng.choice([0.5, rng.random(), None]))
        for i in range(3001)
    ]
    rows += [(-1, "one", 2.0), (-2, "two", 1.0), (-3, "two", 2.0), (-4, "none", None)]
    df = make_df(spark, "i int, g string, v double", rows)

    expected = {}
    for group in ("a", "b", "one", "two"):
        group_values = [v for _, g, v in rows if g == group and v is not None]
        expected[group] = (
            statistics.median(group_values),
            statistics.median_high(group_values),
        )
    medians = collect_records(ranking.compute_exact_medians(df, ["g"], "v"))
    assert {
        row["g"]: (row["median"], row["upper_median"]) for row in medians
    } == expected

    numbered_rows = collect_records(
        ranking.with_row_number(df, "place", [desc("i")]), "place"
    )
    assert [row["place"] for row in numbered_rows] == list(range(1, len(rows) + 1))
    assert [row["i"] for row in numbered_rows] == sorted(
        (i for i, _, _ in rows), reverse=True
    )


def test_group_aggregate_spreads_skewed_key_across_partitions(spark, as_if_large):
    skewed_key = when(col("id") % 2 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(40_000, numPartitions=64).withColumn("key", skewed_key)
    result_df = with_group_aggregate(df, ["key"], "lowest", F.min("id"), largest=3)
    rows = collect_records(result_df.withColumn("task", spark_partition_id()))
    assert len(rows) == 40_000 and all(
        row["lowest"] == max(row["key"], 0) for row in rows
    )
    assert len({row["task"] for row in rows if row["key"] == -1}) == 8


def test_nearest_stations_match_brute_force_search(spark, as_if_large):
    rng = random.Random(8)

    def generate_points(count):
        scattered = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)
        ]
        clustered = [
            (rng.gauss(35, 0.05), rng.gauss(127, 0.05)) for _ in range(3 * count)
        ]
        return [
            *scattered,
            *clustered,
            *[(35.0, 127.0)] * count,
            (90, 0),
            (0, 180),
            (0, -179.9),
            (0, 0),
        ]

    def haversine_km(a, b):
        lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
        lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return (
            2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
        )

    def make_sites_df(id_col, points):
        invalid_rows = [("x", None, 1), ("y", 91, 1), ("z", math.nan, 1)]
        rows = [(site_id, *point) for site_id, point in points.items()]
        return make_df(
            spark, f"{id_col} string, lat double, lon double", rows + invalid_rows
        )

    dams, stations = (
        {str(i): point for i, point in enumerate(generate_points(n))} for n in (30, 90)
    )
    links_df = nearest.find_nearest_stations(
        make_sites_df("damcode", dams), make_sites_df("stnid", stations)
    )
    actual = collect_records(links_df, "damcode", "near_rank")
    expected = [
        pair
        for _, dam in sorted(dams.items())
        for pair in sorted(
            (haversine_km(dam, point), station_id)
            for station_id, point in stations.items()
        )[:3]
    ]
    assert [row["stnid"] for row in actual] == [
        station_id for _, station_id in expected
    ]
    assert [row["distance_km"] for row in actual] == pytest.approx(
        [distance for distance, _ in expected]
    )
    assert not re.search("Cartesian|NestedLoop", explain_plan(links_df))
    assert explain_plan(links_df.select("*")).count("BroadcastExchange") == 2
