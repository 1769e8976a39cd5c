"""Tests for storage curves, the water balance, alerts and flood peak selection."""

import bisect
import random
import statistics
from collections import defaultdict
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import expr, lit

from freshet.operators import balance, reservoirs, scenarios
from freshet.operators.curves import MAX_CURVE_POINTS, Curve
from tests.builders import (
    JULY_START,
    collect_column,
    make_df,
    to_hour_index,
    make_hourly_df,
    profiles,
    collect_records,
)


def assess_states(spark, states, time=JULY_START):
    """Assess flood risk for one dam per (level, constant inflow, release) tuple."""
    dam_codes = [f"{index:02d}" for index in range(len(states))]
    states_df = make_df(
        spark,
        "damcode string, hidx int, storage double, level_m double, s3 double, release_now double",
        [
            (code, to_hour_index(time), 17, *state)
            for code, state in zip(dam_codes, states)
        ],
    ).withColumn("s3_d3", lit(0.0))
    projected_df = balance.project_levels(
        states_df, profiles(spark, dam_codes), "s3", balance.TREND_FORECAST
    )
    return balance.assess_flood_risk(projected_df)


def test_danger_threshold_is_inclusive_and_warn_threshold_is_exclusive(spark):
    states = [(88, 100, 0), (78, 100, 0), (79, 100, 0), (100, 0, 500), (99, None, 0)]
    rows = collect_records(assess_states(spark, states), "damcode")
    assert [
        (row["status"], row["hours_to_plan"], row["hours_to_guide"]) for row in rows[:4]
    ] == [
        ("danger", 12, 3),
        ("ok", None, None),
        ("warn", None, 12),
        ("danger", 0, 0),
    ]
    assert rows[4]["status"] is None


@pytest.mark.parametrize(
    ("time", "guide"),
    [((6, 20, 23), 95), ((6, 21, 0), 90), ((9, 20, 23), 90), ((9, 21, 0), 95)],
)
def test_flood_season_lowers_guide_level(spark, time, guide):
    guide_df = assess_states(spark, [(80, 0, 0)], datetime(2023, *time)).select(
        "hidx", "guide_m"
    )
    assert collect_column(guide_df, "guide_m") == [guide]


def test_recommended_release_matches_hand_computed_values(spark):
    states = [(94, 100, 10), (103, 100, 10), (60, 100, 30)]
    rows = collect_records(
        balance.recommend_release(assess_states(spark, states)), "damcode"
    )
    assert [row["safe_q"] for row in rows] == pytest.approx([50, 100, 0])
    assert [row["advised_q"] for row in rows] == pytest.approx([50, 100, 30])
    assert [row["over_capacity"] for row in rows] == [True, True, False]
    expected_drain_q = [100 + 400 / 24, 100 + 1300 / 24, None]
    assert [row["drain_q"] for row in rows] == pytest.approx(expected_drain_q)


def test_curve_lookup_matches_linear_scan_of_segments(spark):
    def interpolate_by_scan(xs, ys, x):
        end = next((i for i in range(1, len(xs)) if xs[i] >= x), len(xs) - 1)
        slope = (ys[end] - ys[end - 1]) / (xs[end] - xs[end - 1] or 1)
        return ys[end - 1] + (x - xs[end - 1]) * slope

    rng, cases = random.Random(3), []
    for size in (2, 3, 5, 41, MAX_CURVE_POINTS):
        xs = sorted(rng.choices(range(40), k=size))
        ys = sorted(rng.random() for _ in xs)
        cases += [(xs, ys, x / 2) for x in range(-4, 84)]
    cases_df = make_df(
        spark,
        "i int, xs array<double>, ys array<double>, x double",
        [(index, *case) for index, case in enumerate(cases)],
    )
    curve = Curve("xs", "ys")
    result_df = curve.with_segment(cases_df, "segment", "x").withColumns(
        {
            "searched": expr(curve.value("segment", "x")),
            "walked": expr(curve.value_between("0", "size(xs) - 2", "x")),
        }
    )
    expected = pytest.approx([interpolate_by_scan(*case) for case in cases])
    assert (
        collect_column(result_df, "searched", "i") == expected
        and collect_column(result_df, "walked", "i") == expected
    )


def test_curve_bins_follow_exact_quantile_edges_despite_ties(spark):
    rng = random.Random(4)
    storages = sorted([1] * 200 + [30] * 150 + rng.choices(range(1, 90), k=451))
    positions = [Fraction(j * (len(storages) - 1), 40) for j in range(41)]
    padded = [*storages, 0]
    edges = sorted(
        {
            padded[int(p)] + p % 1 * (padded[int(p) + 1] - padded[int(p)])
            for p in positions
        }
    )
    bins = defaultdict(list)
    for storage in storages:
        bins[max(1, bisect.bisect_left(edges, storage))].append(storage)

    readings_df = make_hourly_df(
        spark, storage=storages, level_m=[rng.uniform(1, 9) for _ in storages]
    )
    (curve,) = collect_records(
        reservoirs.fit_storage_curves(readings_df, readings_df.limit(0))
    )
    assert curve["curve_storage"][:-1] == [
        statistics.median(values) for values in bins.values()
    ]
    assert curve["curve_level"] == sorted(curve["curve_level"])


@pytest.mark.parametrize("shape", ["noise", "one_long_slope", "flat"])
def test_select_peaks_matches_greedy_selection_over_all_hours(spark, shape):
    rng = random.Random(6)
    shape_fns = {
        "noise": lambda _: rng.randrange(9),
        "one_long_slope": abs,
        "flat": lambda _: 0,
    }
    surge_by_hour = {
        to_hour_index(JULY_START) + hour: shape_fns[shape](hour) for hour in range(6000)
    }
    expected = []
    for hour in sorted(surge_by_hour, key=lambda hour: (-surge_by_hour[hour], hour)):
        if len(expected) < 6 and all(
            hour - p >= 240 or p - hour > 216 for p in expected
        ):
            expected.append(hour)
    peaks_df = scenarios.select_peaks(
        make_df(spark, "hidx int, surge_12h bigint", surge_by_hour.items())
    )
    assert collect_column(peaks_df, "peak_hidx", "pick_no") == expected
