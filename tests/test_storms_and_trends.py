"""Edge-case tests for storm detection, rank-based trend statistics and anomaly detection."""

import itertools
import math
import statistics as plain
from datetime import datetime

import pytest

from freshet.operators import anomalies, statistics, storms
from tests.builders import (
    HOUR,
    collect_column,
    make_df,
    make_hourly_df,
    collect_records,
)


@pytest.mark.parametrize(("pause", "totals"), [(6, [60]), (7, [30, 30])])
def test_storm_splits_only_when_rain_gap_exceeds_six_hours(spark, pause, totals):
    rain = [30, None, *[0] * (pause - 2), 30]
    storms_df = storms.find_storms(make_hourly_df(spark, rain_mm=rain))
    assert collect_column(storms_df, "rain_total", "start_hidx") == totals


def test_reaction_time_runs_from_first_rain_peak_to_first_inflow_peak(spark):
    rain, inflow = [0] * 60, [10] * 60
    rain[0] = 40
    rain[30:32] = 20, 20
    inflow[39:43] = 50, 50, 50, 50
    flow_df = storms.flow_hours(make_hourly_df(spark, rain_mm=rain, inflow=inflow))
    (storm,) = collect_records(storms.compute_reaction_times(flow_df))
    metrics = [
        storm[name]
        for name in ("lag_h", "lag_centroid_h", "peak_inflow", "base_inflow")
    ]
    assert metrics == [10, 9.5, 50, 10]


@pytest.mark.parametrize(("rain_scale", "expected"), [(1, (7, 1)), (0, (0, -1))])
def test_cross_correlation_returns_best_lag_or_sentinel(spark, rain_scale, expected):
    signal = [(hour * hour) % 101 for hour in range(207)]
    flow_df = make_hourly_df(
        spark,
        rain_mm=[rain_scale * mm for mm in signal[7:]],
        inflow=[1 + mm for mm in signal],
    )
    (row,) = collect_records(storms.find_best_lags(flow_df, flow_df.select("damcode")))
    assert (row["xcorr_h"], row["best_corr"]) == pytest.approx(expected)


def test_trends_match_pairwise_reference_calculation(spark):
    series = {
        "tied": [1, 3, 3, None, 2, 8, 8, 8, 9],
        "falling": [9, 7, 8, 4, 2, 1],
        "flat": [2, 2, 2],
        "short": [1, 2],
        "empty": [None],
    }
    rows = [
        (name, 2000 + i, v)
        for name, values in series.items()
        for i, v in enumerate(values)
    ]
    trends_df = statistics.compute_yearly_trends(
        make_df(spark, "g string, year int, v double", rows), "g", "v"
    )
    trends_by_group = {row["g"]: row for row in collect_records(trends_df)}

    points = [(year, value) for name, year, value in rows if name == "tied" and value]
    slopes = [
        (v2 - v1) / (y2 - y1)
        for (y1, v1), (y2, v2) in itertools.combinations(points, 2)
    ]
    kendall_s = sum(slope > 0 for slope in slopes) - sum(slope < 0 for slope in slopes)
    variance = (8 * 7 * 21 - 2 * 1 * 9 - 3 * 2 * 11) / 18
    assert trends_by_group["tied"] == pytest.approx(
        {
            "g": "tied",
            "n_years": 8,
            "tau": kendall_s / math.sqrt(28 * 24),
            "p_value": 2 * plain.NormalDist().cdf(-kendall_s / math.sqrt(variance)),
            "slope_per_year": plain.median(slopes),
            "top_year": 2008,
        }
    )
    assert trends_by_group["falling"]["p_value"] == pytest.approx(2 * 6 / 720)
    undefined_trends = [trends_by_group[name] for name in ("flat", "short", "empty")]
    assert [
        (r["tau"], r["p_value"], r["slope_per_year"], r["top_year"])
        for r in undefined_trends
    ] == [
        (None, None, 0, 2000),
        (None, None, 1, 2001),
        (None, None, None, None),
    ]


def test_anomaly_episode_ends_only_when_residual_is_within_threshold(spark):
    residuals = [1, 1, 1, 1, 5, None, -9, 9, 1, 2]
    forecasts_df = make_hourly_df(
        spark, datetime(2024, 1, 1) - 4 * HOUR, actual=residuals, predicted=[0] * 10
    )
    episodes = collect_records(
        anomalies.find_anomaly_episodes(anomalies.flag_residuals(forecasts_df)),
        "start_hidx",
    )
    assert [(row["n_hours"], row["worst"], row["threshold"]) for row in episodes] == [
        (3, -9, 1),
        (1, 2, 1),
    ]
