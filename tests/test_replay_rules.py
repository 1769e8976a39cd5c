"""Tests for the replay rules, using hand-computed values on both sides of each threshold.

The dams are synthetic: each rises one metre per 100 m³/s of net inflow sustained for an hour,
and has a guide level of 90 m and a design flood level of 100 m.
"""

import pytest
from pyspark.sql.functions import col, lit

from freshet.operators import replay, scenarios
from freshet.operators.balance import TREND_FORECAST
from freshet.sources.workspace import materialize
from tests.builders import (
    JULY_START,
    make_df,
    to_hour_index,
    make_hourly_df,
    profiles,
    collect_records,
)

START_HIDX = to_hour_index(JULY_START)

# Either a constant for all steps, or a mapping from each change step to its new value.
StepSeries = float | None | dict[int, float | None]


def get_value_at(step_series: StepSeries, step: int) -> float | None:
    return (
        step_series[max(s for s in step_series if s <= step)]
        if isinstance(step_series, dict)
        else step_series
    )


def series(
    spark, dams: dict[str, tuple[StepSeries, StepSeries, StepSeries]], n_steps: int
):
    """Build a single-scenario DataFrame from each dam's level, inflow and release series."""
    rows = [
        (
            "flood",
            dam,
            step,
            START_HIDX + step,
            17,
            *(get_value_at(step_series, step) for step_series in dam_series),
        )
        for dam, dam_series in dams.items()
        for step in range(n_steps)
    ]
    schema = """
        scenario_id string, damcode string, step int, hidx int, storage double,
        level_m double, inflow_3h double, outflow_3h double
    """
    return make_df(spark, schema, rows).withColumns(
        {"s3": col("inflow_3h"), "s3_d3": lit(0.0)}
    )


def run_replay(
    spark, dams: dict[str, tuple[StepSeries, StepSeries, StepSeries]], n_steps: int
):
    return replay.replay_scenarios(
        series(spark, dams, n_steps), profiles(spark, dams), TREND_FORECAST
    )


def get_total_row(scores_df) -> dict:
    (row,) = collect_records(scores_df.filter("scenario_id = 'all'"))
    return row


def test_classifies_and_scores_alert_outcomes(spark):
    cases = {
        "hit": (({0: 88, 12: 100}, 100, 0), ("tp", True)),
        "averted": (({0: 88, 12: 99.9}, 100, {0: 0, 1: 10}), ("fp", True)),
        "false": ((88, 100, {0: 0, 1: 9.9}), ("fp", False)),
        "missed": (({0: 87.9, 12: 100}, 100, 0), ("fn", True)),
        "calm": ((60, 100, {0: 50, 1: 70}), ("tn", True)),
        "full": ((100, 100, 0), ("already", None)),
        "no level": (({0: 100, 12: None}, 100, 0), ("gap", None)),
        "no inflow": ((60, None, 0), ("gap", None)),
    }
    replay_df = materialize(
        run_replay(spark, {dam: case[0] for dam, case in cases.items()}, 13)
    )
    first_step_outcomes = {
        row["damcode"]: (row["outcome"], row["acted"])
        for row in collect_records(replay_df.filter("step = 0"))
    }
    assert first_step_outcomes == {dam: case[1] for dam, case in cases.items()}

    expected = {
        "gap": 2 + 8 * 12,
        "already": 1,
        "tp": 1,
        "fp": 2,
        "fn": 1,
        "tn": 1,
        "fp_dam": 2,
    }
    expected |= {
        "fp_dam_acted": 1,
        "n_danger": 3,
        "danger_acted": 2,
        "n_ok": 1,
        "ok_acted": 1,
    }
    assert expected.items() <= get_total_row(replay.score_alerts(replay_df)).items()


ALERT_RAISED_AT_20 = {0: 50, 10: 69.9, 20: 70}
WARNING_CASES = {
    "early": (
        ({0: 60, 5: 91}, {0: 50, 17: 400}, ALERT_RAISED_AT_20),
        (20, "warned", 15, 3),
    ),
    "just in time": (
        ({0: 60, 20: 91}, 50, ALERT_RAISED_AT_20),
        (20, "warned", 0, None),
    ),
    "late": (({0: 90, 21: 91}, 50, ALERT_RAISED_AT_20), (20, "silent", None, None)),
    "overflowing": ((100, 50, ALERT_RAISED_AT_20), (20, "silent", None, None)),
    "high": ((91, 50, ALERT_RAISED_AT_20), (20, "alarmed_at_start", None, None)),
    "steady": ((91, 50, {0: 50, 10: 69.9, 73: 70}), (None, "no_raise", None, None)),
    "unknown": ((91, 50, {0: None, 1: 500}), (None, "no_data", None, None)),
}


def collect_verdicts(df) -> dict[str, tuple]:
    return {row["damcode"]: tuple(row.values())[-4:] for row in collect_records(df)}


def test_computes_and_scores_lead_times(spark):
    replay_df = materialize(
        run_replay(spark, {dam: case[0] for dam, case in WARNING_CASES.items()}, 85)
    )
    expected_verdicts = {
        dam: case[1] for dam, case in WARNING_CASES.items() if case[1][0]
    }
    assert collect_verdicts(replay.compute_lead_times(replay_df)) == expected_verdicts

    expected = {"operator_raises": 5, "warned_first": 2, "silent": 2, "danger_first": 1}
    expected |= {"median_lead_h": 7.5, "median_danger_lead_h": 3}
    assert expected.items() <= get_total_row(replay.score_alerts(replay_df)).items()


def test_storm_warnings_match_replay_verdicts_and_add_no_raise_and_no_data(spark):
    dams = {dam: case[0] for dam, case in WARNING_CASES.items()} | {
        "new": WARNING_CASES["early"][0]
    }
    states_df = (
        series(spark, dams, 85)
        .withColumnRenamed("outflow_3h", "release_now")
        .drop("step")
    )
    peaks = [(dam, START_HIDX, START_HIDX + 48 - (dam == "new")) for dam in dams]
    storms_df = make_df(
        spark, "damcode string, start_hidx int, inflow_peak_hidx int", peaks
    )
    actual = collect_verdicts(
        replay.evaluate_storm_warnings(storms_df, states_df, profiles(spark, dams))
    )
    assert actual.pop("new") == (None, "no_data", None, None)
    assert actual == {dam: case[1] for dam, case in WARNING_CASES.items()}


def test_level_errors_and_large_rise_threshold(spark):
    inflow_rises = [(50, 100), (100, 199), (10, 59), (10, None)]
    dams = {
        str(rise): ({0: 60, 1: 65}, dict(enumerate(rise)), 0) for rise in inflow_rises
    }
    errors = get_total_row(replay.compute_level_errors(run_replay(spark, dams, 13)))
    # Observed inflows give levels of 72, 83.88 and 67.08 m; forecast inflows give 66, 72 and 61.2 m.
    expected = [3, (7 + 18.88 + 2.08) / 3, (1 + 7 + 3.8) / 3, 1, 1]
    assert list(errors.values())[1:] == pytest.approx(expected)


def test_release_advice_is_evaluated_only_when_increase_needed_and_actual_release_positive(
    spark,
):
    releases = [(10, 100), (10, 25), (10, 0), (50, 10)]
    dams = {str(pair): (94, 100, dict(enumerate(pair))) for pair in releases}
    metrics = get_total_row(replay.evaluate_release_advice(run_replay(spark, dams, 2)))
    assert list(metrics.values())[1:] == pytest.approx(
        [2, (50 / 100 + 50 / 25) / 2, 50, 62.5]
    )


def test_backtest_horizon_is_exactly_twelve_hours(spark):
    constant_cols = {"storage": 17, "s3": 100, "s3_d3": 0, "release_now": 0}
    levels = [88, 88, 87, *[88] * 10, 100, 100]
    history_df = make_hourly_df(
        spark, level_m=levels, **{name: [x] * 15 for name, x in constant_cols.items()}
    )
    (row,) = collect_records(
        replay.backtest_history(history_df, profiles(spark, ["0100"]), TREND_FORECAST)
    )
    assert list(row.values()) == ["0100", 2023, 12, 0, 1, 1, 1, 0, 0.5, 0.5]


def test_scenario_excludes_dams_with_over_thirty_percent_missing_values(spark):
    null_counts = {"a": (21, 25), "b": (22, 0), "c": (0, 26)}
    rows = [
        (
            dam,
            START_HIDX + step,
            None if step < n_null_flows else 1,
            None if step < n_null_levels else 1,
            step,
        )
        for dam, (n_null_flows, n_null_levels) in null_counts.items()
        for step in range(-5, 90)
    ]
    history_df = make_df(
        spark,
        "damcode string, hidx int, s3 double, level_m double, inflow double",
        rows,
    )
    history_df = history_df.withColumns(
        dict.fromkeys(("storage", "outflow", "rain_mm", "s3_d3"), col("inflow"))
    )
    peaks_df = make_df(
        spark, "scenario_id string, peak_hidx int", [("flood", START_HIDX + 48)]
    )
    scenario_rows = collect_records(
        scenarios.build_scenario_series(
            history_df, profiles(spark, null_counts), peaks_df
        ),
        "step",
    )
    assert [(row["damcode"], row["step"]) for row in scenario_rows] == [
        ("a", step) for step in range(85)
    ]
    means = [(row["inflow_3h"], row["outflow_3h"]) for row in scenario_rows[:4]]
    assert means == [(None, 0), (1, 0.5), (1.5, 1), (2, 2)]


def test_surge_index_uses_twelve_hour_range_window(spark):
    flags = [(0, True), (0, True), (0, False), (11, True), (12, False)]
    surge_rows = collect_records(
        scenarios.compute_surge_index(
            make_df(spark, "hidx int, surging boolean", flags)
        ),
        "hidx",
    )
    assert [tuple(row.values()) for row in surge_rows] == [
        (0, 3, 2, 2),
        (11, 1, 1, 3),
        (12, 1, 0, 1),
    ]


def test_scenario_catalog_ranks_rivers_within_twelve_hours_of_peak(spark):
    peaks_df = make_df(
        spark, "scenario_id string, peak_hidx int", [("dry", 900), ("wet", 100)]
    )
    dams_df = make_df(
        spark, "scenario_id string, step int", [("wet", 0), ("wet", 0), ("wet", 1)]
    )
    flagged_hours = {
        "z": [88, 112],
        "a": [87, 113, 100],
        "B": [100],
        "c": [100],
        None: [100] * 3,
    }
    rows = [
        (river, hour, True) for river, hours in flagged_hours.items() for hour in hours
    ]
    flags_df = make_df(
        spark, "river string, hidx int, hot boolean", [*rows, ("c", 101, False)]
    )
    catalog = collect_records(
        scenarios.build_scenario_catalog(peaks_df, dams_df, flags_df), "scenario_id"
    )
    assert [tuple(row.values()) for row in catalog] == [
        ("dry", 900, 852, 924, 0, [], []),
        ("wet", 100, 52, 124, 2, ["z", "B", "a"], [2, 1, 1]),
    ]
