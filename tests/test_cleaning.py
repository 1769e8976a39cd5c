"""Tests for the cleaning rules, each using synthetic rows that trigger the rule."""

from datetime import datetime

from freshet.operators import cleaning, inflow
from tests.builders import (
    HOUR,
    JULY_START,
    collect_column,
    make_dam_row,
    make_gauge_row,
    make_hourly_df,
    collect_records,
    table,
)


def clean_dam_rows(spark, rows):
    return collect_records(
        cleaning.clean_dam_hourly(table(spark, "raw_dam_hourly", rows)), "hidx"
    )


def test_hour_24_rolls_over_to_next_year_and_missing_hours_get_gap_rows(spark):
    new_years_eve = datetime(2023, 12, 31, 21)
    rows = clean_dam_rows(
        spark,
        [
            make_dam_row(new_years_eve, inflowqy="-1.2"),
            make_dam_row(new_years_eve, obsrdt="12-31 24시 ", rsvwtqy="1,857.835"),
            make_dam_row(new_years_eve, obsrdt="합계", inflowqy="99"),
        ],
    )
    assert [row["is_gap"] for row in rows] == [False, True, True, False]
    assert [row["inflow_le0"] for row in rows] == [True, False, False, False]
    last_row = rows[-1]
    assert (last_row["ts"], last_row["year"], last_row["storage"]) == (
        datetime(2024, 1, 1),
        2024,
        1857.835,
    )
    assert last_row["fix_hour24"] and last_row["fix_comma"]


def test_dam_dedup_keeps_highest_inflow_and_breaks_ties_on_other_columns(spark):
    duplicates = [("3", "9"), ("7", None), ("7", "1"), (None, "50")]
    rows = clean_dam_rows(
        spark,
        [make_dam_row(JULY_START, inflowqy=i, totdcwtrqy=o) for i, o in duplicates],
    )
    assert [(row["inflow"], row["outflow"]) for row in rows] == [(7, 1)]


def test_flags_only_isolated_spikes_as_outliers(spark):
    inflows = ["5"] * 4000
    inflows[100] = inflows[200] = inflows[201] = "42,231,460"
    rows = clean_dam_rows(
        spark,
        [
            make_dam_row(JULY_START + i * HOUR, inflowqy=v)
            for i, v in enumerate(inflows)
        ],
    )
    assert [i for i, row in enumerate(rows) if row["inflow_outlier"]] == [100]
    assert (rows[100]["inflow"], rows[100]["inflow_raw"]) == (None, 42_231_460)


def test_gauge_dedup_keeps_lowest_dam_code_then_latest_download_and_drops_test_gauges(
    spark,
):
    catalog = {
        "q_damcode": "0900",
        "rain_gauges": [{"excllncobsrvtcode": "008", "obsrvtnm": "가시험소"}, None],
        "level_gauges": [{"walobsrvtcode": "007", "obsrvtnm": "나시험소"}],
    }
    rows = [
        make_gauge_row(JULY_START, day=1, hourrf="9"),
        make_gauge_row(JULY_START, day=2, hourrf=""),
        make_gauge_row(JULY_START, dam="0200", day=3, hourrf="4"),
        make_gauge_row(JULY_START, stn="008", hourrf="1"),
    ]
    cleaned_df = cleaning.clean_gauge_hourly(
        table(spark, "raw_rain_hourly", rows),
        table(spark, "gauge_catalog", [catalog]),
        "rain",
    )
    (row,) = collect_records(cleaned_df)
    assert (row["stn"], row["damcode"], row["rain_mm"]) == ("007", "0100", None)


def test_blank_weather_rainfall_is_zero_only_without_qc_flag(spark):
    cases = [
        ("", ""),
        (None, None),
        ("", "9"),
        ("2", "9"),
        ("", "1"),
        (" ", ""),
        ("3.5", ""),
    ]
    rows = [
        make_gauge_row(
            JULY_START, tm=f"2023-07-01 {hour:02d}:00", rn=rain, rnqcflg=qc_flag
        )
        for hour, (rain, qc_flag) in enumerate(cases)
    ]
    cleaned_df = cleaning.clean_weather_hourly(table(spark, "raw_weather_hourly", rows))
    assert collect_column(cleaned_df, "rain_mm") == [0, 0, None, None, None, None, 3.5]


def test_fill_gaps_interpolates_across_full_gap_but_fills_at_most_six_hours(spark):
    series = [None, 10, *[None] * 8, -1, 20, *[0] * 7]
    filled_df = inflow.fill_gaps(make_hourly_df(spark, inflow=series))
    assert collect_column(filled_df, "inflow_filled") == [
        0,
        *range(10, 17),
        0,
        0,
        0,
        *[20] * 7,
        0,
    ]
