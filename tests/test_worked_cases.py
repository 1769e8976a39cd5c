"""Hand-computed cases for thresholds, features and reports. Sites and readings are synthetic."""

from pyspark.sql.functions import lit

from freshet.operators import cleaning, climate, features, reservoirs, storms
from freshet.plans import collection
from tests.builders import (
    JULY_START,
    collect_column,
    make_fetched_at,
    make_df,
    make_gauge_row,
    to_hour_index,
    make_hourly_df,
    collect_records,
    write_archive,
)

START_HIDX = to_hour_index(JULY_START)


def test_dam_specs_must_match_observed_levels_and_guide_levels_must_be_in_range(spark):
    dam_specs = [
        ("a", 99.5, 0, 20, 99.5),
        ("b", 99.4, 0, 0, 0),
        ("c", 120, 50, 50.1, 121),
    ]
    directory_df = make_df(
        spark,
        "damcode string, plan_m double, low_m double, limit_m double, normal_m double",
        [*dam_specs, ("d", None, 0, 0, 0)],
    )
    missing_columns = [
        name
        for name in reservoirs.THRESHOLD_COLUMNS
        if name not in directory_df.columns
    ]
    curves_df = directory_df.selectExpr(
        "damcode", "array(1d) curve_storage", "array(20d) curve_level"
    )
    hourly_df = directory_df.selectExpr(
        "damcode", "100d level_m", "1d inflow", "7d outflow"
    )
    daily_df = make_df(spark, "damcode string, outflow double", [("c", 9)])
    directory_df = directory_df.withColumns(dict.fromkeys(missing_columns, lit("")))
    profiles_df = reservoirs.build_dam_profiles(
        directory_df, curves_df, hourly_df, daily_df
    )
    rows = collect_records(
        profiles_df.select("damcode", "low_m", "limit_m", "normal_m", "max_outflow"),
        "damcode",
    )
    assert [tuple(row.values()) for row in rows] == [
        ("a", 20, None, 99.5, 7),
        ("c", 50, 50.1, None, 9),
    ]


def test_values_outside_band_margin_are_flagged_as_spikes(spark):
    levels = [6.9, 7, 23, 23.1, None, *[10] * 1500, *[20] * 1500]
    rows = collect_records(
        cleaning.remove_band_spikes(
            make_hourly_df(spark, level_m=levels, storage=levels)
        ),
        "hidx",
    )
    assert [row["level_m"] for row in rows[:5]] == [None, 7, 23, None, None]
    assert [row["storage_spike"] for row in rows[:5]] == [
        True,
        False,
        False,
        True,
        False,
    ]
    assert sum(row["level_spike"] for row in rows) == 2


def test_weather_rolling_sums_cover_exactly_3_7_and_30_days(spark):
    rain_by_age = {720: 100, 719: 1, 168: 2, 167: 4, 72: 8, 71: 16, 0: 10, -2: 1000}
    rows = [("a", START_HIDX - age, rain, 1) for age, rain in rain_by_age.items()]
    weather_df = make_df(
        spark,
        "stn string, hidx int, rain_mm double, temp_c double",
        [*rows, ("b", START_HIDX, None, 4), ("far", START_HIDX, 50, 50)],
    ).withColumns(dict.fromkeys(("humidity", "snow_cm"), lit(0.0)))
    links_df = make_df(
        spark, "damcode string, stnid string", [("0100", "a"), ("0100", "b")]
    )
    spans_df = features.get_record_spans(make_hourly_df(spark, inflow=[1, 1]))
    features_df = features.build_weather_features(spans_df, links_df, weather_df).drop(
        "humidity", "snow_cm"
    )
    assert [
        tuple(row.values())[2:] for row in collect_records(features_df, "hidx")
    ] == [
        (2, 2.5, 26, 38, 41),
        (0, None, 10, 34, 40),
    ]


def test_upstream_features_use_time_based_windows_within_dam_record_span(spark):
    rain_rows = [
        ("0100", START_HIDX + hour, mm)
        for hour, mm in [(-1, 50), (0, 2), (0, 4), (0, None), (3, 1)]
    ]
    level_readings = [
        ("a", -1, 1, 5),
        ("a", 0, 1.5, 10),
        ("a", 3, 3.5, 30),
        ("b", 0, 9, -5),
    ]
    features_df = features.with_upstream_features(
        make_hourly_df(spark, inflow=[1] * 4),
        make_df(spark, "damcode string, hidx int, rain_mm double", rain_rows),
        make_df(
            spark,
            "damcode string, stn string, hidx int, level_m double, flow double",
            [
                ("0100", stn, START_HIDX + hour, *reading)
                for stn, hour, *reading in level_readings
            ],
        ),
    )
    feature_columns = (
        "up_rain",
        "up_rain_sum3",
        "up_dlev1",
        "up_dlev3",
        "up_flow",
        "up_flow_d3",
    )
    assert [
        tuple(row[name] for name in feature_columns)
        for row in collect_records(features_df, "hidx")
    ] == [
        (3, 3, 0.5, None, 10, None),
        (None, 3, None, None, None, None),
        (None, 3, None, None, None, None),
        (1, 1, None, 2, 30, 20),
    ]


def test_flood_index_normalizes_each_dam_by_its_own_baseline(spark):
    rows = [
        ("a", 2020, 10, 100, 1, True),
        ("a", 2021, 30, 300, 2, True),
        ("b", 2020, 4000, 500, 2, True),
        ("b", 2021, 4000, 200, 5, True),
        ("dry", 2020, 0, 900, 6, True),
        ("young", 2020, 77, 1, 77, False),
    ]
    schema = """
        damcode string, year int, max_inflow double, rain_total double, heavy_days bigint,
        long_record boolean
    """
    index_rows = collect_records(
        climate.compute_flood_index(make_df(spark, schema, rows)), "year"
    )
    assert [tuple(row.values()) for row in index_rows] == [
        (2020, 3, 0.75, 500, 3),
        (2021, 2, 1.25, 250, 3.5),
    ]


def test_representative_storm_has_top_quartile_peak_and_lag_closest_to_median(spark):
    # The median lag is 5 and the upper quartile of the peaks is 40, so the last two storms tie.
    peaks_and_lags = [(10, 5), (20, 5), (30, 5), (40, 3), (50, 7)]
    rows = [
        (
            "0100",
            START_HIDX + 100 * n,
            START_HIDX + 100 * n + 1,
            START_HIDX + 100 * n + 1 + lag,
            lag,
            peak,
        )
        for n, (peak, lag) in enumerate(peaks_and_lags)
    ]
    schema = """
        damcode string, start_hidx int, rain_peak_hidx int, inflow_peak_hidx int, lag_h int,
        peak_inflow double
    """
    flow_df = make_hourly_df(spark, rain_mm=[0] * 500, inflow=range(500))
    storm_rows = collect_records(
        storms.select_representative_storms(make_df(spark, schema, rows), flow_df),
        "hidx",
    )
    assert [row["inflow"] for row in storm_rows] == list(range(400 - 12, 408 + 36))
    peaks = [
        row["inflow"]
        for row in storm_rows
        if row["is_rain_peak"] or row["is_inflow_peak"]
    ]
    assert peaks == [401, 408]
    assert (
        collect_records(
            storms.select_representative_storms(
                make_df(spark, schema, rows[1:]), flow_df
            )
        )
        == []
    )


def test_burst_requires_20mm_in_six_hours_and_ends_at_missing_hour(spark):
    rain_by_hour = {0: 19.9, 4: 0, 5: 0.1, 6: 0, 20: 25, 21: None, 22: 5, 23: 0, 25: 0}
    rows = [("007", "0100", hour, mm) for hour, mm in rain_by_hour.items()]
    bursts_df = storms.find_bursts(
        make_df(spark, "stn string, damcode string, hidx int, rain_mm double", rows)
    )
    burst_rows = collect_records(bursts_df.drop("stn", "damcode"), "start_hidx")
    assert [tuple(row.values()) for row in burst_rows] == [
        (5, 5, 1, 20, 5),
        (20, 23, 4, 30, 22),
        (25, 25, 1, 30, 25),
    ]


def test_audit_distinguishes_missing_empty_and_incomplete_files_and_duplicate_rows(
    spark, tmp_path
):
    def make_log_record(log_no: int, year: int, **metrics: object) -> dict:
        keys = {"dataset": "rain_hourly", "file_name": f"0100_007_{year}"}
        return {"log_no": log_no, "logged_at": make_fetched_at(1), **keys, **metrics}

    gauges = [
        {"excllncobsrvtcode": "007"},
        {"excllncobsrvtcode": "008", "obsrvtnm": "시험"},
    ]
    archive = write_archive(
        tmp_path,
        gauge_catalog=[{"q_damcode": "0100", "rain_gauges": gauges}],
        raw_rain_hourly=[
            *[make_gauge_row(JULY_START)] * 2,
            make_gauge_row(JULY_START, obsrdt="2023-12-31 24:00"),
            *[make_gauge_row(JULY_START.replace(year=2024), obsrdt=None)] * 2,
            make_gauge_row(JULY_START, "008"),
        ],
        ingest_log=[
            make_log_record(1, 2025, n_rows=0),
            make_log_record(2, 2022, edge_added=1),
            make_log_record(3, 1999, is_complete=False),
        ],
    )
    audit_df = collection.audit_raw_files(spark, archive)
    (rain_audit,) = collect_records(audit_df.filter("expected > 0"))
    assert list(rain_audit.values())[:9] == ["rain_hourly", 6, 3, 3, 1, 5, 1, 1, 1]
    years = [
        [name[-4:] for name in examples] for examples in list(rain_audit.values())[9:]
    ]
    assert years == [["2020", "2021", "2022"], ["2023"], ["2024"]]
    assert collect_column(audit_df, "have", "dataset") == [0, 0, 0, 3, 0]
