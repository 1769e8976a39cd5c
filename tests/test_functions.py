"""Tests for column expressions. The malformed inputs are synthetic."""

import itertools
import math
import re
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, split

from freshet.functions import clock, facilities, json_text, significance, wording
from freshet.functions.text import number
from tests.builders import collect_column, make_df


def evaluate_expression(spark, expression, texts):
    df = make_df(spark, "i int, text string", enumerate(texts))
    return collect_column(df.withColumn("value", expression(col("text"))), "value", "i")


def assert_parses_to(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_number_strips_commas_and_padding_and_returns_null_if_invalid(spark):
    valid = {
        "1,857.835": 1857.835,
        " -3.5 ": -3.5,
        "+.5e1": 5.0,
        "7.": 7.0,
        ", 1,": 1.0,
    }
    invalid = [
        "",
        "-",
        " ",
        "NaN",
        "inf",
        "7.5m",
        "3.1.4",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "1e999",
        "１",
    ]
    assert_parses_to(
        spark, number, valid | dict.fromkeys([*invalid, "9" * 50_000 + "x", None])
    )


def test_number_matches_reference_parser_on_all_short_strings(spark):
    def parse_reference(text):
        digits = text.replace(",", "").strip(" ")
        is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", digits)
        return float(digits) if is_decimal and math.isfinite(float(digits)) else None

    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("9.,e-+ ", repeat=n)
    ]
    assert evaluate_expression(spark, number, texts) == [
        parse_reference(text) for text in texts
    ]


def test_parse_dam_hour_takes_year_from_request(spark):
    def parse_timestamp(text):
        return clock.hidx_to_timestamp(clock.parse_dam_hour(text, lit("2023-01-01")))

    valid = {
        "07-14 01시 ": datetime(2023, 7, 14, 1),
        " 07-14 9시": datetime(2023, 7, 14, 9),
        "12-31 24시": datetime(2024, 1, 1),
        "03-12 02시": datetime(2023, 3, 12, 2),
    }
    invalid = [
        "02-29 01시",
        "13-01 01시",
        "07-14 25시",
        "07-14",
        "07-14  1시",
        "07-14 1시\n",
        "",
        None,
    ]
    assert_parses_to(spark, parse_timestamp, valid | dict.fromkeys(invalid))


def test_parse_station_hour_ignores_minutes_and_rolls_over_at_24(spark):
    valid = {
        "2025-12-31 24:00": datetime(2026, 1, 1),
        " 2024-02-29 07:45 ": datetime(2024, 2, 29, 7),
        "2005-12-31 23:00": datetime(2005, 12, 31, 23),
    }
    invalid = [
        "2024-07-09",
        "2024-07-09 7:00",
        "2023-02-29 01:00",
        "2024-07-09 25:00",
        "-",
    ]
    assert_parses_to(
        spark,
        lambda text: clock.hidx_to_timestamp(clock.parse_station_hour(text)),
        valid | dict.fromkeys(invalid),
    )


def test_parse_day_requires_full_iso_date(spark):
    invalid = ["2023-1-1", "2023", "2023-01-01 00:00", "2023-02-30"]
    assert_parses_to(
        spark,
        clock.parse_day,
        {" 2023-01-02": date(2023, 1, 2)} | dict.fromkeys(invalid),
    )


def test_derives_facility_kind_match_key_and_basin(spark):
    kinds = {
        "가보": "weir",
        "가조정지보": "weir",
        "가조정지댐": "pond",
        "가하굿둑": "barrage",
    }
    assert_parses_to(
        spark, facilities.facility_kind, kinds | {"보가": "dam", None: "dam"}
    )
    keys = {"가 나댐(용수)": "가나", "가　나": "가나", "(a(b)c)": "c)", "가(": "가("}
    assert_parses_to(spark, facilities.match_key, keys)
    assert_parses_to(
        spark, facilities.basin, {"5001": "5", "0100": "other", "": "other"}
    )


def test_is_whole_object_accepts_only_one_complete_json_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n']
    invalid = [
        "",
        "[]",
        '"{}"',
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        '{},"x"]',
        "{'a': 1}",
        None,
    ]
    invalid += ["null", "1", "[{}]", '""', '{"a": [1}', '{"a": "b', '{"a":']
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_parses_to(spark, json_text.is_whole_object, cases)


def test_json_field_lookup_is_case_insensitive_and_returns_strings(spark):
    cases = {
        '{"stnId": 108}': "108",
        '{"STNID": ""}': "",
        '{"stnid": null}': None,
        "[1]": None,
    }
    cases |= {'{"stnid": 1, "stnId": 2}': "2", '{"other": 1}': None}
    assert_parses_to(
        spark,
        lambda text: json_text.field(json_text.parse_object_fields(text), "stnid"),
        cases,
    )


def test_formats_tonnes_and_outlooks(spark):
    amounts = {
        "0": "0 t",
        "0.2": "under 1 t",
        "8400.4": "8,400 t",
        "12960000": "12.96 million t",
    }
    assert_parses_to(
        spark, lambda text: wording.format_tonnes(number(text)), amounts | {None: None}
    )

    def build_outlook(text):
        hours_to_plan, hours_to_guide = (
            split(text, "/")[index].try_cast("int") for index in (0, 1)
        )
        return wording.format_outlook(hours_to_plan, hours_to_guide, lit("limit"))

    outlooks = {
        "3/0": "reaches the design flood level in 3 h",
        "/0": "already at or above the flood season limit",
        "/": "stays under the flood season limit",
    }
    assert_parses_to(spark, build_outlook, outlooks)


@pytest.mark.parametrize("falling", range(16))
def test_exact_kendall_p_value_matches_permutation_test(falling):
    inversions = [
        sum(a > b for a, b in itertools.combinations(permutation, 2))
        for permutation in itertools.permutations(range(6))
    ]
    expected_p_value = np.mean(
        [abs(count - 7.5) >= abs(falling - 7.5) for count in inversions]
    )
    assert significance.kendall_two_sided_p_value(
        6, 15 - falling, falling, 0
    ) == pytest.approx(expected_p_value)


@pytest.mark.parametrize(
    ("degrees", "critical_t"),
    [
        (1, 12.7062),
        (2, 4.30265),
        (3, 3.18245),
        (10, 2.22814),
        (33, 2.03452),
        (10**7, 1.95996),
    ],
)
def test_correlation_p_value_matches_t_table(degrees, critical_t):
    r = critical_t / math.sqrt(degrees + critical_t**2)
    assert significance.correlation_tails(-r, degrees + 2) == pytest.approx(
        0.05, abs=1e-6
    )
