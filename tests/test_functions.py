"""Test the column expressions on edge cases and boundary values."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from playlake.functions.clock import (
    format_month,
    format_timestamp,
    utc_day,
    utc_hour,
    truncate_to_second,
)
from playlake.functions.columns import floor_div, most_frequent
from playlake.functions.geo import EARTH_RADIUS_M, haversine_m
from playlake.functions.text import normalize_text, matches_glob, parse_int
from playlake.sources.schemas import SONG_PATTERN
from tests.datasets import ms


def assert_expression_results(spark, expression, input_type, expected):
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"x {input_type}"
    )
    assert dict(input_df.select("x", expression).collect()) == expected


def test_parse_int_accepts_only_32_bit_integer_literals(spark):
    valid_cases = {
        "42": 42,
        " 42 ": 42,
        "0042": 42,
        "-7": -7,
        "+7": 7,
        "2147483647": 2**31 - 1,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "x",
        "4.0",
        "1e3",
        "4 2",
        "\t42",
        "42\n",
        "2147483648",
        "٤٢",
    ]
    assert_expression_results(
        spark, parse_int("x"), "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_start_time_truncates_toward_zero_and_ignores_session_time_zone(spark):
    expected = {
        1_999: "1970-01-01 00:00:01",
        -500: "1970-01-01 00:00:00",
        -1_500: "1969-12-31 23:59:59",
        # This wall-clock time does not exist in the test session's time zone (DST gap).
        ms("2020-03-08 02:30:00.999"): "2020-03-08 02:30:00",
        2**63 - 1: None,
        -(2**63): None,
        None: None,
    }
    assert_expression_results(
        spark, format_timestamp(truncate_to_second("x")), "bigint", expected
    )


def test_calendar_units_round_down_before_and_after_epoch(spark):
    expected = {
        -1: (date(1969, 12, 31), 23, "1969-12"),
        0: (date(1970, 1, 1), 0, "1970-01"),
        ms("2020-03-01") - 1: (date(2020, 2, 29), 23, "2020-02"),
    }
    assert_expression_results(
        spark,
        F.struct(utc_day("x"), utc_hour("x"), format_month("x")),
        "bigint",
        expected,
    )


def test_floor_division_is_exact_across_64_bit_range(spark):
    numbers = [-(2**63), -8, -7, -1, 0, 6, 7, 2**53 + 1, 2**63 - 1]
    assert_expression_results(
        spark, floor_div("x", 7), "bigint", {n: n // 7 for n in numbers}
    )


def test_glob_wildcard_does_not_match_path_separator(spark):
    expected = {
        "song_data/A/B/C/t.json": True,
        "song_data/A/B/t.json": False,
        "song_data/A/B/C/D/t.json": False,
        "song_data/A/B/C/t.json.bak": False,
        "song_data/A/B/C/t.JSON": False,
        "song_data/A/B/C/tXjson": False,
        "old/song_data/A/B/C/t.json": False,
    }
    assert_expression_results(
        spark, matches_glob("x", SONG_PATTERN), "string", expected
    )


def test_normalize_text_changes_only_case_and_spaces(spark):
    assert_expression_results(
        spark,
        normalize_text("x"),
        "string",
        {"  ÉCHO   Two ": "écho two", "a\t\tB": "a\t\tb"},
    )


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = spark.createDataFrame(
        [(None, 9), ("c", 2), ("b", 2), ("a", 1)], "x string, n int"
    )
    assert counts_df.agg(most_frequent("x", "n")).first()[0] == "b"


@pytest.mark.parametrize(
    "ends", [(0.0, 179.5, 0.0, -179.5), (89.5, 10.0, 89.5, -170.0)]
)
def test_haversine_distance_across_date_line_and_pole(spark, ends):
    distance = spark.range(1).select(haversine_m(*map(F.lit, ends))).first()[0]
    assert distance == pytest.approx(math.radians(1) * EARTH_RADIUS_M)
