"""Tests for the column expression helpers, grouped by module."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from carelake.functions import arrays, conditional, numeric, temporal, text
from tests.helpers import records


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against (input, expected) pairs."""

    def assert_cases(expression, data_type, cases):
        rows = [(index, value) for index, (value, _) in enumerate(cases)]
        df = spark.createDataFrame(rows, f"place int, value {data_type}").orderBy(
            "place"
        )
        results = records(df.select(expression(F.col("value")).alias("result")))
        assert [row["result"] for row in results] == [expected for _, expected in cases]

    return assert_cases


def test_parse_date_accepts_only_valid_dates_in_exact_format(check):
    invalid = [
        "2026-02-30",
        "2026-6-1",
        "2026-06",
        "2026-06-01 ",
        "2026-06-01\n",
        "0000-01-01",
        "",
    ]
    cases = [
        ("2024-02-29", date(2024, 2, 29)),
        ("1500-03-01", date(1500, 3, 1)),
        (None, None),
    ]
    check(temporal.parse_date, "string", cases + [(value, None) for value in invalid])


def test_parse_time_uses_utc_with_optional_seconds(check):
    invalid = [
        "2026-06-01",
        "2026-06-01 24:00",
        "2026-06-01 10:00:60",
        "2026-06-01 10:00:00.5",
    ]
    cases = [
        ("2026-03-08 02:30", datetime(2026, 3, 8, 2, 30)),
        ("2026-06-30 23:59:59", datetime(2026, 6, 30, 23, 59, 59)),
    ]
    check(temporal.parse_time, "string", cases + [(value, None) for value in invalid])


def test_utc_day_and_hour_round_down_before_epoch(check):
    time = "1969-12-31 23:59:59"
    day = date(1969, 12, 31)
    hour = datetime(1969, 12, 31, 23)
    check(lambda v: temporal.utc_day(temporal.parse_time(v)), "string", [(time, day)])
    check(lambda v: temporal.utc_hour(temporal.parse_time(v)), "string", [(time, hour)])


def test_whole_months_count_from_anchor_clamped_to_day_28(check):
    anchor = temporal.monthly_anchor(F.lit(date(2026, 1, 31)))
    cases = [(date(2026, 1, 27), -1), (date(2026, 2, 27), 0), (date(2026, 2, 28), 1)]
    check(lambda day: temporal.whole_months_between(anchor, day), "date", cases)


def test_numbers_and_flags_are_parsed_strictly(check):
    invalid_cases = [
        (value, None) for value in ["", "+1", "1e3", ".5", "1.", " 1", "NaN", "٣"]
    ]
    check(text.parse_number, "string", [("-007.50", -7.5), *invalid_cases])
    boundary_cases = [("9" * 18, 10**18 - 1), ("1" * 19, None)]
    check(text.parse_whole_number, "string", boundary_cases + invalid_cases)
    check(
        text.parse_flag,
        "string",
        [("TRUE", True), ("false", False), ("t", None), ("1", None)],
    )
    check(
        text.truthy,
        "string",
        [("True", True), ("1", True), ("yes", False), (None, None)],
    )


def test_display_formatting(check):
    check(
        text.money_text, "double", [(1234.5, "$1234.50"), (-5.0, "$-5.00"), (None, "—")]
    )
    check(
        lambda v: text.initials(v, v),
        "string",
        [("ßa", "SSSS"), ("𝒜b", "𝒜𝒜"), ("", "  ")],
    )
    id_cases = [(42, "ACCT000042"), (12345678, "ACCT12345678")]
    check(lambda v: text.format_padded_id(F.lit("ACCT"), v), "long", id_cases)


def test_tokenization_and_first_line_extraction(check):
    check(
        text.tokens,
        "string",
        [("Größe: 2×ÉTÉ_x", ["größe", "2", "été", "x"]), ("...", [])],
    )
    check(text.first_line, "string", [("a\rb\nc", "a"), ("\na", ""), ("a", "a")])


def test_json_is_single_line_and_preserves_nulls(spark):
    name = 'line\nbreak \u2028 "quoted" 李'
    df = spark.range(1).select(
        F.lit(name).alias("name"), F.lit(None).cast("date").alias("day")
    )
    serialized = df.select(text.to_json_object("name", "day")).first()[0]
    assert serialized.splitlines() == [serialized]
    assert json.loads(serialized) == {"name": name, "day": None}


def test_sums_and_means_are_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "value double")
    agg_df = df.agg(numeric.exact_sum("value"), numeric.exact_mean("value"))
    assert tuple(agg_df.first()) == (0.3, 0.15)


def test_rounds_half_away_from_zero(check):
    cases = [(1005, 1.01), (-1005, -1.01), (1004, 1.0)]
    check(lambda v: numeric.rounded_ratio(v, F.lit(1000), 2), "long", cases)
    check(lambda v: numeric.rounded_ratio(v, F.lit(0), 2), "long", [(1, None)])
    check(numeric.whole_percent, "double", [(0.285, 29), (0.55, 55), (0.004, 0)])


def test_clip_and_logistic(check):
    check(lambda v: numeric.clip(v, 1, 98), "int", [(0, 1), (50, 50), (145, 98)])
    check(numeric.logistic, "double", [(0.0, 0.5), (-1000.0, 0.0)])


def test_stable_uniform_is_uniform_and_uncorrelated_across_salts(spark):
    key = F.col("id").cast("string")
    x = numeric.stable_uniform(key, 42, "one")
    y = numeric.stable_uniform(key, 42, "other")
    min_value, max_value, mean, correlation = (
        spark.range(50_000).agg(F.min(x), F.max(x), F.avg(x), F.corr(x, y)).first()
    )
    assert 0 <= min_value and max_value < 1
    assert mean == pytest.approx(0.5, abs=0.005)
    assert abs(correlation) < 0.02


def test_conditionals_treat_null_as_false(check):
    def classify(value):
        return conditional.first_match(
            [(value > 1, "big"), (value > 0, "small")], "none"
        )

    check(classify, "int", [(2, "big"), (1, "small"), (None, "none")])
    check(
        lambda v: conditional.sum_rule_points(10, [(v, 5)]),
        "boolean",
        [(True, 15), (None, 10)],
    )


def test_array_helpers(check):
    check(arrays.sorted_set, "array<string>", [(["b", None, "B", "b"], ["B", "b"])])
    check(arrays.length_of, "array<string>", [(None, 0), ([None], 1)])
    check(arrays.exact_total, "array<double>", [([0.1, None, 0.2], 0.3), (None, 0.0)])
    label_cases = [("tv", "TV"), ("TV", "?"), (None, "?")]
    check(
        lambda v: arrays.map_code_to_label(v, {"tv": "TV"}, F.lit("?")),
        "string",
        label_cases,
    )
