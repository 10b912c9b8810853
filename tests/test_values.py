import math
import re
from datetime import date, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows, utc
from wardline.functions import calendar, values

NUMBER_PATTERN = (
    r"[+-]?([0-9]{1,21}\.?|[0-9]{0,21}\.[0-9]{1,3}0{0,25}[01]?)([eE][+-]?[0-9]{1,2})?"
)


def assert_parses(spark, parser, expected: dict):
    input_df = make_df(spark, "text string", ({"text": text} for text in expected))
    assert_same_rows(input_df.select("text", parser("text")), expected.items())


def test_trim_removes_only_leading_and_trailing_spaces(spark):
    unchanged = ["\ta\n", "\u00a0a\u00a0", "a  b", None]
    assert_parses(
        spark,
        values.trimmed,
        {"  a ": "a", "   ": "", **{text: text for text in unchanged}},
    )


def test_float32_rounds_to_single_precision_and_returns_null_for_invalid_input(spark):
    valid = {
        " 12 ": 12.0,
        "1e3": 1000.0,
        "0.1": 0.10000000149011612,
        "16777217": 16777216.0,
        "1.5f": 1.5,
    }
    non_finite = {"NaN": math.nan, "-Infinity": -math.inf, "1e39": math.inf}
    assert_parses(
        spark,
        values.float32,
        {
            **valid,
            **non_finite,
            **dict.fromkeys(["", "N/A", "1,234", "5%", "<5", None]),
        },
    )


def test_whole_number_parses_without_precision_loss(spark):
    valid = {
        "12": 12,
        " +12 ": 12,
        "12.": 12,
        "12.0": 12,
        "1e3": 1000,
        "1250e-1": 125,
        "-0.0": 0,
        "0E90": 0,
        "007": 7,
    }
    large = {
        "9007199254740993.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "12.5",
        ".5",
        "1e-30",
        "12.00000000000000000000001",
        str(2**63),
        "1e19",
        "1e-999999999",
        "NaN",
        "",
        "e",
        None,
    ]
    assert_parses(
        spark, values.whole_number, {**valid, **large, **dict.fromkeys(invalid)}
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(re.compile(NUMBER_PATTERN), fullmatch=True),
        min_size=60,
        max_size=80,
    )
)
def test_whole_number_matches_exact_arithmetic(spark, texts):
    def parse_exact(text):
        value = Fraction(text)
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    assert_parses(
        spark, values.whole_number, {text: parse_exact(text) for text in texts}
    )


def test_timestamp_parses_iso_strings_to_utc(spark):
    midnight = [
        "2023-05-06T00:00:00.000",
        "2023-05-06",
        " 2023-05-06 ",
        "2023-05-06T00:00:00Z",
    ]
    other_valid = {
        "2023-05-06 13:45:00": utc(2023, 5, 6, 13, 45),
        "2023-05-06T00:00:00-05:00": utc(2023, 5, 6, 5),
        "2023-05": utc(2023, 5, 1),
        "2023": utc(2023, 1, 1),
    }
    invalid = dict.fromkeys(
        ["05/06/2023", "2023-02-30", "", "unknown", "12:00:00", "20230", "now", None]
    )
    assert_parses(
        spark,
        values.timestamp,
        {**dict.fromkeys(midnight, utc(2023, 5, 6)), **other_valid, **invalid},
    )


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    df = make_df(spark, "x string, y string", [{"x": x, "y": y} for x, y in pairs * 2])
    assert df.select(values.fingerprint(["x", "y"])).distinct().count() == len(pairs)


def test_column_names_with_special_characters_are_quoted(spark):
    df = spark.range(1).select(F.lit(" 1 ").alias("a.b `c`"))
    assert collect_rows(df.select(values.whole_number("a.b `c`"))) == [(1,)]


def test_snapshot_time_parses_only_well_formed_file_names(spark):
    invalid = [
        "f_20260230_000000.json",
        "f_20260410_240000.json",
        "f_20260410_000025.json.tmp",
        "f_20260410_000025.json\n",
    ]
    invalid += ["20260410_000025.json", "f_manual.json", "f_20260410_000025.JSON"]
    assert_parses(
        spark,
        calendar.snapshot_time,
        {
            "f_1_20260410_000025.json": utc(2026, 4, 10, 0, 0, 25),
            **dict.fromkeys(invalid),
        },
    )


def test_snapshot_timestamp_round_trips_through_file_name(spark):
    file_name = calendar.snapshot_file_name(
        F.lit("feed"), F.lit(utc(2026, 4, 10, 23, 59, 58, 999))
    )
    assert collect_rows(
        spark.range(1).select(file_name, calendar.snapshot_time(file_name))
    ) == [("feed_20260410_235958.json", utc(2026, 4, 10, 23, 59, 58))]


@pytest.mark.parametrize("year", [2020, 2025])
def test_epi_year_and_week_match_reference_implementation(spark, year):
    def compute_expected_row(day):
        wednesday = day + timedelta(days=3 - day.isoweekday() % 7)
        year_to_date = (
            date(wednesday.year, 1, 1) + timedelta(days=n)
            for n in range(wednesday.timetuple().tm_yday)
        )
        return (
            day,
            wednesday.year,
            sum(other_day.weekday() == 2 for other_day in year_to_date),
        )

    days = [date(year, 1, 1) + timedelta(days=n) for n in range(-10, 380)]
    days_df = make_df(spark, "day date", ({"day": day} for day in days))
    assert_same_rows(
        days_df.select("day", calendar.epi_year("day"), calendar.epi_week("day")),
        map(compute_expected_row, days),
    )
