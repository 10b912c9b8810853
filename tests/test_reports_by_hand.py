"""Tests for each report against hand-computed results on small inputs, including edge cases."""

import math

from tests.builders import files, make_df, raw, make_record, responses, saturday
from tests.comparison import assert_same_rows, collect_rows, utc
from wardline.operators import (
    counties,
    dashboard,
    estimates,
    history,
    raw_files,
    records,
    totals,
)
from wardline.schema import (
    ADMISSIONS,
    AREA,
    BEDS,
    CLEANED_SCHEMA,
    DECLARED_SCHEMA,
    ICU,
    LEVEL,
    POPULATION,
    RATE,
    TREND_LEVEL,
)


def fetch_time(day):
    return utc(2026, 1, 1 + day)


def three_snapshots(spark):
    """Build three snapshots: county a is revised then reverted, b is missing from the second, and c arrives late with conflicting values."""
    first_rows = [make_record("a", 0, 5), make_record("b", 0, 2)]
    second_rows = [make_record("a", 0, 7, 1)]
    third_rows = [
        make_record("a", 0, 5, 2),
        make_record("b", 0, 2, 2),
        make_record("c", 0, 1, 2),
        make_record(" c", 0, "N/A", 2),
    ]
    return raw(
        spark, [*first_rows, *second_rows, *third_rows, make_record("", 0, 9, 2)]
    )


def test_snapshots_are_counted_and_diffed_against_previous_snapshot(spark):
    counts_df = history.count_by_snapshot(three_snapshots(spark)).drop("snapshot")
    assert_same_rows(
        counts_df,
        [
            (fetch_time(0), 2, 2, None),
            (fetch_time(1), 1, 1, -1),
            (fetch_time(2), 5, 3, 4),
        ],
    )
    expected_diffs = [
        (fetch_time(0), None, 2, 0, 0, 0),
        (fetch_time(1), fetch_time(0), 0, 1, 1, 0),
        (fetch_time(2), fetch_time(1), 2, 0, 1, 0),
    ]
    assert_same_rows(history.diff_snapshots(three_snapshots(spark)), expected_diffs)


def test_reverted_value_creates_new_version(spark):
    expected = [
        ("a", 1, 5, fetch_time(0), fetch_time(1), 1),
        ("a", 2, 7, fetch_time(1), fetch_time(2), 1),
        ("a", 3, 5, fetch_time(2), None, 1),
        ("b", 1, 2, fetch_time(0), None, 2),
        ("c", 1, None, fetch_time(2), None, 1),
    ]
    assert_same_rows(
        history.build_revision_history(three_snapshots(spark)).drop("week"), expected
    )
    audit_df = history.audit_duplicates(three_snapshots(spark)).drop("week")
    assert_same_rows(
        audit_df, [("a", 3, 3, 2, 0), ("b", 2, 2, 1, 0), ("c", 2, 1, 2, 1)]
    )


def test_as_of_totals_carry_forward_counties_missing_from_snapshot(spark):
    totals_df = history.compute_totals_as_of(three_snapshots(spark)).drop("week")
    assert_same_rows(
        totals_df,
        [(fetch_time(0), 2, 2, 7), (fetch_time(1), 2, 2, 9), (fetch_time(2), 3, 2, 7)],
    )


def test_reporting_delay_is_measured_to_first_snapshot(spark):
    delays_by_code = {"a": [5, 20], "b": [6], "c": [7], "d": [26]}
    rows = [
        make_record(code, 0, state="A ", snapshot_at=utc(2025, 1, 4 + n))
        for code in delays_by_code
        for n in delays_by_code[code]
    ]
    assert_same_rows(
        history.compute_reporting_delays(raw(spark, rows)), [("A", 4, 11.0, 6, 26, 26)]
    )


def test_missing_weeks_and_state_freshness(spark):
    weekly_records = [make_record("a", week, state="A") for week in (0, 0, 3, 4)]
    friday_record = make_record("a", 0, state="A", week_end_date="2025-01-10")
    raw_df = raw(
        spark,
        [
            *weekly_records,
            friday_record,
            make_record("b", 3, state="A"),
            make_record("c", 2, fetch=1, state="B"),
        ],
    )
    assert_same_rows(
        history.find_missing_weeks(raw_df), [("a", saturday(1), saturday(2), 2)]
    )
    expected = [
        ("A", saturday(4), 0, fetch_time(0), 2, 1),
        ("B", saturday(2), 14, fetch_time(1), 1, 0),
    ]
    assert_same_rows(history.compute_state_freshness(raw_df), expected)


def test_weighted_aggregates_include_only_counties_with_value_and_population(spark):
    common_fields = {"state": "A", AREA: "7", "mmwr_report_year": "2025"}
    rows = [
        make_record(
            "a",
            0,
            10,
            **common_fields,
            **{POPULATION: "1000", BEDS: "2", LEVEL: "High", RATE: "9"}
        ),
        make_record(
            "b",
            0,
            None,
            **common_fields,
            **{POPULATION: "3000", BEDS: "6", LEVEL: "Low", RATE: "9"}
        ),
        make_record(
            "c",
            0,
            5,
            **common_fields,
            **{POPULATION: "0", BEDS: "50", LEVEL: "high", RATE: "NaN"}
        ),
    ]
    current_df = records.current_records(raw(spark, rows))
    week = saturday(0)
    assert_same_rows(
        totals.aggregate_by_state_and_week(current_df), [("A", week, 3, 2, 15, 1000.0)]
    )
    assert_same_rows(
        totals.aggregate_by_service_area_and_week(current_df),
        [(7, week, 3, 15, 5.0, None)],
    )
    assert_same_rows(
        totals.compute_level_distribution(current_df), [(week, 1, 0, 1, 1, 0.25)]
    )
    assert_same_rows(
        totals.top_counties(current_df).select("place", "fips_code"),
        [(1, "a"), (2, "b")],
    )
    grains = [
        ("state_year", "A", 2025),
        ("state", "A", None),
        ("year", None, 2025),
        ("all", None, None),
    ]
    assert_same_rows(
        totals.rollup_by_state_and_year(current_df),
        [(*grain, 3, 3, 15) for grain in grains],
    )


def test_directory_keeps_latest_non_null_value_per_attribute(spark):
    rows = [
        make_record("01", 0, state="A", county="Old", **{POPULATION: "10"}),
        make_record("01", 1, state=" ", county="New", **{POPULATION: "N/A"}),
        make_record("02", 0, state="B", county="New"),
    ]
    directory_df = counties.directory(raw(spark, rows)).select(
        "fips_code", "state", POPULATION, "names", "namesakes"
    )
    assert_same_rows(directory_df, [("01", "A", 10, 2, 1), ("02", "B", None, 1, 1)])


def test_code_is_flagged_as_truncated_only_if_same_county_has_longer_code(spark):
    county_codes = [("X", "01001"), ("X", "1001"), ("X", "1001"), ("Y", "1001")]
    raw_df = raw(
        spark,
        [
            make_record(code, 0, state="A", county=county)
            for county, code in county_codes
        ],
    )
    assert_same_rows(
        counties.find_truncated_codes(raw_df), [("A", "X", "1001", "01001", 2)]
    )


def test_files_are_counted_and_duplicates_map_to_first_file(spark):
    names = [
        "a_20260101_000000.json",
        "b_20260101_000000.json",
        "c_20260230_000000.json",
        "d.json.tmp",
    ]
    files_df = files(
        spark, {**dict.fromkeys(names, "[{}]"), "e.json": "[]", "f.json": "[]"}
    )
    assert_same_rows(
        raw_files.count_files(raw_files.list_with_sizes(files_df)),
        [(6, 5, 1, fetch_time(0), fetch_time(0), 20)],
    )
    assert sorted(collect_rows(raw_files.find_duplicate_files(files_df))) == [
        (names[1], names[0], 1),
        (names[2], names[0], 1),
    ]


def test_latest_levels_take_all_columns_from_latest_row_per_county(spark):
    earlier_date = utc(2025, 1, 4)
    later_date = utc(2025, 1, 11)
    rows = [
        {
            "fips_code": "01",
            "week_end_date": earlier_date,
            "county": "older",
            TREND_LEVEL: "High",
            ADMISSIONS: 9,
        },
        {
            "fips_code": "01",
            "week_end_date": later_date,
            "county": "undated",
            ADMISSIONS: 7,
        },
        *[
            {
                "fips_code": "01",
                "week_end_date": later_date,
                "county": "newest",
                "report_date": later_date,
            }
        ]
        * 2,
        {
            "fips_code": "1",
            "week_end_date": earlier_date,
            "county": "fewer",
            ADMISSIONS: 1,
        },
        {
            "fips_code": "1",
            "week_end_date": earlier_date,
            "county": "stopped",
            TREND_LEVEL: "Low",
            ADMISSIONS: 2,
        },
        {"fips_code": "", "week_end_date": later_date},
        {"week_end_date": later_date},
        {"fips_code": "02"},
    ]
    latest_df = dashboard.get_latest_levels(make_df(spark, DECLARED_SCHEMA, rows))
    expected = [("01", "newest", None, None), ("1", "stopped", "Low", 2)]
    assert_same_rows(
        latest_df.select("fips_code", "county", TREND_LEVEL, ADMISSIONS), expected
    )


def test_latest_reports_keep_duplicates_and_sort_nulls_last(spark):
    report_date = utc(2025, 1, 9)
    rows = [
        {"state": "A", ADMISSIONS: 0},
        {"report_date": report_date, ADMISSIONS: 1},
        {"report_date": report_date, "state": "a", ADMISSIONS: 2},
        *[{"report_date": report_date, "state": "Z", ADMISSIONS: 3}] * 2,
        {"report_date": utc(2025, 1, 16), "state": "z", ADMISSIONS: 4},
    ]
    df = make_df(spark, DECLARED_SCHEMA, rows)
    assert [row[ADMISSIONS] for row in dashboard.latest_reports(df).collect()] == [
        4,
        3,
        3,
        2,
        1,
        0,
    ]
    assert [row[ADMISSIONS] for row in dashboard.latest_reports(df, 2).collect()] == [
        4,
        3,
    ]


def test_most_repeated_counties_trims_codes_and_breaks_ties_lexicographically(spark):
    codes = ["9", " 9 ", "10", "10", "010", "010", "010", "7", "", "  ", None]
    most_repeated_df = estimates.most_repeated_counties(
        raw(spark, [{"fips_code": code} for code in codes]), 3
    )
    assert_same_rows(
        most_repeated_df, [(1, "010", 3, 8), (2, "10", 2, 8), (3, "9", 2, 8)]
    )
