import math

from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows, utc
from wardline.operators import dashboard
from wardline.plans.serving_reports import state_records
from wardline.schema import ADMISSIONS, BEDS, DECLARED_SCHEMA, TREND_LEVEL


def make_serving_df(spark, *rows):
    """Build a serving table DataFrame from (state, county, day of January, admissions, beds) tuples."""
    return make_df(
        spark,
        DECLARED_SCHEMA,
        (
            {
                "state": state,
                "county": county,
                "week_end_date": day and utc(2025, 1, day),
                ADMISSIONS: admissions,
                BEDS: beds,
                TREND_LEVEL: "Low",
            }
            for state, county, day, admissions, beds in rows
        ),
    )


def test_recent_weeks_are_sorted_newest_first_with_deterministic_tie_break(spark):
    sorted_rows = [
        ("A", "x", 18, 1, 5.0),
        ("A", "x", 18, 1, math.inf),
        ("A", "x", 18, 1, None),
        ("a", "x", 18, 0, 0.0),
        (None, "x", 18, 0, 0.0),
    ]
    sorted_rows += [("A", "x", 11, 0, 0.0), ("A", "x", None, 0, 0.0)]
    actual = collect_rows(
        dashboard.recent_weeks(make_serving_df(spark, *reversed(sorted_rows)), n=6)
    )
    assert [
        (state, county, week.day, admissions, beds)
        for state, county, week, admissions, beds, _ in actual
    ] == sorted_rows[:6]


def test_row_limit_is_applied_before_state_filter(spark):
    serving_df = make_serving_df(
        spark, *[("A", "x", 18, 1, 1.0)] * 3, ("B", "y", 11, 2, 2.0)
    )
    recent_df = dashboard.recent_weeks(serving_df, n=3)
    assert collect_rows(dashboard.list_states(recent_df)) == [("A",)]
    assert collect_rows(dashboard.admission_trend(recent_df, "B")) == []
    assert collect_rows(
        dashboard.admission_trend(dashboard.recent_weeks(serving_df, n=None), "B")
    ) == [(utc(2025, 1, 11), 2)]


def test_views_return_one_row_per_record_for_exact_state_match(spark):
    serving_df = make_serving_df(
        spark,
        ("A", "x", 18, 1, 2.0),
        ("A", "x", 11, 3, 4.0),
        ("a", "x", 18, 9, 9.0),
        ("A ", "x", 18, 9, 9.0),
        (None, "x", 18, 9, 9.0),
    )
    assert_same_rows(dashboard.bed_use(serving_df, "A"), [("x", 2.0), ("x", 4.0)])
    assert_same_rows(
        dashboard.admission_levels(serving_df, "A"), [("x", "Low", 1), ("x", "Low", 3)]
    )
    assert collect_rows(
        dashboard.beds_by_county(dashboard.filter_by_state(serving_df, "A"))
    ) == [("A", "x", 6.0, 3.0, 2, 2)]
    view_counts_df = dashboard.page(serving_df, "A").groupBy("view_name").count()
    assert_same_rows(
        view_counts_df, [("states", 4), ("trend", 2), ("beds", 2), ("levels", 2)]
    )


def test_state_records_accepts_custom_sql_and_state(spark, data_dirs):
    sql = "SELECT DISTINCT state FROM admissions WHERE state = :state"
    assert collect_rows(state_records(spark, data_dirs["awkward"], "Brix", sql)) == [
        ("Brix",)
    ]
    assert collect_rows(state_records(spark, data_dirs["awkward"], "Nowhere")) == []
