from tests.builders import make_complete_record, make_df, raw, make_record, saturday
from tests.comparison import assert_same_rows, collect_rows, utc
from wardline.operators import cleaning, records
from wardline.schema import (
    ADMISSIONS,
    AREA,
    CLEANED_SCHEMA,
    DECLARED_SCHEMA,
    FIELDS,
    POPULATION,
    RATE,
    CleaningRules,
)
from wardline.sources import tables


def test_clean_modifies_only_configured_columns_that_exist(spark):
    row = {"state": " A ", "County": " b ", "note": " x ", AREA: " 7 "}
    cleaned_df = cleaning.clean(
        make_df(
            spark, f"state string, County string, note string, {AREA} string", [row]
        )
    )
    assert cleaned_df.columns == list(row)
    assert collect_rows(cleaned_df) == [("A", " b ", " x ", " 7 ")]


def test_clean_preserves_row_count_and_is_idempotent(spark, data_dirs):
    source_df = tables.raw_admissions(spark, data_dirs["awkward"]).select(*FIELDS)
    cleaned_df = cleaning.clean(source_df)
    assert cleaned_df.schema == CLEANED_SCHEMA
    assert cleaned_df.count() == source_df.count()
    assert_same_rows(cleaning.clean(cleaned_df), cleaned_df)


def test_clean_accepts_custom_rules(spark):
    df = make_df(
        spark,
        "site string, load string, at string",
        [{"site": " s", "load": "0.5", "at": "2025-01-02"}],
    )
    rules = CleaningRules(trim=("site",), to_float=("load",), to_timestamp=("at",))
    assert collect_rows(cleaning.clean(df, rules)) == [("s", 0.5, utc(2025, 1, 2))]


def test_conform_to_schema_matches_by_name_and_preserves_precision(spark):
    df = make_df(
        spark,
        f"{RATE} string, extra int, {POPULATION} string",
        [{RATE: "0.1", "extra": 1, POPULATION: "16777217"}],
    )
    conformed_df = cleaning.conform_to_schema(df)
    assert conformed_df.schema == DECLARED_SCHEMA
    assert {
        name: value
        for name, value in conformed_df.first().asDict().items()
        if value is not None
    } == {
        POPULATION: 16777217,
        RATE: 0.1,
    }


def test_validate_records_reports_first_invalid_field(spark):
    rows = [
        make_complete_record(),
        make_complete_record(**{ADMISSIONS: "  ", RATE: None}),
        make_complete_record(**{ADMISSIONS: "12.5", POPULATION: "N/A"}),
        make_complete_record(report_date="soon"),
        {},
        {"state": ""},
    ]
    validated_df = cleaning.validate_records(
        raw(spark, rows), keep=["record_id"]
    ).select("record_id", "rejected_for", f"raw.{ADMISSIONS}")
    assert_same_rows(
        validated_df,
        [
            (1, None, None),
            (2, None, None),
            (3, POPULATION, "12.5"),
            (4, "report_date", "1"),
            (5, "all_null", None),
            (6, None, None),
        ],
    )


def test_union_by_name_aligns_schemas_and_casts_conflicting_types_to_string(spark):
    new_df = make_df(spark, "id long, people string", [{"id": 1, "people": " N/A"}])
    old_df = make_df(
        spark,
        "note string, people long, id long",
        [{"id": 1, "people": -5, "note": "n"}],
    )
    assert_same_rows(
        cleaning.union_layouts(new_df, old_df), [(1, " N/A", None), (1, "-5", "n")]
    )


def test_get_current_records_takes_entire_row_from_latest_snapshot(spark):
    rows = [
        make_record("01001", 0, 9, fetch=2, state="late copy"),
        make_record(
            " 01001", 0, None, fetch=2, week_end_date="2025-01-03T23:00:00-05:00"
        ),
        make_record("01001", 0, 5, fetch=1, state="older"),
        make_record("1001", 0, 7),
        make_record("  ", 0),
        make_record("01001", 0, fetch=9, week_end_date="unknown"),
    ]
    current_df = records.current_records(raw(spark, rows)).select(
        "fips_code", "week", "record_id", "state", ADMISSIONS
    )
    assert_same_rows(
        current_df,
        [("01001", saturday(0), 2, None, None), ("1001", saturday(0), 4, None, 7)],
    )
