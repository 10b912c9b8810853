"""Tests for the physical plan properties that the reports need in order to scale on a large cluster."""

import re

import pytest

from tests.builders import write_files
from wardline.functions import documents
from wardline.operators import counties, raw_files
from wardline.operators.cleaning import clean
from wardline.plans.reports import REPORTS
from wardline.schema import ADMISSIONS
from wardline.sources import folders, scratch


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def explain(name_or_df):
        df = (
            REPORTS[name_or_df](spark, data_dirs["small"])
            if isinstance(name_or_df, str)
            else name_or_df
        )
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_row_at_a_time_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_admissions",
        "conform_early_layout",
        "union_layouts",
        "check_value_rules",
        "check_raw_files",
        "decode_feed_responses",
        "salvage_truncated_files",
    ],
)
def test_narrow_transformations_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    ["check_raw_files", "decode_feed_responses", "schema_drift", "raw_schema_report"],
)
def test_documents_are_parsed_once(plan_of, name, monkeypatch):
    materialized_dfs = []
    original_materialize = scratch.materialize

    def record_and_materialize(df, *args):
        materialized_dfs.append(df)
        return original_materialize(df, *args)

    monkeypatch.setattr(scratch, "materialize", record_and_materialize)
    plans = [plan_of(name), *map(plan_of, materialized_dfs)]
    assert "".join(plans).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "current_records",
        "county_latest_levels",
        "spot_check_sample",
        "top_counties_by_rate",
        "reporting_delay",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    limit_modes = re.findall(r"WindowGroupLimit .*(Partial|Final)", plan_of(name))
    assert limit_modes and limit_modes == ["Final", "Partial"] * (len(limit_modes) // 2)


@pytest.mark.parametrize("name", ["recent_weeks", "latest_reports"])
def test_top_n_reports_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_report_prunes_columns_and_parses_each_date_once(plan_of):
    plan = plan_of("county_rolling_trend")
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert set(scanned_columns) == {
        "record_id",
        "snapshot_at",
        "fips_code",
        "week_end_date",
        ADMISSIONS,
    }
    assert plan.count("as timestamp)") == 1
    assert plan.count("Exchange") == 2


@pytest.fixture
def nothing_is_small(spark):
    """Disable broadcast joins and lower size thresholds so a few thousand rows behave like a large multi-file table."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.files.openCostInBytes": "1m",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize(
    "operator, code",
    [
        (counties.repair_codes, "IF(id % 2 = 0, NULL, string(id))"),
        (counties.directory, "string(id)"),
        (counties.linked_regions, "string(id)"),
    ],
)
def test_hot_county_or_area_key_triggers_skew_join_optimization(
    spark, nothing_is_small, plan_of, operator, code
):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS record_id",
        "TIMESTAMP '2025-01-09' AS snapshot_at",
        "'2025-01-04' AS week_end_date",
        "'A' AS state",
        "IF(id % 3 = 0, 'hot', string(id DIV 4)) AS county",
        "IF(id % 3 = 0, '-1', string(id DIV 4)) AS health_sa_number",
        "'1' AS county_population",
        f"{code} AS fips_code",
    )
    result_df = operator(skewed_df)
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_state_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(state,Aldervane)" in plan_of("state_records")


def test_snapshot_filter_prunes_files_without_opening_them(spark, tmp_path):
    raw_dir = write_files(
        tmp_path, {"a_20260101_000000.json": [{}], "b_20260102_000000.json": [{}]}
    )
    recent_df = raw_files.read_records(folders.read_folder(spark, raw_dir)).filter(
        "snapshot_at >= '2026-01-02'"
    )
    # Delete the older file so that any attempt to open it fails.
    (tmp_path / "a_20260101_000000.json").unlink()
    assert recent_df.count() == 1
