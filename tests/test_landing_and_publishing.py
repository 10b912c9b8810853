"""Tests for atomic snapshot landing, table publishing and incremental upserts. All input is synthetic."""

import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.builders import files, raw, make_record, responses, saturday, write_files
from tests.comparison import assert_same_rows, collect_rows, utc
from wardline import cli
from wardline.operators import history, raw_files
from wardline.plans import cycle, gate, ingestion, loading, star
from wardline.schema import ADMISSIONS, BEDS, DECLARED_SCHEMA, LEVEL
from wardline.sources import catalog, feed, raw_zone
from wardline.streaming import distinct

NO_BACKOFF_POLICY = feed.FetchPolicy(first_pause_seconds=0, parallelism=2)


def list_partition_files(folder: Path, week: int) -> set[str]:
    return {path.name for path in folder.rglob(f"week={saturday(week)}/*.parquet")}


def test_partial_write_lands_nothing_and_retry_does_not_mix_attempts(
    spark, tmp_path, monkeypatch
):
    def make_run_responses(state):
        return responses(
            spark,
            [{"page": page, "body": f'[{{"state": "{state}"}}]'} for page in (1, 2, 3)],
        )

    original_write_file = raw_zone._write_file
    zone = raw_zone.RawZone(spark, str(tmp_path))

    def fail_on_page_3(file_system, root, path, chunks):
        if "/page_3" in path:
            raise OSError("disk full")
        return original_write_file(file_system, root, path, chunks)

    with monkeypatch.context() as patch, pytest.raises(
        PythonException, match="disk full"
    ):
        patch.setattr(raw_zone, "_write_file", fail_on_page_3)
        patch.setattr(fail_on_page_3, "__module__", None)
        ingestion.land_runs(make_run_responses("first"), str(tmp_path))
    assert zone.documents().count() == 0
    for state in ("second", "third"):
        ingestion.land_runs(make_run_responses(state), str(tmp_path))
    assert (
        collect_rows(raw_files.read_records(zone.documents()).select("state"))
        == [("second",)] * 3
    )


def test_run_exceeding_deadline_lands_nothing(spark, tmp_path):
    write_files(tmp_path / "feed", {"1.json": [{"state": "A"}], "2.json": []})
    raw_dir = write_files(tmp_path / "raw", {})
    url = (tmp_path / "feed").as_uri() + "/{page}.json"
    with pytest.raises(feed.FeedError, match="deadline"):
        cycle.land_feed(
            spark, url, raw_dir, replace(NO_BACKOFF_POLICY, deadline_seconds=0.001)
        )
    with pytest.raises(feed.FeedError, match="deadline"):
        ingestion.land_runs(responses(spark, [{"body": "[]"}]), raw_dir, deadline=0)
    assert not any(path.is_file() for path in Path(raw_dir).rglob("*"))


def test_validation_reports_file_names_spark_would_skip(spark, tmp_path, capsys):
    raw_dir = write_files(
        tmp_path,
        {"a.json": [], "_b.json": [], ".c.json": [], "d:e.json": [], "_SUCCESS": ""},
    )
    with pytest.raises(SystemExit):
        cli.main(
            ["validate", "--raw", raw_dir, "--processed", raw_dir, "--table", "unused"],
            spark,
        )
    assert "readable_names: 3 " in capsys.readouterr().out


def test_incremental_upsert_rewrites_only_changed_partitions(spark, tmp_path, table):
    catalog.recreate_table(spark, table, DECLARED_SCHEMA)
    loading.upsert(raw(spark, [make_record("a", 0, 1), make_record("a", 1, 2)]), table)
    week0_files = list_partition_files(tmp_path, 0)
    week1_files = list_partition_files(tmp_path, 1)
    incoming_df = raw(
        spark,
        [make_record("a", 1, 5, report_date="2025-02-01"), make_record("b", 1, 3)],
    )
    merged_df = loading.upsert(incoming_df, table).select(ADMISSIONS, "outcome")
    assert_same_rows(merged_df, [(1, "kept"), (5, "updated"), (3, "inserted")])
    assert_same_rows(spark.table(table).select(ADMISSIONS), [(1,), (5,), (3,)])
    assert week0_files == list_partition_files(
        tmp_path, 0
    ) != set() and week1_files != (week1_files := list_partition_files(tmp_path, 1))
    loading.upsert(incoming_df, table)
    assert week1_files == list_partition_files(tmp_path, 1)
    assert (
        catalog.publish(spark.table(table).filter("fips_code = 'b'"), table).count()
        == 1
    )


def test_single_week_query_on_upserted_table_prunes_partitions(spark, tmp_path, table):
    catalog.recreate_table(spark, table, DECLARED_SCHEMA)
    loading.upsert(
        raw(spark, [make_record("a", week, week) for week in range(6)]), table
    )
    loading.upsert(raw(spark, [make_record("a", 9, 90)]), table)
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()
    result_df = catalog.query(
        spark, f"SELECT {ADMISSIONS} FROM {table} WHERE week = :week", week=saturday(9)
    )
    assert collect_rows(result_df) == [(90,)]
    assert (
        files_discovered.getCount() - count_before
        == len(list_partition_files(tmp_path, 9))
        == 1
    )
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 7


def test_multi_table_publish_leaves_tables_unchanged_if_one_write_fails(spark, table):
    catalog.publish(spark.range(1), table)
    with pytest.raises(Exception, match="broke"):
        catalog.publish_tables(
            {
                table: spark.range(5),
                f"{table}_2": spark.range(1).filter("raise_error('broke')"),
            }
        )
    assert spark.table(table).count() == 1


def test_quality_gate_quarantines_low_volume_and_high_null_rate_snapshots(
    spark, tmp_path, table
):
    admissions_by_snapshot = [
        [1] * 10,
        [1] * 4,
        ["N/A", None, "NaN", 1, 1],
        [1, 1, 1, 1, None],
    ]
    raw_df = raw(
        spark,
        [
            make_record("a", 0, count, fetch)
            for fetch, counts in enumerate(admissions_by_snapshot)
            for count in counts
        ],
    )
    expected = [
        (10, 0, None, "released", 10, 0),
        (4, 0, 10.0, "short", 0, 4),
        (5, 2, 7.0, "blank", 0, 5),
        (5, 1, 5.0, "released", 5, 0),
    ]
    for _ in range(2):
        assert_same_rows(
            gate.refresh_with_quality_gate(raw_df, table, str(tmp_path / "held")).drop(
                "snapshot_at"
            ),
            expected,
        )


def test_county_dimension_adds_version_when_non_null_attribute_changes(spark, table):
    raw_df = raw(
        spark,
        [
            make_record("a", week, week, county=name)
            for week, name in enumerate([None, "Elm", " ", "ELM"])
        ],
    )
    facts_df = star.publish_star_schema(raw_df, f"{table}_facts", f"{table}_counties")
    assert_same_rows(
        facts_df.select("admissions", "version", "valid_to", "county"),
        [
            (0, 1, saturday(1), None),
            (1, 2, saturday(3), "Elm"),
            (2, 2, saturday(3), "Elm"),
            (3, 3, None, "ELM"),
        ],
    )
    assert spark.table(f"{table}_counties").count() == 3


def test_revising_current_or_previous_week_withdraws_alert(spark):
    level_updates = [
        (0, 0, "Low"),
        (1, 0, "High"),
        (0, 1, None),
        (0, 2, "Medium"),
        (1, 3, "Low"),
        (1, 3, "High"),
        (1, 4, "high"),
    ]
    alerts_df = history.find_withdrawn_alerts(
        raw(
            spark,
            [
                make_record("a", week, 1, fetch, **{LEVEL: level})
                for week, fetch, level in level_updates
            ],
        )
    )
    assert_same_rows(
        alerts_df.drop("fips_code", "week"),
        [
            (utc(2026, 1, 1), utc(2026, 1, 2), "High", None, False),
            (utc(2026, 1, 3), utc(2026, 1, 5), "high", "Medium", False),
        ],
    )
