"""Tests for the ingestion, refresh, cycle and load jobs. All files are synthetic; some are deliberately corrupt."""

import logging
import os
from pathlib import Path

import pytest

from tests.builders import (
    make_complete_record,
    make_df,
    raw,
    make_record,
    responses,
    saturday,
    write_files,
)
from tests.comparison import assert_same_rows, collect_rows, utc
from wardline.operators.cleaning import clean
from wardline.plans import cycle, ingestion, loading
from wardline.schema import ADMISSIONS, CLEANED_SCHEMA, DECLARED_SCHEMA
from wardline.sources import catalog, datasets, feed, scratch

NO_BACKOFF_POLICY = feed.FetchPolicy(first_pause_seconds=0, parallelism=2)


def contents(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def fail_first_calls(monkeypatch, target, name, times=1):
    """Patch a function to raise on its first `times` calls, and return a list that records every call."""
    original, calls = getattr(target, name), []

    def flaky(*args, **kwargs):
        calls.append(name)
        if len(calls) <= times:
            raise ConnectionError(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, flaky)
    return calls


def test_ingest_lands_only_complete_runs_and_is_idempotent(spark, tmp_path):
    body = '[ {"state": " A", "unknown": 1.50}, {"state": " A"} ]'
    later_run_at = utc(2026, 6, 2)
    responses_df = responses(
        spark,
        [
            {"attempt": 3, "body": '[{"state": "answered twice"}]'},
            {"attempt": 2, "body": body},
            {"status": None},
            {"page": 5, "body": "[]"},
            {"run_at": later_run_at, "body": "[{}]"},
            {"run_at": later_run_at, "page": 2, "status": 500, "body": "[{}]"},
            {"run_at": later_run_at, "page": 2, "attempt": 2, "body": "[{}"},
            {"run_at": later_run_at, "page": 2, "attempt": 5, "body": "[{}]"},
        ],
    )
    write_files(tmp_path, {"old_20250101_000000.json": "[{}]"})
    for _ in range(2):
        report_df = ingestion.ingest(responses_df, str(tmp_path))
        assert_same_rows(
            report_df,
            [("20260601_120005", 2, 0, True, 2), ("20260602_000000", 2, 1, False, 0)],
        )
        assert (tmp_path / "old_20250101_000000.json").read_bytes() == b"[{}]"
        [snapshot_dir] = tmp_path.glob("_snapshots/*/*/")
        assert snapshot_dir.name == "20260601_120005"
        assert contents(snapshot_dir) == {
            "page_1_20260601_120005.json": body.encode(),
            "page_5_20260601_120005.json": b"[]",
        }


def test_compaction_leaves_raw_files_unchanged(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"a.json": [{"state": "A"}] * 3})
    contents_before = contents(tmp_path / "raw")
    assert collect_rows(
        ingestion.compact(spark, raw_dir, str(tmp_path / "archive")).select(
            "state", "copies"
        )
    ) == [("A", 3)]
    assert contents(tmp_path / "raw") == contents_before


def test_cycle_retries_transient_landing_and_publish_failures(
    spark, tmp_path, table, monkeypatch
):
    write_files(
        tmp_path / "feed",
        {"1.json": [make_complete_record(state="A", county="new")], "2.json": []},
    )
    raw_dir = write_files(
        tmp_path / "raw",
        {"old.json": [make_complete_record(state="A ", report_date="2024-01-01")]},
    )
    fail_first_calls(monkeypatch, ingestion, "land_runs")
    fail_first_calls(monkeypatch, catalog, "publish")
    url = (tmp_path / "feed").as_uri() + "/{page}.json"
    summary_df = cycle.run_cycle(
        spark,
        url,
        raw_dir,
        str(tmp_path / "processed"),
        table,
        NO_BACKOFF_POLICY,
        retry_pause_seconds=0,
    )
    assert collect_rows(summary_df) == [("A", 2, 2, utc(2024, 1, 1), utc(2025, 1, 9))]


def test_cycle_writes_nothing_and_cleans_up_when_fetch_fails_twice(
    spark, tmp_path, table, monkeypatch
):
    write_files(tmp_path / "feed", {"1.json": [{"state": "A"}], "2.json": "<html>"})
    raw_dir = write_files(tmp_path / "raw", {})
    fetch_calls = fail_first_calls(monkeypatch, feed, "fetch_feed", times=0)
    scratch_dirs = []
    original_new_folder = scratch.new_folder
    monkeypatch.setattr(
        scratch,
        "new_folder",
        lambda *args: scratch_dirs.append(original_new_folder(*args))
        or scratch_dirs[-1],
    )
    url = (tmp_path / "feed").as_uri() + "/{page}.json"
    with pytest.raises(feed.FeedError):
        cycle.run_cycle(
            spark,
            url,
            raw_dir,
            str(tmp_path / "processed"),
            table,
            NO_BACKOFF_POLICY,
            retry_pause_seconds=0,
        )
    assert len(fetch_calls) == 2
    assert os.listdir(raw_dir) == [] and not spark.catalog.tableExists(table)
    assert scratch_dirs and not any(
        scratch.paths.exists(spark, path) for path in scratch_dirs
    )


def test_provision_table_returns_schema_of_new_empty_table(spark, table):
    catalog.publish(spark.range(5), table)
    expected = [
        (field.name, position, field.dataType.simpleString(), True, 0)
        for position, field in enumerate(DECLARED_SCHEMA, 1)
    ]
    assert_same_rows(loading.provision_table(spark, table), expected)


def test_strict_load_routes_each_record_to_either_table_or_quarantine(
    spark, tmp_path, table
):
    loading.provision_table(spark, table)
    raw_df = raw(
        spark,
        [
            make_complete_record(state=" A"),
            make_complete_record(state=" A"),
            make_complete_record(**{ADMISSIONS: " 1.5"}),
            {},
        ],
    )
    for _ in range(2):
        loading.load_with_quarantine(raw_df, table, str(tmp_path / "quarantine"))
        assert spark.table(table).schema == DECLARED_SCHEMA
        assert collect_rows(spark.table(table).select("state")) == [("A",)] * 2
        quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
            "record_id", "rejected_for", ADMISSIONS
        )
        assert_same_rows(
            quarantined_df, [(3, ADMISSIONS, " 1.5"), (4, "all_null", None)]
        )


def test_upsert_applies_only_newer_reports_and_is_safe_to_retry(
    spark, table, monkeypatch
):
    def make_table_row(code, admissions, day):
        return {
            "fips_code": code,
            "week_end_date": utc(2025, 1, 4),
            ADMISSIONS: admissions,
            "report_date": day and utc(2025, 1, day),
        }

    existing_rows = [
        make_table_row("a", 1, 9),
        make_table_row("b", 2, 9),
        make_table_row("b", 3, 9),
        make_table_row("c", 4, None),
        make_table_row("d", 5, 9),
        make_table_row("", 6, 9),
    ]
    catalog.publish(make_df(spark, DECLARED_SCHEMA, existing_rows), table)
    report_dates = {
        "a": "2025-01-16",
        "b": "2025-01-09",
        "c": "2025-01-01",
        "d": "unknown",
        "e": None,
    }
    incoming_df = raw(
        spark,
        [
            make_record(code, 0, 50, report_date=day)
            for code, day in report_dates.items()
        ],
    )

    fail_first_calls(monkeypatch, catalog, "serve_weekly_store")
    with pytest.raises(ConnectionError):
        loading.upsert(incoming_df, table)
    outcomes_df = loading.upsert(incoming_df, table).select(
        "fips_code", ADMISSIONS, "outcome"
    )
    assert_same_rows(
        outcomes_df,
        [
            ("a", 50, "updated"),
            ("b", 3, "kept"),
            ("c", 50, "updated"),
            ("d", 5, "kept"),
            ("e", 50, "inserted"),
        ],
    )
    merged_rows = collect_rows(spark.table(table))
    assert collect_rows(
        loading.upsert(incoming_df, table).select("outcome").distinct()
    ) == [("kept",)]
    assert_same_rows(spark.table(table), merged_rows)


def test_backfill_overwrites_only_affected_week_partitions(spark, tmp_path):
    existing_rows = [
        make_record("a", 0),
        make_record("a", 1),
        make_record("b", 1),
        make_record("a", 0, week_end_date=None),
    ]
    loading.write_partitioned_by_week(clean(raw(spark, existing_rows)), str(tmp_path))

    def read_unaffected_partitions():
        return {
            name: data
            for name, data in contents(tmp_path).items()
            if str(saturday(0)) in name or "DEFAULT" in name
        }

    contents_before = read_unaffected_partitions()
    backfill_df = raw(
        spark,
        [
            make_record("c", 1, "N/A"),
            make_record("c", 2),
            make_record("c", 2),
            make_record("c", 0, week_end_date="unknown"),
        ],
    )
    for _ in range(2):
        assert_same_rows(
            loading.backfill(backfill_df, str(tmp_path)),
            [
                (saturday(0), 1, 1, 0, False),
                (saturday(1), 1, 1, 1, True),
                (saturday(2), 2, 1, 0, True),
                (None, 1, 1, 0, False),
            ],
        )
    assert contents_before and read_unaffected_partitions() == contents_before
    assert datasets.read(spark, str(tmp_path), loading.WEEKLY_SCHEMA).count() == 5
