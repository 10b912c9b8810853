"""Tests for retiring superseded raw files. All records are synthetic; some files are deliberately corrupt."""

import json

import pytest

from tests.builders import make_complete_record, files, write_files
from tests.comparison import assert_same_rows, collect_rows
from tests.test_raw_zone import SimulatedKill, kill
from wardline.cli import main
from wardline.operators import raw_files
from wardline.plans import retention
from wardline.sources.file_log import FileLog
from wardline.sources.raw_zone import RawZone


def snapshot_file_name(prefix, day):
    return f"{prefix}_202601{day:02d}_000000.json"


def make_county_record(code, state="old", week="2025-01-04"):
    return {"fips_code": code, "week_end_date": week, "state": state}


def test_records_are_superseded_only_by_valid_file_with_later_timestamp(spark):
    documents = {
        snapshot_file_name("replaced", 1): [
            make_county_record("01"),
            make_county_record(" 01 "),
            make_county_record("01", week="2025-01-03T23:00:00-05:00"),
        ],
        snapshot_file_name("partly", 1): [
            make_county_record("01"),
            make_county_record("1"),
            make_county_record("01", week="2025-01-11"),
        ],
        snapshot_file_name("keyless", 1): [
            make_county_record(" "),
            make_county_record("01", week="soon"),
            {},
        ],
        snapshot_file_name("empty", 1): [],
        snapshot_file_name("lone", 1): make_county_record("02"),
        snapshot_file_name("newest", 2): [
            make_county_record("01"),
            make_county_record(" "),
            make_county_record("01", week="soon"),
        ],
        snapshot_file_name("tied", 2): [make_county_record("01")],
        snapshot_file_name("cut", 3): json.dumps([make_county_record("02")] * 2)[:-3],
        snapshot_file_name("blank", 3): " ",
        "unstamped.json": [make_county_record("02")],
    }
    expected = {
        "replaced": (3, 0),
        "partly": (3, 2),
        "keyless": (3, 3),
        "empty": (0, 0),
        "lone": (1, 1),
    }
    assert_same_rows(
        raw_files.count_live_records(files(spark, documents)).drop("modified_at"),
        [(snapshot_file_name(name, 1), *counts) for name, counts in expected.items()]
        + [
            (snapshot_file_name("newest", 2), 3, 3),
            (snapshot_file_name("tied", 2), 1, 1),
        ],
    )


def test_killed_run_retires_nothing_and_overwritten_file_becomes_live_again(
    spark, tmp_path, monkeypatch
):
    zone = RawZone(
        spark,
        write_files(
            tmp_path,
            {
                snapshot_file_name("a", 1): [make_county_record("01")],
                snapshot_file_name("a", 2): [make_county_record("01", "new")],
            },
        ),
    )

    def list_live_files():
        return sorted(
            path
            for path, in collect_rows(zone.index(live_only=True).parts.select("path"))
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
        patch.setattr(FileLog, "commit", kill)
        retention.retire_superseded(zone)
    assert list_live_files() == [snapshot_file_name("a", 1), snapshot_file_name("a", 2)]
    retention.retire_superseded(zone)
    assert list_live_files() == [snapshot_file_name("a", 2)]
    write_files(
        tmp_path, {snapshot_file_name("a", 1): [make_county_record("02", "corrected")]}
    )
    assert list_live_files() == [snapshot_file_name("a", 1), snapshot_file_name("a", 2)]


def test_dry_run_only_lists_files_and_validation_passes_after_real_run(
    spark, tmp_path, table, capsys
):
    raw_dir = write_files(
        tmp_path / "raw",
        {snapshot_file_name("feed", day): [make_complete_record()] for day in (1, 2)},
    )
    storage_args = [
        "--raw",
        raw_dir,
        "--processed",
        str(tmp_path / "processed"),
        "--table",
        table,
    ]
    main(["refresh", *storage_args], spark)
    for options in (["--dry-run"], []):
        main(["retire", "--raw", raw_dir, *options], spark)
        output = capsys.readouterr().out
        assert (
            snapshot_file_name("feed", 1) in output
            and snapshot_file_name("feed", 2) not in output
        )
    main(["refresh", *storage_args], spark)
    main(["validate", *storage_args], spark)
    assert spark.table(table).count() == 1
