"""Tests for manifest-based landing, the commit log and paginated file listing. All records are synthetic."""

import json
import os
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.builders import make_df, raw, make_record, write_files
from tests.comparison import assert_same_rows, collect_rows, utc
from wardline.operators import raw_files
from wardline.plans import ingestion
from wardline.sources import json_parts, listing, paths, scratch
from wardline.sources.file_log import FileLog, LogFiles, ManifestPage
from wardline.sources.raw_zone import RawZone


class SimulatedKill(BaseException):
    """Simulates a killed process by aborting a job without running its cleanup."""


def kill(*_):
    raise SimulatedKill


def make_snapshot_files(spark, **state_by_snapshot):
    """Build a DataFrame of two files per snapshot, each containing one record with the given state."""
    rows = (
        {
            "snapshot": name,
            "file_name": f"{page}.json",
            "content": json.dumps([{"state": state}]),
        }
        for name, state in state_by_snapshot.items()
        for page in (1, 2)
    )
    return make_df(spark, "snapshot string, file_name string, content string", rows)


def read_states(zone):
    return sorted(
        state
        for state, in collect_rows(
            raw_files.read_records(zone.documents()).select("state")
        )
    )


def capture_file_state(folder: Path):
    return {
        path: (path.read_bytes(), path.stat().st_mtime_ns)
        for path in folder.rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize(
    ("owner", "step"), [(FileLog, "write_manifest"), (FileLog, "commit"), (os, "link")]
)
def test_landing_killed_at_any_step_is_atomic_and_safe_to_retry(
    spark, tmp_path, monkeypatch, owner, step
):
    zone = RawZone(spark, write_files(tmp_path, {"loose.json": [{"state": "loose"}]}))
    with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
        patch.setattr(owner, step, kill)
        zone.land(make_snapshot_files(spark, a="first"))
    assert len(list(tmp_path.rglob("a/*.json"))) == 2 and read_states(zone) == ["loose"]
    zone.land(make_snapshot_files(spark, a="second"))
    file_state_before = capture_file_state(tmp_path)
    zone.land(make_snapshot_files(spark, a="third"))
    assert (
        read_states(zone) == ["loose", "second", "second"]
        and capture_file_state(tmp_path) == file_state_before
    )


def test_concurrent_landing_skips_already_committed_snapshots(spark, tmp_path):
    zone = RawZone(spark, str(tmp_path))
    zone.land(
        make_snapshot_files(spark, a="slow", b="slow b"),
        lambda: zone.land(make_snapshot_files(spark, a="quick")),
    )
    assert read_states(zone) == ["quick"] * 2 + ["slow b"] * 2 and zone.log.end() == 2


def test_task_retry_during_landing_does_not_duplicate_files(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

    zone = RawZone(spark, str(tmp_path))
    files_df = make_snapshot_files(spark, a="A", b="B")
    zone.land(files_df.mapInArrow(fail_on_first_attempt, files_df.schema))
    assert read_states(zone) == ["A", "A", "B", "B"]


def test_landing_skips_snapshot_that_exists_as_plain_subfolder(spark, tmp_path):
    write_files(tmp_path / "a", {"1.json": [{"state": "old"}]})
    zone = RawZone(spark, str(tmp_path))
    zone.land(make_snapshot_files(spark, a="new", b="B"))
    assert read_states(zone) == ["B", "B", "old"]


def test_index_ignores_later_landings_and_opens_only_matching_files(spark, tmp_path):
    zone = RawZone(spark, write_files(tmp_path, {"gone.json": [{}]}))
    zone.land(make_snapshot_files(spark, a="A"))
    index = zone.index()
    zone.land(make_snapshot_files(spark, b="B"))
    (tmp_path / "gone.json").unlink()
    assert_same_rows(
        index.documents("path <> 'gone.json'").select("file_name"),
        [("1.json",), ("2.json",)],
    )


def test_land_payload_uses_little_scratch_space(spark, tmp_path, monkeypatch):
    scratch_dir = tmp_path / "workspace"
    original_split = json_parts.split
    scratch_sizes = []

    def split_and_measure(*args):
        parts = original_split(*args)
        scratch_sizes.append(
            sum(
                file.stat().st_size for file in scratch_dir.rglob("*") if file.is_file()
            )
        )
        return parts

    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(scratch_dir))
    monkeypatch.setattr(json_parts, "split", split_and_measure)
    ingestion.land_payload(
        raw(spark, [make_record(str(code), code % 50) for code in range(3000)]),
        str(tmp_path / "raw"),
    )
    [file] = (tmp_path / "raw").rglob("feed_*.json")
    assert sorted(
        int(record["fips_code"]) for record in json.loads(file.read_text())
    ) == list(range(3000))
    assert 0 < max(scratch_sizes) < file.stat().st_size / 10


@pytest.mark.parametrize("entries", [0, 1, 2, 3, 4, 7, 8, 21])
def test_log_end_is_found_from_any_start_offset(tmp_path, entries):
    write_files(
        tmp_path / "log", {f"{number:012d}.json": {} for number in range(entries)}
    )
    assert {
        LogFiles(tmp_path.as_uri()).end(start_offset)
        for start_offset in range(entries + 1)
    } == {entries}


def test_commit_never_overwrites_existing_log_entry(spark, tmp_path):
    log = FileLog(spark, str(tmp_path))
    first_entry = [ManifestPage("a", 1, 1)]
    second_entry = [ManifestPage("b", 2, 2)]
    assert (log.commit(0, first_entry), log.commit(0, second_entry)) == (True, False)
    assert log.files.entry(0) == first_entry and os.listdir(tmp_path / "log") == [
        "000000000000.json"
    ]


@pytest.mark.parametrize("names", [listing._names_on_mount, listing._list_remote_names])
def test_flat_folder_listing_is_paginated_and_distributed_across_tasks(
    spark, tmp_path, monkeypatch, names
):
    documents = {f"{number}.json": "x" * number for number in range(50)}
    for subfolder in ("", "a/b", "_hidden"):
        write_files(tmp_path / subfolder, documents)
    monkeypatch.setattr(listing, "_names_on_mount", names)
    listed_files = collect_rows(
        listing.list_all_files(spark, str(tmp_path), 4).selectExpr(
            "path", "size_bytes", "spark_partition_id()"
        )
    )
    expected = [
        (prefix + name, len(text))
        for prefix in ("", "a/b/")
        for name, text in documents.items()
    ]
    assert_same_rows([row[:2] for row in listed_files], expected)
    assert (
        len({partition_id for *_, partition_id in listed_files}) > 1
        or spark.sparkContext.defaultParallelism == 1
    )


def test_raw_zone_is_readable_after_being_moved(spark, tmp_path):
    RawZone(spark, str(tmp_path / "here")).land(make_snapshot_files(spark, a="A"))
    (tmp_path / "here").rename(tmp_path / "there 100%")
    assert read_states(
        RawZone(spark, paths.qualify(spark, str(tmp_path / "there 100%")))
    ) == ["A", "A"]
