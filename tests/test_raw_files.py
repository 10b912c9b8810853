"""Tests for parsing, validating, salvaging and exporting raw files. The corrupt documents are synthetic."""

import json
import math
from collections import defaultdict

import pytest

from tests.builders import make_complete_record, files, raw
from tests.comparison import assert_same_rows, collect_rows, utc
from wardline.operators import raw_files
from wardline.plans import ingestion
from wardline.plans.raw_zone_reports import (
    export_snapshot_documents,
    salvage_truncated_files,
)
from wardline.schema import BEDS, FIELDS, POPULATION, RATE
from wardline.sources import folders, tables

CORRUPT_DOCUMENTS = [
    "null",
    "7",
    "[1]",
    "[null]",
    '[{"state": "A"}, 5]',
    "[[{}]]",
    '[{"state": "A"}',
    '{"state":',
    "<p>",
    '[{"x": NaN}]',
]


def test_read_records_handles_each_document_type(spark):
    documents = {
        "array.json": [{"state": "A"}, {"state": "A"}, {"State": "B", "state": None}],
        "lone.json": {"state": "C"},
        "error.json": {"error": True},
        "empty.json": [],
        "blank.json": " \n",
        "upload.json.tmp": [{"state": "D"}],
        **{f"bad{number}.json": text for number, text in enumerate(CORRUPT_DOCUMENTS)},
    }
    valid_rows = [("array.json", False, "A")] * 2 + [
        ("array.json", False, None),
        ("lone.json", False, "C"),
        ("error.json", False, None),
    ]
    corrupt_rows = [
        (f"bad{number}.json", True, None) for number in range(len(CORRUPT_DOCUMENTS))
    ]
    assert_same_rows(
        raw_files.read_records(files(spark, documents)).select(
            "file_name", "corrupt", "state"
        ),
        valid_rows + corrupt_rows,
    )


def test_unquoted_values_are_preserved_verbatim(spark):
    escaped_json = '\\"state\\": 1.50, '
    numeric_fields = (
        f'"{POPULATION}": 18350127.0, "{RATE}" :\n7.50, "{BEDS}":1E3, "county": -0'
    )
    text = f'[{{{numeric_fields}, "state": "{escaped_json}", "fips_code": true}}]'
    records_df = raw_files.read_records(files(spark, {"f.json": text})).select(
        POPULATION, RATE, BEDS, "county", "state", "fips_code"
    )
    assert collect_rows(records_df) == [
        ("18350127.0", "7.50", "1E3", "-0", '"state": 1.50, ', "true")
    ]


@pytest.mark.parametrize("number", ["01.5", "1.", "1.5.5", "1e", "-.5"])
def test_malformed_number_marks_document_corrupt(spark, number):
    records_df = raw_files.read_records(
        files(spark, {"f.json": f'[{{"{RATE}": {number}}}]'})
    )
    assert collect_rows(records_df.select("corrupt")) == [(True,)]


def test_validate_files_counts_incomplete_records_and_tolerates_corrupt_files(spark):
    documents = {
        "a.json": [
            make_complete_record(state=""),
            make_complete_record(county=None),
            {"error": True},
        ],
        "b.json": [],
        "c.json": "",
        "d.json": '[{"state": "A"}, {',
    }
    expected = [
        ("a.json", 3, True, False, 2),
        ("b.json", 0, True, False, 0),
        ("c.json", 0, False, False, 0),
        ("d.json", 0, False, True, 0),
    ]
    assert_same_rows(raw_files.validate_files(files(spark, documents)), expected)


@pytest.mark.parametrize("indent", [None, 2])
def test_salvage_recovers_complete_records_at_every_truncation_offset(spark, indent):
    elements = [
        {"state": 'brace } quote " bracket ] 😀', "county": "ends in a backslash \\"},
        {"location": {"parts": [{"a": 1}, {"b": "{"}]}, "state": "nested"},
        {},
        {"state": "nested"},
    ]
    serialized = [
        json.dumps(element, indent=indent, ensure_ascii=False) for element in elements
    ]
    full_text = " [\n" + " ,\n".join(serialized) + "\n]"
    end_offsets = [
        len(" [\n" + " ,\n".join(serialized[:count]))
        for count in range(1, len(serialized) + 1)
    ]
    documents = {
        f"{offset}.json": full_text[:offset] for offset in range(len(full_text) + 1)
    }
    documents.update(
        {
            "lone.json": '{"a": {"state": "x"}, "b',
            "upload.tmp": full_text[:-1],
            "log.json": "[warn] {busy} ...",
        }
    )
    expected = [
        (f"{offset}.json", ordinal, element.get("state"), element.get("county"))
        for offset in range(len(full_text))
        for ordinal, (element, end) in enumerate(zip(elements, end_offsets), start=1)
        if end <= offset
    ]
    assert_same_rows(
        raw_files.salvage(files(spark, documents)).select(
            "file_name", "ordinal", "state", "county"
        ),
        expected,
    )


def test_salvage_matches_brute_force_reference(spark, data_dirs):
    def salvage_by_brute_force(content):
        for end in reversed(
            [index + 1 for index, character in enumerate(content) if character == "}"]
        ):
            try:
                return json.loads(content[:end] + "]", parse_int=str, parse_float=str)
            except ValueError:
                continue
        return []

    truncated_df = tables.raw_files(spark, data_dirs["medium"]).filter(
        "endswith(file_name, '.json') AND try_parse_json(content) IS NULL"
    )
    expected = [
        (name, ordinal, *(record.get(field) for field in FIELDS))
        for name, _, content in collect_rows(truncated_df)
        for ordinal, record in enumerate(salvage_by_brute_force(content), start=1)
    ]
    assert expected
    assert_same_rows(salvage_truncated_files(spark, data_dirs["medium"]), expected)


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_exported_documents_decode_to_source_pages(spark, data_dirs, data):
    rows_by_snapshot = defaultdict(list)
    for record_id, snapshot_at, *fields in sorted(
        collect_rows(tables.raw_admissions(spark, data_dirs[data]))
    ):
        rows_by_snapshot[f"{snapshot_at:%Y%m%d_%H%M%S}"].append((record_id, fields))
    expected = {
        f"feed_{page + 1}_{timestamp}.json": rows[page * 1000 : (page + 1) * 1000]
        for timestamp, rows in rows_by_snapshot.items()
        for page in range(math.ceil(len(rows) / 1000))
    }
    exported_rows = collect_rows(export_snapshot_documents(spark, data_dirs[data]))
    assert sorted(row[0] for row in exported_rows) == sorted(expected)
    for name, count, first_id, last_id, body in exported_rows:
        page = expected[name]
        assert (count, first_id, last_id) == (len(page), page[0][0], page[-1][0])
        assert [
            [record.get(field) for field in FIELDS] for record in json.loads(body)
        ] == [fields for _, fields in page]


def test_export_limits_records_per_file_and_round_trips(spark, tmp_path):
    rows = [
        {"state": f'"{number}\n', "record_id": 30_000 * number - 100_000}
        for number in range(7)
    ] + [{"record_id": 5}]
    source_df = raw(spark, rows)
    manifest_df = ingestion.export_snapshots(
        source_df, str(tmp_path), records_per_file=3
    )
    assert_same_rows(
        manifest_df.drop("file_name"),
        [(3, -100_000, -40_000), (3, -10_000, 20_000), (2, 50_000, 80_000)],
    )
    restored_df = raw_files.read_records(folders.read_folder(spark, str(tmp_path)))
    assert_same_rows(
        restored_df.select("snapshot_at", *FIELDS), source_df.drop("record_id")
    )


def test_deduplication_tracks_first_and_last_seen_snapshots(spark):
    documents = {
        "a_20260402_000000.json": [
            {"state": "A"},
            {"state": "A", "extra": 1},
            {"state": "A "},
        ],
        "b_20260401_120000.json": [{"state": "A"}],
        "manual.json": [{"state": "A"}, {}],
        "bad_20260403_000000.json": "[{",
    }
    deduplicated_df = raw_files.deduplicate_records(files(spark, documents)).select(
        "state", "copies", "first_seen", "last_seen"
    )
    first_snapshot = utc(2026, 4, 1, 12)
    second_snapshot = utc(2026, 4, 2)
    assert_same_rows(
        deduplicated_df,
        [
            ("A", 4, first_snapshot, second_snapshot),
            ("A ", 1, second_snapshot, second_snapshot),
            (None, 1, None, None),
        ],
    )
