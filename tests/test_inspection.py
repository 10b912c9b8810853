"""Tests for the raw zone check, salvage and audit commands. All documents are synthetic; many are deliberately corrupt."""

import json

import pytest

from tests.builders import make_complete_record, files, write_files
from wardline.cli import main
from wardline.operators import raw_files
from wardline.sources.raw_zone import RawZone

RECORDS = [
    {"state": 'a},\n{"b', "nested": [{"c": "]"}, {}]},
    {},
    {"state": "é😀\\", "county": "[,"},
    {"state": "é😀\\", "county": "[,"},
    {"county": "last"},
]


def test_inspection_commands_report_only_problem_files(spark, tmp_path, capsys):
    raw_dir = write_files(
        tmp_path,
        {"good.json": [make_complete_record()], "cut.json": '[{"state": "Brix"}, {"st'},
    )

    def get_reported_names(command):
        main([command, "--raw", raw_dir], spark)
        output = capsys.readouterr().out
        return [name for name in ("good.json", "cut.json", "Brix") if name in output]

    assert list(map(get_reported_names, ("check", "salvage", "audit"))) == [
        ["cut.json"],
        ["cut.json", "Brix"],
        [],
    ]
