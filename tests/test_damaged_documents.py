"""Fuzz test: randomly corrupted synthetic documents must be validated and parsed exactly as by Python's JSON parser."""

import json
import random

import pytest

from tests.builders import files
from tests.comparison import assert_same_rows
from wardline.operators import raw_files

PARSED_FIELDS = ("state", "county", "fips_code")
SCALAR_VALUES = [
    '"A"',
    '""',
    '" \\"x\\": 1.50, }"',
    '"\\\\"',
    '"\\u00e9\\ud83d\\ude00"',
    '"é😀:"',
    "null",
    "true",
    "0",
    "-12",
    "1.50",
]
SCALAR_VALUES += ["-0", "1e3", "2E-2", "18350127.0", "123456789012345678901234567890"]
NESTED_VALUES = ['{"a": [1, {"b": "]"}]}', "[]", "[[1], {}]"]


class AmbiguousJsonError(Exception):
    """Raised for input that JSON parsers handle inconsistently: duplicate keys or trailing data after a complete value."""


def reference_parse(text):
    """Return the document's records with numbers kept as their source text, or None if the document is invalid."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise AmbiguousJsonError
        return dict(pairs)

    try:
        value = json.loads(
            text,
            parse_int=str,
            parse_float=str,
            parse_constant=int,
            object_pairs_hook=reject_duplicate_keys,
        )
    except ValueError as error:
        if "Extra data" in str(error):
            raise AmbiguousJsonError from error
        return None
    records = value if isinstance(value, list) else [value]
    return records if all(isinstance(record, dict) for record in records) else None


def random_malformed_document(rng):
    def random_record():
        members = [(name, rng.choice(SCALAR_VALUES)) for name in PARSED_FIELDS] + [
            ("extra", rng.choice(SCALAR_VALUES + NESTED_VALUES))
        ]
        colon = rng.choice([":", ": ", " :\n"])
        return (
            "{"
            + ", ".join(
                f'"{name}"{colon}{value}'
                for name, value in rng.sample(members, rng.randrange(5))
            )
            + "}"
        )

    text = (
        random_record()
        if rng.random() < 0.2
        else "[" + ",\n".join(random_record() for _ in range(rng.randrange(4))) + "]"
    )
    for _ in range(rng.choice([0, 1, 1, 2])):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", *'{}[]",:\\.-0e \t'])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.fixture(scope="module")
def cases():
    rng, cases_by_file = random.Random(11), {}
    while len(cases_by_file) < 4000:
        text = random_malformed_document(rng)
        try:
            parsed = reference_parse(text)
            json.dumps(parsed, ensure_ascii=False).encode()
        except (AmbiguousJsonError, UnicodeEncodeError):
            continue
        if not any(
            isinstance(row.get(name), (list, dict))
            for row in parsed or []
            for name in PARSED_FIELDS
        ):
            cases_by_file[f"{len(cases_by_file)}_20260101_000000.json"] = text, parsed
    return cases_by_file


def test_read_records_matches_python_json_parser(spark, cases):
    def stringify_bool(value):
        return json.dumps(value) if isinstance(value, bool) else value

    expected = [
        (name, False, *(stringify_bool(row.get(field)) for field in PARSED_FIELDS))
        for name, (_, rows) in cases.items()
        for row in rows or []
    ]
    expected += [
        (name, True, None, None, None)
        for name, (text, rows) in cases.items()
        if rows is None and text.strip()
    ]
    files_df = files(spark, {name: text for name, (text, _) in cases.items()})
    assert_same_rows(
        raw_files.read_records(files_df).select("file_name", "corrupt", *PARSED_FIELDS),
        expected,
    )
