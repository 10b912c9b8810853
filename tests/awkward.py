"""Generate small edge-case datasets, sampling from few values so that ties, duplicates and invalid data are common.

All data is synthetic, including the malformed documents.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    make_complete_record,
    saturday,
    to_json_text,
)
from tests.comparison import utc
from wardline import schema
from wardline.schema import DECLARED_TYPES, FIELDS

_FIPS_CODES = [
    "01001",
    " 01001",
    "01001  ",
    "1001",
    "02001",
    "02002",
    "03001",
    "03001\t",
    "Ünï",
    "",
    "  ",
    None,
]
_UNICODE_NAMES = ["\u00c9a", "E\u0301a", "\U0001f600", "\uffee"]
_STATES = [
    "Aldervane",
    "Aldervane",
    " Aldervane",
    "aldervane",
    "Brix",
    "Brix ",
    *_UNICODE_NAMES,
    "",
    None,
]
_COUNTY_NAMES = ["Lake", "Lake ", "lake", "Hill", "O'Hara", "", None]
_LEVELS = [
    "Low",
    "Medium",
    "High",
    "High",
    " High",
    "HIGH",
    "Insufficient Data",
    "",
    None,
]
_INTEGER_STRINGS = [
    "0",
    "1",
    "2",
    "3",
    "7",
    "12",
    "12.0",
    " 12 ",
    "+5",
    "1e2",
    "250",
    "-4",
    "12.5",
    "16777217",
    "NaN",
    "N/A",
    "",
    None,
]
_DECIMAL_STRINGS = [
    "0.1",
    "2.5",
    "7",
    "-0.0",
    "0.0",
    "-3.25",
    "99.5",
    "101",
    "1e1",
    "NaN",
    "Infinity",
    "-Infinity",
    "5%",
    "",
    None,
]
_MALFORMED_TIMESTAMPS = [
    "",
    "unknown",
    "05/06/2025",
    "2025-02-30",
    "12:00:00",
    "20250",
    "2025",
    "2025-03",
    None,
]
_TIMESTAMP_TEMPLATES = ["{}T00:00:00.000"] * 6 + [
    "{}",
    " {} ",
    "{} 13:45:00",
    "{}T00:00:00Z",
    "{}T23:30:00-05:00",
    "{}T00:00:00+02:00",
]
_SNAPSHOT_TIMES = [
    utc(2025, 3, 1, 0, 0, 9),
    utc(2025, 3, 1, 0, 0, 9, 500),
    utc(2025, 3, 1, 11, 59, 59),
    utc(2025, 3, 1, 12),
    utc(2025, 4, 9),
    utc(2024, 12, 1),
]

_MALFORMED_DOCUMENTS = [
    "",
    " \n\t",
    "[]",
    "{}",
    "[{}]",
    "null",
    "42",
    "[1, 2]",
    "[null]",
    '[{"state": "Brix"}, 5]',
    '[{"state": "Brix", "lost": 1}, null]',
    '[{"state": "Brix"}, {"state": "Br',
    '{"state": "Br',
    '{"error": true, "message": "try again"}',
    "<html>busy</html>",
]


def _random_text(rng: random.Random, name: str) -> str | None:
    type_name = DECLARED_TYPES[name].simpleString()
    if type_name == "timestamp":
        day = saturday(rng.randrange(-1, 14)) + timedelta(
            days=5 * (name == "report_date")
        )
        return (
            rng.choice(_MALFORMED_TIMESTAMPS)
            if rng.random() < 0.08
            else rng.choice(_TIMESTAMP_TEMPLATES).format(day)
        )
    if type_name != "string":
        return rng.choice(
            _INTEGER_STRINGS if type_name == "bigint" else _DECIMAL_STRINGS
        )
    pool = {"fips_code": _FIPS_CODES, "state": _STATES}.get(
        name, _LEVELS if name.endswith("_level") else _COUNTY_NAMES
    )
    return rng.choice(pool)


def _random_record(rng: random.Random) -> dict:
    if rng.random() < 0.02:
        return dict.fromkeys(FIELDS)
    record = {name: _random_text(rng, name) for name in FIELDS}
    if rng.random() < 0.2:
        return make_complete_record(
            fips_code=record["fips_code"], week_end_date=record["week_end_date"]
        )
    return record


def _random_snapshot_records(rng: random.Random, count: int) -> list[dict]:
    record_pool = [_random_record(rng) for _ in range(count // 2)]
    ids = rng.sample(range(-(2**40), 2**50), count // 2) + rng.sample(
        range(2**51, 2**51 + count), count - count // 2
    )
    return [
        {
            "record_id": record_id,
            "snapshot_at": rng.choice(_SNAPSHOT_TIMES),
            **rng.choice(record_pool),
        }
        for record_id in ids
    ]


def _random_typed_record(rng: random.Random) -> dict:
    pools = {
        "bigint": [0, 3, 12, -4, 16777217, None],
        "double": [0.1, 2.5, 0.0, 101.0, math.nan, math.inf, None],
        "timestamp": [
            utc(2025, 1, 4),
            utc(2025, 1, 4, 5),
            utc(2025, 1, 11),
            utc(2024, 6, 1),
            utc(2025, 6, 7),
            None,
        ],
    }
    if rng.random() < 0.02:
        return dict.fromkeys(FIELDS)
    type_names = {
        name: data_type.simpleString() for name, data_type in DECLARED_TYPES.items()
    }
    return {
        name: (
            rng.choice(pools[type_name])
            if type_name in pools
            else _random_text(rng, name)
        )
        for name, type_name in type_names.items()
    }


def _to_cleaned_record(served: dict) -> dict:
    floats = {
        name: float(np.float32(served[name]))
        for name in schema.FEED_RULES.to_float
        if served[name] is not None
    }
    return {
        **served,
        **floats,
        schema.AREA: None if served[schema.AREA] is None else str(served[schema.AREA]),
    }


def _random_document(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(_MALFORMED_DOCUMENTS)
    extra_fields = [
        {},
        {"State": "other case", "a.b": 1, "site_count": 3},
        {"site_count": 2.5, "provisional": True, "retired_code": None},
        {"site_count": "", "footnote": 'x": 1.5, {["', "mixed": 1},
        {
            "location": {"coordinates": [1.5, -2.25]},
            "mixed": "one",
            "tags": ["a"],
            "huge": 2**63,
        },
        {
            schema.POPULATION: 18350127.0,
            schema.BEDS: -0.5,
            schema.ADMISSIONS: 12,
            "county": False,
        },
    ]
    records = [
        {**_random_record(rng), **rng.choice(extra_fields)}
        for _ in range(rng.randrange(1, 6))
    ]
    records = [
        {name: value for name, value in row.items() if rng.random() > 0.02}
        for row in records + records[:1]
    ]
    return rng.choice(
        [
            to_json_text(records),
            json.dumps(records, separators=(",", ":")),
            to_json_text(records[0]),
        ]
    )


def _random_files(rng: random.Random) -> list[dict]:
    suffixes = ["_20260410_000025.json"] * 3 + ["_20260410_120001.json"] * 3
    suffixes += [
        "_20260230_000000.json",
        "_20260410_246000.json",
        "_20260411_000000.json.tmp",
        " 100%+.json",
        ".JSON",
    ]
    documents = [*_MALFORMED_DOCUMENTS, *(_random_document(rng) for _ in range(60))]
    return [
        {
            "file_name": f"feed_{index}{rng.choice(suffixes)}",
            "modified_at": utc(
                2026, 4, rng.randrange(9, 30), 0, 0, 30, rng.randrange(10**6)
            ),
            "content": content,
        }
        for index, content in enumerate(documents)
    ]


def _random_responses(rng: random.Random) -> list[dict]:
    run_times = [
        utc(2026, 6, 1, 0, 0, 7),
        utc(2026, 6, 1, 0, 0, 7, 250),
        *(utc(2026, 6, day, 12, 1) for day in (1, 2, 5, 6, 9)),
    ]
    return [
        {
            "response_id": response_id,
            "run_at": rng.choice(run_times),
            "page": rng.choice([1, 2, 7]),
            "attempt": rng.choice([1, 1, 2, 4, 5]),
            "status": rng.choice([200, 200, 200, 200, 304, 400, 503, None]),
            "elapsed_ms": rng.choice([5, 80, 30000, None]),
            "body": None if rng.random() < 0.05 else _random_document(rng),
        }
        for response_id in rng.sample(range(1000), 110)
    ]


def _random_legacy_table(rng: random.Random) -> pa.Table:
    missing_columns = {
        "health_sa_name",
        "health_sa_population",
        schema.ICU,
        f"{schema.ICU}_level",
        "abs_chg_avg_percent_staff",
    }
    rows = make_arrow_table(
        schema.SNAPSHOT_RECORD_SCHEMA, _random_snapshot_records(rng, 80)
    )
    legacy_table = rows.select(
        ["record_id", "snapshot_at", *sorted(set(FIELDS) - missing_columns)]
    )
    location_type = pa.struct(
        [("coordinates", pa.list_(pa.float64())), ("kind", pa.string())]
    )

    def random_column(pool: list, data_type: pa.DataType) -> pa.Array:
        return pa.array([rng.choice(pool) for _ in range(len(rows))], data_type)

    populations = random_column([5, -1, 16777217, 2**53 + 1, None], pa.int64())
    return (
        legacy_table.set_column(
            legacy_table.column_names.index(schema.POPULATION),
            schema.POPULATION,
            populations,
        )
        .append_column("footnote", random_column([" padded ", None], pa.string()))
        .append_column(
            "location",
            random_column(
                [None, {"kind": None}, {"coordinates": [1.5, None], "kind": " P"}],
                location_type,
            ),
        )
    )


def write_tables(folder: Path, with_rows: bool = True, seed: int = 7) -> str:
    """Write the six datasets to `folder` as Parquet. If `with_rows` is false, write only their schemas."""
    rng = random.Random(seed)
    record_pool = [_random_typed_record(rng) for _ in range(700)]
    served = [rng.choice(record_pool) for _ in range(1300)]
    tables = {
        "raw_admissions": make_arrow_table(
            schema.SNAPSHOT_RECORD_SCHEMA, _random_snapshot_records(rng, 700)
        ),
        "early_admissions": _random_legacy_table(rng),
        "raw_files": make_arrow_table(schema.FILE_SCHEMA, _random_files(rng)),
        "feed_responses": make_arrow_table(
            schema.RESPONSE_SCHEMA, _random_responses(rng)
        ),
        "served_admissions": make_arrow_table(schema.DECLARED_SCHEMA, served),
        "processed_admissions": make_arrow_table(
            schema.CLEANED_SCHEMA,
            map(_to_cleaned_record, served[100:] + record_pool[:50]),
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table if with_rows else table.slice(0, 0),
            folder / f"{name}.parquet",
            row_group_size=200,
        )
    return str(folder)
