"""Builders for small test inputs. All test records are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import utc
from wardline.schema import (
    ADMISSIONS,
    FIELDS,
    FILE_SCHEMA,
    RESPONSE_SCHEMA,
    SNAPSHOT_RECORD_SCHEMA,
)

FIRST_SATURDAY = date(2025, 1, 4)


def saturday(week: int) -> date:
    return FIRST_SATURDAY + timedelta(weeks=week)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from rows keyed by column name. Omitted columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_record(
    code: str, week: int, admissions: object = 1, fetch: int = 0, **fields: object
) -> dict:
    """Build a raw record for the `week`-th Saturday, with a snapshot time `fetch` days after 2026-01-01."""
    return {
        "fips_code": code,
        "week_end_date": f"{saturday(week)}T00:00:00.000",
        ADMISSIONS: None if admissions is None else str(admissions),
        "snapshot_at": utc(2026, 1, 1) + timedelta(days=fetch),
        **fields,
    }


def raw(
    spark: SparkSession, records: Iterable[Mapping], first_id: int = 1
) -> DataFrame:
    """Build a DataFrame of raw snapshot records. `record_id` defaults to sequential ids in input order."""
    rows = (
        {"record_id": record_id, "snapshot_at": utc(2026, 1, 1), **row}
        for record_id, row in enumerate(records, first_id)
    )
    return make_df(spark, SNAPSHOT_RECORD_SCHEMA, rows)


def make_complete_record(**overrides: object) -> dict:
    """Build a record with every feed field populated."""
    return {
        **dict.fromkeys(FIELDS, "1"),
        "report_date": "2025-01-09",
        "week_end_date": "2025-01-04",
        **overrides,
    }


def to_json_text(document: object) -> str:
    return (
        document
        if isinstance(document, str)
        else json.dumps(document, indent=2, ensure_ascii=False)
    )


def files(spark: SparkSession, documents: Mapping[str, object]) -> DataFrame:
    """Build a raw files DataFrame from documents keyed by file name, serializing non-strings as indented JSON."""
    rows = (
        {
            "file_name": name,
            "modified_at": utc(2026, 5, 1),
            "content": to_json_text(doc),
        }
        for name, doc in documents.items()
    )
    return make_df(spark, FILE_SCHEMA, rows)


def write_files(folder: Path, documents: Mapping[str, object]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, document in documents.items():
        (folder / name).write_text(to_json_text(document), encoding="utf-8")
    return str(folder)


def responses(spark: SparkSession, entries: Iterable[Mapping]) -> DataFrame:
    """Build a response log. Each entry defaults to a successful first attempt at page 1 of the same run."""
    defaults = {
        "run_at": utc(2026, 6, 1, 12, 0, 5),
        "page": 1,
        "attempt": 1,
        "status": 200,
        "elapsed_ms": 10,
    }
    rows = (
        {"response_id": response_id, **defaults, **entry}
        for response_id, entry in enumerate(entries, 1)
    )
    return make_df(spark, RESPONSE_SCHEMA, rows)
