"""Read JSON files of any size in parallel by splitting them into small documents.

A file is read as one or more *parts*: byte ranges that end on a record boundary and become valid
JSON arrays once the missing brackets are added. All downstream parsing operates on parts, and no
task holds more than a few at a time. Only a single record must fit in memory.

Whether a comma separates two records depends on all preceding bytes. Each range is therefore scanned
speculatively for both initial states, outside a string and inside one, and prefix sums over the
file's ranges then select the correct result (based on Ge et al., SIGMOD 2019).
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from wardline.functions import documents
from wardline.sources import folders, paths, scratch

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_BYTES = 4 << 20
# Target bytes per task, and the estimated cost in bytes of opening a file.
TASK_BYTES, OPENING_BYTES = 128 << 20, 64 << 10

# One row per part. `broken` flags the single part that represents an entire corrupt file.
PARTS_SCHEMA = "path string, size_bytes long, modified_at timestamp, start long, stop long, broken boolean"
CONTENTS_SCHEMA = "path string, modified_at timestamp, content binary"

_CONTENTS_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("modified_at", pa.timestamp("us", "UTC")),
        ("content", pa.binary()),
    ]
)
_NESTING_STATS_TYPE = pa.struct(
    [
        ("rise", pa.int64()),
        ("comma", pa.int64()),
        ("level", pa.int64()),
        ("torn", pa.bool_()),
    ]
)
_RANGE_SCAN_TYPE = pa.struct(
    [
        ("first", pa.int64()),
        ("quotes", pa.int64()),
        ("readings", pa.list_(_NESTING_STATS_TYPE)),
    ]
)
_SCANNED_RANGES_SCHEMA = """path string, size_bytes long, modified_at timestamp, start long, stop long,
    survey struct<first long, quotes long, readings array<struct<rise long, comma long, level long, torn boolean>>>"""
_FILE_COLUMNS = ["path", "size_bytes", "modified_at"]
_ELLIPSIS = "…".encode()
_LOOK_BACK_BYTES = 4096


def _is_escaped(file: pa.NativeFile, position: int) -> bool:
    """Return whether `position` is immediately preceded by an odd number of backslashes."""
    run_start = position
    while run_start:
        block_start = max(run_start - _LOOK_BACK_BYTES, 0)
        run_start = block_start + len(
            file.read_at(run_start - block_start, block_start).rstrip(b"\\")
        )
        if run_start > block_start:
            break
    return (position - run_start) % 2 == 1


def _compute_nesting_stats(
    tokens: np.ndarray, offsets: np.ndarray, outside_string: np.ndarray
) -> dict:
    """Compute a range's nesting statistics, given a mask of the tokens that are outside strings.

    `rise` is the net change in depth. `comma` is the offset of the first least-nested comma, and `level` is its
    depth relative to the range start. `torn` is true if a string contains a raw newline, which is invalid JSON.
    """
    depth_deltas = (
        np.isin(tokens, list(b"[{")).astype(np.int8) - np.isin(tokens, list(b"]}"))
    ) * outside_string
    stats = {
        "rise": int(depth_deltas.sum()),
        "torn": bool((tokens[~outside_string] == ord("\n")).any()),
    }
    comma_indices = np.flatnonzero(outside_string & (tokens == ord(",")))
    if len(comma_indices):
        comma_depths = np.cumsum(depth_deltas)[comma_indices]
        stats |= {
            "comma": int(offsets[comma_indices[comma_depths.argmin()]]),
            "level": int(comma_depths.min()),
        }
    return stats


def _scan_range(file: pa.NativeFile, start: int, stop: int) -> dict:
    """Return a range's first non-whitespace byte, unescaped quote count and nesting stats for both initial states."""
    data = file.read_at(stop - start, start)
    if _is_escaped(file, start):
        data = b"_" + data[1:]
    masked_bytes = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(np.isin(np.arange(256), list(b'"[]{},\n'))[masked_bytes])
    tokens = masked_bytes[offsets]
    quote_parity = np.logical_xor.accumulate(tokens == ord('"'))
    return {
        "first": next(iter(data.lstrip(b" \t\r\n")), None),
        "quotes": int((tokens == ord('"')).sum()),
        "readings": [
            _compute_nesting_stats(tokens, offsets + start, mask)
            for mask in (~quote_parity, quote_parity)
        ],
    }


def _scan_ranges(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = arrow_fs.FileSystem.from_uri(uri)
    for batch in batches:
        scan_results = []
        for row in batch.to_pylist():
            with file_system.open_input_file(f"{root}/{row['path']}") as file:
                scan_results.append(_scan_range(file, row["start"], row["stop"]))
        yield batch.append_column("survey", pa.array(scan_results, _RANGE_SCAN_TYPE))


def _read_part_content(file: pa.NativeFile, part: dict) -> bytes:
    data = file.read_at(part["stop"] - part["start"], part["start"])
    if part["broken"]:
        return data + _ELLIPSIS
    return (
        b"[" * (part["start"] > 0)
        + data
        + b"]" * (0 < part["stop"] < part["size_bytes"])
    )


def load(
    uri: str,
    parts: Iterable[pa.RecordBatch],
    schema: pa.Schema = _CONTENTS_ARROW_SCHEMA,
) -> Iterator[pa.RecordBatch]:
    """Yield parts of the files under `uri` with their `content`, in batches of a few megabytes. Runs in a task."""
    file_system, root = arrow_fs.FileSystem.from_uri(uri)
    rows, buffered_bytes = [], 0
    for part in (row for batch in parts for row in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{part['path']}") as file:
            rows.append({**part, "content": _read_part_content(file, part)})
        buffered_bytes += len(rows[-1]["content"]) + len(part["path"])
        if buffered_bytes >= PART_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def compute_task_count(parts: int, size_bytes: int, num_cores: int) -> int:
    """Return the number of read tasks to use for the given part count and total size."""
    return max(
        math.ceil((size_bytes + parts * OPENING_BYTES) / TASK_BYTES),
        min(parts, num_cores),
        1,
    )


def with_content(parts: DataFrame, folder: str, num_tasks: int) -> DataFrame:
    """Add a `content` column to a `PARTS_SCHEMA` DataFrame, preserving any extra columns."""
    schema = StructType([*parts.schema, StructField("content", BinaryType())])
    load_fn = partial(
        load,
        paths.to_arrow_uri(parts.sparkSession, folder),
        schema=to_arrow_schema(schema),
    )
    return (
        parts.repartition(num_tasks)
        .mapInArrow(load_fn, schema)
        .withColumn("content", F.col("content").cast("string"))
    )


def to_documents(contents_df: DataFrame) -> DataFrame:
    """Convert `CONTENTS_SCHEMA` rows to the (file_name, modified_at, content) rows that raw file operators expect."""
    file_name = folders.unescape_file_name(F.substring_index("path", "/", -1))
    return contents_df.select(
        file_name.alias("file_name"), "modified_at", F.col("content").cast("string")
    )


def read(parts: DataFrame, folder: str, num_tasks: int) -> DataFrame:
    """Read one (file_name, modified_at, content) row per part. Only part metadata is shuffled."""
    return to_documents(with_content(parts, folder, num_tasks))


def _align_to_record_boundaries(scanned_df: DataFrame) -> DataFrame:
    """Convert scanned ranges to parts. All of a file's parts are `broken` if its brackets or quotes are invalid."""
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("start")
    quotes_before = F.sum("survey.quotes").over(ordered_window) - F.col("survey.quotes")
    ranges_df = scanned_df.withColumn(
        "reading", F.get("survey.readings", (quotes_before % 2).cast("int"))
    )
    ranges_df = ranges_df.withColumns(
        {
            "depth": F.sum("reading.rise").over(ordered_window) - F.col("reading.rise"),
            "opening": F.char(
                F.min_by(
                    "survey.first", F.expr("IF(survey.first IS NULL, NULL, start)")
                ).over(file_window)
            ),
            "unclosed": (F.sum("reading.rise").over(file_window) != 0)
            | (F.sum("survey.quotes").over(file_window) % 2 == 1),
            "torn": F.bool_or("reading.torn").over(file_window),
        }
    )
    starts_df = ranges_df.selectExpr(
        *_FILE_COLUMNS,
        "opening",
        "coalesce(opening NOT IN ('[', '{') OR unclosed OR torn, false) AS broken",
        "IF(start = 0, 0, IF(opening = '[' AND depth + reading.level = 1, reading.comma + 1, NULL)) AS start",
    ).where("start IS NOT NULL")
    # A whitespace-only file produces a single zero-length part.
    stop = F.coalesce(
        F.lead("start").over(ordered_window) - 1,
        F.expr("IF(opening IS NULL, 0, size_bytes)"),
    )
    return starts_df.select(*_FILE_COLUMNS, "start", stop.alias("stop"), "broken")


def compute_all_parts(
    files: DataFrame,
    folder: str,
    part_bytes: int,
    num_tasks: int,
    within: str | None = None,
) -> DataFrame:
    """Compute all parts for a listing of non-empty files. Unlike `split`, this keeps every part of a `broken` file."""
    starts_df = files.select(
        *_FILE_COLUMNS,
        F.explode(F.expr(f"sequence(0L, size_bytes - 1, {part_bytes})")).alias("start"),
    )
    ranges_df = starts_df.withColumn(
        "stop", F.expr(f"least(start + {part_bytes}, size_bytes)")
    ).repartition(num_tasks)
    scanned_df = ranges_df.mapInArrow(
        partial(_scan_ranges, paths.to_arrow_uri(files.sparkSession, folder)),
        _SCANNED_RANGES_SCHEMA,
    )
    return scratch.materialize(_align_to_record_boundaries(scanned_df), "parts", within)


def _split_files(
    files: DataFrame, folder: str, part_bytes: int, num_tasks: int, within: str | None
) -> DataFrame:
    parts = compute_all_parts(files, folder, part_bytes, num_tasks, within)
    # A file is valid only if every part parses and contains a record: an empty part indicates a stray comma.
    unvalidated_df = with_content(
        parts.where("NOT broken AND stop > 0 AND stop - start < size_bytes"),
        folder,
        num_tasks,
    )
    invalid_paths_df = unvalidated_df.where(
        F.coalesce(documents.record_count("content"), F.lit(0)) == 0
    ).select("path")
    corrupt_files_df = scratch.materialize(
        invalid_paths_df.distinct().withColumn("unsound", F.lit(True)),
        "verdicts",
        within,
    )
    flagged_df = parts.join(corrupt_files_df, "path", "left").withColumn(
        "broken", F.expr("broken OR unsound IS NOT NULL")
    )
    return flagged_df.where("start = 0 OR NOT broken").selectExpr(
        *_FILE_COLUMNS, "start", f"IF(broken, {part_bytes}, stop) AS stop", "broken"
    )


def split(
    files: DataFrame,
    folder: str,
    part_bytes: int = PART_BYTES,
    within: str | None = None,
    known: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Split a (path, size_bytes, modified_at) listing of `folder` into parts, and return them with a task count.

    The listing is evaluated once. `part_bytes` does not affect the records: a file is valid or corrupt as
    a whole, and a corrupt file produces a single part, truncated at `part_bytes` with an ellipsis. A file
    with `known` parts from an earlier call is not opened if its size and modification time are unchanged.
    """
    files, metrics = scratch.materialize_and_measure(
        files.select(*_FILE_COLUMNS),
        "files",
        within,
        files=F.count("*"),
        size=F.expr("coalesce(sum(size_bytes), 0)"),
        divisible=F.expr(f"sum(IF(size_bytes > {part_bytes}, size_bytes, 0))"),
    )
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    # Files that fit in a single part need no boundary scan.
    parts = files.where(f"size_bytes <= {part_bytes}").selectExpr(
        "*", "0L start", "size_bytes stop", "false broken"
    )
    if large_bytes := metrics["divisible"]:
        large_df = files.where(f"size_bytes > {part_bytes}")
        num_tasks = compute_task_count(
            large_bytes // PART_BYTES + num_cores, large_bytes, num_cores
        )
        if known is not None:
            unchanged_df = scratch.materialize(
                known.join(large_df, _FILE_COLUMNS, "left_semi"), "known", within
            )
            parts = parts.union(unchanged_df)
            large_df = large_df.join(unchanged_df, _FILE_COLUMNS, "left_anti")
        parts = parts.union(
            _split_files(large_df, folder, part_bytes, num_tasks, within)
        )
    return parts, compute_task_count(
        metrics["files"] + metrics["size"] // PART_BYTES, metrics["size"], num_cores
    )
