"""Read and write folders of small files as one row per file. For files of any size, see `raw_zone`.

Reads use Spark's native file source. Spark cannot control output file names, and the name links a
raw file to its snapshot, so tasks write through Arrow file systems instead.

Folders are read recursively. Spark skips names that start with a dot or an underscore and cannot
open names containing a colon, so those characters are percent-encoded on write and decoded on read.
"""

import re
import sys
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wardline.session import configure_session
from wardline.sources import listing, paths, scratch

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_FILES = "*.json"

# The percent sign must come last to avoid double decoding.
_ESCAPES = {".": "%2E", "_": "%5F", ":": "%3A", "%": "%25"}
_NEEDS_ESCAPE = r"^[._]|:|%(?=2E|5F|3A|25)"


def _escape_file_name(name: str) -> str:
    return re.sub(_NEEDS_ESCAPE, lambda match: _ESCAPES[match[0]], name)


def unescape_file_name(name: Column) -> Column:
    """Decode a percent-encoded file name back to its original form."""
    for character, escape in _ESCAPES.items():
        name = F.replace(name, F.lit(escape), F.lit(character))
    return name


def _select_file_columns(scan_df: DataFrame) -> DataFrame:
    # Take the name and modification time from `_metadata` so that filters on them prune files without opening them.
    return scan_df.select(
        unescape_file_name(
            F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
        ).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("content").cast("string"),
    )


def read_folder(
    spark: SparkSession, folder: str, pattern: str = JSON_FILES
) -> DataFrame:
    """Read the folder's files as (file_name, modified_at, content). Spark skips zero-byte files."""
    reader = (
        configure_session(spark)
        .read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
    )
    return _select_file_columns(reader.load(folder))


def build_file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of its modification time.

    By default Spark ignores files over a week older than the latest one, which would drop late-arriving files.
    """
    reader = configure_session(spark).readStream.option("maxFileAge", "365000d")
    return (
        reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        if max_bytes_per_batch
        else reader
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under `folder` as (file_name, size_bytes, modified_at) without opening them.

    Names are relative to the folder. Subfolders, such as snapshots or dataset partitions, are
    listed in parallel. Hidden files, whose names start with a dot or an underscore, are excluded.
    """
    visible_files_df = listing.list_visible_files(spark, folder)
    return visible_files_df.select(
        unescape_file_name(F.col("path")).alias("file_name"),
        "size_bytes",
        "modified_at",
    )


def find_unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find externally written JSON files that Spark skips or cannot open because of their names."""
    return listing.list_all_files(spark, folder).filter(
        "endswith(path, '.json') AND path RLIKE '(^|/)[._][^/]*$|:'"
    )


def stored_name(name: str | None) -> str:
    """Escape a file or subfolder name for storage. Raise `ValueError` if it is empty or allows path traversal."""
    if not name or "/" in name or name in (".", ".."):
        raise ValueError(f"{name!r} is not a plain file name")
    return _escape_file_name(name)


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = arrow_fs.FileSystem.from_uri(uri)
    for batch in batches:
        for name, content in zip(
            batch.column("file_name").to_pylist(), batch.column("content")
        ):
            _write_file(file_system, root, stored_name(name), content)
        yield batch.drop_columns(["content"])


def _write_file(
    file_system: arrow_fs.FileSystem, folder: str, name: str, content: pa.Scalar
) -> None:
    if not file_system.get_file_info(f"{folder}/{name}").is_file:
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content.as_buffer())
        file_system.move(temp_path, f"{folder}/{name}")


def _with_file_writes(files_df: DataFrame, folder: str) -> DataFrame:
    """Return `files_df` without `content`. Evaluating the result writes each row to a file as a side effect."""
    spark = files_df.sparkSession
    paths.make_folder(spark, folder)
    return files_df.mapInArrow(
        partial(_write_files, paths.to_arrow_uri(spark, folder)),
        files_df.drop("content").schema,
    )


def add_files(files_df: DataFrame, folder: str) -> None:
    """Write each (file_name, content) row as a file in `folder`.

    Existing files are never overwritten, so task retries and reruns are idempotent. Each new file is
    written to a hidden temporary path and then renamed, so readers never see a partial file.
    """
    _with_file_writes(files_df.select("file_name", "content"), folder).write.format(
        "noop"
    ).mode("append").save()


def add_files_with_manifest(files_df: DataFrame, folder: str) -> DataFrame:
    """Write files like `add_files` and return all columns except `content`, evaluating the input only once."""
    return scratch.materialize(_with_file_writes(files_df, folder), "manifest")
