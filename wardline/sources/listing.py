"""List a folder of any size as a DataFrame of (path, size_bytes, modified_at).

Storage systems list a folder sequentially. Names are fetched one page at a time and distributed across
tasks that fetch file metadata and walk subfolders, so no process holds a flat folder's full listing.
"""

import os
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from wardline.session import configure_session
from wardline.sources import paths, scratch

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_PAGE_SIZE = 10_000

_NAMES_ARROW_SCHEMA = pa.schema([("name", pa.string())])
_FILES_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
    ]
)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, size: int
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while page := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(page, schema)


def _iter_local_names(folder: str) -> Iterator[dict]:
    with os.scandir(folder) as entries:
        yield from ({"name": entry.name} for entry in entries)


def _iter_remote_names(spark: SparkSession, folder: str) -> Iterator[dict]:
    file_system, hadoop_path = paths.get_hadoop_fs_and_path(spark, folder)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        yield {"name": entries.next().getPath().getName()}


def _names_on_mount(spark: SparkSession, folder: str, page_entries: int) -> DataFrame:
    _, root = arrow_fs.FileSystem.from_uri(paths.to_arrow_uri(spark, folder))
    single_partition_df = spark.range(1, numPartitions=1)
    return single_partition_df.mapInArrow(
        lambda batches: (
            page
            for _ in batches
            for page in _to_record_batches(
                _iter_local_names(root), _NAMES_ARROW_SCHEMA, page_entries
            )
        ),
        "name string",
    )


def _list_remote_names(
    spark: SparkSession, folder: str, page_entries: int
) -> DataFrame:
    """List a remote folder with the Hadoop client, since Arrow cannot paginate. Pages are staged in scratch space."""
    staging_dir = scratch.new_folder(spark, "names")
    file_system, root = arrow_fs.FileSystem.from_uri(
        paths.to_arrow_uri(spark, staging_dir)
    )
    for page_number, page in enumerate(
        _to_record_batches(
            _iter_remote_names(spark, folder), _NAMES_ARROW_SCHEMA, page_entries
        )
    ):
        pq.write_table(
            pa.table(page), f"{root}/{page_number}.parquet", filesystem=file_system
        )
    return spark.read.schema("name string").parquet(staging_dir)


def _list_children(
    file_system: arrow_fs.FileSystem, folder: str
) -> Iterable[arrow_fs.FileInfo]:
    if isinstance(file_system, arrow_fs.LocalFileSystem):
        return (
            file_system.get_file_info(f"{folder}/{entry['name']}")
            for entry in _iter_local_names(folder)
        )
    return file_system.get_file_info(arrow_fs.FileSelector(folder))


def _walk_files(
    file_system: arrow_fs.FileSystem, root: str, entries: Iterable[arrow_fs.FileInfo]
) -> Iterator[dict]:
    for entry in entries:
        if entry.is_file:
            yield {
                "path": entry.path[len(root) + 1 :],
                "size_bytes": entry.size,
                "modified_at": entry.mtime,
            }
        elif (
            entry.type == arrow_fs.FileType.Directory
            and not entry.base_name.startswith((".", "_"))
        ):
            yield from _walk_files(
                file_system, root, _list_children(file_system, entry.path)
            )


def _fetch_file_metadata(
    uri: str, page_entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = arrow_fs.FileSystem.from_uri(uri)
    for batch in batches:
        entries = file_system.get_file_info(
            [f"{root}/{name}" for name in batch["name"].to_pylist()]
        )
        yield from _to_record_batches(
            _walk_files(file_system, root, entries), _FILES_ARROW_SCHEMA, page_entries
        )


def list_all_files(
    spark: SparkSession, folder: str, page_entries: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Recursively list the files under `folder` by relative path, without opening them.

    Hidden subfolders, whose names start with a dot or an underscore, are skipped.
    """
    uri = paths.to_arrow_uri(configure_session(spark), folder)
    names_df = (_names_on_mount if uri.startswith("file:") else _list_remote_names)(
        spark, folder, page_entries
    )
    # Hash partitioning by name keeps each file in one task even if a lost page of names is recomputed.
    partitioned_df = names_df.repartition(spark.sparkContext.defaultParallelism, "name")
    fetch_metadata_fn = partial(_fetch_file_metadata, uri, page_entries)
    return partitioned_df.mapInArrow(
        fetch_metadata_fn, "path string, size_bytes long, modified_at timestamp"
    )


def list_visible_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like `list_all_files`, but also exclude hidden files."""
    return list_all_files(spark, folder).filter("NOT path RLIKE '(^|/)[._]'")
