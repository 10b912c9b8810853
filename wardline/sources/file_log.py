"""An append-only commit log that publishes a set of files atomically.

Each entry is a small JSON file, numbered from 0, that references the pages of a manifest. A page is
a Parquet file of `json_parts.PARTS_SCHEMA` rows, written and read on the executors. A single file
becomes visible in storage atomically, so commits are atomic without relying on directory renames.

The log directory is never listed. Entry numbers are contiguous, so the end is found with a few
existence checks, and a reader only needs to track the last entry number it consumed.
"""

import json
import sys
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from wardline.sources import json_parts, paths

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MANIFEST_PAGE_SCHEMA = "name string, parts long, size_bytes long"
_PART_COLUMNS = ["path", "size_bytes", "modified_at", "start", "stop", "broken"]


class ManifestPage(NamedTuple):
    """One file of a manifest, with the count and total size in bytes of the parts it lists."""

    name: str
    parts: int
    size_bytes: int


def _entry_name(entry_number: int) -> str:
    return f"log/{entry_number:012d}.json"


@dataclass(frozen=True)
class LogFiles:
    """Arrow file system access to the log at `uri`, for use in tasks and data sources."""

    uri: str

    def end(self, lower_bound: int = 0) -> int:
        """Return the number of entries, using exponential search from a known `lower_bound`."""
        file_system, root = arrow_fs.FileSystem.from_uri(self.uri)

        def is_missing(entry_number: int) -> bool:
            return not file_system.get_file_info(
                f"{root}/{_entry_name(entry_number)}"
            ).is_file

        step = 1
        while not is_missing(lower_bound + step - 1):
            lower_bound, step = lower_bound + step, 2 * step
        return lower_bound + bisect_left(
            range(lower_bound, lower_bound + step - 1), True, key=is_missing
        )

    def entry(self, entry_number: int) -> list[ManifestPage]:
        """Read a log entry and return the manifest pages it references."""
        file_system, root = arrow_fs.FileSystem.from_uri(self.uri)
        with file_system.open_input_stream(
            f"{root}/{_entry_name(entry_number)}"
        ) as stream:
            return [ManifestPage(**page) for page in json.load(stream)["manifest"]]

    def page(self, name: str) -> pa.Table:
        """Read the parts listed in a manifest page."""
        file_system, root = arrow_fs.FileSystem.from_uri(self.uri)
        with file_system.open_input_file(f"{root}/{name}") as file:
            return pq.ParquetFile(file).read(use_threads=False)

    def add_page(self, subfolder: str, parts: pa.RecordBatch) -> ManifestPage:
        """Write a manifest page under a unique name. It is uncommitted until a log entry references it."""
        file_system, root = arrow_fs.FileSystem.from_uri(self.uri)
        name = f"{subfolder}/manifest-{uuid.uuid4().hex}.parquet"
        file_system.create_dir(f"{root}/{subfolder}")
        pq.write_table(pa.table(parts), f"{root}/{name}", filesystem=file_system)
        return ManifestPage(
            name, len(parts), pc.sum(pc.subtract(parts["stop"], parts["start"])).as_py()
        )


def _pages_to_batch(pages: Sequence[ManifestPage]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([page._asdict() for page in pages])


class FileLog:
    """Driver-side interface to the log in `folder`. A missing folder is treated as an empty log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.files = LogFiles(paths.to_arrow_uri(spark, folder))

    def end(self) -> int:
        """Return the number of entries, which is also the next entry number."""
        return self.files.end()

    def parts(self, entries: range) -> DataFrame:
        """Return the parts listed by a range of entries. Both entries and pages are read on the executors."""
        log_files = self.files
        parallelism = self.spark.sparkContext.defaultParallelism

        def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _pages_to_batch(log_files.entry(entry_number))
                    for entry_number in batch["id"].to_pylist()
                )

        def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                yield from log_files.page(name).to_batches()

        entries_df = self.spark.range(
            entries.start,
            entries.stop,
            numPartitions=max(min(len(entries), parallelism), 1),
        )
        pages_df = entries_df.mapInArrow(
            read_entries, _MANIFEST_PAGE_SCHEMA
        ).repartition(parallelism)
        parts_df = pages_df.mapInArrow(read_pages, json_parts.PARTS_SCHEMA)
        return parts_df if entries else parts_df.limit(0)

    def write_manifest(self, parts_df: DataFrame, subfolder: str) -> list[ManifestPage]:
        """Write `parts_df` as manifest pages in `subfolder`. Pages from failed tasks are never committed."""
        log_files = self.files

        def write_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _pages_to_batch([log_files.add_page(subfolder, batch)])
                for batch in batches
                if len(batch)
            )

        return [
            ManifestPage(*row)
            for row in parts_df.select(*_PART_COLUMNS)
            .mapInArrow(write_pages, _MANIFEST_PAGE_SCHEMA)
            .collect()
        ]

    def commit(self, entry_number: int, manifest: Sequence[ManifestPage]) -> bool:
        """Commit `manifest` as entry `entry_number`. Return False if another writer committed that number first."""
        entry_json = json.dumps(
            {"manifest": [page._asdict() for page in manifest]}, indent=2
        )
        return paths.write_if_absent(
            self.spark, paths.join(self.folder, _entry_name(entry_number)), entry_json
        )
