"""The raw zone: snapshots tracked by a commit log, alongside loose JSON files written by external producers.

    <folder>/anything.json                          a loose file; non-hidden subfolders are included
    <folder>/_snapshots/<landing>/<stamp>/*.json    a snapshot's files, written once and never moved
    <folder>/_snapshots/<landing>/manifest-*        the manifest of those files
    <folder>/_snapshots/log/<number>.json           the commit entry for one landing
    <folder>/_retired/log/<number>.json             a list of retired files that refreshes can skip

A landing that fails before its commit leaves orphan files that are never visible to readers.
"""

import shutil
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import configure_session
from wardline.sources import json_parts, listing, paths, scratch
from wardline.sources.file_log import FileLog
from wardline.sources.folders import list_folder, unescape_file_name, stored_name

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SNAPSHOTS, _RETIRED = "_snapshots", "_retired"
_WRITTEN_FILES_SCHEMA = "path string, size_bytes long"
_TRANSFER_ARROW_SCHEMA = pa.schema(
    [("path", pa.string()), ("size_bytes", pa.int64()), ("failure", pa.string())]
)
_FILE_VERSION_COLUMNS = ["path", "size_bytes", "modified_at"]


def _write_files(
    uri: str, landing: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = arrow_fs.FileSystem.from_uri(uri)

    @cache
    def create_snapshot_folder(snapshot: str) -> str | None:
        """Create and return a snapshot's output folder, or return None if the zone has it as a plain subfolder."""
        if (
            file_system.get_file_info(f"{root}/{snapshot}").type
            != arrow_fs.FileType.NotFound
        ):
            return None
        file_system.create_dir(f"{root}/{landing}/{snapshot}")
        return f"{landing}/{snapshot}"

    for batch in batches:
        stored_names = (
            map(stored_name, batch[column].to_pylist())
            for column in ("snapshot", "file_name")
        )
        written_files = []
        for snapshot, file_name, content in zip(*stored_names, batch["content"]):
            if folder := create_snapshot_folder(snapshot):
                chunks = [pa.BufferReader(content.as_buffer())]
                written_files.append(
                    _write_file(file_system, root, f"{folder}/{file_name}", chunks)
                )
        if written_files:
            yield pa.RecordBatch.from_pylist(written_files)


def _write_file(
    file_system: arrow_fs.FileSystem,
    root: str,
    path: str,
    pieces: Iterable[pa.NativeFile],
) -> dict:
    """Concatenate `pieces` into a file atomically. S3 and GCS uploads are already atomic; other stores use a temp file."""
    target_path = f"{root}/{path}"
    write_path = (
        target_path
        if file_system.type_name in ("s3", "gcs")
        else f"{target_path}.{uuid.uuid4().hex}.draft"
    )
    with file_system.open_output_stream(write_path, compression=None) as stream:
        for chunk in pieces:
            with chunk:
                shutil.copyfileobj(chunk, stream, 1 << 20)
        size_bytes = stream.tell()
    if write_path != target_path:
        file_system.move(write_path, target_path)
    return {"path": path, "size_bytes": size_bytes}


def _write_compressed_chunk(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's strings into a compressed file and yield its name. A failed task's file is never referenced."""
    file_system, folder = arrow_fs.FileSystem.from_uri(uri)
    chunk_name = f"{uuid.uuid4().hex}.zst"
    bytes_written = 0
    with file_system.open_output_stream(
        f"{folder}/{chunk_name}", compression="zstd"
    ) as stream:
        for batch in batches:
            strings = batch[0].drop_null().cast(pa.string())
            bytes_written += stream.write(
                pc.binary_join(
                    pa.ListArray.from_arrays([0, len(strings)], strings), ""
                )[0].as_buffer()
            )
    if bytes_written:
        yield pa.RecordBatch.from_pylist([{"path": chunk_name}])


def _write_json_array(
    uri: str, path: str, elements_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate a folder's compressed chunks of comma-prefixed elements into a single JSON array file."""
    (file_system, root), (source_fs, source_dir) = map(
        arrow_fs.FileSystem.from_uri, (uri, elements_uri)
    )

    def iter_chunks() -> Iterator[pa.NativeFile]:
        yield pa.BufferReader(b"[")
        for i, name in enumerate(
            name for batch in batches for name in batch["path"].to_pylist()
        ):
            chunk = source_fs.open_input_stream(
                f"{source_dir}/{name}", compression="zstd"
            )
            if i == 0:
                chunk.read(1)
            yield chunk
        yield pa.BufferReader(b"\n]\n")

    file_system.create_dir(f"{root}/{path.rpartition('/')[0]}")
    yield pa.RecordBatch.from_pylist(
        [_write_file(file_system, root, path, iter_chunks())]
    )


def _transfer_file(
    uri: str,
    path: str,
    blocks: Callable[[], Iterable[bytes]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a file from `blocks`. An OSError is reported in the result row so that Spark does not retry the task."""
    file_system, root = arrow_fs.FileSystem.from_uri(uri)
    file_system.create_dir(f"{root}/{path.rpartition('/')[0]}")
    for _ in batches:
        try:
            result = _write_file(
                file_system, root, path, map(pa.BufferReader, blocks())
            )
        except OSError as error:
            result = {"failure": f"{type(error).__name__}: {error}"}
        yield pa.RecordBatch.from_pylist([result], _TRANSFER_ARROW_SCHEMA)


def extract_snapshot_name(path: Column | str = "path") -> Column:
    """Extract the snapshot name from an index path. The result is null for a loose file."""
    return unescape_file_name(
        F.nullif(F.regexp_extract(path, f"^{_SNAPSHOTS}/[^/]+/([^/]+)/", 1), F.lit(""))
    )


def extract_display_name(path: Column | str = "path") -> Column:
    """Extract the user-facing name from an index path: `<snapshot>/<file>`, or a loose file's relative path."""
    return unescape_file_name(F.regexp_replace(path, f"^{_SNAPSHOTS}/[^/]+/", ""))


@dataclass(frozen=True)
class FileIndex:
    """A point-in-time index of the zone's files, as `json_parts.PARTS_SCHEMA` rows. Every read sees the same files."""

    folder: str
    parts: DataFrame
    tasks: int

    def documents(self, condition: Column | str = "true") -> DataFrame:
        """Read (file_name, modified_at, content) for each part matching `condition`. No other files are opened."""
        return json_parts.read(self.parts.filter(condition), self.folder, self.tasks)


class RawZone:
    """The raw zone in `folder`. Files are read in parts of about `part_bytes`, which does not affect the records."""

    def __init__(
        self, spark: SparkSession, folder: str, part_bytes: int = json_parts.PART_BYTES
    ):
        self.spark = configure_session(spark)
        self.folder = folder
        self.part_bytes = part_bytes
        self.log = FileLog(spark, paths.join(folder, _SNAPSHOTS))
        self.retired = FileLog(spark, paths.join(folder, _RETIRED))
        self.uri = paths.to_arrow_uri(spark, folder)

    def loose_files(self) -> DataFrame:
        """List the JSON files written by external producers. Snapshot folders are not traversed."""
        return listing.list_visible_files(self.spark, self.folder).filter(
            "endswith(path, '.json')"
        )

    def _snapshot_index(self, committed_parts_df: DataFrame) -> FileIndex:
        parts, metrics = scratch.materialize_and_measure(
            committed_parts_df,
            "index",
            parts=F.count("*"),
            size=F.expr("sum(stop - start)"),
        )
        num_cores = self.spark.sparkContext.defaultParallelism
        return FileIndex(
            self.folder,
            parts,
            json_parts.compute_task_count(
                metrics["parts"], metrics["size"] or 0, num_cores
            ),
        )

    def index(
        self, known: DataFrame | None = None, live_only: bool = False
    ) -> FileIndex:
        """Index all committed snapshots and loose files, reusing the `known` parts of an earlier index.

        With `live_only`, retired files are excluded without being opened.
        """
        # Pin the retirement log first, so that the files that justified those retirements are sure to be indexed.
        retired_entries = range(self.retired.end() if live_only else 0)
        retired_df = (
            scratch.materialize(self.retired.parts(retired_entries), "retired")
            if retired_entries
            else None
        )

        def exclude_retired(files: DataFrame) -> DataFrame:
            return (
                files
                if retired_df is None
                else files.join(retired_df, _FILE_VERSION_COLUMNS, "left_anti")
            )

        parts, num_tasks = json_parts.split(
            exclude_retired(self.loose_files()),
            self.folder,
            self.part_bytes,
            known=known,
        )
        if not (log_entries := range(self.log.end())):
            return FileIndex(self.folder, parts, num_tasks)
        snapshot_index = self._snapshot_index(
            exclude_retired(self.log.parts(log_entries))
        )
        return FileIndex(
            self.folder,
            parts.union(snapshot_index.parts),
            max(num_tasks, snapshot_index.tasks),
        )

    def retire(self, parts: DataFrame) -> None:
        """Atomically exclude the files that `parts` belong to from all future `live_only` indexes.

        The files are not moved or deleted. A loose file is included again if its size or modification time changes.
        """
        manifest = self.retired.write_manifest(parts, uuid.uuid4().hex)
        while manifest and not self.retired.commit(self.retired.end(), manifest):
            continue

    def list_files(self) -> DataFrame:
        """Like `folders.list_folder`, but also include committed snapshot files, named `<snapshot>/<file>`."""
        return list_folder(self.spark, self.folder).union(
            self.logged_files().withColumn("path", extract_display_name())
        )

    def logged_files(self) -> DataFrame:
        """Return (path, size_bytes, modified_at) for committed snapshot files, as recorded in the log."""
        return (
            self.log.parts(range(self.log.end()))
            .filter("start = 0")
            .select("path", "size_bytes", "modified_at")
        )

    def written_files(self) -> DataFrame:
        """Like `logged_files`, but list storage directly, so files from uncommitted landings are included."""
        if not paths.exists(self.spark, self.log.folder):
            return self.logged_files().limit(0)
        snapshot_files_df = listing.list_all_files(self.spark, self.log.folder).filter(
            "path LIKE '%/%/%'"
        )
        return snapshot_files_df.withColumn(
            "path", F.concat(F.lit(f"{_SNAPSHOTS}/"), "path")
        )

    def documents(self) -> DataFrame:
        """Read the entire zone as (file_name, modified_at, content) rows. Large files span multiple rows."""
        return self.index().documents()

    def without_landed(
        self, df: DataFrame, entries: range | None = None, within: str | None = None
    ) -> DataFrame:
        """Filter out rows whose `snapshot` was committed in the given log `entries` (all entries by default)."""
        entries = range(self.log.end()) if entries is None else entries
        if not entries:
            return df
        committed_df = (
            self.log.parts(entries)
            .select(extract_snapshot_name().alias("snapshot"))
            .distinct()
        )
        return df.join(
            scratch.materialize(committed_df, "landed", within), "snapshot", "left_anti"
        )

    def land(
        self, files: DataFrame, before_commit: Callable[[], None] = lambda: None
    ) -> None:
        """Write (snapshot, file_name, content) rows and commit all their snapshots atomically.

        Existing snapshots are skipped, so an interrupted landing is safe to retry. If
        `before_commit` raises, nothing is committed.
        """
        with scratch.temporary_folder(self.spark, "landing") as staging_dir:
            landing = _LandingAttempt(self, staging_dir)
            new_files_df = landing.only_new(
                files.select("snapshot", "file_name", "content")
            )
            landing.commit(
                new_files_df.mapInArrow(
                    partial(_write_files, self.uri, landing.path), _WRITTEN_FILES_SCHEMA
                ),
                before_commit,
            )

    def land_array(self, elements_df: DataFrame, snapshot: str, file_name: str) -> None:
        """Write a column of JSON strings as a snapshot with a single JSON array file of any size.

        Encoding runs in parallel. A file can have only one writer, so a single task then concatenates the chunks,
        1 MiB at a time. Chunks are staged compressed, so a landing needs little more storage than the final file.
        """
        with scratch.temporary_folder(self.spark, "landing") as staging_dir:
            landing = _LandingAttempt(self, staging_dir)
            staging_uri = paths.to_arrow_uri(self.spark, staging_dir)
            if not landing.is_new(snapshot):
                return
            prefixed_df = elements_df.select(
                F.concat(F.lit(",\n"), elements_df[0]).alias("text")
            )
            chunks_df = prefixed_df.mapInArrow(
                partial(_write_compressed_chunk, staging_uri), "path string"
            ).repartition(1)
            write_fn = partial(
                _write_json_array,
                self.uri,
                landing.path_of(snapshot, file_name),
                staging_uri,
            )
            landing.commit(chunks_df.mapInArrow(write_fn, _WRITTEN_FILES_SCHEMA))

    def land_file(
        self,
        blocks: Callable[[], Iterable[bytes]],
        snapshot: str,
        file_name: str,
        vet: Callable[[FileIndex], None],
    ) -> None:
        """Stream bytes from `blocks`, called in a task, into a snapshot with a single file of any size.

        `vet` validates the file's parts before readers can see them. If it raises, or `blocks` raises OSError, the
        error propagates and nothing is committed. An already committed snapshot is skipped without calling either.
        """
        with scratch.temporary_folder(self.spark, "landing") as staging_dir:
            landing = _LandingAttempt(self, staging_dir)
            if not landing.is_new(snapshot):
                return
            transfer_fn = partial(
                _transfer_file, self.uri, landing.path_of(snapshot, file_name), blocks
            )
            with landing.undone_on_failure():
                write_plan_df = self.spark.range(1, numPartitions=1).mapInArrow(
                    transfer_fn, f"{_WRITTEN_FILES_SCHEMA}, failure string"
                )
                written_df = scratch.materialize(write_plan_df, "written", staging_dir)
                if error_message := written_df.first().failure:
                    raise OSError(error_message)
            landing.commit(written_df, vet=vet)


class _LandingAttempt:
    """A single attempt to land snapshots in a dedicated folder of the zone, based on the log version at its start."""

    def __init__(self, zone: RawZone, staging_dir: str):
        self.zone = zone
        self.workspace = staging_dir
        self.known = range(zone.log.end())
        self.name = uuid.uuid4().hex
        self.path = paths.join(_SNAPSHOTS, self.name)

    def only_new(self, df: DataFrame) -> DataFrame:
        return self.zone.without_landed(df, self.known, self.workspace)

    def is_new(self, snapshot: str) -> bool:
        return not self.only_new(
            self.zone.spark.range(1).withColumn("snapshot", F.lit(snapshot))
        ).isEmpty()

    def path_of(self, snapshot: str, file_name: str) -> str:
        return paths.join(self.path, stored_name(snapshot), stored_name(file_name))

    @contextmanager
    def undone_on_failure(self) -> Iterator[None]:
        """Roll back by deleting this landing's folder if the block raises."""
        try:
            yield
        except Exception:
            file_system, landing_dir = paths.get_hadoop_fs_and_path(
                self.zone.spark, paths.join(self.zone.folder, self.path)
            )
            file_system.delete(landing_dir, True)
            raise

    def commit(
        self,
        write_plan_df: DataFrame,
        before_commit: Callable[[], None] = lambda: None,
        vet: Callable[[FileIndex], None] = lambda index: None,
    ) -> None:
        """Execute a plan that writes files and yields their (path, size_bytes), then commit them to the log."""
        zone, log = self.zone, self.zone.log
        paths.make_folder(zone.spark, zone.folder)
        with self.undone_on_failure():
            files = write_plan_df.withColumn("modified_at", F.current_timestamp())
            parts, num_tasks = json_parts.split(
                files, zone.folder, zone.part_bytes, self.workspace
            )
            vet(FileIndex(zone.folder, parts, num_tasks))
            manifest = log.write_manifest(parts, self.name)
            before_commit()
        while manifest and not log.commit(self.known.stop, manifest):
            # Commit conflict: a concurrent landing may have added some of the same snapshots, so drop those and retry.
            self.known = range(self.known.stop, log.end())
            parts = self.only_new(parts.withColumn("snapshot", extract_snapshot_name()))
            manifest = log.write_manifest(parts, self.name)
