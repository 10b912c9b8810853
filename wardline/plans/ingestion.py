"""Ingest uncleaned feed responses into the raw folder, and export or compact raw data."""

import logging
import math
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import calendar, documents
from wardline.operators import raw_files
from wardline.operators import responses as response_log
from wardline.schema import FIELDS
from wardline.sources import datasets, feed, folders, paging, paths, scratch
from wardline.sources.raw_zone import FileIndex, RawZone

log = logging.getLogger(__name__)


def land_runs(
    responses_df: DataFrame,
    raw_folder: str,
    temp_folder: str | None = None,
    deadline: float = math.inf,
) -> DataFrame:
    """Write every complete run of a response log as a snapshot, with one file per page.

    Response bodies are stored exactly as received. Snapshots are committed atomically, so a failed page,
    a failed write or an expired `deadline` lands nothing. Existing snapshots are preserved, and landing
    a run is idempotent. Returns one row per run with a `landed` flag.
    """
    pages_df = scratch.materialize(
        response_log.judge_pages(responses_df), "pages", temp_folder
    )
    runs_df = response_log.judge_runs(pages_df)
    complete_pages_df = pages_df.join(
        runs_df.filter("NOT landed"), "run_at", "left_anti"
    )
    # Snapshot timestamps have second precision. Add any microseconds so runs in the same second don't collide.
    microseconds = F.expr("nullif(date_format(run_at, 'SSSSSS'), '000000')")
    prefix = F.concat_ws("_", F.lit("page"), F.col("page").cast("string"), microseconds)
    files_df = response_log.bodies_of(complete_pages_df, responses_df).select(
        F.concat_ws(
            "_", calendar.format_snapshot_timestamp("run_at"), microseconds
        ).alias("snapshot"),
        calendar.snapshot_file_name(prefix, "run_at").alias("file_name"),
        F.col("body").alias("content"),
    )
    RawZone(responses_df.sparkSession, raw_folder).land(
        files_df, before_commit=lambda: feed.check_deadline(deadline)
    )
    return runs_df


def ingest(responses_df: DataFrame, raw_folder: str) -> DataFrame:
    """Land a response log, and return each snapshot's page counts and the number of records read back."""
    runs_df = land_runs(
        responses_df.withColumn("run_at", F.date_trunc("second", "run_at")), raw_folder
    )
    first_run_epoch = runs_df.agg(F.min(F.unix_seconds("run_at"))).first()[0]
    # Filter on the file index so that older snapshots are pruned without being opened.
    is_recent = F.unix_seconds(calendar.snapshot_time("path")) >= F.lit(first_run_epoch)
    files_df = (
        RawZone(responses_df.sparkSession, raw_folder).index().documents(is_recent)
    )
    counts_df = files_df.groupBy(
        calendar.snapshot_time("file_name").alias("run_at")
    ).agg(F.sum(documents.record_count("content")).alias("records"))
    return runs_df.join(counts_df, "run_at", "left").select(
        calendar.format_snapshot_timestamp("run_at").alias("snapshot"),
        "pages",
        "failed_pages",
        "landed",
        F.expr("IF(landed, coalesce(records, 0), 0) AS records"),
    )


def land_snapshots(
    raw: DataFrame, raw_folder: str, before_commit: Callable[[], None] = lambda: None
) -> None:
    """Land uncleaned records as snapshots named after their `snapshot_at` timestamp.

    Each snapshot is committed atomically. Snapshots that have already landed are skipped before serialization.
    """
    zone = RawZone(raw.sparkSession, raw_folder)
    files_df = raw_files.encode_snapshots(
        zone.without_landed(
            raw.withColumn(
                "snapshot", calendar.format_snapshot_timestamp("snapshot_at")
            )
        )
    )
    zone.land(
        files_df.withColumn(
            "snapshot",
            calendar.format_snapshot_timestamp(calendar.snapshot_time("file_name")),
        ),
        before_commit,
    )


def _payload_names(spark: SparkSession, fetched_at: datetime | None) -> tuple[str, str]:
    """Return the snapshot name and file name for a single-file fetch."""
    timestamp = F.lit(fetched_at or feed.now())
    return (
        spark.range(1)
        .select(
            calendar.format_snapshot_timestamp(timestamp),
            calendar.snapshot_file_name(F.lit("feed"), timestamp),
        )
        .first()
    )


def land_payload(
    records: DataFrame,
    raw_folder: str,
    fetched_at: datetime | None = None,
    indent: bool = True,
) -> None:
    """Land one fetch's records as a single JSON array, for consumers that expect one file per fetch.

    With `indent=False`, each record is one line and omits null fields. The file is smaller and reads back identically.
    """
    zone = RawZone(records.sparkSession, raw_folder)
    names = _payload_names(zone.spark, fetched_at)
    if indent:
        pretty_json = F.to_json(
            F.struct(*FIELDS), {"pretty": "true", "ignoreNullFields": "false"}
        )
        record_json = F.concat(
            F.lit("  "), F.replace(pretty_json, F.lit("\n"), F.lit("\n  "))
        )
    else:
        record_json = F.to_json(F.struct(*FIELDS), {"ignoreNullFields": "true"})
    zone.land_array(records.select(record_json), *names)


def land_download(
    spark: SparkSession,
    url: str,
    raw_folder: str,
    policy: feed.FetchPolicy = feed.FetchPolicy(),
    fetched_at: datetime | None = None,
    source: type[feed.FeedSource] = feed.FeedSource,
) -> None:
    """Download an unpaginated feed to a single file without buffering the whole response in memory.

    One task streams the response to storage, then its splits are validated in parallel. The download is
    retried if it fails, is truncated or is not valid JSON records. If retries are exhausted or the policy's
    deadline expires, this raises and lands nothing. Gzip responses are stored as decompressed JSON.
    """
    zone = RawZone(spark, raw_folder)
    deadline = policy.deadline()
    names = _payload_names(spark, fetched_at)

    def validate_download(file_index: FileIndex) -> None:
        counts_df = file_index.documents().select(
            documents.record_count("content").alias("records")
        )
        record_count, is_valid = counts_df.agg(
            F.sum("records"), F.bool_and(F.isnotnull("records"))
        ).first()
        if not is_valid:
            raise OSError(
                "The answer is not an array of JSON objects or a lone object."
            )
        feed.check_deadline(deadline)
        log.info("Received %s record(s) for %s", record_count, raw_folder)

    last_error = None
    for attempt, timeout_seconds in paging.attempts(policy, deadline):
        try:
            return zone.land_file(
                partial(source({"url": url}).download, timeout_seconds, deadline),
                *names,
                validate_download,
            )
        except OSError as error:
            log.warning("Attempt %s at the download failed. %s", attempt, error)
            last_error = error
    feed.check_deadline(deadline)
    raise feed.FeedError(
        f"Every attempt at the download failed, so nothing was landed. {last_error}"
    ) from last_error


def collect_feeds(
    feeds: DataFrame,
    output_folder: str,
    policy: feed.FetchPolicy = feed.FetchPolicy(),
    source: type[feed.FeedSource] = feed.FeedSource,
) -> DataFrame:
    """Fetch multiple (run_at, url) feeds, write the raw records of the complete ones, and return a per-feed report."""
    fetch_result = feed.fetch_feeds(feeds, policy, source)
    return fetch_result.report(datasets.replace(fetch_result.records(), output_folder))


def export_snapshots(
    raw: DataFrame, folder: str, records_per_file: int = raw_files.RECORDS_PER_FILE
) -> DataFrame:
    """Write snapshot records to `folder` as timestamped JSON array files, and return the file manifest.

    The output is a regular raw folder, so this can restore one from a table of its records.
    """
    return folders.add_files_with_manifest(
        raw_files.encode_snapshots(raw, records_per_file), folder
    )


def compact(spark: SparkSession, raw_folder: str, archive_folder: str) -> DataFrame:
    """Compact the raw folder into a deduplicated Parquet archive, leaving the raw files in place."""
    paths.require_source_outside(spark, raw_folder, archive_folder)
    return datasets.replace(
        raw_files.deduplicate_records(RawZone(spark, raw_folder).documents()),
        archive_folder,
    )
