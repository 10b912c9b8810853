"""Retire raw files superseded by later snapshots, so that a refresh does not rescan the full history.

The feed resends each record for weeks, so most old files are redundant. Retiring them is a soft delete, recorded as
one entry in a raw zone log. No file is moved or deleted: incremental readers, checks and `compact` still see them all.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import calendar
from wardline.operators import raw_files
from wardline.sources import json_parts, scratch
from wardline.sources.raw_zone import RawZone, extract_display_name

log = logging.getLogger(__name__)


def retire_superseded(zone: RawZone, dry_run: bool = False) -> DataFrame:
    """Retire files with no live records, and return one row per file that was not already retired.

    Returns `file_name`, `records` and `live_records` as in `raw_files.count_live_records`, plus a `superseded`
    flag. Corrupt, blank and untimestamped files have null counts; they are retained and never supersede other files.

    The latest records for each county-week are retained, so the operation is idempotent. Retired files are not read.
    Retirement is atomic, even if the run is interrupted.
    """
    index = zone.index(live_only=True)
    timestamped_df = index.parts.withColumn("file_name", extract_display_name()).filter(
        calendar.snapshot_time("file_name").isNotNull()
    )
    splits_df = json_parts.with_content(timestamped_df, index.folder, index.tasks)
    counts_df = raw_files.count_live_records(
        splits_df.select("path", "file_name", "content")
    ).drop("file_name")
    file_status_df, metrics = scratch.materialize_and_measure(
        index.parts.filter("start = 0")
        .join(counts_df, "path", "left")
        .selectExpr("*", "live_records <=> 0 AS superseded"),
        "judged",
        files=F.count_if("superseded"),
        size=F.expr("coalesce(sum(IF(superseded, size_bytes, 0)), 0)"),
    )
    log.info(
        "%s file(s) of %s byte(s) in %s are superseded",
        metrics["files"],
        metrics["size"],
        zone.folder,
    )
    if not dry_run:
        zone.retire(file_status_df.filter("superseded"))
    return file_status_df.select(
        extract_display_name().alias("file_name"),
        "records",
        "live_records",
        "superseded",
    )
