"""Entry point for the twice-daily pipeline: ingest the feed, then rebuild both stores.

Scheduling is left to an external scheduler, such as cron with `0 */12 * * *`.
"""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardline.operators import quality
from wardline.plans import ingestion
from wardline.plans.refresh import refresh
from wardline.plans.retry import RETRY_PAUSE_SECONDS, run_with_retry
from wardline.sources import catalog, feed, scratch

log = logging.getLogger(__name__)


def land_feed(
    spark: SparkSession,
    source: str | DataFrame,
    raw_folder: str,
    policy: feed.FetchPolicy = feed.FetchPolicy(),
    run_at: datetime | None = None,
) -> None:
    """Land the complete runs of a response log, or fetch a feed URL and land it as the run `run_at`.

    If a page fails or the policy's deadline is exceeded, the fetch raises and lands nothing. Temporary
    files are cleaned up on both success and failure.
    """
    deadline = policy.deadline()
    with scratch.temporary_folder(spark, "landing") as temp_folder:
        if not isinstance(source, str):
            ingestion.land_runs(source, raw_folder, temp_folder)
            return
        responses_df = feed.fetch_feed(
            spark, source, policy, run_at, temp_folder, deadline
        )
        run = ingestion.land_runs(
            responses_df, raw_folder, temp_folder, deadline
        ).first()
        if not run.landed:
            raise feed.FeedError(
                f"{run.failed_pages} of {run.pages} page(s) failed, so nothing was landed."
            )
        log.info(
            "Landed %s record(s) from %s page(s) in %s",
            run.received,
            run.pages,
            raw_folder,
        )


def run_cycle(
    spark: SparkSession,
    source: str | DataFrame,
    raw_folder: str,
    processed_folder: str,
    destination: str | catalog.Connector,
    policy: feed.FetchPolicy = feed.FetchPolicy(),
    retry_pause_seconds: float = RETRY_PAUSE_SECONDS,
    schema: StructType | None = None,
) -> DataFrame:
    """Land the feed, run a full refresh of both stores from the raw folder, and return coverage by state.

    See `refresh` for `destination` and `schema`. Snapshots land atomically, so a retry never mixes
    two fetches, and a retried refresh resumes from the failed write. If both landing attempts fail,
    the stores are unchanged.
    """
    run_at, run_id = feed.now(), uuid.uuid4().hex

    def refresh_stores() -> DataFrame:
        return refresh(spark, raw_folder, processed_folder, destination, run_id, schema)

    run_with_retry(
        "Landing",
        lambda: land_feed(spark, source, raw_folder, policy, run_at),
        retry_pause_seconds,
    )
    return quality.coverage_by_state(
        run_with_retry("Refresh", refresh_stores, retry_pause_seconds)
    )
