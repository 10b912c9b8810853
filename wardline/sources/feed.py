"""Fetch paginated JSON feeds in parallel on the executors."""

import json
import logging
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, fields, replace
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyarrow import dataset as arrow_dataset
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from wardline.operators import responses as response_log
from wardline.schema import RESPONSE_SCHEMA
from wardline.session import configure_session, register_source
from wardline.sources import paths, scratch
from wardline.sources.paging import (
    EMPTY,
    FAILED,
    FILLED,
    LAST,
    MISSING,
    REPEATED,
    FetchPolicy,
    Pager,
    request_page,
    stream_body,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

_RESPONSE_DDL = "run_at timestamp, page long, attempt int, status int, elapsed_ms int, body string, outcome string"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    [
        ("run_at", pa.timestamp("us", "UTC")),
        ("page", pa.int64()),
        ("attempt", pa.int32()),
        ("status", pa.int32()),
        ("elapsed_ms", pa.int32()),
        ("body", pa.string()),
        ("outcome", pa.string()),
    ]
)
_STOP_REASONS = {
    LAST: "the feed ends there",
    MISSING: "there is no such page",
    FAILED: "every attempt failed",
}


class FeedError(RuntimeError):
    """Raised when a feed cannot be read in full."""


def check_deadline(deadline: float) -> None:
    """Raise `FeedError` if the deadline has passed."""
    if time.time() > deadline:
        raise FeedError("The run is past its deadline.")


def now() -> datetime:
    """Return the current UTC time, truncated to seconds to match snapshot timestamps."""
    return datetime.now(timezone.utc).replace(microsecond=0)


class FeedSource(DataSource):
    """The `wardline_feed` data source: one row per request to a paginated feed, with the page's `outcome`.

    Set the `url` option to read one feed. To read several, set `feeds` to the URI of a Parquet table of
    `url` and `run_at` in microseconds. Each `FetchPolicy` field is also accepted as a JSON-encoded option.

    Partition i of n requests pages i, i + n, ... until it reaches a stop page, so some rows fall past
    the end of the feed. `fetch_feeds` filters them out. Override `opener` to add credentials or a proxy.
    """

    @classmethod
    def name(cls) -> str:
        return "wardline_feed"

    def schema(self) -> str:
        return _RESPONSE_DDL

    def opener(self) -> Callable:
        """Return a per-task callable compatible with `urllib.request.urlopen`."""
        return urllib.request.urlopen

    def download(self, timeout_seconds: float, deadline: float) -> Iterator[bytes]:
        """Stream the body at `url` in chunks from within a task, for a response too large for one row."""
        return stream_body(
            self.opener(), self.options["url"], timeout_seconds, deadline
        )

    def reader(self, schema) -> DataSourceReader:
        option_names = (
            field.name for field in fields(FetchPolicy) if field.name in self.options
        )
        policy = FetchPolicy(
            **{name: json.loads(self.options[name]) for name in option_names}
        )
        return _FeedReader(
            self, policy, float(self.options.get("deadline", policy.deadline())), now()
        )


@dataclass
class _FeedReader(DataSourceReader):
    source: FeedSource
    policy: FetchPolicy
    deadline: float
    started: datetime

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition(partition_id)
            for partition_id in range(self.policy.parallelism)
        ]

    def _feeds(self) -> Iterator[dict]:
        if "url" in self.source.options:
            yield {"url": self.source.options["url"], "run_at": self.started}
            return
        for fragment in sorted(
            arrow_dataset.dataset(self.source.options["feeds"]).get_fragments(), key=str
        ):
            for batch in fragment.to_batches(use_threads=False):
                yield from batch.to_pylist()

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        num_partitions = self.policy.parallelism
        urlopen = self.source.opener()
        for feed_index, feed in enumerate(self._feeds()):
            # Assign first pages to partitions round-robin so that short feeds are also spread evenly.
            first_page = (partition.value + feed_index) % num_partitions + 1
            for responses in Pager(
                feed["url"], self.policy, self.deadline, urlopen
            ).walk(first_page, num_partitions):
                yield pa.RecordBatch.from_pylist(
                    [feed | response for response in responses], _RESPONSE_ARROW_SCHEMA
                )


def _materialize_responses(
    responses_df: DataFrame, within: str | None, deadline: float
) -> DataFrame:
    """Materialize the responses so that downstream steps see the same data and never repeat the requests."""
    with_ids_df = responses_df.withColumn(
        "response_id", F.monotonically_increasing_id()
    )
    materialized_df = scratch.materialize(with_ids_df, "responses", within)
    check_deadline(deadline)
    return materialized_df


@dataclass(frozen=True)
class FetchResult:
    """The result of fetching one or more feeds.

    `stops` has one row per `run_at`: the first page that ended pagination (`stop_page`), that page's
    `outcome`, and whether the feed is `complete`. `responses` is the response log through each stop page.
    """

    stops: DataFrame
    responses: DataFrame

    def records(self) -> DataFrame:
        """Return the raw records of the complete feeds as (run_at, page, ordinal, raw fields)."""
        complete_df = self.responses.join(
            self.stops.filter("complete"), "run_at", "left_semi"
        )
        decoded_df = response_log.decode(
            complete_df.withColumn("origin", F.struct("run_at", "page")), "origin"
        )
        return decoded_df.select("origin.*", *decoded_df.columns[1:])

    def report(self, delivered_df: DataFrame) -> DataFrame:
        """Return each feed's `stop_page`, `complete` flag, `retries` and count of `records` in `delivered_df`."""
        retry_counts_df = self.responses.groupBy("run_at").agg(
            F.expr("count_if(attempt > 1) AS retries")
        )
        record_counts_df = delivered_df.groupBy("run_at").agg(
            F.count("*").alias("records")
        )
        summary_df = (
            self.stops.drop("outcome")
            .join(retry_counts_df, "run_at")
            .join(record_counts_df, "run_at", "left")
        )
        return summary_df.fillna(0, ["records"])


def _read_source(
    spark: SparkSession,
    source: type[FeedSource],
    policy: FetchPolicy,
    deadline: float,
    **feeds: str,
) -> DataFrame:
    options = {name: json.dumps(value) for name, value in asdict(policy).items()}
    return (
        configure_session(spark)
        .read.format(register_source(spark, source))
        .load(deadline=deadline, **options, **feeds)
    )


def _truncate_at_stop_page(
    responses_df: DataFrame, policy: FetchPolicy, within: str | None
) -> FetchResult:
    stops_by_run = responses_df.filter(~F.col("outcome").isin(FILLED, EMPTY)).groupBy(
        "run_at"
    )
    stops_df = stops_by_run.agg(
        F.min("page").alias("stop_page"), F.min_by("outcome", "page").alias("outcome")
    )
    is_expected_missing = (
        F.lit(policy.ends_at_missing_page)
        & (F.col("outcome") == MISSING)
        & (F.col("stop_page") > 1)
    )
    stops_df = scratch.materialize(
        stops_df.withColumn(
            "complete", (F.col("outcome") == LAST) | is_expected_missing
        ),
        "stops",
        within,
    )
    truncated_df = (
        responses_df.drop("outcome")
        .join(stops_df, "run_at")
        .filter("page <= stop_page")
    )
    return FetchResult(stops_df, truncated_df.select(*RESPONSE_SCHEMA.names))


def fetch_feeds(
    feeds: DataFrame,
    policy: FetchPolicy = FetchPolicy(),
    source: type[FeedSource] = FeedSource,
) -> FetchResult:
    """Fetch the feed for each (run_at, url) row until the policy's stop condition. `run_at` must be unique.

    A failed feed is marked incomplete and does not affect the others. Only an exceeded deadline raises.
    """
    spark = feeds.sparkSession
    deadline = policy.deadline()
    with scratch.temporary_folder(spark, "feeds") as folder:
        feeds.select(F.unix_micros("run_at").alias("run_at"), "url").write.mode(
            "append"
        ).parquet(folder)
        responses_df = _read_source(
            spark, source, policy, deadline, feeds=paths.to_arrow_uri(spark, folder)
        )
        return _truncate_at_stop_page(
            _materialize_responses(responses_df, None, deadline), policy, None
        )


def fetch_feed(
    spark: SparkSession,
    url: str,
    policy: FetchPolicy = FetchPolicy(),
    run_at: datetime | None = None,
    within: str | None = None,
    deadline: float | None = None,
    source: type[FeedSource] = FeedSource,
) -> DataFrame:
    """Fetch an entire feed, log the stop page and reason, and return the response log.

    `url` may contain `{page}` (1-based), `{offset}` and `{limit}`; without the first two it is fetched as
    a single page. The log ends at the feed's last page, or at a failed page, which fails the run downstream.
    """
    deadline = deadline or policy.deadline()
    responses_df = _read_source(spark, source, policy, deadline, url=url).withColumn(
        "run_at", F.lit(run_at or now())
    )
    result = _truncate_at_stop_page(
        _materialize_responses(responses_df, within, deadline), policy, within
    )
    stop = result.stops.first()
    if stop.outcome == REPEATED:
        raise FeedError(
            "The feed gives the same answer for every page, so it would never end."
        )
    log.info(
        "The fetch stopped at page %s: %s", stop.stop_page, _STOP_REASONS[stop.outcome]
    )
    return result.responses.filter(
        F.col("page") <= stop.stop_page - (stop.complete and stop.outcome == MISSING)
    )


def _request_pages(
    policy: FetchPolicy, deadline: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for request in batch.to_pylist():
            responses = list(
                request_page(request["page"], request["url"], policy, deadline)
            )
            yield pa.RecordBatch.from_pylist(responses, _RESPONSE_ARROW_SCHEMA)


def fetch_pages(
    pages: DataFrame,
    run_at: datetime | None = None,
    policy: FetchPolicy = FetchPolicy(),
    within: str | None = None,
    deadline: float | None = None,
) -> DataFrame:
    """Request each (page, url) row in `pages` and return the response log, including failed attempts.

    Once the deadline passes, tasks stop sending requests and `FeedError` is raised.
    """
    deadline = deadline or policy.deadline()
    requests_df = pages.select(F.col("page").cast("long"), "url").repartition(
        policy.parallelism
    )
    responses_df = requests_df.mapInArrow(
        partial(_request_pages, replace(policy, page_count=1), deadline), _RESPONSE_DDL
    )
    materialized_df = _materialize_responses(
        responses_df.withColumn("run_at", F.lit(run_at or now())), within, deadline
    )
    return materialized_df.select(*RESPONSE_SCHEMA.names)


def read_records(responses_df: DataFrame) -> DataFrame:
    """Decode responses into (page, ordinal, raw fields). Raise `FeedError` if any page has no valid response."""
    pages_df = scratch.materialize(response_log.judge_pages(responses_df), "pages")
    failed_count, first_failed_page = (
        pages_df.filter("response_id IS NULL").agg(F.count("*"), F.min("page")).first()
    )
    if failed_count:
        raise FeedError(
            f"{failed_count} page(s) failed every attempt, among them page {first_failed_page}."
        )
    return response_log.decode(
        response_log.bodies_of(pages_df, responses_df), origin="page"
    )
