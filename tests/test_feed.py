"""Tests for fetching feeds. Feeds are synthetic local files served through file: URLs, and HTTP is stubbed."""

import io
import logging
import time
import urllib.error
from dataclasses import replace

import pytest

from tests.builders import make_df, write_files
from tests.comparison import assert_same_rows, collect_rows, utc
from wardline.plans import cycle, ingestion
from wardline.session import register_source
from wardline.sources import feed
from wardline.sources.raw_zone import RawZone

NO_BACKOFF_POLICY = feed.FetchPolicy(first_pause_seconds=0, page_size=2, parallelism=2)


class FakeResponse(io.BytesIO):
    status = 200


def test_fetches_all_pages_of_paginated_feed(spark, tmp_path):
    pages = {
        f"{offset}-2.json": [{"state": str(offset)}, {"state": str(offset + 1)}]
        for offset in range(0, 14, 2)
    }
    write_files(tmp_path, {**pages, "14-2.json": []})
    responses_df = feed.fetch_feed(
        spark, tmp_path.as_uri() + "/{offset}-{limit}.json", NO_BACKOFF_POLICY
    )
    expected = [(i // 2 + 1, i % 2 + 1, str(i)) for i in range(14)]
    assert_same_rows(
        feed.read_records(responses_df).select("page", "ordinal", "state"), expected
    )


@pytest.mark.parametrize("page_count", [None, 6])
def test_empty_page_mid_feed_does_not_drop_records(spark, tmp_path, page_count):
    write_files(
        tmp_path,
        {
            **{f"{page}.json": [{"state": str(page)}] for page in (1, 3, 4, 5, 6)},
            "2.json": [],
            "7.json": [],
        },
    )
    responses_df = feed.fetch_feed(
        spark,
        tmp_path.as_uri() + "/{page}.json",
        replace(NO_BACKOFF_POLICY, page_count=page_count),
    )
    assert_same_rows(
        feed.read_records(responses_df).select("state"), [(page,) for page in "13456"]
    )


def test_malformed_page_after_empty_page_raises(spark, tmp_path):
    write_files(
        tmp_path, {"1.json": [{"state": "A"}], "2.json": [], "3.json": '[{"state": "B"'}
    )
    with pytest.raises(feed.FeedError, match="page 3"):
        feed.read_records(
            feed.fetch_feed(
                spark, tmp_path.as_uri() + "/{page}.json", NO_BACKOFF_POLICY
            )
        )


def test_url_without_placeholders_is_fetched_as_single_page(spark, tmp_path):
    write_files(tmp_path, {"all.json": [{"state": "A"}]})
    responses_df = feed.fetch_feed(
        spark, (tmp_path / "all.json").as_uri(), NO_BACKOFF_POLICY
    )
    assert collect_rows(feed.read_records(responses_df).select("page", "state")) == [
        (1, "A")
    ]


@pytest.mark.parametrize(
    "second_page", [{}, {"2.json": "<html>"}, {"2.json": '[{"state": "B"}'}]
)
def test_missing_or_malformed_page_raises(spark, tmp_path, second_page):
    write_files(tmp_path, {"1.json": [{"state": "A"}], "3.json": [], **second_page})
    with pytest.raises(feed.FeedError, match="page 2"):
        feed.read_records(
            feed.fetch_feed(
                spark, tmp_path.as_uri() + "/{page}.json", NO_BACKOFF_POLICY
            )
        )


def test_feed_that_ignores_pagination_raises_instead_of_looping(spark, tmp_path):
    write_files(tmp_path, {"all.json": [{"state": "A"}]})
    with pytest.raises(feed.FeedError, match="same answer"):
        feed.fetch_feed(
            spark, (tmp_path / "all.json").as_uri() + "#{page}", NO_BACKOFF_POLICY
        )


def test_responses_are_materialized_to_avoid_refetching(spark, tmp_path):
    write_files(tmp_path, {"1.json": [{"state": "before"}]})
    responses_df = feed.fetch_pages(
        make_df(
            spark,
            "page int, url string",
            [{"page": 1, "url": (tmp_path / "1.json").as_uri()}],
        )
    )
    write_files(tmp_path, {"1.json": [{"state": "after"}]})
    assert collect_rows(feed.read_records(responses_df).select("state")) == [
        ("before",)
    ]


def make_paginated_feed(feed_dir, non_empty_pages, last):
    """Write pages 1 to `last` and return the feed's URL template. Each of `non_empty_pages` holds one record with its page number."""
    write_files(
        feed_dir,
        {
            f"{page}.json": [{"state": str(page)}] * (page in non_empty_pages)
            for page in range(1, last + 1)
        },
    )
    return feed_dir.as_uri() + "/{page}.json"


@pytest.mark.parametrize("parallelism", [1, 2, 8, 32])
def test_stop_condition_determines_records_regardless_of_parallelism(
    spark, tmp_path, parallelism
):
    url = make_paginated_feed(tmp_path, {1, 17, 18}, last=90)
    for empty_pages, expected_pages in ((15, [1]), (16, [1, 17, 18])):
        responses_df = feed.fetch_feed(
            spark,
            url,
            replace(
                NO_BACKOFF_POLICY, parallelism=parallelism, empty_pages=empty_pages
            ),
        )
        assert sorted(row.page for row in responses_df.collect()) == list(
            range(1, expected_pages[-1] + 2)
        )
        assert_same_rows(
            feed.read_records(responses_df).select("page"),
            [(page,) for page in expected_pages],
        )


def test_feed_ending_in_missing_page_lands_only_when_empty_pages_is_none(
    spark, tmp_path, caplog
):
    url = make_paginated_feed(tmp_path / "feed", {1, 2, 4}, last=4)
    raw_dir = str(tmp_path / "raw")
    with pytest.raises(feed.FeedError, match="nothing was landed"):
        cycle.land_feed(spark, url, raw_dir, NO_BACKOFF_POLICY)
    with caplog.at_level(logging.INFO, "wardline"):
        cycle.land_feed(
            spark, url, raw_dir, replace(NO_BACKOFF_POLICY, empty_pages=None)
        )
    assert "stopped at page 5: there is no such page" in caplog.text
    assert RawZone(spark, raw_dir).documents().count() == 4


def test_incomplete_feed_writes_no_records_and_does_not_block_other_feeds(
    spark, tmp_path
):
    urls = [
        make_paginated_feed(tmp_path / "long", {1, 40}, 41),
        make_paginated_feed(tmp_path / "bad", {1, 3}, 3),
        make_paginated_feed(tmp_path / "none", {}, 0),
    ]
    write_files(tmp_path / "bad", {"2.json": "<html>"})
    rows = (
        {"run_at": utc(2026, 1, day), "url": url} for day, url in enumerate(urls, 1)
    )
    feeds_df = make_df(spark, "run_at timestamp, url string", rows)
    output_dir = str(tmp_path / "records")
    assert_same_rows(
        ingestion.collect_feeds(
            feeds_df, output_dir, replace(NO_BACKOFF_POLICY, empty_pages=None)
        ),
        [
            (utc(2026, 1, 1), 42, True, 0, 2),
            (utc(2026, 1, 2), 2, False, 3, 0),
            (utc(2026, 1, 3), 1, False, 0, 0),
        ],
    )
    assert_same_rows(
        spark.read.parquet(output_dir).select("page", "state"), [(1, "1"), (40, "40")]
    )


def test_feed_source_loads_through_dataframe_reader(spark, tmp_path):
    reader = spark.read.format(register_source(spark, feed.FeedSource))
    responses_df = reader.load(
        url=make_paginated_feed(tmp_path, {1, 2}, last=9), parallelism=2, page_count=3
    )
    assert_same_rows(
        responses_df.selectExpr("page", "outcome", "spark_partition_id()"),
        [(1, "filled", 0), (2, "filled", 1), (3, "last", 0)],
    )
