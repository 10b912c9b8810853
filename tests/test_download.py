"""Tests for landing a single response of any size. All responses are synthetic and HTTP is stubbed."""

import gzip
import http.client
import io
import json
import logging
import math
import time
import tracemalloc
import urllib.error
from dataclasses import replace

import pytest

from tests.builders import write_files
from tests.comparison import utc
from tests.test_raw_zone import read_states, capture_file_state
from wardline.cli import main
from wardline.plans import ingestion
from wardline.sources import feed
from wardline.sources.raw_zone import RawZone

NO_BACKOFF_POLICY = feed.FetchPolicy(first_pause_seconds=0)
NOON = utc(2026, 1, 2, 12)


def make_stub_source(marker_dir, *responses):
    """Build a feed source that returns the responses in order, raises ints as HTTP errors and writes a marker file per request."""
    marker_dir.mkdir()

    def urlopen(url, timeout):
        attempt = len(list(marker_dir.iterdir()))
        (marker_dir / str(attempt)).touch()
        if isinstance(responses[attempt], int):
            raise urllib.error.HTTPError(url, responses[attempt], "refused", {}, None)
        return io.BytesIO(responses[attempt])

    class StubFeedSource(feed.FeedSource):
        def opener(self):
            return urlopen

    return StubFeedSource


class SlowResponse(io.BytesIO):
    """A response that returns one byte per read. `length` is the number of bytes still expected at EOF."""

    length = 0

    def read1(self, size):
        return super().read1(1)


def test_retries_bad_responses_and_lands_valid_body_once_unmodified(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "wardline")
    valid_body = json.dumps(
        [{"state": str(i), "note": "x" * 900} for i in range(5000)], indent=2
    ).encode()
    malformed_body = valid_body.replace(b"},", b"},,", 1)
    source = make_stub_source(tmp_path / "asked", 503, malformed_body, valid_body)
    for _ in range(2):
        ingestion.land_download(
            spark, "url", str(tmp_path / "raw"), NO_BACKOFF_POLICY, NOON, source
        )

    raw_zone = RawZone(spark, str(tmp_path / "raw"))
    [landed_file] = (tmp_path / "raw").rglob("20260102_120000/*")
    assert (landed_file.name, landed_file.read_bytes()) == (
        "feed_20260102_120000.json",
        valid_body,
    )
    assert raw_zone.documents().count() == 2 and read_states(raw_zone) == sorted(
        map(str, range(5000))
    )
    assert len(list((tmp_path / "asked").iterdir())) == 3
    assert "HTTP Error 503" in caplog.text and "Received 5000 record(s)" in caplog.text


def test_lands_nothing_when_retries_are_exhausted(spark, tmp_path):
    source = make_stub_source(
        tmp_path / "asked", b"", b'[{"state": "A"}, {"st', b"\xff", 404, b"[]"
    )
    with pytest.raises(feed.FeedError, match="404"):
        ingestion.land_download(
            spark, "url", str(tmp_path / "raw"), NO_BACKOFF_POLICY, source=source
        )
    assert len(list((tmp_path / "asked").iterdir())) == 4 and not capture_file_state(
        tmp_path / "raw"
    )


def test_lands_nothing_when_deadline_is_exceeded(spark, tmp_path):
    source = make_stub_source(tmp_path / "asked", b"[]")
    with pytest.raises(feed.FeedError, match="deadline"):
        ingestion.land_download(
            spark,
            "url",
            str(tmp_path / "raw"),
            replace(NO_BACKOFF_POLICY, deadline_seconds=0),
            source=source,
        )
    assert not capture_file_state(tmp_path)


def test_download_command_lands_single_json_object(spark, tmp_path):
    write_files(tmp_path, {"answer": {"state": "Brix"}})
    main(
        [
            "download",
            "--url",
            (tmp_path / "answer").as_uri(),
            "--raw",
            str(tmp_path / "raw"),
        ],
        spark,
    )
    assert read_states(RawZone(spark, str(tmp_path / "raw"))) == ["Brix"]
