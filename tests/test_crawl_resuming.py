"""Test crawl interruption, resumption and rate limiting against a stub API with synthetic data."""

import json
import math
import time
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest

from rollbook.sources.cache import refresh_cached_snapshot
from rollbook.sources.crawl import crawl
from rollbook.sources.journal import Journal
from rollbook.sources.rate_limit import (
    POLL_INTERVAL_SECONDS,
    RateLimiter,
    SharedBackoff,
    parse_retry_after,
)
from rollbook.sources.service import CrawlStopped, LiveService
from tests.support import rows_of

STUDENT_COUNT = 10
REQUEST_COUNT = 7 + 3 * STUDENT_COUNT


def service(spark, log_path, overrides=None, **options):
    """Build a stub API for one school that logs each request's path and timestamp to ``log_path``.

    ``overrides`` maps request paths to a response to return or an exception to raise.
    """

    def transport(path):
        with log_path.open("a") as file:
            file.write(f"{path} {time.time()}\n")
        if isinstance(response := (overrides or {}).get(path), Exception):
            raise response
        payload = (
            [{"ID": number} for number in range(STUDENT_COUNT)]
            if path.endswith("/Students")
            else {"Name": "x"}
        )
        return response or (200, json.dumps(payload))

    return LiveService(
        spark, [1], transport, **{"connections": 2, "backoff_seconds": 0} | options
    )


def count_logged_requests(log_path) -> Counter:
    return Counter(line.split()[0] for line in log_path.read_text().splitlines())


def test_resumed_fetch_skips_completed_requests(spark, tmp_path):
    cache_dir = str(tmp_path / "cache")
    overrides = {"/Student/4": OSError("made-up-secret"), "/School/1": (500, None)}
    failing_source = service(
        spark, tmp_path / "first", overrides, requests_per_portion=12, attempts=1
    )
    with pytest.raises(CrawlStopped, match="OSError") as exc_info:
        refresh_cached_snapshot(spark, failing_source, cache_dir)
    assert "made-up-secret" not in str(exc_info.value)
    assert Journal.unfinished(spark, f"{cache_dir}/crawls", timedelta(0)) is None

    snapshot = refresh_cached_snapshot(
        spark, service(spark, tmp_path / "second"), cache_dir
    )
    first = count_logged_requests(tmp_path / "first")
    second = count_logged_requests(tmp_path / "second")
    assert (
        first & second == Counter(list(overrides))
        and len(first) < len(first + second) == REQUEST_COUNT
    )
    assert set(second.values()) == {1}
    assert set(rows_of(snapshot.manifest().select("pull_id"))) == {
        (failing_source.pull_id,)
    }
    assert snapshot.table("student_details").count() == STUDENT_COUNT
    assert Journal.unfinished(spark, f"{cache_dir}/crawls", timedelta(days=1)) is None


def test_killed_crawl_refetches_only_uncommitted_batch(spark, tmp_path):
    source = service(spark, tmp_path / "first", requests_per_portion=12, pull_id=1)
    crawl(source, source.pulls(), str(tmp_path / "crawl"))
    *_, marker = sorted(tmp_path.glob("crawl/children/*/_DONE"))
    marker.unlink()

    resumed = crawl(
        service(spark, tmp_path / "second"), source.pulls(), str(tmp_path / "crawl")
    )
    assert (
        count_logged_requests(tmp_path / "second").total()
        == spark.read.parquet(str(marker.parent)).count()
        < 2 * STUDENT_COUNT
    )
    assert Counter(rows_of(resumed.requests.select("attempts", "outcome"))) == {
        (1, "data"): REQUEST_COUNT
    }


def test_crawl_respects_rate_limit_and_retry_after_and_stops_on_long_backoff(
    spark, tmp_path
):
    overrides = {"/School/1": (429, None, 0.5), "/Student/4": (503, None, 3600)}
    source = service(
        spark,
        tmp_path / "log",
        overrides,
        connections=1,
        attempts=2,
        requests_per_second=25,
    )
    with pytest.raises(CrawlStopped, match="wait 3600 seconds"):
        crawl(source, source.pulls(), str(tmp_path / "crawl"))
    requests = [line.split() for line in (tmp_path / "log").read_text().splitlines()]
    assert (
        requests[-1][0] == "/Student/4"
        and count_logged_requests(tmp_path / "log")["/School/1"] == 2
    )
    for (path, timestamp), (_, next_timestamp) in pairwise(requests):
        assert path != "/School/1" or float(next_timestamp) - float(timestamp) >= 0.5
    assert (
        float(requests[-1][1]) - float(requests[0][1]) >= 1 + (len(requests) - 4) / 25
    )


def test_rerun_sends_no_requests_during_long_backoff(spark, tmp_path):
    source = service(spark, tmp_path / "first", {"/School/1": (429, None, 3600)})
    for run_source in (source, service(spark, tmp_path / "second")):
        with pytest.raises(CrawlStopped, match="asks to wait 3[56][0-9][0-9] seconds"):
            crawl(run_source, source.pulls(), str(tmp_path / "crawl"))
    assert not (tmp_path / "second").exists()


def test_retry_after_applies_to_all_connections(spark, tmp_path):
    source = service(spark, tmp_path / "log", requests_per_second=12)
    throttle_marker = tmp_path / "refusal"
    base_transport = source.transport

    def throttle_once(path):
        if path.startswith("/Student/") and not throttle_marker.exists():
            throttle_marker.write_text(str(time.time()))
            return 429, None, 3
        return base_transport(path)

    result = crawl(
        replace(source, transport=throttle_once),
        source.pulls(),
        str(tmp_path / "crawl"),
    )
    assert Counter(rows_of(result.requests.select("outcome"))) == {
        ("data",): REQUEST_COUNT
    }
    timestamps = [
        float(line.split()[1]) for line in (tmp_path / "log").read_text().splitlines()
    ]
    assert not [
        ts
        for ts in timestamps
        if 2 * POLL_INTERVAL_SECONDS < ts - float(throttle_marker.read_text()) < 2.9
    ]


def test_shared_backoff_uses_longest_delay_and_one_file_per_task(tmp_path):
    backoff_dir = f"file:{tmp_path}/waits"
    assert SharedBackoff(backoff_dir).sit_out(0)
    first = SharedBackoff(backoff_dir)
    second = SharedBackoff(backoff_dir)
    for backoff, seconds in ((first, 100), (first, 500), (first, 200), (second, 300)):
        backoff.post(seconds)
    assert SharedBackoff(backoff_dir).remaining() == pytest.approx(
        500, abs=30
    ) and not second.sit_out(400)
    second.post(math.inf)
    assert (
        SharedBackoff(backoff_dir).remaining() > 10**7
        and len(list(tmp_path.glob("waits/*"))) == 2
    )


def test_rate_limiter_backs_off_when_throttled_and_recovers():
    delays = []
    limiter = RateLimiter(10, lambda: sum(delays), delays.append)
    for throttled in [False, True, True, *[False] * 30]:
        limiter.wait()
        limiter.adapt(throttled)
    assert delays[:5] == pytest.approx([0, 0.1, 0.1, 0.2, 0.4]) and delays[
        -1
    ] == pytest.approx(0.1)
    limiter.hold(7)
    limiter.hold(2)
    limiter.wait()
    assert delays[-1] == pytest.approx(7)


def test_parse_retry_after_accepts_seconds_or_http_date():
    cases = {
        " 120": 120,
        "Mon, 01 Sep 2025 12:01:30 GMT": 90,
        "Mon, 01 Sep 2025 11:00:00 GMT": 0,
    }
    cases |= dict.fromkeys([None, "", "-5", "soon", "inf"])
    assert {
        header: parse_retry_after(header, datetime(2025, 9, 1, 12, tzinfo=UTC))
        for header in cases
    } == cases
