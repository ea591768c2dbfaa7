"""Reply sources: the live REST service, or a log recorded from it."""

from __future__ import annotations

import http.client
import math
import re
import secrets
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from itertools import batched
from typing import NamedTuple, Protocol
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import null_safe_join
from rollbook.session import register_module_by_value
from rollbook.sources.entities import ENTITIES
from rollbook.sources.rate_limit import RateLimiter, SharedBackoff, parse_retry_after
from rollbook.sources.tables import TABLE_SCHEMAS, SchoolIds, read_table
from rollbook.storage.filesystem import qualify_path
from rollbook.storage.workspace import materialize, materialize_partitioned

register_module_by_value(__name__)

PULL_KEYS = ("school_id", "pull_id")
REQUEST_KEYS = (*PULL_KEYS, "entity", "parent_id")

_TOO_MANY_REQUESTS = 429
_RETRYABLE_STATUSES = (None, _TOO_MANY_REQUESTS, 500, 502, 503, 504)
_REPLIES_PER_BATCH = 256
_REPLY_TYPES = {
    **dict.fromkeys(("reply_id", "school_id", "pull_id"), pa.int64()),
    **dict.fromkeys(("entity", "parent_id"), pa.string()),
    "fetched_at": pa.timestamp("us", "UTC"),
    "http_status": pa.int32(),
    **dict.fromkeys(("body", "stop"), pa.string()),
}


class Response(NamedTuple):
    """An HTTP result. Status and body are None if no response arrived; ``retry_after`` is a delay in seconds."""

    status: int | None
    body: str | None
    retry_after: float | None = None


# Takes a URL path and returns a Response or a (status, body) tuple.
Transport = Callable[[str], Response | tuple[int | None, str | None]]


class ReplySource(Protocol):
    # Maximum age of an interrupted crawl's replies for the crawl to be resumable.
    resume_within: timedelta

    def schools(self) -> DataFrame:
        """Return the ``school_id`` of each school the source is expected to cover."""

    def pulls(self) -> DataFrame:
        """Return the ``school_id`` and ``pull_id`` of each available pull."""

    def answer(self, requests: DataFrame, backoff_dir: str) -> Iterator[DataFrame]:
        """Yield all replies to the distinct ``REQUEST_KEYS`` rows in the log's schema, including failed attempts.

        Replies come in chunks; write each exactly once before requesting the next. Backoff delays requested by
        the service are persisted in ``backoff_dir``, and any already stored there are honoured.
        """


@dataclass(frozen=True)
class RecordedReplySource:
    """Replays the pulls in a reply log. It makes no API calls, so an interrupted replay restarts from scratch."""

    log: DataFrame
    resume_within = timedelta(0)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, schools: SchoolIds = None
    ) -> RecordedReplySource:
        return cls(read_table(spark, data_dir, "api_replies", schools))

    def schools(self) -> DataFrame:
        return self.log.select("school_id").distinct()

    def pulls(self) -> DataFrame:
        return self.log.where(F.isnotnull("pull_id")).select(*PULL_KEYS).distinct()

    def answer(self, requests: DataFrame, backoff_dir: str) -> Iterator[DataFrame]:
        yield null_safe_join(
            self.log.where(F.isnotnull("pull_id")), requests, REQUEST_KEYS, "left_semi"
        )


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests with a bearer token. The token only ever appears in the request header."""

    base_url: str
    token: str = field(repr=False)
    timeout_seconds: float = 60.0

    def __post_init__(self) -> None:
        if not self.base_url.startswith("https://"):
            raise ValueError("the access token is only sent to an https:// address")
        # Validate up front because the HTTP library would leak a malformed token in its error message.
        if not re.fullmatch(r"[!-~]+", self.token):
            raise ValueError(
                "the access token is empty or holds characters that no token has"
            )

    def __call__(self, path: str) -> Response:
        request = urllib.request.Request(
            self.base_url.rstrip("/") + path, headers={"Accept": "application/json"}
        )
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return Response(
                    response.status, response.read().decode("utf-8", errors="replace")
                )
        except urllib.error.HTTPError as error:
            # Discard the body because error pages sometimes echo the request.
            return Response(
                error.code, None, parse_retry_after(error.headers.get("Retry-After"))
            )
        except (OSError, http.client.HTTPException):
            return Response(None, None)


class CrawlStopped(RuntimeError):
    """The service is temporarily unavailable. All replies so far are in the journal, and a rerun resumes from them."""


@dataclass(frozen=True)
class LiveService:
    """Runs one pull per school on the executors, splitting ``requests_per_second`` across ``connections``.

    Each request is tried up to ``attempts`` times. After a failure, all connections honour ``Retry-After``; without
    that header, only the failed connection backs off, starting at ``backoff_seconds`` and doubling each time. The
    crawl stops without losing replies if the requested delay exceeds ``longest_wait_seconds`` or the transport raises.
    A rerun honours any remaining delay. A killed job loses replies for at most about ``requests_per_portion`` requests.
    """

    spark: SparkSession
    school_ids: Sequence[int]
    transport: Transport
    connections: int = 8
    requests_per_second: float = math.inf
    attempts: int = 3
    backoff_seconds: float = 1.0
    longest_wait_seconds: float = 300.0
    requests_per_portion: int = 20_000
    resume_within: timedelta = timedelta(hours=24)
    pull_id: int = field(default_factory=lambda: time.time_ns() // 1_000_000)

    def __post_init__(self) -> None:
        if (
            min(
                self.connections,
                self.requests_per_second,
                self.attempts,
                self.requests_per_portion,
            )
            <= 0
        ):
            raise ValueError(
                "the numbers of connections, attempts and requests are positive"
            )

    def schools(self) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"school_id": pa.array(sorted(set(self.school_ids)), pa.int64())})
        )

    def pulls(self) -> DataFrame:
        return self.schools().withColumn("pull_id", F.lit(self.pull_id).cast("bigint"))

    def answer(self, requests: DataFrame, backoff_dir: str) -> Iterator[DataFrame]:
        connection = _Connection(
            self.transport,
            {entity.name: entity.url for entity in ENTITIES.values()},
            self.requests_per_second / self.connections,
            [
                *(
                    self.backoff_seconds * 2**retry
                    for retry in range(self.attempts - 1)
                ),
                0.0,
            ],
            self.longest_wait_seconds,
            qualify_path(self.spark, backoff_dir),
        )
        for chunk in self._portions(materialize(requests.select(*REQUEST_KEYS))):
            repartitioned = chunk.repartition(self.connections, *REQUEST_KEYS)
            observation = Observation()
            replies = repartitioned.mapInArrow(
                connection.fetch, f"{TABLE_SCHEMAS['api_replies']}, stop string"
            )
            yield replies.observe(observation, F.max("stop").alias("stop")).where(
                F.isnotnull("reply_id")
            ).drop("stop")
            if stop_reason := observation.get["stop"]:
                raise CrawlStopped(
                    f"{stop_reason}; run the job again to go on from here"
                )

    def _portions(self, requests: DataFrame) -> Iterator[DataFrame]:
        num_chunks = math.ceil(requests.count() / self.requests_per_portion)
        if num_chunks <= 1:
            return iter([requests] * num_chunks)
        partitioned = materialize_partitioned(
            requests.withColumn(
                "portion", F.pmod(F.xxhash64(*REQUEST_KEYS), num_chunks)
            ),
            "portion",
        )
        return (
            partitioned.where(F.col("portion") == chunk_id).drop("portion")
            for chunk_id in range(num_chunks)
        )


@dataclass(frozen=True)
class _Connection:
    """Sends one task's requests sequentially. ``pauses`` holds the backoff delay after each failed attempt."""

    transport: Transport
    urls: dict[str, str]
    requests_per_second: float
    pauses: list[float]
    longest_wait_seconds: float
    waits_folder: str

    def fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        for reply_batch in batched(self._replies(requests), _REPLIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(reply_batch), pa.schema(_REPLY_TYPES))

    def _replies(self, requests: Iterator[dict]) -> Iterator[dict]:
        """Yield one row per attempt. On an early stop, the last row holds the ``stop`` reason, possibly on its own."""
        limiter = RateLimiter(self.requests_per_second)
        shared_backoff = SharedBackoff(self.waits_folder)
        for request in requests:
            encoded_parent_id = quote(request["parent_id"] or "", safe="")
            path = self.urls[request["entity"]].format(
                school=request["school_id"], parent=encoded_parent_id
            )
            for retry_delay in self.pauses:
                limiter.wait()
                if not shared_backoff.sit_out(self.longest_wait_seconds):
                    yield {
                        "stop": f"the service asks to wait {math.ceil(shared_backoff.remaining())} seconds more"
                    }
                    return
                (status, body, retry_after), stop_reason = self._attempt(path)
                if retry_after:
                    shared_backoff.post(retry_after)
                metadata = {
                    "reply_id": secrets.randbits(63),
                    "fetched_at": datetime.now(UTC),
                }
                yield request | metadata | {
                    "http_status": status,
                    "body": body,
                    "stop": stop_reason,
                }
                if stop_reason:
                    return
                limiter.adapt(was_too_fast=status == _TOO_MANY_REQUESTS)
                if status not in _RETRYABLE_STATUSES:
                    break
                limiter.hold(retry_delay if retry_after is None else retry_after)
        # Wait out any pending delay so the next task in this slot cannot send a request too early.
        limiter.wait()

    def _attempt(self, path: str) -> tuple[Response, str | None]:
        """Return the response and any stop reason. Exception messages are omitted because they may contain secrets."""
        try:
            response = Response(*self.transport(path))
        except Exception as error:
            return (
                Response(None, None),
                f"the transport failed with {type(error).__name__}",
            )
        exceeds_max_wait = (response.retry_after or 0) > self.longest_wait_seconds
        return response, (
            f"the service asks to wait {response.retry_after:.0f} seconds"
            if exceeds_max_wait
            else None
        )
