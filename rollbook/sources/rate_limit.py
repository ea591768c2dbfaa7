"""Client-side rate limiting and backoff for API requests."""

from __future__ import annotations

import math
import posixpath
import re
import time
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime

from pyarrow import fs

from rollbook.session import register_module_by_value
from rollbook.storage.named_files import resolve_arrow_path

register_module_by_value(__name__)

# A connection detects another connection's backoff within this many seconds.
POLL_INTERVAL_SECONDS = 0.5
_MAX_SHARED_BACKOFF_SECONDS = 365 * 24 * 3600
# The request interval doubles within these bounds (in seconds) when throttled, and decays otherwise.
_FIRST_GAP, _LONGEST_GAP = 0.05, 30.0
_RECOVERY_FACTOR = 0.9


def parse_retry_after(
    retry_after: str | None, now: datetime | None = None
) -> float | None:
    """Parse a ``Retry-After`` header (seconds or HTTP date) into a delay in seconds, or None if it is neither."""
    text = (retry_after or "").strip()
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text):
        return float(text)
    try:
        retry_at = parsedate_to_datetime(text)
    except (ValueError, OverflowError):
        return None
    return max(
        0.0,
        (
            retry_at.replace(tzinfo=retry_at.tzinfo or UTC) - (now or datetime.now(UTC))
        ).total_seconds(),
    )


class RateLimiter:
    """Adaptive rate limiter that caps one connection at ``requests_per_second`` and slows down when throttled."""

    def __init__(
        self,
        requests_per_second: float,
        clock: Callable[[], float] = time.monotonic,
        sleep: Callable[[float], None] = time.sleep,
    ):
        self._clock, self._sleep = clock, sleep
        self._gap = self._least_gap = 1 / requests_per_second
        self._next_turn = clock()

    def wait(self) -> None:
        """Block until the next request is allowed."""
        self._sleep(max(0.0, self._next_turn - self._clock()))
        self._next_turn = self._clock() + self._gap

    def hold(self, seconds: float) -> None:
        """Pause requests for at least ``seconds``."""
        self._next_turn = max(self._next_turn, self._clock() + seconds)

    def adapt(self, was_too_fast: bool) -> None:
        interval = (
            min(max(2 * self._gap, _FIRST_GAP), _LONGEST_GAP)
            if was_too_fast
            else _RECOVERY_FACTOR * self._gap
        )
        self._gap = max(interval, self._least_gap)


class SharedBackoff:
    """Server-requested backoff, shared through a directory that all connections poll.

    Each backoff is an empty marker file named after its deadline in epoch milliseconds, so it also applies to
    retried tasks and later runs. Each task has at most one marker file, which it renames for the next backoff.
    """

    def __init__(self, folder: str):
        self._system, self._folder = resolve_arrow_path(folder)
        self._posted: str | None = None
        self._end, self._last_look = 0, -math.inf

    def post(self, seconds: float) -> None:
        """Publish a backoff that pauses all connections for ``seconds``."""
        deadline_ms = math.ceil(
            1000 * (time.time() + min(seconds, _MAX_SHARED_BACKOFF_SECONDS))
        )
        if deadline_ms <= self._end:
            return
        marker_path = posixpath.join(self._folder, f"{deadline_ms}-{uuid.uuid4().hex}")
        if self._posted:
            self._system.move(self._posted, marker_path)
        else:
            self._system.create_dir(self._folder)
            self._system.open_output_stream(marker_path).close()
        self._posted, self._end = marker_path, deadline_ms

    def remaining(self) -> float:
        """Return the number of seconds until the latest backoff deadline."""
        if time.monotonic() - self._last_look >= POLL_INTERVAL_SECONDS:
            marker_files = self._system.get_file_info(
                fs.FileSelector(self._folder, allow_not_found=True)
            )
            deadlines_ms = (
                int(match[1])
                for file in marker_files
                if (match := re.match(r"([0-9]+)-", file.base_name))
            )
            self._end, self._last_look = (
                max([self._end, *deadlines_ms]),
                time.monotonic(),
            )
        return max(0.0, self._end / 1000 - time.time())

    def sit_out(self, max_wait_seconds: float) -> bool:
        """Sleep until the backoff expires and return True, or False once more than ``max_wait_seconds`` remain."""
        while 0 < (seconds := self.remaining()) <= max_wait_seconds:
            time.sleep(seconds)
        return not seconds
