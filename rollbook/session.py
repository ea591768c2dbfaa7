"""Spark session setup and execution helpers."""

from __future__ import annotations

import math
import re
import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Results never depend on these settings; they only affect performance and display.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# The minimum split size Spark uses when reading files.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("rollbook").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a step whose cost is not reflected in its input size."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SharedSettings:
    """Reference-counted ``with_settings`` for overlapping blocks. Settings are restored when the last block exits."""

    def __init__(self, settings: Mapping[str, str]):
        self._settings = settings
        self._lock = threading.Lock()
        self._holders = Counter()
        self._undo: dict[SparkSession, ExitStack] = {}

    def is_held(self, spark: SparkSession) -> bool:
        return spark in self._holders

    @contextmanager
    def held(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if not self._holders[spark]:
                self._undo[spark] = ExitStack()
                self._undo[spark].enter_context(with_settings(spark, self._settings))
            self._holders[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._holders -= Counter([spark])
                if not self._holders[spark]:
                    self._undo.pop(spark).close()


def parse_byte_size(size: str) -> float:
    """Parse a size string from a Spark setting or plan, such as ``256k`` or ``1.5 MiB``, into bytes."""
    number, unit = re.match(
        r"(-?[\d.]+(?:E\+\d+)?) ?([KMGTPE]?)", size.upper()
    ).groups()
    return float(number) * 1024 ** "BKMGTPE".index(unit or "B")


def estimate_size_bytes(df: DataFrame) -> float:
    """Return the optimizer's size estimate for a DataFrame without evaluating it."""
    plan = (
        df.sparkSession.sql("EXPLAIN COST SELECT * FROM {rows}", rows=df)
        .collect()[0]
        .plan
    )
    size_match = re.search(r"Statistics\(sizeInBytes=([^,)]+)", plan)
    return parse_byte_size(size_match[1]) if size_match else math.inf


def repartition_if_small(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it is too small to produce one split per core.

    Large tables pass through without a shuffle.
    """
    task_count = get_task_count(scan.sparkSession)
    return (
        scan
        if estimate_size_bytes(scan) > task_count * MIN_SPLIT_BYTES
        else scan.repartition(task_count)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
