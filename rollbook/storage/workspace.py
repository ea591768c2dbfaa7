"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import SharedSettings, parse_byte_size, estimate_size_bytes
from rollbook.storage.filesystem import ManagedFolder, ensure_folder, join, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = SharedSettings(
    {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@functools.cache
def _get_workspace(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, parent, "rollbook")
    folder.remove_at_exit()
    return folder.path


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    return join(
        _get_workspace(spark, get_shared_folder(spark)), f"{label}-{unique_name()}"
    )


def resolve_output_folder(spark: SparkSession, path: str | None, label: str) -> str:
    """Return the output folder, creating it if needed. Defaults to a scratch folder if no path is given."""
    return ensure_folder(spark, path or scratch_path(spark, label))


def resolve_output_path(spark: SparkSession, path: str | None, label: str) -> str:
    """Return the output path for a single result, defaulting to a path inside a scratch folder."""
    return str(path) if path else join(scratch_path(spark, label), label)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet folder and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute rows once and truncate their lineage, for results that are reused or must not be recomputed."""
    return store(rows, scratch_path(rows.sparkSession, "step"))


def materialize_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Materialize rows partitioned by ``partition_column`` to enable partition pruning."""
    path = scratch_path(rows.sparkSession, "step")
    rows.write.partitionBy(partition_column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize rows and have Spark clean up the upstream shuffle files.

    Otherwise they remain until the next garbage collection, and a long job needs disk for all its stages at once.
    """
    with _SHUFFLE_CLEANUP.held(rows.sparkSession):
        return materialize(rows)


class IterationCheckpointer:
    """Checkpoints each iteration's state, deleting the previous checkpoint once the new one is written."""

    def __init__(self) -> None:
        self._latest: ManagedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        folder = ManagedFolder(
            spark, _get_workspace(spark, get_shared_folder(spark)), "pass"
        )
        checkpoint_df = store(rows, join(folder.path, "rows"))
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return checkpoint_df


def with_size_stats(df: DataFrame) -> DataFrame:
    """Give the join planner accurate size statistics for an aggregated DataFrame.

    Spark estimates an aggregate to be about as large as its input, so it may shuffle the other side of a join
    when a broadcast would suffice. A materialized aggregate is sized from its files instead.
    """
    broadcast_threshold = parse_byte_size(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    return materialize(df) if 0 <= broadcast_threshold < estimate_size_bytes(df) else df


def materialize_in_order(rows: DataFrame) -> DataFrame:
    """Materialize rows as a Spark checkpoint, which preserves row order and supports any column names."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_path(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()
