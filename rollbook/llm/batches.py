"""Utilities for Spark tasks that process Arrow batches with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from rollbook.session import register_module_by_value

register_module_by_value(__name__)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    positions = np.repeat(starts - (ends - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    size_fn: Callable[[pa.RecordBatch], np.ndarray],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``key``, keeping rows with the same key in one batch.

    A batch ends at the first key boundary after its cumulative row size reaches ``target_size``.
    """
    buffer, buffered_size, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        group_starts = np.flatnonzero(np.r_[keys[0] != last_key, keys[1:] != keys[:-1]])
        offsets = np.r_[0, np.cumsum(size_fn(batch))]
        group_offsets, start = offsets[group_starts], 0
        while (
            split := np.searchsorted(
                group_offsets, offsets[start] + target_size - buffered_size
            )
        ) < len(group_starts):
            yield pa.concat_batches([*buffer, batch[start : group_starts[split]]])
            buffer = []
            buffered_size = 0
            start = group_starts[split]
        buffer.append(batch[start:])
        buffered_size = buffered_size + offsets[-1] - offsets[start]
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def split_batch_by_size[Rows: (pa.RecordBatch, pa.Array)](
    batch: Rows, sizes: np.ndarray, target_size: int
) -> Iterator[Rows]:
    """Split a batch into evenly sized slices whose total ``sizes`` exceed ``target_size`` by at most one row."""
    offsets = np.cumsum(sizes) - sizes
    total_size = int(np.sum(sizes))
    split_offsets = np.linspace(
        0, total_size, total_size // target_size + 1, endpoint=False
    )
    bounds = np.unique(np.r_[np.searchsorted(offsets, split_offsets), len(batch)])
    for start, end in zip(bounds, bounds[1:]):
        yield batch[start:end]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices with about ``target_bytes`` of data in ``column``, which must not contain nulls."""
    for batch in filter(len, batches):
        yield from split_batch_by_size(
            batch, pc.binary_length(batch[column]).to_numpy(), target_bytes
        )


def release_memory() -> None:
    """Release unused Arrow memory after a task so that idle workers do not retain memory the JVM needs."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def cache_per_worker[Built](
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter for use in tasks that computes ``factory(*args)`` once per Python worker and caches it.

    Only the arguments are broadcast, and they must be plain values. Broadcasts pickle classes by reference,
    so deserializing this package's objects fails on executors that do not have it installed.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
