"""A Bloom filter that lets Python tasks drop non-matching rows before they are persisted or shuffled.

It has no false negatives, so it never changes a result. Its size is capped: beyond roughly fifty million values
the false positive rate rises and the filter becomes less effective.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.words import mix64
from rollbook.session import register_module_by_value

register_module_by_value(__name__)

# Each block is 64 bits, which caps the broadcast at 32 MiB.
MOST_BLOCKS = 1 << 22
_VALUES_PER_BLOCK = 4
_BITS_PER_VALUE = 4

type Membership = Callable[[np.ndarray], np.ndarray]


def _blocks_and_masks(
    values: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(mix64(values))
    masks = np.zeros(len(hashes), np.uint64)
    for _ in range(_BITS_PER_VALUE):
        masks |= np.uint64(1) << (hashes & 63)
        hashes >>= 6
    return (hashes % num_blocks).astype(np.int32), masks.view(np.int64)


def false_positive_rate(num_values: float) -> float:
    """Estimate the false positive rate of a filter containing ``num_values`` values."""
    values_per_block = max(num_values / MOST_BLOCKS, _VALUES_PER_BLOCK)
    return (-math.expm1(-values_per_block * _BITS_PER_VALUE / 64)) ** _BITS_PER_VALUE


def build_bloom_filter(
    rows: DataFrame,
    values_fn: Callable[[pa.RecordBatch], np.ndarray],
    expected_count: int,
) -> Membership:
    """Build a Bloom filter of about ``expected_count`` 64-bit integers and return a membership test for use in tasks."""
    num_blocks = min(expected_count // _VALUES_PER_BLOCK + 1, MOST_BLOCKS)

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                list(_blocks_and_masks(values_fn(batch), num_blocks)),
                names=["block", "mask"],
            )

    block_masks = (
        rows.mapInArrow(compute_masks, "block int, mask bigint")
        .groupBy("block")
        .agg(F.bit_or("mask"))
        .toArrow()
    )
    bits = np.zeros(num_blocks, np.int64)
    bits[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    broadcast_bits = rows.sparkSession.sparkContext.broadcast(bits)

    def might_contain(values: np.ndarray) -> np.ndarray:
        block_ids, masks = _blocks_and_masks(values, num_blocks)
        return broadcast_bits.value[block_ids] & masks == masks

    return might_contain
