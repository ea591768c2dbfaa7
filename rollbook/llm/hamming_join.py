"""Hamming-distance self-join on 64-bit fingerprints, using the generalised pigeonhole principle.

Qin et al., "GPH: Similarity Search in Hamming Space", 2018: split the bits into ``m`` parts and assign each part a
threshold of at least -1, such that the thresholds sum to ``distance - m + 1``. Fingerprints within the distance are
then within the threshold in at least one part. Any such allocation finds every match, so each fingerprint uses the
one with the lowest estimated cost. It probes all values within its thresholds, and the resulting candidates are
verified on all 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import cache_per_worker, concat_ranges, rebatch_by_key
from rollbook.llm.bloom import Membership, build_bloom_filter, false_positive_rate
from rollbook.operators.joins import Tiling, get_tile_partition_count
from rollbook.session import register_module_by_value
from rollbook.storage.workspace import settle

register_module_by_value(__name__)

BITS = 64
# Approximate costs of shuffling one probe and of one Bloom filter lookup, relative to verifying one candidate.
PROBE_COST, FILTER_COST = 200, 3
# Candidate counts are estimated from exact histograms over segments of at most this many bits.
SEGMENT_BITS = 11
PAIRS_PER_TILE, ROWS_PER_TILE = 250_000, 2000
_ROWS_PER_BATCH = 10_000
_PROBES_PER_BATCH = 200_000


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _pack_selected_bits(bits: np.ndarray, chosen: Sequence[int]) -> np.ndarray:
    return bits[:, chosen] @ (1 << np.arange(len(chosen)))


def _split_segments(part: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(part, math.ceil(len(part) / SEGMENT_BITS))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _hamming_ball_masks(width: int, radius: int) -> np.ndarray:
    """Return all masks of ``width`` bits with at most ``radius`` bits set."""
    powers = [1 << bit for bit in range(width)]
    return np.array(
        [
            sum(flips)
            for num_flips in range(radius + 1)
            for flips in combinations(powers, num_flips)
        ]
    )


def choose_part_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    Fewer, wider parts need more probes, but fewer of those probes hit an occupied value and have to be shuffled.
    """

    def estimate_cost(parts: int) -> float:
        width = BITS // parts
        num_probes = sum(
            _hamming_ball_size(width, (distance + 1 + part) // parts - 1)
            for part in range(parts)
        )
        load_factor = num_fingerprints / 2**width
        occupancy = -math.expm1(-load_factor)
        pass_rate = max(occupancy, false_positive_rate(parts * occupancy * 2**width))
        return num_probes * (FILTER_COST + PROBE_COST * pass_rate + load_factor)

    return min(range(2, max(distance, 2) + 1), key=estimate_cost)


def group_bits(cooccurrences: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Group correlated bits into evenly sized parts, given how often each pair of bits is set together.

    This confines any skew in the corpus to a few parts, which then get low thresholds or are not probed at all.
    """
    means = np.diag(cooccurrences) / total
    covariance = cooccurrences / total - np.outer(means, means)
    std_products = np.outer(*[np.sqrt(means * (1 - means))] * 2)
    # Constant bits cannot distinguish fingerprints, so group them together too.
    is_constant = np.diag(std_products) == 0
    correlation = np.abs(
        np.divide(
            covariance,
            std_products,
            out=np.outer(is_constant, is_constant) * 1.0,
            where=std_products > 0,
        )
    )
    unassigned, groups = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, parts)):
        group: list[int] = []
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds for each part and fingerprint by dynamic programming over the parts.

    ``costs[part, units, fingerprint]`` is the cost of the threshold ``units - 1``. The units of all parts sum to
    the maximum that a single part can be allocated.
    """
    parts, levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(levels)[:, None], (levels, num_fingerprints))
    ]
    for part_costs in costs[1:]:
        options = [
            part_costs[: units + 1] + min_costs[units::-1] for units in range(levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    thresholds = np.empty((parts, num_fingerprints), np.int64)
    remaining = np.full(num_fingerprints, levels - 1)
    for part in reversed(range(parts)):
        units = choices[part][remaining, np.arange(num_fingerprints)]
        thresholds[part], remaining = units - 1, remaining - units
    return thresholds


@dataclass(frozen=True)
class BitPartitioning:
    """An assignment of bits to parts, with corpus statistics for each part.

    ``shares[part][segment][num_flips, value]`` is the fraction of fingerprints that differ from ``value`` in exactly
    ``num_flips`` bits of that segment.
    """

    parts: list[list[int]]
    shares: list[list[np.ndarray]]
    total: int
    distance: int

    @classmethod
    def measure(
        cls,
        fingerprints: DataFrame,
        total: int,
        distance: int,
        parts: int | None = None,
    ) -> BitPartitioning:
        """Compute statistics over all ``total`` fingerprints. The statistics do not grow with the corpus."""
        cooccurrences = _aggregate_counts(
            fingerprints, _count_bit_cooccurrences, BITS * BITS
        ).reshape(BITS, BITS)
        groups = group_bits(
            cooccurrences, total, parts or choose_part_count(total, distance)
        )
        segments = [segment for group in groups for segment in _split_segments(group)]
        counts = _aggregate_counts(
            fingerprints,
            partial(_count_segment_values, segments),
            len(segments) << SEGMENT_BITS,
        )
        histograms = iter(counts.reshape(len(segments), -1) / total)
        shares = [
            [
                _shares_by_distance(next(histograms), len(segment), distance)
                for segment in _split_segments(group)
            ]
            for group in groups
        ]
        return cls(groups, shares, total, distance)

    def signatures(self, bits: np.ndarray) -> list[np.ndarray]:
        """Return the fingerprints' values in each part, tagged with the part index."""
        return [
            _pack_selected_bits(bits, part) | part_index << (BITS // 2)
            for part_index, part in enumerate(self.parts)
        ]

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        costs = np.zeros((len(self.parts), self.distance + 2, len(bits)))
        for part_index, part in enumerate(self.parts):
            probe_counts = np.array(
                [
                    _hamming_ball_size(len(part), radius)
                    for radius in range(self.distance + 1)
                ],
                float,
            )
            costs[part_index, 1:] = PROBE_COST * probe_counts[
                :, None
            ] + self._candidates(part_index, bits)
        return allocate_thresholds(costs)

    def _candidates(self, part_index: int, bits: np.ndarray) -> np.ndarray:
        """Estimate the candidate count within each radius in a part, assuming its segments are independent."""
        counts = np.zeros((self.distance + 1, len(bits)))
        counts[0] = self.total
        for segment, shares in zip(
            _split_segments(self.parts[part_index]), self.shares[part_index]
        ):
            value_shares = shares[:, _pack_selected_bits(bits, segment)]
            counts = np.array(
                [
                    (value_shares[: radius + 1] * counts[radius::-1]).sum(axis=0)
                    for radius in range(len(value_shares))
                ]
            )
        return counts.cumsum(axis=0)


def _shares_by_distance(histogram: np.ndarray, width: int, distance: int) -> np.ndarray:
    values = np.arange(1 << width)
    shares = np.zeros((distance + 1, len(values)))
    shares[0] = histogram[values]
    for bit in range(width):
        shares[1:] += shares[:-1, values ^ (1 << bit)]
    return shares


def _count_bit_cooccurrences(bits: np.ndarray) -> np.ndarray:
    float_bits = bits.astype(float)
    return (float_bits.T @ float_bits).astype(np.int64).ravel()


def _count_segment_values(
    segments: Sequence[np.ndarray], bits: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(_pack_selected_bits(bits, segment), minlength=1 << SEGMENT_BITS)
            for segment in segments
        ]
    )


def _aggregate_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the ``size`` counters returned by ``count_fn`` over all fingerprints."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                count_fn(unpack_bits(batch["fingerprint"].to_numpy()))
                for batch in batches
            ),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    sums = (
        fingerprints.mapInArrow(count_partition, "counter bigint, count bigint")
        .groupBy("counter")
        .sum("count")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    parts: int | None = None,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``distance`` bits.

    The input must be a materialised table of distinct ``fingerprint`` values. Skewed join keys are split into tiles,
    and tasks emit only a spanning forest of the pairs they verify, so a dense cluster is never expanded into all its
    pairs. A Bloom filter drops probes for unoccupied values before the shuffle.
    """
    if not 0 <= distance < BITS or not 2 <= (parts or 2) <= BITS:
        raise ValueError(
            f"the distance is from 0 to {BITS - 1} bits, in 2 to {BITS} parts"
        )
    spark = fingerprints.sparkSession
    partitioning = BitPartitioning.measure(
        fingerprints, fingerprints.count() or 1, distance, parts
    )
    get_partitioning = cache_per_worker(
        spark, BitPartitioning, *vars(partitioning).values()
    )

    def compute_signatures(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(
            get_partitioning().signatures(unpack_bits(batch["fingerprint"].to_numpy()))
        )

    max_signatures = sum(
        min(partitioning.total, 1 << len(part)) for part in partitioning.parts
    )
    emit_rows = partial(
        _emit_entries_and_probes,
        get_partitioning,
        build_bloom_filter(fingerprints, compute_signatures, max_signatures),
    )
    rows = settle(
        fingerprints.mapInArrow(
            emit_rows, "signature bigint, fingerprint bigint, is_probe boolean"
        )
    )
    tiling = Tiling(
        rows.where("is_probe"),
        rows.where("NOT is_probe"),
        ["signature"],
        pairs_per_tile,
        ROWS_PER_TILE,
    )
    tiled = tiling.place_left(F.col("fingerprint")).unionByName(
        tiling.place_right(F.col("fingerprint"))
    )
    return (
        tiled.select(F.xxhash64("_tile").alias("tile"), "fingerprint", "is_probe")
        .repartition(get_tile_partition_count(spark), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_emit_verified_edges, distance), "one bigint, other bigint")
    )


def _emit_entries_and_probes(
    shared: Callable[[], BitPartitioning],
    may_be_taken: Membership,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit an index entry for each fingerprint and part, plus the probes that pass the Bloom filter."""
    partitioning = shared()

    def expand_signatures(
        signatures: np.ndarray,
        fingerprints: np.ndarray,
        masks: np.ndarray,
        is_probe: bool,
    ) -> Iterator[pa.RecordBatch]:
        step = math.ceil(_PROBES_PER_BATCH / len(masks))
        for start in range(0, len(fingerprints), step):
            variants = (signatures[start : start + step, None] ^ masks).ravel()
            columns = [
                variants,
                np.repeat(fingerprints[start : start + step], len(masks)),
                np.full(len(variants), is_probe),
            ]
            yield pa.record_batch(
                columns, names=["signature", "fingerprint", "is_probe"]
            ).filter(may_be_taken(variants))

    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        bits = unpack_bits(fingerprints)
        per_part = (
            partitioning.parts,
            partitioning.signatures(bits),
            partitioning.thresholds(bits),
        )
        for part, signatures, thresholds in zip(*per_part):
            yield from expand_signatures(
                signatures,
                fingerprints,
                _hamming_ball_masks(len(part), 0),
                is_probe=False,
            )
            for radius in np.unique(thresholds[thresholds >= 0]):
                has_radius = thresholds == radius
                yield from expand_signatures(
                    signatures[has_radius],
                    fingerprints[has_radius],
                    _hamming_ball_masks(len(part), radius),
                    is_probe=True,
                )


def _emit_verified_edges(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_key(
        batches, "tile", lambda batch: np.ones(len(batch), np.int64), _ROWS_PER_BATCH
    ):
        tile_ids, is_probe = rows["tile"].to_numpy(), rows["is_probe"].to_numpy(
            zero_copy_only=False
        )
        fingerprints, nodes = np.unique(
            rows["fingerprint"].to_numpy(), return_inverse=True
        )
        starts, ends = (
            np.searchsorted(tile_ids[~is_probe], tile_ids[is_probe], side)
            for side in ("left", "right")
        )
        probe_nodes = np.repeat(nodes[is_probe], ends - starts)
        entry_nodes = nodes[~is_probe][concat_ranges(starts, ends - starts)]
        is_match = (
            np.bitwise_count(
                (fingerprints[probe_nodes] ^ fingerprints[entry_nodes]).view(np.uint64)
            )
            <= distance
        )
        roots = _label_components(
            len(fingerprints), probe_nodes[is_match], entry_nodes[is_match]
        )
        has_parent = roots != np.arange(len(roots))
        yield pa.record_batch(
            {"one": fingerprints[has_parent], "other": fingerprints[roots[has_parent]]}
        )


def _label_components(num_nodes: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    roots = np.arange(num_nodes)
    while (is_unmerged := one != other).any():
        one, other = one[is_unmerged], other[is_unmerged]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        one, other = roots[one], roots[other]
    return roots
