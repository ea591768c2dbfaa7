"""An R-tree over set count vectors, used for set similarity joins within a tile.

Based on Zhang et al., "A Transformation-based Framework for KNN Set Similarity Search", 2020. Tokens are hashed into
groups, and each set becomes a vector of per-group token counts. The overlap of two sets is at most the sum of their
element-wise minimum counts. The upper corner of a bounding box gives that bound for all the points it contains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np

from rollbook.llm.batches import concat_ranges
from rollbook.session import register_module_by_value

register_module_by_value(__name__)

FAN_OUT = 8
# Counts are only selective while they are small, so larger sets use more groups.
FEWEST_GROUPS, TOKENS_PER_GROUP = 64, 4


def meets_jaccard_threshold(
    overlap: np.ndarray, size: int, other_sizes: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (size + other_sizes - overlap)


def group_count(size: int) -> int:
    """Return the number of groups for a set: a power of two, so a larger vector can be folded to a smaller width."""
    return max(FEWEST_GROUPS, 1 << (int(size) // TOKENS_PER_GROUP).bit_length())


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()).newbyteorder("<"))


def count_vector(tokens: np.ndarray) -> bytes:
    """Count a set's 64-bit tokens per group and encode the counts in the smallest dtype that fits."""
    num_groups = group_count(len(tokens))
    return _downcast_counts(
        np.bincount((tokens % num_groups).astype(int), minlength=num_groups)
    ).tobytes()


class CountTree:
    """An R-tree bulk-loaded top-down by splitting each node along the dimension with the widest range."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = np.arange(len(points))
        span = FAN_OUT
        while span < len(points):
            span *= FAN_OUT
        while span > FAN_OUT:
            for node in np.split(self._order, range(span, len(points), span)):
                node_points = points[node]
                node[:] = node[
                    np.argsort(
                        node_points[:, np.ptp(node_points, axis=0).argmax()],
                        kind="stable",
                    )
                ]
            span //= FAN_OUT

        # Each level stores the upper corner and the minimum set size of each bounding box.
        self._levels = [(points[self._order], sizes[self._order])]
        while len(starts := np.arange(0, len(self._levels[0][1]), FAN_OUT)) > 1:
            corners, min_sizes = self._levels[0]
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Return indices of sets whose Jaccard similarity to the query may reach ``percent``, most likely first."""
        nodes = np.zeros(1, int)
        for corners, min_sizes in self._levels:
            nodes = (FAN_OUT * nodes[:, None] + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            max_overlaps = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64)
            is_candidate = meets_jaccard_threshold(
                max_overlaps, size, np.maximum(min_sizes[nodes], max_overlaps), percent
            )
            nodes, sort_keys = (
                nodes[is_candidate],
                (min_sizes[nodes] - 2 * max_overlaps)[is_candidate],
            )
        return self._order[nodes[np.argsort(sort_keys, kind="stable")]]


@dataclass(frozen=True)
class Tile:
    """A block of sets with the given ``sizes``. Each probe is joined to the index entries that have a different label."""

    sizes: np.ndarray
    labels: np.ndarray
    is_probe: np.ndarray
    is_entry: np.ndarray
    percent: int

    def survivors(self, vectors: Sequence[bytes]) -> np.ndarray:
        """Return a mask of the sets that remain in a candidate pair after pruning by ``count_vector``."""
        group_counts = np.array([group_count(size) for size in self.sizes])
        is_candidate = np.zeros(len(self.sizes), bool)
        for num_groups in set(group_counts[self.is_probe]):
            is_probe = self.is_probe & (group_counts == num_groups)
            min_size = self.sizes[is_probe].min()
            max_size = self.sizes[is_probe].max()
            in_size_range = (100 * self.sizes >= self.percent * min_size) & (
                self.percent * self.sizes <= 100 * max_size
            )
            entries = np.flatnonzero(self.is_entry & in_size_range)
            if not len(entries):
                continue
            width = group_counts[in_size_range].min()
            points = {
                row: _fold_vector(vectors[row], group_counts[row], width)
                for row in np.flatnonzero(in_size_range)
            }
            tree = CountTree(
                np.array([points[row] for row in entries]), self.sizes[entries]
            )
            for probe in np.flatnonzero(is_probe):
                candidates = entries[
                    tree.search(points[probe], self.sizes[probe], self.percent)
                ]
                if len(
                    candidates := candidates[
                        self.labels[candidates] != self.labels[probe]
                    ]
                ):
                    is_candidate[probe] = is_candidate[candidates] = True
        return is_candidate

    def links(self, sets: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield verified pairs, with their overlaps, that form a spanning forest of the similarity graph."""
        labels = self.labels.copy()
        for probe, pending, verify in self._candidates(sets):
            batch_size = 1
            while len(pending := pending[labels[pending] != labels[probe]]):
                (matches, overlaps), pending, batch_size = (
                    verify(pending[:batch_size]),
                    pending[batch_size:],
                    4 * batch_size,
                )
                matched_labels, first_indices = np.unique(
                    labels[matches], return_index=True
                )
                labels[np.isin(labels, matched_labels)] = labels[probe]
                yield from zip(
                    repeat(probe), matches[first_indices], overlaps[first_indices]
                )

    def pairs(self, sets: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield every similar pair whose probe has the smaller label, with its overlap."""
        for probe, candidates, verify in self._candidates(sets):
            if len(
                to_verify := candidates[self.labels[candidates] > self.labels[probe]]
            ):
                yield from zip(repeat(probe), *verify(to_verify))

    def _candidates(
        self, sets: Sequence[bytes]
    ) -> Iterator[tuple[int, np.ndarray, Callable]]:
        """Yield each probe, its candidate entries and a verification function that is valid only until the next probe.

        Tokens that occur in only one set of the tile are excluded from the counts to tighten the bounds.
        """
        _, tokens, frequencies = np.unique(
            np.frombuffer(b"".join(sets), "<u8"),
            return_inverse=True,
            return_counts=True,
        )
        is_shared = frequencies[tokens] > 1
        num_sets = len(self.sizes)
        tokens, set_ids = (
            tokens[is_shared],
            np.repeat(np.arange(num_sets), self.sizes)[is_shared],
        )
        starts = np.searchsorted(set_ids, np.arange(num_sets))
        lengths = np.bincount(set_ids, minlength=num_sets)
        width = max(FEWEST_GROUPS, 2 * len(tokens) // num_sets)
        points = _downcast_counts(
            np.bincount(set_ids * width + tokens % width, minlength=num_sets * width)
        ).reshape(num_sets, width)

        def verify(size: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            hits = in_probe[
                tokens[concat_ranges(starts[candidates], lengths[candidates])]
            ]
            overlaps = np.add.reduceat(
                hits,
                np.cumsum(lengths[candidates]) - lengths[candidates],
                dtype=np.int64,
            )
            is_similar = meets_jaccard_threshold(
                overlaps, size, self.sizes[candidates], self.percent
            )
            return candidates[is_similar], overlaps[is_similar]

        entries = np.flatnonzero(self.is_entry)
        in_probe = np.zeros(len(frequencies), bool)
        tree = CountTree(points[entries], self.sizes[entries])
        for probe in np.flatnonzero(self.is_probe):
            probe_tokens, size = (
                tokens[starts[probe] : starts[probe] + lengths[probe]],
                self.sizes[probe],
            )
            in_probe[probe_tokens] = True
            yield probe, entries[
                tree.search(points[probe], size, self.percent)
            ], partial(verify, size)
            in_probe[probe_tokens] = False


def _fold_vector(vector: bytes, num_groups: int, width: int) -> np.ndarray:
    counts = np.frombuffer(vector, f"<u{len(vector) // num_groups}")
    return (
        counts
        if num_groups == width
        else _downcast_counts(counts.reshape(-1, width).sum(axis=0))
    )
