"""Compute packing patterns and their repeat counts from a histogram of chunk sizes.

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021. The cost depends on the
number of distinct sizes and is independent of the number of chunks.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np

MAX_PIECES = 12


class PackingPattern(NamedTuple):
    """A combination of chunks used for ``repeats`` windows. ``pieces`` maps each size to its count per window."""

    pieces: dict[int, int]
    repeats: int


def plan_windows(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[size]`` chunks per size. The last index is the window capacity."""
    capacity = len(histogram) - 1
    sizes, counts = enumerate_exact_packings(capacity)
    solution = nonnegative_least_squares(sizes, counts, histogram.astype(float))
    remaining, patterns = histogram.tolist(), []
    for packing_idx, target_repeats in sorted(
        solution.items(), key=lambda entry: -entry[1]
    ):
        chunk_counts = Counter(
            np.repeat(sizes[packing_idx], counts[packing_idx]).tolist()
        )
        patterns.append(
            _allocate_pieces(remaining, chunk_counts, round(target_repeats))
        )
    while any(remaining):
        patterns.append(
            _allocate_pieces(
                remaining, _fill_window_greedily(remaining), max(remaining)
            )
        )
    return [pattern for pattern in patterns if pattern.repeats]


def _allocate_pieces(
    remaining: list[int], chunk_counts: dict[int, int], max_repeats: int
) -> PackingPattern:
    """Allocate chunks for up to ``max_repeats`` windows, decrementing ``remaining`` in place."""
    repeats = min(
        max_repeats, *(remaining[size] // count for size, count in chunk_counts.items())
    )
    for size, count in chunk_counts.items():
        remaining[size] -= repeats * count
    return PackingPattern(dict(chunk_counts), repeats)


def _fill_window_greedily(remaining: list[int]) -> dict[int, int]:
    """Fill one window greedily, largest chunks first."""
    chunk_counts, free_space = {}, len(remaining) - 1
    for size in range(free_space, 0, -1):
        if count := min(remaining[size], free_space // size):
            chunk_counts[size] = count
            free_space -= size * count
    return chunk_counts


def enumerate_exact_packings(
    capacity: int, most_pieces: int = MAX_PIECES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth-limited packings that fill a window exactly, as rows of three sizes and their chunk counts.

    A packing has either any three chunks, or up to ``most_pieces`` chunks of at most two sizes. The latter are
    needed to fill windows when a corpus consists mostly of short documents.
    """
    packings = [
        ((capacity // count, 0, 0), (count, 0, 0))
        for count in range(1, most_pieces + 1)
        if capacity % count == 0
    ]
    for small in range(1, capacity // 2 + 1):
        for medium in range(small + 1, (capacity - small + 1) // 2):
            packings.append(((small, medium, capacity - small - medium), (1, 1, 1)))
        for num_small in range(1, min(most_pieces, capacity // small)):
            for num_large in range(1, most_pieces - num_small + 1):
                large, remainder = divmod(capacity - small * num_small, num_large)
                if large > small and not remainder:
                    packings.append(((small, large, 0), (num_small, num_large, 0)))
    sizes, counts = np.array(packings).transpose(1, 0, 2)
    return sizes, counts


def nonnegative_least_squares(
    rows: np.ndarray, values: np.ndarray, target: np.ndarray
) -> dict[int, float]:
    """Minimize ``||A x - target||`` subject to ``x >= 0`` (Lawson-Hanson) and return the positive entries of ``x``.

    ``A`` is sparse: column ``j`` has ``values[j]`` at row indices ``rows[j]``. The inverse Gram matrix of the passive
    set is updated incrementally as columns are added and removed.
    """
    rows, values = rows.T.copy(), values.T.astype(float, order="C")
    unit_columns = values / np.linalg.norm(values, axis=0)
    tolerance = 1e-7 * np.linalg.norm(target)
    passive, coeffs, gram_inv = np.zeros(0, int), np.zeros(0), np.zeros((0, 0))

    def matvec(columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            rows[:, columns].ravel(),
            (values[:, columns] * weights).ravel(),
            len(target),
        )

    def solve_least_squares(vector: np.ndarray) -> np.ndarray:
        return gram_inv @ (vector[rows[:, passive]] * values[:, passive]).sum(axis=0)

    # The algorithm terminates on its own. The iteration limit only guards against cycling caused by rounding errors.
    for _ in range(10 * len(target)):
        gains = ((target - matvec(passive, coeffs))[rows] * unit_columns).sum(axis=0)
        gains[passive] = 0
        entering = gains.argmax()
        if gains[entering] <= tolerance:
            break
        update = np.append(
            -solve_least_squares(matvec(np.array([entering]), np.ones(1))), 1.0
        )
        schur_complement = np.sum(matvec(np.append(passive, entering), update) ** 2)
        if schur_complement < 1e-10:
            break
        passive, coeffs = np.append(passive, entering), np.append(coeffs, 0.0)
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            update, update / schur_complement
        )

        while (
            unconstrained := coeffs
            + solve_least_squares(target - matvec(passive, coeffs))
        ).min() < 0:
            negative = np.flatnonzero(unconstrained < 0)
            steps = coeffs[negative] / (coeffs - unconstrained)[negative]
            leaving = negative[steps.argmin()]
            coeffs, passive = np.delete(
                coeffs + steps.min() * (unconstrained - coeffs), leaving
            ), np.delete(passive, leaving)
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
        coeffs = unconstrained
    return dict(zip(passive.tolist(), coeffs.tolist()))
