"""A run-length compressed Burrows-Wheeler transform (BWT) index over the passages collected by one task.

The index stores a few integers per run of equal symbols in the BWT, and samples the suffix array only at run
boundaries (Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs
Bounded Space", 2020). Matching statistics are derived from those samples as in Boucher et al., "PHONI", 2021.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from rollbook.llm.batches import concat_ranges
from rollbook.session import register_module_by_value

register_module_by_value(__name__)

_SYMBOL_BITS = 9
_SYMBOLS_PER_WORD = 7


class RunLengthIndex:
    """An index over concatenated passages, each followed by a terminator that matches no other symbol.

    Match lengths are exact up to ``reach`` bytes; a longer match is reported as at least that long.
    """

    def __init__(self, passages: Sequence[bytes], reach: int):
        self.lengths = np.array([len(passage) for passage in passages])
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        text = b"\0".join([*passages, bytes(8)])
        remaining = np.repeat(self.lengths, self.lengths + 1) - concat_ranges(
            0, self.lengths + 1
        )
        symbols = np.where(
            remaining > 0,
            np.frombuffer(text, np.uint8, len(remaining)).astype(np.int16) + 1,
            0,
        )
        suffixes = build_suffix_array(symbols, remaining)

        bwt = symbols[suffixes - 1]
        run_starts = np.flatnonzero(np.r_[True, bwt[1:] != bwt[:-1]])
        self.run_symbols = bwt[run_starts]
        self.run_lengths = np.diff(run_starts, append=len(bwt))
        self._first_samples, self._last_samples = (
            suffixes[run_starts],
            suffixes[run_starts + self.run_lengths - 1],
        )

        # LF mapping makes the last row of a run adjacent to the first row of the next run with the same symbol.
        by_symbol = np.argsort(self.run_symbols, kind="stable")
        same_symbol = np.diff(self.run_symbols[by_symbol]) == 0
        prev_runs = by_symbol[:-1][same_symbol]
        next_runs = by_symbol[1:][same_symbol]
        lcp = _common_prefix_lengths(
            text,
            remaining,
            self._last_samples[prev_runs],
            self._first_samples[next_runs],
            reach,
        )
        self._above, self._below = np.full((2, len(run_starts)), -1)
        self._above[next_runs] = self._below[prev_runs] = lcp

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

        This is the larger of a suffix's longest common prefix (LCP) lengths with its two neighbours in sorted order.
        The text is scanned backwards. Within a run a match grows by one symbol, so its end offset is unchanged;
        it resets only at a run boundary, whose text position is given by the suffix array samples.
        """
        terminators = self.starts + self.lengths
        positions = np.arange(terminators[-1] + 1)

        def compute_match_ends(samples: np.ndarray, lcp: np.ndarray) -> np.ndarray:
            ends = np.full_like(positions, len(positions))
            ends[samples - 1] = samples + lcp
            ends[terminators] = terminators
            return np.minimum.accumulate(ends[::-1])[::-1]

        above = compute_match_ends(self._first_samples, self._above)
        below = compute_match_ends(self._last_samples, self._below)
        return np.maximum(above, below) - positions


def build_suffix_array(symbols: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each suffix is limited to its ``remaining`` symbols; the sort is stable."""
    size = len(symbols)
    padded = np.r_[symbols, np.zeros(_SYMBOLS_PER_WORD, symbols.dtype)]
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_WORD):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size] * (remaining > offset)

    suffixes, rank = np.empty((2, size), np.int64)
    rows = tied = np.arange(size)
    depth = _SYMBOLS_PER_WORD
    while len(rows):
        order = np.argsort(keys, kind="stable")
        keys, tied = keys[order], tied[order]
        is_group_start = np.r_[True, keys[1:] != keys[:-1]] | (remaining[tied] < depth)
        group = np.maximum.accumulate(rows * is_group_start)
        rank[tied] = group
        still_tied = np.flatnonzero(~(is_group_start & np.r_[is_group_start[1:], True]))
        rows, tied = rows[still_tied], tied[still_tied]
        keys = group[still_tied] * size + rank[tied + depth]
        depth *= 2
    suffixes[rank] = np.arange(size)
    return suffixes


def _common_prefix_lengths(
    text: bytes, remaining: np.ndarray, left: np.ndarray, right: np.ndarray, reach: int
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing eight bytes at a time until a mismatch or ``reach``."""
    words = np.ndarray(len(remaining), "<u8", text, strides=1)
    limit = np.minimum(remaining[left], remaining[right])
    lcp = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for offset in range(0, reach, 8):
        diff_bits = (
            words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
        )
        lcp[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        active_pairs = active_pairs[
            (diff_bits == 0) & (limit[active_pairs] > offset + 8)
        ]
    return np.minimum(lcp, limit)
