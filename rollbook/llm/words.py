"""Dictionary-encode the words in a batch of texts and hash their n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rollbook.llm.batches import concat_ranges
from rollbook.session import register_module_by_value

register_module_by_value(__name__)

# An odd number near 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each output bit depends on many input bits."""
    mixed = values.view(np.uint64) * _HASH_MULTIPLIER
    mixed ^= mixed >> 32
    return mixed


def compute_ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` words starting at each position. N-grams at the end are truncated."""
    ngram_hashes = hashes.copy()
    for offset in range(1, length):
        ngram_hashes[:-offset] = mix64(ngram_hashes[:-offset]) + hashes[offset:]
    return ngram_hashes


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    ``numbers`` holds indices into ``vocabulary``. Text ``i`` starts at ``bounds[i]``.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split binary texts on ASCII whitespace and lowercase ASCII letters."""
        # A cast slice still shares its parent's buffer, which ``ascii_lower`` misreads. Copy it to start at offset 0.
        copied = pa.concat_arrays([texts.cast(pa.large_binary())])
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(copied.view(pa.large_string()))
        )
        words = word_lists.flatten().view(pa.large_binary())
        is_word = pc.binary_length(words).to_numpy() > 0
        dict_array = words.dictionary_encode()
        bounds = np.r_[0, np.cumsum(is_word)][word_lists.offsets.to_numpy()]
        return cls(
            dict_array.dictionary, dict_array.indices.to_numpy()[is_word], bounds
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike vocabulary indices, hashes are stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )[self.numbers]

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def equal_to(self, word: bytes) -> np.ndarray:
        return self.numbers == self.vocabulary.index(word).as_py()

    def spelled(
        self, starts: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> pa.Array:
        """Decode the given word ranges to text, joining words with single spaces."""
        words = self.vocabulary.take(self.numbers[concat_ranges(starts, lengths)])
        ngrams = pa.LargeListArray.from_arrays(np.r_[0, np.cumsum(lengths)], words)
        return pc.binary_join(ngrams, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        )
