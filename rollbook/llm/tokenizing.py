"""Tokenize documents and split the token ids into chunks that fit a context window."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rollbook.functions.text import null_as_empty
from rollbook.llm.batches import (
    cache_per_worker,
    concat_ranges,
    release_memory,
    split_batch_by_size,
)
from rollbook.session import register_module_by_value

register_module_by_value(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
# Bound worker memory by limiting the word cache and the amount of text processed at once.
MAX_CACHE_BYTES = 16 << 20
BYTES_PER_BATCH = 6 << 20
_BYTES_PER_CALL = 2048
_WORDS_PER_COPY = 1 << 16
# Used to detect how a tokenizer handles whitespace, case and punctuation.
_PROBE_TEXT = " It'S  two\tWords,\r\n\n\vor e.g.., 3.\f! "
# Lowercase ASCII and Latin-1 letters.
_LOWERCASE_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.islower()
)


def default_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """Return the path of a standard tokenizer file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A caching tokenizer, built from the contents of a tokenizer JSON file.

    A tokenizer that drops whitespace encodes each word independently, so each word is encoded once and its token
    ids are cached for the lifetime of the worker. If the tokenizer is also case-insensitive and splits off
    punctuation, "Word," and "word" share a cache entry.
    """

    def __init__(self, tokenizer_json: str, remembered_bytes: int = MAX_CACHE_BYTES):
        self._definition = tokenizer_json
        self._capacity = remembered_bytes
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        return self._encode_text(_PROBE_TEXT) == [
            token for word in _PROBE_TEXT.split() for token in self._encode_text(word)
        ]

    @cached_property
    def _ignores_respelling(self) -> bool:
        return self._encode_text(_PROBE_TEXT) == self._encode_text(
            self._respelled(pa.array([_PROBE_TEXT]))[0].as_py()
        )

    @cached_property
    def _bare_model(self) -> tuple[Tokenizer, np.ndarray] | None:
        """The tokenizer without normalization or splitting, and a mask of its end-of-word token ids.

        None if this fast path is unsafe for plain words (those made only of lowercase letters).
        """
        bare = Tokenizer(self._tokenizer.model)
        bare.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        suffix = getattr(bare.model, "end_of_word_suffix", None)
        has_added_words = any(
            token.content.isalpha()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if (
            not suffix
            or has_added_words
            or bare.encode(_LOWERCASE_LETTERS).ids
            != self._encode_text(_LOWERCASE_LETTERS)
        ):
            return None
        return bare, np.array(
            [
                (bare.id_to_token(i) or "").endswith(suffix)
                for i in range(bare.get_vocab_size())
            ]
        )

    def _respelled(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII and split off periods and commas, skipping texts that may contain a special token."""
        lowercased = pc.ascii_lower(texts)
        normalized = pc.replace_substring_regex(lowercased, "([a-z])([.,])", r"\1 \2")
        for token in self._tokenizer.get_added_tokens_decoder().values():
            may_contain_token = pc.match_substring_regex(
                lowercased, re.escape(token.content.lower())
            )
            normalized = pc.if_else(may_contain_token, texts, normalized)
        return normalized

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if not self._drops_white_space:
            encoded = [
                np.array(self._encode_text(text), np.uint32)
                for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), np.cumsum([len(ids) for ids in encoded])

        texts = texts.cast(pa.string())
        words = pc.ascii_split_whitespace(
            self._respelled(texts) if self._ignores_respelling else texts
        )
        cache_indices = self._word_numbers(words.flatten())
        lengths = np.diff(self._bounds).astype(np.int32)
        chunks = np.split(
            cache_indices, range(_WORDS_PER_COPY, len(cache_indices), _WORDS_PER_COPY)
        )
        ids = np.concatenate(
            [
                self._ids[concat_ranges(self._bounds[chunk], lengths[chunk])]
                for chunk in chunks
            ]
        )
        ends = np.r_[0, np.cumsum(lengths[cache_indices])][words.offsets.to_numpy()[1:]]
        self._forget_latest()
        return ids, ends

    def _word_numbers(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        dict_array = words.dictionary_encode()
        # Look up the cached words in the batch, rather than the reverse, to keep the hash table small.
        positions = pc.index_in(self._words, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1, np.int32)
        cache_indices[positions.drop_null()] = np.flatnonzero(positions.is_valid())
        misses = np.flatnonzero(cache_indices < 0)
        letters_only = pc.match_substring_regex(
            dict_array.dictionary.take(misses), f"^[{_LOWERCASE_LETTERS}]+$"
        )
        is_plain = letters_only.to_numpy(zero_copy_only=False) & bool(self._bare_model)
        for indices, encode in (
            (misses[is_plain], self._encode_plain_words),
            (misses[~is_plain], self._encode_words),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._learn(dict_array.dictionary.take(indices), encode)
        return cache_indices[dict_array.indices]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32), np.searchsorted(
            encoding.word_ids, np.arange(len(words)), "right"
        )

    def _encode_plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        bare, is_word_end = self._bare_model
        ids = np.array(
            bare.encode_batch_fast([words], is_pretokenized=True)[0].ids, np.uint32
        )
        return ids, np.flatnonzero(is_word_end[ids]) + 1

    def _learn(
        self,
        words: pa.Array,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ) -> None:
        ids, bounds = [self._ids], [self._bounds]
        for batch in split_batch_by_size(
            words, pc.binary_length(words).to_numpy(), _BYTES_PER_CALL
        ):
            batch_ids, ends = encode(batch.to_pylist())
            ids.append(batch_ids)
            bounds.append(bounds[-1][-1] + ends)
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(bounds)

    def _forget_latest(self) -> None:
        """Trim the cache to capacity, evicting the newest entries because common words tend to appear early."""
        keep_count = np.searchsorted(
            np.cumsum(pc.binary_length(self._words).to_numpy()), self._capacity
        )
        self._words, self._bounds = (
            self._words[:keep_count],
            self._bounds[: keep_count + 1],
        )
        self._ids = self._ids[: self._bounds[-1]]


def tokenize_and_chunk(
    docs: DataFrame,
    window: int,
    tokenizer_path: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of ``window`` tokens plus a remainder.

    Returns ``doc_id``, ``doc_tokens``, and each chunk's ``start``, ``length`` and ``ids``. The ids are packed as
    little-endian unsigned integers of ``id_bytes`` bytes. A null or empty text produces only ``end_id``. Each row is
    a separate document, even if its id is null or duplicated. The tokenizer file is read once and sent to the
    executors.
    """
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    encoder = cache_per_worker(docs.sparkSession, Encoder, tokenizer_json)
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(null_as_empty("text")).alias("text"),
    )
    schema = "doc_id bigint, doc_tokens bigint, start bigint, length bigint, ids binary"
    return texts.mapInArrow(
        partial(_chunk_batches, encoder, window, end_id, np.dtype(f"<u{id_bytes}")),
        schema,
    )


def _chunk_batches(
    encoder: Callable[[], Encoder],
    window: int,
    end_id: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in split_batch_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), BYTES_PER_BATCH
        ):
            ids, ends = encoder().encode(docs["text"])
            if ids.max(initial=end_id) > np.iinfo(id_type).max:
                raise ValueError(
                    f"this tokenizer's ids do not fit in {id_type.itemsize} bytes"
                )
            ids = np.insert(ids, ends, end_id).astype(id_type, copy=False)
            doc_tokens = np.diff(ends, prepend=0) + 1
            chunk_counts = -(-doc_tokens // window)
            doc_idx = np.repeat(np.arange(len(docs)), chunk_counts)
            start = concat_ranges(0, chunk_counts) * window
            length = np.minimum(doc_tokens[doc_idx] - start, window)
            offsets = np.r_[0, np.cumsum(length) * ids.itemsize]
            packed = pa.Array.from_buffers(
                pa.large_binary(),
                len(doc_idx),
                [None, *map(pa.py_buffer, (offsets, ids))],
            )
            yield pa.record_batch(
                [
                    docs["doc_id"].take(doc_idx),
                    doc_tokens[doc_idx],
                    start,
                    length,
                    packed.cast(pa.binary()),
                ],
                names=["doc_id", "doc_tokens", "start", "length", "ids"],
            )
    release_memory()
