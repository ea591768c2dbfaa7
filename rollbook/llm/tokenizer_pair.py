"""Encode the same bytes with a byte-level tokenizer (A) and a SentencePiece tokenizer (B), and align the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, chain, filterfalse, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rollbook.llm.fragments import ENTRY_DTYPE, group_end_mask
from rollbook.session import register_module_by_value

register_module_by_value(__name__)

# Both tokenizers start a new token at a space not preceded by whitespace, so the words between these boundaries can be
# encoded independently. The lookbehinds cover the UTF-8 encodings of all Unicode whitespace.
WORD_BOUNDARY = re.compile(
    rb" (?<=[^\x00-\x20] )(?<!\xc2[\x85\xa0] )(?<![\xe1-\xe3][\x80\x81\x9a\xa0]. )(?=.)",
    re.DOTALL,
)
# Memory limit for each worker's cache of word alignments.
MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_ENTRY = 130
_WORDS_PER_CALL = 256


def iter_byte_level_vocab(tokenizer: Tokenizer) -> Iterator[bytes]:
    """Yield each token id's bytes. Visible Latin-1 characters map to themselves; other bytes are numbered from U+0100."""
    remapped_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    for token_id in range(tokenizer.get_vocab_size()):
        yield (tokenizer.id_to_token(token_id) or "").translate(byte_decoder).encode(
            "latin-1", errors="replace"
        )


def iter_sentencepiece_vocab(model: SentencePieceProcessor) -> Iterator[bytes]:
    for token_id in range(model.vocab_size()):
        piece = model.id_to_piece(token_id)
        yield (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )


class TokenizerPair:
    """Aligns the tokens of A, loaded from its JSON definition, with those of B, loaded from its serialized model.

    B prepends a space to every text, so one is added for A too. Vocabularies with multi-word tokens are rejected.
    """

    def __init__(
        self, a_definition: str, b_model: bytes, remembered_bytes: int = MAX_CACHE_BYTES
    ):
        self._a = Tokenizer.from_str(a_definition)
        self._b = SentencePieceProcessor(model_proto=b_model)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        token_bytes = list(
            chain(
                *zip_longest(
                    iter_byte_level_vocab(self._a),
                    iter_sentencepiece_vocab(self._b),
                    fillvalue=b"",
                )
            )
        )
        if any(WORD_BOUNDARY.search(token + b".") for token in token_bytes):
            raise ValueError("tokens that span several words cannot be aligned")
        self._spelled = pa.array(token_bytes, pa.large_binary())
        self.lengths = pc.binary_length(self._spelled).to_numpy()
        self._known: dict[bytes, bytes] = {}
        self._room = remembered_bytes

    def tapes(self, texts: Sequence[bytes]) -> list[bytes | None]:
        """Return each text's tape (packed alignment), or None if it is empty or fails to round-trip through a tokenizer."""
        words_by_text = list(map(WORD_BOUNDARY.split, texts))
        new_words = list(
            dict.fromkeys(
                filterfalse(
                    self._known.__contains__, chain.from_iterable(words_by_text)
                )
            )
        )
        new_tapes = self._align_words(new_words) if new_words else []
        self._known.update(zip(new_words, new_tapes))
        tapes_by_text = (
            list(map(self._known.__getitem__, words)) for words in words_by_text
        )
        tapes = [
            b"".join(word_tapes) if all(word_tapes) else None
            for word_tapes in tapes_by_text
        ]

        # Frequent words tend to be cached early, so evict the newest entries when the cache is full.
        required_bytes = sum(
            map(len, chain(new_words, new_tapes))
        ) + _BYTES_PER_ENTRY * len(new_words)
        if required_bytes <= self._room:
            self._room -= required_bytes
        else:
            for _ in new_words:
                self._known.popitem()
        return tapes

    def _align_words(self, words: list[bytes]) -> list[bytes]:
        """Return the tape of each space-prefixed word. It is empty if either tokenizer fails to round-trip the word."""
        texts = [word.decode(errors="replace") for word in words]
        encodings = self._encode_a(texts), self._encode_b(texts)
        expected = pa.array([b" " + word for word in words], pa.large_binary())
        is_lossless = np.logical_and(
            *(pc.equal(self._joined(*encoding), expected) for encoding in encodings)
        )

        tokens = [
            entries[np.repeat(is_lossless, counts)] for entries, counts in encodings
        ]
        ends = [np.cumsum(self.lengths[entries]) for entries in tokens]
        groups = np.searchsorted(
            np.intersect1d(*ends, assume_unique=True), np.concatenate(ends)
        )
        tape = (
            np.concatenate(tokens)[np.argsort(groups, kind="stable")]
            .astype(ENTRY_DTYPE)
            .tobytes()
        )
        bounds = (
            np.cumsum(sum(counts for _, counts in encodings) * is_lossless)
            * ENTRY_DTYPE.itemsize
        ).tolist()
        return [tape[start:end] for start, end in zip([0, *bounds], bounds)]

    def _encode_a(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with A, returning the flattened tape entries and the token count per word."""
        ids, counts = [], []
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._a.encode(
                [" " + word for word in batch],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return 2 * np.array(ids, int), np.concatenate(counts)

    def _encode_b(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._b.encode(words, num_threads=1)
        return 2 * np.fromiter(chain.from_iterable(encoded), int) + 1, np.fromiter(
            map(len, encoded), int
        )

    def _joined(self, tokens: np.ndarray, counts: np.ndarray) -> pa.Array:
        per_word = pa.LargeListArray.from_arrays(
            np.r_[0, np.cumsum(counts)], self._spelled.take(tokens)
        )
        return pc.binary_join(per_word, pa.scalar(b"", pa.large_binary()))

    @cached_property
    def _labels(self) -> pa.Array:
        """Each tape entry's token id plus delimiter, in two forms: within its side of a group, then at that side's end."""
        return pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in range(len(self.lengths) // 2)
                for delimiter in ",|,;"
            ]
        )

    def written(self, tokens: np.ndarray) -> memoryview:
        """Serialize complete groups as ASCII text, such as ``5,6|7;8|9,10``."""
        labels = self._labels.take(2 * tokens + group_end_mask(tokens))
        _, offsets, data = labels.buffers()
        return memoryview(data)[
            : max(np.frombuffer(offsets, np.int32)[len(labels)] - 1, 0)
        ]
