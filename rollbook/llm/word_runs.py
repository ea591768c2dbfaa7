"""Find every repeated word n-gram (run) of a given length, at any position.

An n-gram's anchor is its minimizer: the minimum hash of the shorter n-grams within it (winnowing; Schleimer, Wilkerson
and Aiken, 2003), so equal n-grams have equal anchors. Consecutive n-grams that share an anchor form a segment. A
segment that has occurred before is flagged as a whole, and individual n-grams are compared only where different
segments have the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import rebatch_by_bytes
from rollbook.llm.bloom import Membership, build_bloom_filter
from rollbook.llm.corpus import KEY_TYPE, SMALL_BATCHES, select_keyed_texts
from rollbook.llm.occurrences import (
    POSITION_COLUMNS,
    has_earlier_occurrence,
    distinct_key_indices,
    flag_batch_repeats,
    flag_global_repeats,
)
from rollbook.llm.spans import merge_spans_by_document
from rollbook.llm.words import Words, compute_ngram_hashes, mix64
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import union_by_name
from rollbook.session import (
    parse_byte_size,
    estimate_size_bytes,
    register_module_by_value,
)
from rollbook.storage.workspace import settle

register_module_by_value(__name__)

_BYTES_PER_BATCH = 1 << 20
_HASHED_SCHEMA = f"key {KEY_TYPE}, anchor bigint, digest bigint, start int, end int, is_repeat boolean"
_HASH_COLUMNS = ("anchor", "digest")

type _Batches = Iterator[pa.RecordBatch]


def find_repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """Return byte ranges (``key``, ``start``, ``end``) covering the n-grams of ``length`` words that occurred earlier.

    Text is split by ``Words`` and compared by hash. Each word's range includes its trailing whitespace.
    """
    texts = select_keyed_texts(docs)
    schema = f"{_HASHED_SCHEMA}, is_surplus boolean"
    segments = settle(
        texts.withColumn("offset", F.lit(0)).mapInArrow(
            partial(_hash_segments, length), schema
        )
    )
    shared_segments = settle(_find_shared_segments(segments.where(~F.col("is_repeat"))))

    unresolved = shared_segments.where(F.col("varies") & ~F.col("is_repeat"))
    candidates = settle(
        merge_spans_by_document(unresolved, F.collect_set("anchor").alias("anchors"))
    )
    with SMALL_BATCHES.held(docs.sparkSession):
        ngrams = settle(
            _join_texts(candidates, texts).mapInArrow(
                partial(_hash_candidate_runs, length), _HASHED_SCHEMA
            )
        )
    flagged = union_by_name(
        [segments, shared_segments, flag_global_repeats(ngrams, _HASH_COLUMNS)]
    )
    return settle(flagged.where("is_repeat").select("key", "start", "end"))


def _find_shared_segments(segments: DataFrame) -> DataFrame:
    """Return segments that share an anchor, with ``is_repeat`` and ``varies`` (the anchor has differing segments).

    Surplus segments are salted by digest to limit skew, so a hot anchor receives at most two rows per batch. If
    salting separates a repeat from its original, ``varies`` is set for both and the n-gram comparison catches it.
    """
    salted = segments.withColumn("salt", F.when(F.col("is_surplus"), F.col("digest")))
    # This ordering lets both windows share a single sort.
    ordered_window = Window.partitionBy("anchor", "salt").orderBy(
        "digest", *POSITION_COLUMNS
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    varies = F.isnotnull("salt") | (
        F.min("digest").over(full_window) != F.max("digest").over(full_window)
    )
    is_repeat = has_earlier_occurrence(["anchor", "salt", "digest"])
    return (
        salted.withColumns(
            {"varies": varies, "holders": F.count("*").over(full_window)}
        )
        .where(F.col("varies") | (F.col("holders") > 1))
        .select("key", "anchor", "start", "end", "varies", is_repeat.alias("is_repeat"))
    )


def _join_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each candidate to its ``data`` on ``key``. A bounded Bloom filter keeps other texts out of the shuffle."""
    if estimate_size_bytes(candidates) <= parse_byte_size(
        texts.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    ):
        # A broadcast join shuffles no text, so the filter would only add a second Python worker to each task.
        return lookup_join(texts, candidates, ["key"])

    key_hash = F.xxhash64("key").alias("mark")
    bloom_filter = build_bloom_filter(
        candidates.select(key_hash),
        lambda batch: batch["mark"].to_numpy(),
        candidates.count(),
    )
    filtered_texts = texts.select("*", key_hash).mapInArrow(
        partial(_apply_bloom_filter, bloom_filter), texts.schema
    )
    return lookup_join(filtered_texts, candidates, ["key"])


def _apply_bloom_filter(may_hold: Membership, batches: _Batches) -> _Batches:
    for batch in batches:
        yield batch.drop_columns("mark").filter(may_hold(batch["mark"].to_numpy()))


def _hash_segments(length: int, batches: _Batches) -> _Batches:
    """Hash every segment. Two distinct segments prove an anchor varies, so any more in a batch are marked surplus."""
    deduped = (
        batch.take(distinct_key_indices(batch["key"]))
        for batch in rebatch_by_bytes(batches, "data", _BYTES_PER_BATCH)
    )
    for hashed in _hash_batches(length, True, deduped):
        prior_count = (
            hashed.select(["anchor", "is_repeat"])
            .to_pandas()
            .groupby(["anchor", "is_repeat"])
            .cumcount()
        )
        yield hashed.append_column("is_surplus", pa.array(prior_count >= 2))


def _hash_candidate_runs(length: int, batches: _Batches) -> _Batches:
    """Hash the n-grams within each text's ``spans``, keeping those whose anchor is in ``anchors``.

    A span merged from two segments also covers the n-grams between them, already resolved by their own segments.
    """
    for batch in rebatch_by_bytes(batches, "data", _BYTES_PER_BATCH):
        texts, spans = batch["data"].to_pylist(), batch["spans"].to_pylist()
        rows, starts, ends = zip(
            *(
                (row, *span.values())
                for row in distinct_key_indices(batch["key"])
                for span in spans[row]
            )
        )
        excerpts = [
            texts[row][start:end] for row, start, end in zip(rows, starts, ends)
        ]
        span_batch = pa.record_batch(
            {
                "key": batch["key"].take(list(rows)),
                "data": excerpts,
                "offset": list(starts),
            }
        )
        for hashed in _hash_batches(length, False, [span_batch]):
            yield hashed.filter(pc.is_in(hashed["anchor"], batch["anchors"].flatten()))


def _hash_batches(length: int, as_segments: bool, batches: _Batches) -> _Batches:
    """Hash ordered texts into one row per segment or per n-gram. Each text starts at ``offset`` in its document."""
    anchor_length = length // 3 + 1
    for batch in rebatch_by_bytes(batches, "data", _BYTES_PER_BATCH):
        words = Words.of(batch["data"])
        hashes, text_idx = words.hashes(), words.owners()
        ngram_starts = np.flatnonzero(
            np.arange(len(text_idx)) + length <= words.bounds[1:][text_idx]
        )
        anchors = mix64(compute_ngram_hashes(hashes, anchor_length))
        minimizer_positions = _find_minimizer_positions(
            anchors, length - anchor_length + 1
        )[ngram_starts]
        boundaries = np.flatnonzero(
            np.diff(minimizer_positions if as_segments else ngram_starts, prepend=-1)
        )
        first_idx, last_idx = (
            ngram_starts[boundaries],
            ngram_starts[np.append(boundaries, len(ngram_starts))[1:] - 1] + length - 1,
        )
        digests = (
            xxhash.xxh3_64_intdigest(hashes[a : b + 1])
            for a, b in zip(first_idx.tolist(), last_idx.tolist())
        )
        (starts, ends), offsets = (
            _get_word_byte_ranges(batch["data"], text_idx),
            batch["offset"].to_numpy()[text_idx[first_idx]],
        )
        hashed = pa.record_batch(
            {
                "key": batch["key"].take(text_idx[first_idx]),
                "anchor": anchors[minimizer_positions[boundaries]].view(np.int64),
                "digest": np.fromiter(digests, np.uint64).view(np.int64),
                "start": (offsets + starts[first_idx]).astype(np.int32),
                "end": (offsets + ends[last_idx]).astype(np.int32),
            }
        )
        yield flag_batch_repeats(hashed, _HASH_COLUMNS)


def _find_minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while stride := min(covered, window_size - covered):
        minima[:-stride] = np.minimum(minima[:-stride], minima[stride:])
        covered += stride
    return (minima & 0xFFFFFFFF).view(np.int64)


def _get_word_byte_ranges(
    texts: pa.Array, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word within its text, including trailing whitespace."""
    data = np.frombuffer(b" ".join([b"", *texts.to_pylist()]), np.uint8)
    sizes = pc.binary_length(texts).to_numpy()
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    text_offsets = (np.cumsum(sizes + 1) - sizes - 1)[text_idx]
    return starts - text_offsets, np.minimum(
        np.append(starts, len(data))[1:] - text_offsets, sizes[text_idx]
    )
