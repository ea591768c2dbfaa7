"""Exact substring deduplication: remove every long repeated string using run-length compressed indexes.

A corpus is too large to index on one machine, so it is partitioned such that identical strings share a bucket:

1. Each window of ``length`` bytes has an anchor (a minimizer), the minimum hash of its shorter substrings (Roberts
   et al., "Reducing storage requirements for biological sequence comparison", 2004). Identical windows have the same
   anchor, and adjacent windows usually do. Counting anchors shuffles only anchors and positions.
2. A repeated anchor uses one of the regions it occurs in as its bucket. The anchors of a duplicated passage select
   the same region, so the passage is shuffled as a unit and its bucket is highly repetitive.
3. Tasks index their buckets, stream the matching statistics, and flag matches that meet the minimum length.

Hashes are only used for partitioning; every match is based on a byte comparison. To handle skew, passages whose
anchors are too frequent for one bucket are reduced to at most two copies each and processed recursively as a small
corpus with longer anchors. Once an anchor is as long as a window, no bucket can be skewed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import rebatch_by_key
from rollbook.llm.corpus import (
    select_keyed_texts,
    read_documents,
    text_bytes,
    unpack_row,
)
from rollbook.llm.expressions import let
from rollbook.llm.run_length_index import RunLengthIndex
from rollbook.llm.spans import remove_spans, merge_spans_by_document
from rollbook.operators.joins import lookup_join, get_tile_partition_count
from rollbook.session import register_module_by_value, repartition_if_small
from rollbook.storage.workspace import settle

register_module_by_value(__name__)

MIN_REPEAT_BYTES = 200
# A bucket holds up to about COPIES_PER_BUCKET versions of a region of REGION_BYTES bytes.
COPIES_PER_BUCKET = 256
REGION_BYTES = 2048
# Small buckets share an index of about this many bytes, which fits in the CPU cache.
INDEX_BYTES = 1 << 15
_WINDOWS_PER_SCAN = 1 << 14
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    copies_per_bucket: int = COPIES_PER_BUCKET,
) -> DataFrame:
    """Return, per ``key``, the byte ``spans`` covered by ``length``-byte substrings that occur more than once."""
    if length < 1:
        raise ValueError("a repeat is at least one byte long")
    anchor_lengths = sorted({min(32, length), length - length // 12, length})
    return _find_repeated_spans(
        select_keyed_texts(docs), length, anchor_lengths, copies_per_bucket
    )


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    copies_per_bucket: int = COPIES_PER_BUCKET,
) -> DataFrame:
    """Add ``removed_spans``, the maximal runs of repeated UTF-8 bytes, and ``kept_bytes``, all other bytes.

    Every occurrence is removed, including the first. Occurrences may overlap or be in the same document, but never
    span documents. Null text is treated as empty, and nothing is removed from texts shorter than ``length``. A
    duplicate row counts as another occurrence of its text, regardless of id. A span boundary can split a character,
    so the result is binary. There is one output row per input row regardless of text length, and none for empty input.
    """
    return unpack_row(
        remove_spans(docs, find_repeats(docs, length, copies_per_bucket)),
        "removed_spans",
        "kept_bytes",
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], copies_per_bucket: int
) -> DataFrame:
    """Return the repeated ``spans`` per ``key``, given rows of ``key`` and ``data``."""
    if not anchor_lengths:
        full_texts = texts.withColumns(
            {"start": F.lit(0), "bucket": F.xxhash64("data")}
        )
        return settle(merge_spans_by_document(_find_long_matches(full_texts, length)))

    passages = settle(
        _find_candidate_passages(texts, length, anchor_lengths[0], copies_per_bucket)
    )
    matches = _find_long_matches(passages.where(F.isnotnull("bucket")), length)
    skewed = passages.where(F.isnull("bucket"))
    if not skewed.isEmpty():
        matches = matches.union(
            _match_skewed_passages(
                skewed, length, anchor_lengths[1:], copies_per_bucket
            )
        )
    return settle(merge_spans_by_document(matches))


def _match_skewed_passages(
    passages: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    copies_per_bucket: int,
) -> DataFrame:
    """Search only the first occurrence of each distinct passage, and mark all other occurrences as fully repeated."""
    first_pos = F.min(F.struct("key", "start")).alias("place")
    distinct = settle(
        passages.groupBy("data").agg(
            first_pos, F.least(F.count("*"), F.lit(2)).cast("int").alias("copies")
        )
    )
    capped = distinct.select(
        F.col("place").alias("key"),
        F.explode(F.array_repeat("data", "copies")).alias("data"),
    )
    matches = _find_repeated_spans(
        repartition_if_small(capped), length, anchor_lengths, copies_per_bucket
    )
    relative_spans = matches.select("key", F.inline("spans"))
    first_spans = relative_spans.select(
        "key.key", *(F.col("key.start") + F.col(bound) for bound in ("start", "end"))
    )

    # Subtract first occurrences by position, so no step uses a frequent passage as its key and becomes skewed.
    signed_counts = passages.select(
        "key", "start", "data", F.lit(1).alias("times")
    ).union(distinct.select("place.*", "data", F.lit(-1)))
    by_position = signed_counts.groupBy(
        "key", "start", (F.col("start") + F.length("data")).alias("end")
    )
    return (
        by_position.agg(F.sum("times").alias("times"))
        .where(F.col("times") > 0)
        .drop("times")
        .union(first_spans)
    )


def _find_candidate_passages(
    texts: DataFrame, length: int, anchor_length: int, copies_per_bucket: int
) -> DataFrame:
    """Return passages (``key``, ``start``, ``data``, ``bucket``) that cover each potentially repeated window once.

    ``bucket`` is null for anchors that are too frequent for one bucket.
    """
    schema = (
        f"key {_key_type(texts)}, anchor bigint, start int, end int, recurs boolean"
    )
    runs = settle(
        texts.mapInArrow(partial(_emit_anchor_runs, length, anchor_length), schema)
    )
    region = F.xxhash64("key", F.floor(F.col("start") / REGION_BYTES))
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(
            F.count("*").alias("total"),
            F.some("recurs").alias("recurs"),
            F.min(region).alias("region"),
        )
        .where((F.col("total") > 1) | F.col("recurs"))
        .select(
            "anchor",
            F.when(F.col("total") <= copies_per_bucket, F.col("region")).alias(
                "bucket"
            ),
        )
    )
    sorted_runs = F.sort_array(F.collect_set(F.struct("start", "end", "bucket")))
    candidates = (
        lookup_join(runs, repeated_anchors, ["anchor"])
        .groupBy("key")
        .agg(sorted_runs.alias("stretches"))
    )
    merged_runs = settle(
        candidates.select(
            "key", _merge_adjacent_runs(F.col("stretches"), length).alias("chains")
        )
    )

    def extract_passage(data: Column, run: Column) -> Column:
        passage_bytes = F.substring(data, run["start"] + 1, run["end"] - run["start"])
        return F.struct(
            run["start"].alias("start"),
            run["bucket"].alias("bucket"),
            passage_bytes.alias("data"),
        )

    passages = let(
        F.col("data"),
        lambda data: F.transform("chains", lambda run: extract_passage(data, run)),
    )
    return texts.join(merged_runs, "key").select("key", F.inline(passages))


def _merge_adjacent_runs(runs: Column, length: int) -> Column:
    """Merge runs that have consecutive windows and the same bucket."""

    def is_boundary(left: Column, right: Column) -> Column:
        can_merge = (left["end"] - length + 1 == right["start"]) & (
            left["bucket"] == right["bucket"]
        )
        return ~F.coalesce(can_merge, F.lit(False))

    first_runs = F.filter(runs, lambda run, i: is_boundary(F.get(runs, i - 1), run))
    last_runs = F.filter(runs, lambda run, i: is_boundary(run, F.get(runs, i + 1)))
    return F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )


def _find_long_matches(passages: DataFrame, length: int) -> DataFrame:
    bucketed = passages.repartition(
        get_tile_partition_count(passages.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    return bucketed.mapInArrow(
        partial(_match_buckets, length),
        f"key {_key_type(passages)}, start int, end int",
    )


def _key_type(df: DataFrame) -> str:
    return df.schema["key"].dataType.simpleString()


def _match_buckets(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for passages in rebatch_by_key(
        batches, "bucket", lambda batch: pc.binary_length(batch["data"]), INDEX_BYTES
    ):
        index = RunLengthIndex(passages["data"].to_pylist(), length)
        is_repeated = index.matching_statistics() >= length
        starts, ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        passage_idx = np.searchsorted(index.starts, starts, "right") - 1
        offsets = (passages["start"].to_numpy() - index.starts)[passage_idx]
        bounds = {"start": starts + offsets, "end": ends + length - 1 + offsets}
        yield pa.record_batch(
            {"key": passages["key"].take(passage_idx)}
            | {name: bound.astype(np.int32) for name, bound in bounds.items()}
        )


def _emit_anchor_runs(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows with the same anchor."""
    for batch in batches:
        runs = [
            (
                row_idx,
                *_find_anchor_runs(
                    data[offset : offset + _WINDOWS_PER_SCAN + length - 1],
                    offset,
                    length,
                    anchor_length,
                ),
            )
            for row_idx, data in enumerate(text.as_py() for text in batch["data"])
            for offset in range(0, len(data) - length + 1, _WINDOWS_PER_SCAN)
        ]
        if runs:
            row_indices, *columns = zip(*runs)
            keys = batch["key"].take(
                np.repeat(row_indices, [len(anchors) for anchors in columns[0]])
            )
            names = ["key", "anchor", "start", "end", "recurs"]
            yield pa.record_batch([keys, *map(np.concatenate, columns)], names=names)


def _find_anchor_runs(
    data: bytes, offset: int, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each run's anchor, start and end, and whether the anchor recurs within the run."""
    hashes = min_hashes = _hash_substrings(data, anchor_length)
    for step in _doubling_steps(1, length - anchor_length + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    same_anchor = min_hashes[1:] == min_hashes[:-1]
    bounds = np.flatnonzero(np.concatenate([[True], ~same_anchor, [True]]))
    # In periodic text, an anchor that leaves the window is replaced by its next occurrence. Such a run can be
    # arbitrarily long, so split it into segments, most of which are duplicates of each other.
    anchor_recurs = np.append(
        same_anchor & (hashes[: len(same_anchor)] == min_hashes[:-1]), False
    )
    if anchor_recurs.any():
        split_points = (
            np.arange(start, end, length) for start, end in pairwise(bounds)
        )
        bounds = np.concatenate([*split_points, bounds[-1:]])
    starts = bounds[:-1]
    positions = (bounds + offset).astype(np.int32)
    return (
        min_hashes[starts].view(np.int64),
        positions[:-1],
        positions[1:] + length - 1,
        np.logical_or.reduceat(anchor_recurs, starts),
    )


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Compute a 64-bit hash of each ``length``-byte substring by combining the hashes of its two overlapping halves."""
    seed_length = min(length, 8)
    words = np.ndarray(len(data) - seed_length + 1, "<u8", data + bytes(8), strides=1)
    hashes = (words << np.uint64(64 - 8 * seed_length)) * _ODD_MULTIPLIER
    for step in _doubling_steps(seed_length, length):
        first_half = hashes[:-step]
        hashes = (
            (first_half ^ (first_half >> np.uint64(29))) * _ODD_MULTIPLIER
        ) + hashes[step:]
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a range from ``width`` to ``target_width``, at most doubling it at each step."""
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed as repeated 200-byte substrings, and the SHA-256 of the rest."""
    num_bytes = F.length(text_bytes()).cast("bigint")
    return remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
