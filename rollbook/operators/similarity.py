"""Similarity joins that find near-duplicate texts without an all-pairs comparison.

Both joins deduplicate the texts first and compare only those that share a signature. Skewed signatures
are tiled across tasks; nothing is capped or dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.columns import with_column_evaluated_once
from rollbook.operators.joins import lookup_join, tiled_join
from rollbook.session import register_module_by_value, get_task_count
from rollbook.storage.workspace import materialize, with_size_stats

register_module_by_value(__name__)

_HASHES_PER_BAND = 5
_MISS_RATE_AT_THRESHOLD = 0.005
_BITMAP_WORDS = 4
_HASH_SEED = 20250901


def find_trigram_similar_pairs(
    df: DataFrame,
    scope: Sequence[str],
    id_column: str,
    text_column: str,
    threshold: float,
) -> DataFrame:
    """Find row pairs within a scope whose character trigram sets have a Jaccard similarity of at least ``threshold``.

    Returns the scope columns, ``id_a`` < ``id_b``, and the exact ``similarity``. Candidates come from MinHash
    banding (Broder, 1997), with enough bands for 99.5% recall at the threshold and higher recall above it.
    Exact duplicates are always found. Texts shorter than three characters are ignored.
    """
    members = _materialize_members(
        df.where(F.length(text_column) >= 3), scope, id_column, text_column
    )
    num_bands = _compute_num_bands(threshold)
    sketch_udf = F.arrow_udf(
        lambda batch: _compute_minhash_sketches(num_bands, batch),
        "struct<bands array<bigint>, bitmap array<bigint>>",
    )
    texts = materialize(
        _deduplicate_texts(members, scope).withColumn("sketch", sketch_udf("text"))
    )

    signatures = texts.withColumn("band", F.explode("sketch.bands")).select(
        "text_key", _signature(scope, "band")
    )
    features = texts.select(
        *scope,
        "text_key",
        "text",
        "sketch.bitmap",
        (F.length("text") - 2).alias("trigrams"),
    )
    shared_signatures = _find_shared_signatures(signatures, features, F.count("*") > 1)
    pairs = _join_on_signature(
        shared_signatures, shared_signatures, scope, ["text", "bitmap", "trigrams"]
    )
    filtered_pairs = pairs.where(
        _passes_bitmap_filter(threshold) & (F.col("text_a") < F.col("text_b"))
    )
    candidates = filtered_pairs.select(*scope, "text_a", "text_b").distinct()
    # Candidates are small in bytes but expensive to score, so set the partition count explicitly.
    candidates = candidates.repartition(
        get_task_count(df.sparkSession), "text_a", "text_b"
    )

    set_a, set_b = (
        F.array_distinct(_extract_trigrams(column)) for column in ("text_a", "text_b")
    )
    overlap = F.size(F.array_intersect(set_a, set_b))
    scored = with_column_evaluated_once(
        candidates, "similarity", overlap / (F.size(set_a) + F.size(set_b) - overlap)
    )
    matches = scored.where(F.col("similarity") >= threshold)
    return _expand_to_row_pairs(
        matches.union(_pair_duplicate_texts(texts, scope, F.lit(1.0))), members, scope
    )


def find_edit_distance_pairs(
    df: DataFrame,
    scope: Sequence[str],
    id_column: str,
    text_column: str,
    max_edits: int,
) -> DataFrame:
    """Find all row pairs within a scope whose texts have a Levenshtein distance of at most ``max_edits``.

    Returns the scope columns, ``id_a`` < ``id_b``, and ``edits``. If the shorter text is split into
    ``max_edits + 1`` segments, at least one appears unchanged at nearly the same position in the longer text
    (Li et al., "Pass-Join", 2011). Joining on segments therefore has no false negatives.
    """
    members = _materialize_members(df, scope, id_column, text_column)
    texts = materialize(_deduplicate_texts(members, scope))
    segments = range(max_edits + 1)
    # Segment k only needs probing where at most k edits precede it and at most max_edits - k follow it.
    probes = [
        (length_diff, segment, shift)
        for length_diff in segments
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    signatures = _build_segment_signatures(texts, scope, probes, len(segments))
    shared_signatures = _find_shared_signatures(
        signatures, texts, F.some("is_own") & (F.count("*") > 1)
    )
    candidates = _join_on_signature(
        shared_signatures.where("is_own"), shared_signatures, scope, ["text"]
    )
    matches = (
        candidates.where(
            (F.length("text_a") < F.length("text_b"))
            | (F.col("text_a") < F.col("text_b"))
        )
        .select(
            *scope,
            "text_a",
            "text_b",
            F.levenshtein("text_a", "text_b", max_edits).alias("edits"),
        )
        .where(F.col("edits") > 0)
        .distinct()
    )
    return _expand_to_row_pairs(
        matches.union(_pair_duplicate_texts(texts, scope, F.lit(0))), members, scope
    )


def _materialize_members(
    df: DataFrame, scope: Sequence[str], id_column: str, text_column: str
) -> DataFrame:
    return materialize(
        df.select(
            *scope, F.col(id_column).alias("id"), F.col(text_column).alias("text")
        )
    )


def _deduplicate_texts(members: DataFrame, scope: Sequence[str]) -> DataFrame:
    return members.groupBy(*scope, "text").agg(
        F.count("*").alias("copies"), F.xxhash64(*scope, "text").alias("text_key")
    )


def _signature(scope: Sequence[str], *parts: Column | str) -> Column:
    return F.xxhash64(*scope, *parts).alias("signature")


def _find_shared_signatures(
    signatures: DataFrame, texts: DataFrame, is_shared: Column
) -> DataFrame:
    """Return the signatures that can produce a candidate pair, joined to their texts.

    Most signatures belong to a single text, so they are filtered out as bare hashes before the texts are joined.
    """
    shared = (
        signatures.groupBy("signature")
        .agg(is_shared.alias("is_shared"))
        .where("is_shared")
    )
    return materialize(
        lookup_join(
            signatures, with_size_stats(shared), ["signature"], "left_semi"
        ).join(texts, "text_key")
    )


def _join_on_signature(
    df_a: DataFrame, df_b: DataFrame, scope: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pair the texts that share a signature, suffixing their ``columns`` with ``_a`` and ``_b``."""
    join_keys = [*scope, "signature"]
    left, right = (
        df.select(
            *join_keys, *(F.col(column).alias(f"{column}_{side}") for column in columns)
        )
        for df, side in ((df_a, "a"), (df_b, "b"))
    )
    return tiled_join(left, right, join_keys, F.col("text_a"), F.col("text_b"))


def _passes_bitmap_filter(threshold: float) -> Column:
    """Return a cheap prefilter that never rejects a pair at or above the threshold.

    Each bit that differs between two bitmaps implies a trigram found in only one text (Sandes et al., "Bitmap
    Filter", 2020). This prunes spurious candidates inside the join, before they are shuffled or compared in full.
    """
    xor_words = (
        F.col("bitmap_a")[word].bitwiseXOR(F.col("bitmap_b")[word])
        for word in range(_BITMAP_WORDS)
    )
    max_symmetric_diff = (F.col("trigrams_a") + F.col("trigrams_b")) * (
        (1 - threshold) / (1 + threshold)
    )
    return sum(map(F.bit_count, xor_words)) <= F.ceil(max_symmetric_diff)


def _pair_duplicate_texts(
    texts: DataFrame, scope: Sequence[str], score: Column
) -> DataFrame:
    """Return a self-pair for each text that occurs in more than one row."""
    return texts.where(F.col("copies") > 1).select(*scope, "text", "text", score)


def _expand_to_row_pairs(
    text_pairs: DataFrame, members: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Expand text pairs into the id pairs of the rows that contain those texts."""

    def alias_members(side: str) -> DataFrame:
        return members.withColumnsRenamed({"id": f"id_{side}", "text": f"text_{side}"})

    with_id_a = materialize(text_pairs.join(alias_members("a"), [*scope, "text_a"]))
    pairs = tiled_join(
        with_id_a, alias_members("b"), [*scope, "text_b"], F.col("id_a"), F.col("id_b")
    )
    unique_pairs = pairs.where(
        (F.col("text_a") != F.col("text_b")) | (F.col("id_a") < F.col("id_b"))
    )
    ordered = unique_pairs.withColumns(
        {"id_a": F.least("id_a", "id_b"), "id_b": F.greatest("id_a", "id_b")}
    )
    return ordered.drop("text_a", "text_b")


def _build_segment_signatures(
    texts: DataFrame,
    scope: Sequence[str],
    probes: list[tuple[int, int, int]],
    num_segments: int,
) -> DataFrame:
    """Hash a substring per (surplus, segment, shift): that segment of a text ``surplus`` shorter, offset by ``shift``.

    ``is_own`` marks the segments of the text's own segmentation.
    """
    length_diff = F.col("surplus")
    segment = F.col("segment")
    shift = F.col("shift")
    length = F.length("text") - length_diff
    start = (length * segment / num_segments).cast("int")
    end = (length * (segment + 1) / num_segments).cast("int")
    signature = _signature(
        scope, length, segment, F.substr("text", start + shift + 1, end - start)
    )
    probe_columns = F.inline(F.expr(f"array({', '.join(map(str, probes))})")).alias(
        "surplus", "segment", "shift"
    )
    in_bounds = texts.select("*", probe_columns).where(
        (length >= 0) & (start + shift >= 0)
    )
    return in_bounds.select(
        "text_key", signature, ((length_diff == 0) & (shift == 0)).alias("is_own")
    )


def _extract_trigrams(text_column: str) -> Column:
    # Each match consumes one character and captures three by lookahead, so the cost stays linear in text length.
    return F.regexp_extract_all(text_column, F.lit("(?s)(?=(...))."), 1)


def _compute_num_bands(threshold: float) -> int:
    if not 0 < threshold < 1:
        raise ValueError("the similarity threshold must lie between 0 and 1")
    return int(
        np.ceil(
            np.log(_MISS_RATE_AT_THRESHOLD) / np.log1p(-(threshold**_HASHES_PER_BAND))
        )
    )


def _compute_minhash_sketches(num_bands: int, texts: pa.Array) -> pa.Array:
    """Compute one MinHash key per band and a bitmap from each text's trigrams."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        "".join(strings).encode("utf-32-le"), dtype=np.uint32
    ).astype(np.uint64)
    counts = np.array([len(string) - 2 for string in strings], dtype=np.int64)
    starts = np.cumsum(counts) - counts
    positions = np.arange(counts.sum()) + 2 * np.repeat(np.arange(len(strings)), counts)
    trigrams = _splitmix64(
        code_points[positions] << 42
        | code_points[positions + 1] << 21
        | code_points[positions + 2]
    )

    multipliers = np.random.default_rng(_HASH_SEED).integers(
        2**64, size=(num_bands, _HASHES_PER_BAND), dtype=np.uint64
    )
    keys = np.zeros((num_bands, len(strings)), dtype=np.uint64)
    for band, band_multipliers in enumerate(multipliers | np.uint64(1)):
        for multiplier in band_multipliers:
            keys[band] = _splitmix64(
                keys[band] ^ np.minimum.reduceat(trigrams * multiplier, starts)
            )

    bits = np.uint64(1) << trigrams % 64
    word_indices = trigrams // 64 % _BITMAP_WORDS
    bitmaps = np.array(
        [
            np.bitwise_or.reduceat(bits * (word_indices == word), starts)
            for word in range(_BITMAP_WORDS)
        ]
    )
    return pa.StructArray.from_arrays(
        [_columns_to_list_array(keys), _columns_to_list_array(bitmaps)],
        ["bands", "bitmap"],
    )


def _columns_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel().view(np.int64))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which diffuses every input bit across the 64-bit word."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
