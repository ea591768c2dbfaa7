"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer ID (its ``name``).
Adjacent IDs are then paired and assigned new IDs in the same way, level by level, until one ID is left per document.
IDs come from comparing content, so two documents get the same final ID if and only if their texts are equal.
Hashes only determine which task sorts a value.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.text import null_as_empty
from rollbook.llm.corpus import (
    document_key,
    filter_documents_by_key,
    read_documents,
    unpack_row,
)
from rollbook.llm.expressions import let
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import union_by_name
from rollbook.storage.workspace import materialize, settle

BLOCK_BYTES = 4096
# Values are sorted in a fixed number of independent slices (hash buckets), so IDs do not depend on cluster size.
SLICES = 1 << 20
# Skewed values are salted across one additional slice per this many occurrences.
OCCURRENCES_PER_SLICE = 500
MAX_LEVELS = 32


def normalised_text() -> Column:
    """Return the text with A-Z lowercased and all other characters unchanged."""
    text = null_as_empty("text")
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def compute_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per ``key``, with a content ID (``identity``) shared only by equal normalised texts."""
    level_ids = _assign_value_ids(_blocks(docs, block_bytes))
    max_blocks = level_ids.agg(F.max("width")).first()[0] or 1
    root_ids = []
    for level in range((max_blocks - 1).bit_length() + 1):
        if level:
            level_ids = _assign_value_ids(
                _pair_adjacent_ids(level_ids.where(F.col("width") > 1))
            )
        content_id = (F.col("name") * MAX_LEVELS + level).alias("identity")
        root_ids.append(level_ids.where(F.col("width") == 1).select("key", content_id))
    return (
        union_by_name(root_ids).groupBy("key").agg(F.min("identity").alias("identity"))
    )


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into blocks with ``value``, ``position`` and block count ``width``. Empty text gives one empty block."""

    def split_blocks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(block_bytes)
        )
        return F.transform(starts, lambda start: F.substring(data, start, block_bytes))

    num_blocks = F.greatest(
        F.ceil(F.octet_length(null_as_empty("text")) / block_bytes), F.lit(1)
    )
    texts = docs.select(document_key(), num_blocks.alias("width"), "text")
    blocks = F.posexplode_outer(
        let(normalised_text().cast("binary"), split_blocks)
    ).alias("position", "value")
    return texts.select("key", "width", blocks)


def _pair_adjacent_ids(level_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs to form the next level's values. If the count is odd, the last ID is paired with null."""
    is_left = F.col("position") % 2 == 0
    left, right = (F.max(F.when(side, F.col("name"))) for side in (is_left, ~is_left))
    pair = F.struct(left.alias("left"), right.alias("right"))
    return level_ids.groupBy(
        "key",
        F.ceil(F.col("width") / 2).alias("width"),
        F.shiftright("position", 1).alias("position"),
    ).agg(pair.alias("value"))


def _assign_value_ids(rows: DataFrame) -> DataFrame:
    """Replace each ``value`` with an ID (``name``) encoding its slice and rank within it. Values are shuffled only once.

    Skewed values are salted, so they get a different ID in each of several slices. Only one representative per
    slice is shuffled again to find the minimum of those IDs, which then replaces the others.
    """
    hashed = rows.withColumn("route", F.xxhash64("value"))
    salt_counts = hashed.groupBy("route").agg(
        F.ceil(F.count("*") / OCCURRENCES_PER_SLICE).alias("salts")
    )
    hot_keys = materialize(salt_counts.where(F.col("salts") > 1))
    # Duplicate rows differ only in their source partition ID, which is stable across task retries.
    salted = hashed.withColumn(
        "draw", F.xxhash64("key", "position", F.spark_partition_id())
    )
    slice_id = F.pmod(F.xxhash64("route", F.pmod("draw", "salts")), SLICES)
    sliced = (
        salted.join(hot_keys, "route", "left")
        .withColumn("slice", slice_id)
        .drop("draw")
    )

    slice_window = Window.partitionBy("slice").orderBy("value")
    is_representative = F.isnotnull("salts") & (
        F.row_number().over(slice_window) == F.rank().over(slice_window)
    )
    value_id = F.dense_rank().over(slice_window).cast("bigint") * SLICES + F.col(
        "slice"
    )
    ranked = sliced.withColumns(
        {"name": value_id, "delegate": F.when(is_representative, F.col("value"))}
    )
    with_ids = settle(ranked.drop("route", "salts", "slice", "value"))
    if hot_keys.isEmpty():
        return with_ids.drop("delegate")

    representatives = with_ids.where(F.isnotnull("delegate")).select("delegate", "name")
    min_ids = representatives.groupBy("delegate").agg(F.min("name").alias("least"))
    id_mapping = materialize(
        lookup_join(representatives, min_ids, ["delegate"]).drop("delegate")
    )
    return (
        with_ids.join(id_mapping, "name", "left")
        .withColumn("name", F.coalesce("least", "name"))
        .drop("delegate", "least")
    )


def find_exact_duplicates(
    docs: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    columns: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return the given ``columns``, followed by ``keep_id``, ``group_size`` and ``kept``, for each row of ``docs``.

    Texts are duplicates if they match after lowercasing A-Z; null is treated as empty. The row with the largest
    ID in each group is kept, with null IDs sorting lowest. Identical rows all count towards the group size, and
    only one of them is kept. Texts may have any length. Empty input produces an empty result.
    """
    rows = docs.select(document_key(), F.struct(*columns).alias("row"))
    with_content_ids = lookup_join(
        rows, compute_content_ids(docs, block_bytes), ["key"]
    )
    # Materialize so that both downstream branches see the same serial numbers on duplicate rows.
    numbered = materialize(
        with_content_ids.withColumn("serial", F.monotonically_increasing_id())
    )
    precedence = F.struct("key.doc_id", "key.variant", "serial")
    groups = numbered.groupBy("identity").agg(
        F.max(precedence).alias("keeper"), F.count("*").alias("group_size")
    )
    dedup_cols = {
        "keep_id": F.col("keeper.doc_id"),
        "kept": precedence == F.col("keeper"),
    }
    return unpack_row(
        lookup_join(numbered, groups, ["identity"]).withColumns(dedup_cols),
        "keep_id",
        "group_size",
        "kept",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``find_exact_duplicates`` keeps with all their columns."""
    content_ids = compute_content_ids(docs, block_bytes)
    return filter_documents_by_key(
        docs, content_ids.groupBy("identity").agg(F.max("key").alias("key"))
    )


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document with the ID kept from its duplicate group and the SHA-256 of its normalised text."""
    report_cols = ["doc_id", F.sha2(normalised_text(), 256).alias("text_sha256")]
    duplicates = find_exact_duplicates(
        read_documents(spark, data_dir), columns=report_cols
    )
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
