"""Pack tokenized documents into training sequences with little padding.

Documents are first split into chunks no longer than the context window. A least-squares fit to the histogram of chunk
lengths yields packing patterns, and each chunk is assigned to a sequence by its row number within its size bucket.
Leftover chunks that no pattern packs efficiently are concatenated and split again at window boundaries.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.corpus import SMALL_BATCHES, read_documents, unpack_row, pack_row
from rollbook.llm.packing_plan import PackingPattern, plan_windows
from rollbook.llm.tokenizing import EOS_TOKEN_ID, tokenize_and_chunk
from rollbook.operators.ordering import number_rows, add_exclusive_prefix_sum
from rollbook.storage.workspace import materialize, with_size_stats, settle

CONTEXT_WINDOW = 4096
# Lengths are rounded up into at most this many buckets, which bounds the size of the histogram and the plan.
MAX_SIZE_BUCKETS = 512
# Minimum fraction of a window that a pattern must fill, estimated from the mean chunk length of each bucket.
MIN_FILL_RATIO = 0.985
# Patterns keep up to this many copies of a document in separate windows.
MAX_SEPARATED_COPIES = 4


def place_pieces(chunks: DataFrame, window: int = CONTEXT_WINDOW) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each chunk.

    Input rows need ``doc_id``, ``start`` and a ``length`` from 1 to ``window``. Sequence ids are zero-based and
    permuted, and the chunks in a sequence are contiguous. A leftover chunk may be split into two rows, each with its
    own start and length and with its token offset within the chunk in ``skipped``. Rows with the same id and start
    are distinguished by a zero-based ``copy_no``, longest document first if ``doc_tokens`` is present.
    """
    materialized, placements = _materialize_and_place(chunks, window)
    part = (
        F.col("row")
        .withField("start", F.col("row.start") + F.col("skipped"))
        .withField("length", F.col("length"))
    )
    placed = materialized.join(placements, "arrival").withColumn("row", part)
    return unpack_row(placed, "sequence_id", "offset", "copy_no", "skipped")


def _materialize_and_place(
    chunks: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks materialized as ``row`` structs and their placements, both with the join key ``arrival``."""
    with SMALL_BATCHES.held(chunks.sparkSession):
        materialized = materialize(
            chunks.select(
                pack_row(chunks), F.monotonically_increasing_id().alias("arrival")
            )
        )
    doc_tokens = F.col(
        "row.doc_tokens" if "doc_tokens" in chunks.columns else "row.length"
    )
    metadata = materialized.select(
        "arrival",
        "row.doc_id",
        "row.start",
        "row.length",
        (-doc_tokens).alias("longest_first"),
    )
    numbered = number_rows(
        metadata, ["doc_id", "start"], ["longest_first", "arrival"], "copy_no"
    )
    return materialized, settle(
        _compute_placements(
            numbered.withColumn("copy_no", F.col("copy_no") - 1), window
        )
    )


def _compute_placements(chunks: DataFrame, window: int) -> DataFrame:
    bucket_width = math.ceil(window / MAX_SIZE_BUCKETS)
    capacity = window // bucket_width
    size = F.least(F.ceil(F.col("length") / bucket_width), F.lit(capacity)).alias(
        "size"
    )
    chunk_hash = F.xxhash64("doc_id", "start", "length").alias("draw")
    bucketed = materialize(
        chunks.select("arrival", "length", "copy_no", size, chunk_hash)
    )

    histogram, token_counts, max_copies = (
        np.zeros(capacity + 1, np.int64),
        np.zeros(capacity + 1, np.int64),
        1,
    )
    for bucket, *totals, last_copy in (
        bucketed.groupBy("size")
        .agg(F.count("*"), F.sum("length"), F.max("copy_no"))
        .collect()
    ):
        (histogram[bucket], token_counts[bucket]), max_copies = totals, max(
            max_copies, last_copy + 1
        )

    def is_usable_pattern(pattern: PackingPattern) -> bool:
        """Check that the pattern meets the minimum fill ratio and keeps copies in separate windows.

        Copies have consecutive row numbers, so they get different windows if the pattern repeats often enough.
        """
        expected_tokens = sum(
            count * token_counts[bucket] / histogram[bucket]
            for bucket, count in pattern.pieces.items()
        )
        separates_copies = max(pattern.pieces.values()) == 1 or pattern.repeats >= min(
            max_copies, MAX_SEPARATED_COPIES
        )
        return expected_tokens >= MIN_FILL_RATIO * window and separates_copies

    patterns = list(filter(is_usable_pattern, plan_windows(histogram)))
    num_planned = sum(pattern.repeats for pattern in patterns)
    quotas = chunks.sparkSession.createDataFrame(
        _build_quota_table(patterns)
    ).withColumnRenamed("size", "for_size")
    in_quota = (F.col("size") == F.col("for_size")) & F.col("turn").between(
        F.col("first"), F.col("last")
    )
    # Safe to broadcast: there are at most a few quotas per size bucket, regardless of the number of chunks.
    assigned = number_rows(bucketed, ["size"], ["draw", "copy_no"], "turn").join(
        F.broadcast(quotas), in_quota, "left"
    )

    sequence_window = Window.partitionBy("sequence").orderBy(F.desc("size"), "turn")
    planned = (
        assigned.where(F.isnotnull("first"))
        .withColumn(
            "sequence",
            F.col("first_sequence")
            + (F.col("turn") - F.col("first")) % F.col("repeats"),
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
        .withColumns({"skipped": F.lit(0), "is_cut": F.lit(False)})
    )
    leftovers = assigned.where(F.isnull("first")).select(
        "arrival", "length", "copy_no", "draw"
    )
    num_sequences = num_planned + math.ceil(
        (leftovers.agg(F.sum("length")).first()[0] or 0) / window
    )
    placed = planned.unionByName(
        _pack_sequentially(leftovers, window, num_planned), allowMissingColumns=True
    )
    sequence_id = _permute_sequence_ids(num_sequences).alias("sequence_id")
    return placed.select(
        "arrival", "length", sequence_id, "offset", "copy_no", "skipped", "is_cut"
    )


def _pack_sequentially(
    leftovers: DataFrame, window: int, first_sequence: int
) -> DataFrame:
    """Concatenate chunks in hash order and split them at window boundaries. Each copy is hashed separately."""
    with_offsets = add_exclusive_prefix_sum(
        leftovers.withColumn("draw", F.xxhash64("draw", "copy_no")),
        ["draw"],
        "length",
        "before",
    )
    spanned_windows = F.expr(
        f"sequence(before div {window}, (before + length - 1) div {window})"
    )
    chunk_start = F.col("before")
    window_start = F.col("window_no") * window
    start = F.greatest(chunk_start, window_start)
    end = F.least(chunk_start + F.col("length"), window_start + window)
    return with_offsets.withColumn("window_no", F.explode(spanned_windows)).withColumns(
        {
            "sequence": first_sequence + F.col("window_no"),
            "offset": start - window_start,
            "skipped": start - chunk_start,
            "length": end - start,
            "is_cut": end - start < F.col("length"),
        }
    )


def _permute_sequence_ids(num_sequences: int) -> Column:
    """Permute ``sequence`` with a golden-ratio stride, which spreads each pattern across the whole id range."""
    stride = round(num_sequences * (math.sqrt(5) - 1) / 2) or 1
    while math.gcd(stride, num_sequences) > 1:
        stride += 1
    return (
        F.col("sequence").cast("decimal(19, 0)") * stride % max(num_sequences, 1)
    ).cast("bigint")


def _build_quota_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Return the row number range (``first`` to ``last``) and target sequences for each pattern and size bucket."""
    quotas = []
    allocated = Counter()
    first_sequence = 0
    for chunk_counts, repeats in patterns:
        for size, count in chunk_counts.items():
            row_range = {
                "first": allocated[size] + 1,
                "last": allocated[size] + count * repeats,
            }
            quotas.append(
                {
                    "size": size,
                    **row_range,
                    "first_sequence": first_sequence,
                    "repeats": repeats,
                }
            )
            allocated[size] = row_range["last"]
        first_sequence += repeats
    columns = ("size", "first", "last", "first_sequence", "repeats")
    return pa.Table.from_pylist(quotas, pa.schema(dict.fromkeys(columns, pa.int64())))


def pack_sequences(
    docs: DataFrame,
    window: int = CONTEXT_WINDOW,
    tokenizer_path: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
    padding_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids`` padded to the window, the unpadded ``tokens`` count, and ``pieces``.

    Token ids are little-endian unsigned integers of ``id_bytes`` bytes. Concatenating the chunks of a ``doc_id`` and
    ``copy_no`` in ``start`` order reconstructs the token ids of one input row, regardless of its length. Edge cases
    are handled as in ``tokenize_and_chunk``, other columns are ignored, and empty input produces no sequences.
    """
    placed = place_pieces(
        tokenize_and_chunk(docs, window, tokenizer_path, eos_token_id, id_bytes), window
    )
    placed = placed.withColumn("ids", _slice_token_ids("ids", id_bytes))
    sorted_chunks = F.sort_array(
        F.collect_list(
            F.struct("offset", "doc_id", "copy_no", "start", "length", "ids")
        )
    )
    sequences = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_chunks.alias("pieces")
    )
    token_ids = F.array_join(F.col("pieces.ids").cast("array<string>"), "").cast(
        "binary"
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            token_ids, id_bytes * window, F.lit(padding_id.to_bytes(id_bytes, "little"))
        ).alias("ids"),
        "tokens",
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def _slice_token_ids(ids_col: str, id_bytes: int = 4) -> Column:
    return F.substring(
        ids_col, id_bytes * F.col("skipped") + 1, id_bytes * F.col("length")
    )


def packing_layout(
    docs: DataFrame, window: int = CONTEXT_WINDOW, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the placement that ``pack_sequences`` gives each chunk, with a CRC-32 of its token ids.

    Token ids are only read back for chunks that are split.
    """
    chunks = tokenize_and_chunk(docs, window, tokenizer_path).withColumn(
        "checksum", F.crc32("ids")
    )
    materialized, placements = _materialize_and_place(chunks, window)

    def build_layout(placement_subset: DataFrame, checksum: Column) -> DataFrame:
        start = (F.col("row.start") + F.col("skipped")).alias("start")
        chunk_cols = (
            "row.doc_id",
            start,
            "length",
            checksum.alias("ids_crc32"),
            "row.doc_tokens",
        )
        return materialized.join(placement_subset, "arrival").select(
            *chunk_cols, "sequence_id", "offset", "copy_no"
        )

    unsplit = build_layout(placements.where("NOT is_cut"), F.col("row.checksum"))
    return unsplit.union(
        build_layout(
            with_size_stats(placements.where("is_cut")),
            F.crc32(_slice_token_ids("row.ids")),
        )
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the placement of every document chunk in 4096-token sequences."""
    return packing_layout(read_documents(spark, data_dir))
