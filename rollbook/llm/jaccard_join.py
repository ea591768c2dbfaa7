"""Exact Jaccard similarity join on word shingles, using R-trees over count vectors.

Identical sets are deduplicated. The distinct sets are then grouped into blocks, because a single tree would have to be
probed by the whole corpus. Similar sets always share one of their rarest shingles (the prefix filter of Chaudhuri,
Ganti and Kaushik, 2006), and sets that share one are assigned to the same anchor's block. Blocks are split into tiles
of bounded size. A tile first receives only count vectors; shingles are loaded for the sets its tree cannot prune.

The join runs in two passes. The first compares each set only with its anchors, which connects a cluster of
near-duplicates in linear time. The second compares sets not yet connected to their block's anchor with the whole
block, so no connection is missed. Listing all pairs instead of components takes a single pass over whole blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import concat_ranges, rebatch_by_bytes, rebatch_by_key
from rollbook.llm.bloom import Membership, build_bloom_filter
from rollbook.llm.corpus import KEY_TYPE, select_keyed_texts, read_documents
from rollbook.llm.count_tree import Tile, count_vector
from rollbook.llm.words import Words, compute_ngram_hashes
from rollbook.operators.graph import connected_components
from rollbook.operators.joins import lookup_join, get_tile_partition_count
from rollbook.session import register_module_by_value
from rollbook.storage.workspace import settle

register_module_by_value(__name__)

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
# Approximate number of shingles on each side of a tile, and the fixed overhead added to each set's size.
SHINGLES_PER_TILE = 750_000
_SHINGLES_PER_SET = 250
# A side that is cheap to replicate is paired with at most this multiple of its weight, to spread skew over all tasks.
_MAX_STRETCH = 32
# Size in bytes of the shingle frequency table, independent of corpus size.
_SLOTS = 1 << 22
_SHINGLES_PER_COUNT_BATCH = 3_000_000
_BYTES_PER_BATCH = 3 << 20
_EDGES_PER_BATCH = 50_000
_TILE_SCHEMA = (
    "tile bigint, node bigint, label bigint, is_probe boolean, is_entry boolean"
)

type _Batches = Iterator[pa.RecordBatch]


def build_shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
    words = Words.of(texts)
    hashes = words.hashes()
    ngram_hashes = compute_ngram_hashes(hashes, length)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start <= length:
            sets.append(compute_ngram_hashes(hashes[start:end], length)[:1])
        else:
            shingles = np.sort(ngram_hashes[start : end - length + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
    return sets


def _shingle_batches(
    length: int, batches: _Batches
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in rebatch_by_bytes(batches, "data", _BYTES_PER_BATCH):
        yield batch, build_shingle_sets(batch["data"], length)


def _count_local_shared_shingles(length: int, batches: _Batches) -> _Batches:
    """Count the shingles shared by distinct sets within each chunk of a few thousand consecutive rows."""

    def count_shared(sets: set[bytes]) -> pa.RecordBatch:
        shingles = np.sort(np.frombuffer(b"".join(sets), np.uint64))
        slots, counts = np.unique(
            shingles[1:][shingles[1:] == shingles[:-1]] % _SLOTS, return_counts=True
        )
        return pa.record_batch({"slot": slots.astype(np.int32), "count": counts})

    buffer: set[bytes] = set()
    for _, sets in _shingle_batches(length, batches):
        buffer.update(shingles.tobytes() for shingles in sets)
        if sum(map(len, buffer)) >= 8 * _SHINGLES_PER_COUNT_BATCH:
            yield count_shared(buffer)
            buffer = set()
    yield count_shared(buffer)


def _estimate_frequency_ranks(texts: DataFrame, length: int) -> np.ndarray:
    """Estimate a shingle frequency rank for each hash slot. The ranks affect performance, not the join result."""
    local_counts = texts.select("data").mapInArrow(
        partial(_count_local_shared_shingles, length), "slot int, count bigint"
    )
    ranks = (
        local_counts.groupBy("slot")
        .agg((2 * F.log2(F.sum("count") + 1)).cast("tinyint"))
        .toArrow()
    )
    table = np.zeros(_SLOTS, np.uint8)
    table[ranks[0].to_numpy()] = ranks[1].to_numpy()
    return table


def _compute_signatures(
    length: int, percent: int, commonness: Broadcast[np.ndarray], batches: _Batches
) -> _Batches:
    """Compute each set's ``digest``, ``size``, count ``vector`` and a ``prefix`` that overlaps every similar set."""

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        rarest_first = np.argsort(
            commonness.value.take(shingles % _SLOTS), kind="stable"
        )
        return shingles[
            rarest_first[: len(shingles) * (100 - percent) // 100 + 1]
        ].view(np.int64)

    for batch, sets in _shingle_batches(length, batches):
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
                ),
                "size": pa.array(map(len, sets), pa.int64()),
                "vector": pa.array(map(count_vector, sets), pa.binary()),
                "prefix": pa.array(
                    [select_prefix(shingles) for shingles in sets], pa.list_(pa.int64())
                ),
            }
        )


def _emit_postings(may_be_shared: Membership, batches: _Batches) -> _Batches:
    for batch in filter(len, batches):
        lengths = pc.list_value_length(batch["prefix"]).to_numpy()
        shingles = batch["prefix"].flatten().to_numpy()
        is_candidate = may_be_shared(shingles)
        nodes = batch.select(["node", "size"]).take(
            np.repeat(np.arange(len(batch)), lengths)[is_candidate]
        )
        postings = nodes.append_column(
            "position", pa.array(concat_ranges(0, lengths)[is_candidate])
        )
        yield postings.append_column("shingle", pa.array(shingles[is_candidate]))


def _build_candidate_blocks(nodes: DataFrame, percent: int) -> DataFrame:
    """Return (``block``, ``node``) rows such that any two similar sets share a block, keyed by its anchor node."""
    # If this is the first shingle a set shares with a similar set, ``reach`` is an upper bound on that set's size. So
    # at the first shared shingle of a similar pair, the smaller set always has reach >= size.
    size = F.col("size")
    reach = F.expr(f"(size - position) * {100 + percent} div {percent} - size")
    by_shingle = nodes.select(
        "size", F.posexplode("prefix").alias("position", "shingle")
    ).groupBy("shingle")
    flagged = by_shingle.agg(
        ((F.count("*") > 1) & F.some(reach >= size)).alias("may_be_first")
    )
    shared_shingles = settle(flagged.where("may_be_first").select("shingle"))
    may_be_shared = build_bloom_filter(
        shared_shingles,
        lambda batch: batch["shingle"].to_numpy(),
        shared_shingles.count(),
    )
    schema = "node bigint, size bigint, position bigint, shingle bigint"
    raw_postings = nodes.select("node", "size", "prefix").mapInArrow(
        partial(_emit_postings, may_be_shared), schema
    )
    postings = settle(raw_postings.withColumn("reach", reach))

    # The anchor is the set with the fewest rarer shingles, which is the most typical in a cluster of near-duplicates.
    anchor_rank = F.shiftleft("position", 32) + F.hash("node")
    posting_stats = postings.groupBy("shingle").agg(
        F.min_by("node", anchor_rank).alias("block"),
        F.count("*").alias("holders"),
        F.min(size).alias("least_size"),
        F.max("reach").alias("most_reach"),
        (F.max(size) <= F.min_by("reach", size)).alias("ends_fit"),
    )
    anchors = settle(
        posting_stats.where(
            (F.col("holders") > 2) | ((F.col("holders") == 2) & F.col("ends_fit"))
        )
    )
    may_match = (F.col("least_size") <= F.col("reach")) & (size <= F.col("most_reach"))
    members = lookup_join(postings, anchors, ["shingle"]).where(
        may_match | (F.col("node") == F.col("block"))
    )
    return settle(members.select("block", "node").distinct())


def _emit_shingle_sets(length: int, batches: _Batches) -> _Batches:
    for batch, sets in _shingle_batches(length, batches):
        yield pa.record_batch(
            {
                "node": batch["node"],
                "size": pa.array(map(len, sets), pa.int64()),
                "shingles": pa.array(
                    [shingles.astype("<u8").tobytes() for shingles in sets], pa.binary()
                ),
            }
        )


def _filter_candidate_texts(may_be_needed: Membership, batches: _Batches) -> _Batches:
    for batch in filter(len, batches):
        yield batch.select(["key", "data"]).filter(
            may_be_needed(batch["mark"].to_numpy())
        )


class _ShingleSets(NamedTuple):
    """The distinct sets. Shingles are larger than their texts, so they are built only for sets being verified."""

    nodes: DataFrame
    texts: DataFrame
    length: int

    def with_stored(self, df: DataFrame, column: str) -> DataFrame:
        return lookup_join(df, self.nodes.select("node", column), ["node"])

    def with_shingles(self, df: DataFrame) -> DataFrame:
        """Add ``size`` and ``shingles``. A Bloom filter drops nearly all unneeded texts before the shuffle."""
        candidates = settle(
            self.nodes.join(df, "node", "left_semi").select("first.key", "node")
        )
        key_hash = F.xxhash64("key").alias("mark")
        may_be_needed = build_bloom_filter(
            candidates.select(key_hash),
            lambda batch: batch["mark"].to_numpy(),
            candidates.count(),
        )
        texts = self.texts.select("*", key_hash).mapInArrow(
            partial(_filter_candidate_texts, may_be_needed),
            f"key {KEY_TYPE}, data binary",
        )
        deduplicated = (
            texts.groupBy("key")
            .agg(F.first("data").alias("data"))
            .join(candidates, "key")
        )
        sets = deduplicated.mapInArrow(
            partial(_emit_shingle_sets, self.length),
            "node bigint, size bigint, shingles binary",
        )
        return lookup_join(df, settle(sets), ["node"])


def _split_into_tiles(members: DataFrame, shingles_per_tile: int) -> DataFrame:
    """Split each block into a grid that covers every probe-entry pair once. Blocks without probes are dropped."""

    def count_splits(side_weight: Column, other_weight: Column) -> Column:
        return F.ceil(
            side_weight / F.least(_MAX_STRETCH * other_weight, F.lit(shingles_per_tile))
        )

    weight = F.col("size") + _SHINGLES_PER_SET
    probe_weight, entry_weight = (
        F.sum(F.when(F.col(role), weight)) for role in ("is_probe", "is_entry")
    )
    grid_shape = count_splits(probe_weight, entry_weight).alias("rows"), count_splits(
        entry_weight, probe_weight
    ).alias("columns")
    grids = members.groupBy("block").agg(*grid_shape).dropna()
    rows = F.col("rows")
    columns = F.col("columns")
    cell = F.col("cell")
    row = F.pmod(F.xxhash64("node"), rows)
    column = F.pmod(F.xxhash64("node"), columns)
    row_cells = F.when(
        F.col("is_probe"), F.sequence(row * columns, (row + 1) * columns - 1)
    )
    column_cells = F.when(
        F.col("is_entry"), F.sequence(column, rows * columns - 1, columns)
    )
    cells = F.array_distinct(
        F.flatten(F.array_compact(F.array(row_cells, column_cells)))
    )
    return (
        lookup_join(members, grids, ["block"])
        .withColumn("cell", F.explode(cells))
        .withColumns(
            {
                "tile": F.xxhash64("block", "cell"),
                "is_probe": F.col("is_probe") & (F.floor(cell / columns) == row),
                "is_entry": F.col("is_entry") & (cell % columns == column),
            }
        )
        .drop("block", "rows", "columns", "cell")
    )


def _iter_tile_batches(
    percent: int, batches: _Batches
) -> Iterator[tuple[pa.RecordBatch, list[tuple[slice, Tile]]]]:
    """Regroup rows sorted by ``tile`` into batches of whole tiles, pairing each tile with its row slice."""
    for rows in rebatch_by_key(
        batches, "tile", lambda batch: batch["size"].to_numpy(), SHINGLES_PER_TILE
    ):
        columns = [
            rows[name].to_numpy(zero_copy_only=False)
            for name in ("size", "label", "is_probe", "is_entry")
        ]
        tile_ids = rows["tile"].to_numpy()
        spans = (
            slice(*bounds)
            for bounds in pairwise(
                [0, *np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1, len(rows)]
            )
        )
        yield rows, [
            (span, Tile(*(column[span] for column in columns), percent))
            for span in spans
        ]


def _prune_candidates(percent: int, batches: _Batches) -> _Batches:
    for rows, tiles in _iter_tile_batches(percent, batches):
        vectors = rows["vector"].to_pylist()
        is_candidate = np.concatenate(
            [tile.survivors(vectors[span]) for span, tile in tiles]
        )
        yield rows.select(["tile", "node", "label", "is_probe", "is_entry"]).filter(
            is_candidate
        )


def _emit_verified_edges(percent: int, find: Callable, batches: _Batches) -> _Batches:
    for rows, tiles in _iter_tile_batches(percent, batches):
        nodes, sets = rows["node"].to_numpy(), rows["shingles"].to_pylist()
        edges = (
            (*nodes[span][pair], overlap)
            for span, tile in tiles
            for *pair, overlap in find(tile, sets[span])
        )
        for edge_batch in batched(edges, _EDGES_PER_BATCH):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T),
                names=["one", "other", "overlap"],
            )


def _join_blocks(
    members: DataFrame,
    sets: _ShingleSets,
    percent: int,
    shingles_per_tile: int,
    find: Callable = Tile.links,
) -> DataFrame:
    """Return edges (``one``, ``other``, ``overlap``) between a block's probes and entries that differ in ``label``."""

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition(
            get_tile_partition_count(df.sparkSession), "tile"
        ).sortWithinPartitions("tile")

    tiled = _split_into_tiles(
        settle(sets.with_stored(members, "size")), shingles_per_tile
    )
    candidates = settle(
        partition_by_tile(sets.with_stored(tiled, "vector")).mapInArrow(
            partial(_prune_candidates, percent), _TILE_SCHEMA
        )
    )
    candidate_sets = partition_by_tile(sets.with_shingles(candidates))
    return settle(
        candidate_sets.mapInArrow(
            partial(_emit_verified_edges, percent, find),
            "one bigint, other bigint, overlap bigint",
        )
    )


def _add_component_labels(
    df: DataFrame, components: DataFrame, node_col: str, label_col: str
) -> DataFrame:
    """Add ``label_col``, the smallest node id in the connected component of ``node_col``."""
    lookup = components.select(F.col("node").alias(node_col), "component")
    return (
        lookup_join(df, lookup, [node_col], "left")
        .withColumn(label_col, F.coalesce("component", node_col))
        .drop("component")
    )


def _find_components(
    blocks: DataFrame, sets: _ShingleSets, percent: int, shingles_per_tile: int
) -> DataFrame:
    is_anchor = F.col("node") == F.col("block")
    first_pass = blocks.withColumns(
        {"label": F.col("node"), "is_probe": ~is_anchor, "is_entry": is_anchor}
    )
    anchor_components = connected_components(
        _join_blocks(first_pass, sets, percent, shingles_per_tile), [], "one", "other"
    )

    merged = _add_component_labels(
        _add_component_labels(blocks, anchor_components, "block", "block").distinct(),
        anchor_components,
        "node",
        "label",
    )
    second_pass = merged.withColumns(
        {"is_probe": F.col("label") != F.col("block"), "is_entry": F.lit(True)}
    )
    edges = (
        _join_blocks(second_pass, sets, percent, shingles_per_tile)
        .drop("overlap")
        .union(anchor_components.select("node", "component"))
    )
    return connected_components(edges, [], "one", "other")


def _prepare_join_inputs(
    docs: DataFrame, shingle_words: int, percent: int, shingles_per_tile: int
) -> tuple[DataFrame, DataFrame, DataFrame, _ShingleSets]:
    """Return the per-row signatures, one node per distinct set, the candidate blocks and the shingle sets."""
    if shingle_words < 1 or percent not in range(1, 101) or shingles_per_tile < 1:
        raise ValueError(
            "a shingle has a word, a tile has a shingle, and the similarity is from 1 to 100 percent"
        )
    texts = select_keyed_texts(docs)
    frequency_ranks = docs.sparkSession.sparkContext.broadcast(
        _estimate_frequency_ranks(texts, shingle_words)
    )
    schema = f"key {KEY_TYPE}, digest binary, size bigint, vector binary, prefix array<bigint>"
    raw_signatures = texts.mapInArrow(
        partial(_compute_signatures, shingle_words, percent, frequency_ranks), schema
    )
    signatures = settle(raw_signatures)
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    by_digest = signatures.where(F.col("size") > 0).groupBy("digest", "size")
    set_columns = (F.first(name).alias(name) for name in ("vector", "prefix"))
    distinct_sets = by_digest.agg(F.min(sort_key).alias("first"), *set_columns)
    nodes = settle(distinct_sets.withColumn("node", F.monotonically_increasing_id()))
    return (
        signatures,
        nodes,
        _build_candidate_blocks(nodes, percent),
        _ShingleSets(nodes, texts, shingle_words),
    )


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    shingles_per_tile: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``key``, shingle set ``size`` and cluster ``leader`` key.

    Texts are lower-cased (A to Z only) and split on ASCII whitespace. A text shorter than one shingle becomes a single
    shingle, and shingles are compared by 64-bit hash. Two documents are connected if their Jaccard similarity is at
    least ``percent`` percent. The leader is the document with the smallest id in the connected component; a document
    with a null id is the leader only if all ids in its component are null.

    Null, empty and blank texts have no shingles and form singleton clusters. Texts are never truncated, duplicate
    rows get the same result, other columns are ignored, and empty input gives empty output.
    """
    signatures, nodes, blocks, sets = _prepare_join_inputs(
        docs, shingle_words, percent, shingles_per_tile
    )
    clustered = _add_component_labels(
        nodes,
        _find_components(blocks, sets, percent, shingles_per_tile),
        "node",
        "group",
    )
    leaders = clustered.groupBy("group").agg(F.min("first")["key"].alias("leader"))
    digest_leaders = lookup_join(
        clustered.select("digest", "group"), leaders, ["group"]
    )
    return lookup_join(signatures, digest_leaders, ["digest"], "left").select(
        "key", "size", F.coalesce("leader", "key").alias("leader")
    )


class SimilarPairs(NamedTuple):
    """The result of ``find_similar_pairs``.

    ``pairs`` has the keys ``one`` and ``other`` of two similar representatives, their ``overlap`` and ``jaccard``.

    ``members`` has one row per input row: its ``key``, the ``size`` of its set, the ``representative`` of all rows
    with an identical set, and its number of ``links`` to other rows.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    shingles_per_tile: int = SHINGLES_PER_TILE,
) -> SimilarPairs:
    """Return every similar pair of distinct shingle sets once, with the smaller id as ``one``.

    Identical sets are not expanded into pairs, but count towards ``links``. A cluster of near-duplicates produces
    quadratically many pairs, which tiling spreads over all tasks. Similarity and edge cases are handled as in
    ``find_similar_documents``, and a row without shingles is its own representative.
    """
    signatures, nodes, blocks, sets = _prepare_join_inputs(
        docs, shingle_words, percent, shingles_per_tile
    )
    block_members = blocks.withColumns(
        {"label": F.col("node"), "is_probe": F.lit(True), "is_entry": F.lit(True)}
    )
    edges = _join_blocks(
        block_members, sets, percent, shingles_per_tile, Tile.pairs
    ).distinct()

    copy_counts = signatures.groupBy("digest").agg(F.count("*").alias("copies"))
    distinct_sets = settle(nodes.drop("prefix").join(copy_counts, "digest"))
    for endpoint in ("one", "other"):
        set_metadata = F.struct("first", "digest", "size", "copies").alias(
            f"{endpoint}_set"
        )
        edges = lookup_join(
            edges,
            distinct_sets.select(F.col("node").alias(endpoint), set_metadata),
            [endpoint],
        )
    endpoints = F.least("one_set", "other_set").alias("one"), F.greatest(
        "one_set", "other_set"
    ).alias("other")
    edges = settle(edges.select(*endpoints, "overlap"))
    jaccard = "overlap / (one.size + other.size - overlap) AS jaccard"
    pairs = edges.selectExpr(
        "one.first.key AS one", "other.first.key AS other", "overlap", jaccard
    )

    symmetric_edges = edges.selectExpr(
        "stack(2, one.digest, other.copies, other.digest, one.copies) AS (digest, partners)"
    )
    set_stats = distinct_sets.join(
        symmetric_edges.groupBy("digest").agg(F.sum("partners").alias("partners")),
        "digest",
        "left",
    )
    members = lookup_join(
        signatures, set_stats.drop("size"), ["digest"], "left"
    ).select(
        "key",
        "size",
        F.coalesce("first.key", "key").alias("representative"),
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("partners")).alias("links"),
    )
    return SimilarPairs(pairs, members)


def similar_document_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's five-word shingle count and the smallest id in its component at 80% similarity."""
    return find_similar_documents(read_documents(spark, data_dir)).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
    )
