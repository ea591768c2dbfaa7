"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Similar texts get fingerprints that differ in few bits. Each distinct fingerprint is a graph node, edges link
fingerprints within a small Hamming distance, and each connected component forms a near-duplicate cluster.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import (
    KEY_TYPE,
    SMALL_BATCHES,
    filter_documents_by_key,
    select_keyed_texts,
    read_documents,
)
from rollbook.llm.hamming_join import BITS, unpack_bits, find_hamming_edges
from rollbook.operators.graph import connected_components
from rollbook.operators.joins import lookup_join
from rollbook.session import register_module_by_value
from rollbook.storage.workspace import materialize

register_module_by_value(__name__)

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
# Long texts are split into words in chunks of about 256 KiB.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def simhash(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bits set in more than half of the XXH64 hashes of a text's shingles, as a signed integer.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text shorter than one shingle is treated
    as a single shingle, and a text with no words has fingerprint zero.
    """
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(data, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def _iter_shingles(data: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    words, num_words = [], 0
    for chunk in _CHUNK_PATTERN.finditer(data):
        chunk_words = chunk[0].lower().split()
        words, num_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + chunk_words, num_words + len(chunk_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < num_words < shingle_words:
        yield iter([b" ".join(words)])


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = pa.array(
            [simhash(data.as_py(), shingle_words) for data in batch["data"]], pa.int64()
        )
        yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the key of its cluster's representative.

    Clusters are the connected components formed by linking fingerprints at most ``max_distance`` bits apart. The
    leader is the document with the smallest id, nulls last. Null, empty and blank texts have fingerprint zero,
    which is matched like any other. Texts are never truncated, duplicate rows get the same result, and empty
    input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    schema = f"key {KEY_TYPE}, fingerprint bigint"
    with SMALL_BATCHES.held(docs.sparkSession):
        fingerprints = materialize(
            select_keyed_texts(docs).mapInArrow(
                partial(_compute_fingerprints, shingle_words), schema
            )
        )
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = find_hamming_edges(nodes.select("fingerprint"), max_distance)
    components = connected_components(edges, [], "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    roots = components.select(
        F.col("component").alias("fingerprint"), "component"
    ).distinct()
    members = components.unionByName(roots)
    component_leaders = (
        members.join(nodes, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("group_first"))
    )
    leaders = nodes.join(
        lookup_join(members, component_leaders, ["component"]), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("group_first", "first")["key"].alias("leader"))
    return lookup_join(fingerprints, leaders, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row per cluster from ``find_near_duplicates``: the leader, with all of its columns."""
    return filter_documents_by_key(
        docs,
        find_near_duplicates(docs, shingle_words, max_distance).where(
            F.col("key") == F.col("leader")
        ),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its cluster, using a four-bit Hamming threshold."""
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )
