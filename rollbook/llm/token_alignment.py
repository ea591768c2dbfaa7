"""Token alignment across two tokenizers, for distillation between models with different vocabularies.

Texts are split into fixed-size byte chunks. Each chunk yields a fragment: an incomplete prefix, complete groups and an
incomplete suffix. Fragments compose associatively, so the chunks of a long text are tokenized in parallel and combined
by tree reduction. A single-chunk text needs no reduction and is never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.batches import cache_per_worker, rebatch_by_bytes
from rollbook.llm.corpus import KEY_TYPE, select_keyed_texts, read_documents
from rollbook.llm.fragments import (
    Fragment,
    compose_fragments,
    extract_fragment,
    is_b_token,
    group_end_mask,
    finalize_tape,
)
from rollbook.llm.tokenizer_pair import WORD_BOUNDARY, TokenizerPair
from rollbook.llm.tokenizing import default_tokenizer_path
from rollbook.session import register_module_by_value
from rollbook.storage.workspace import materialize, settle

register_module_by_value(__name__)

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"
_BYTES_PER_BATCH = 2 << 20
_ROWS_PER_BATCH = 16

# ``place`` is the chunk index, ``places`` the text's chunk count, and ``copies`` the number of input rows with that text.
_METADATA_SCHEMA = f"key {KEY_TYPE}, copies bigint, place int, places int"
_CHUNK_SCHEMA = f"{_METADATA_SCHEMA}, data binary, start int, end int"
_FRAGMENT_SCHEMA = f"{_METADATA_SCHEMA}, prefix binary, closed binary, suffix binary"

type _Batches = Iterable[pa.RecordBatch]
type _Tagged = Iterator[tuple[dict, Fragment]]


@dataclass(frozen=True)
class Aligner:
    """Tokenizer paths and parallelism settings for alignment. Only the tokenizer files affect the result.

    A is a byte-level tokenizer in the JSON format of ``tokenizers``, and B is a SentencePiece model that prepends a
    space to the text. A task composes at most ``fan_in`` fragments into one.
    """

    a_path: str | None = None
    b_path: str | None = None
    chunk_bytes: int = 32 << 10
    fan_in: int = 32

    def __post_init__(self) -> None:
        if self.chunk_bytes < 1 or self.fan_in < 2:
            raise ValueError(
                "a chunk has at least one byte, and at least two fragments are composed at a time"
            )

    def definitions(self) -> tuple[str, bytes]:
        a_file = Path(self.a_path or default_tokenizer_path(A_FILE))
        return (
            a_file.read_text(encoding="utf-8"),
            Path(self.b_path or default_tokenizer_path(B_FILE)).read_bytes(),
        )


DEFAULT_ALIGNER = Aligner()


def split_byte_ranges(data: bytes, chunk_bytes: int) -> list[dict]:
    """Split a text and its prefix space into ranges, each a ``start`` and ``end`` within the whole words in ``data``.

    A range may begin and end anywhere, even inside a character. The exception is a word longer than a range, which
    is never split because it must be encoded in full to determine any of its tokens.
    """
    split_points = [(0, 0, 0)]
    for offset in range(chunk_bytes, len(data), chunk_bytes):
        before = _find_last_word_boundary(data, offset - chunk_bytes, offset)
        after = WORD_BOUNDARY.search(data, offset, offset + chunk_bytes)
        if before is not None and after:
            split_points.append((before + 1, offset, after.start()))
    split_points.append((0, len(data) + 1, len(data)))
    return [
        {
            "data": data[data_start:data_end],
            "start": start - data_start,
            "end": end - data_start,
        }
        for (data_start, start, _), (_, end, data_end) in pairwise(split_points)
    ]


def _find_last_word_boundary(data: bytes, start: int, end: int) -> int | None:
    while (end := data.rfind(b" ", start, end)) >= 0:
        if WORD_BOUNDARY.match(data, end):
            return end
    return None


def _chunk_documents(chunk_bytes: int, batches: _Batches) -> Iterator[dict]:
    for batch in rebatch_by_bytes(batches, "data", _BYTES_PER_BATCH):
        for row in batch.to_pylist():
            chunks = split_byte_ranges(row["data"], chunk_bytes)
            yield from (
                row | chunk | {"place": i, "places": len(chunks)}
                for i, chunk in enumerate(chunks)
            )


def _tokenize_chunks(pair: Callable[[], TokenizerPair], batches: _Batches) -> _Tagged:
    for batch in rebatch_by_bytes(batches, "data", _BYTES_PER_BATCH):
        rows = batch.to_pylist()
        for row, tape in zip(rows, pair().tapes([row.pop("data") for row in rows])):
            yield row, extract_fragment(tape, pair().lengths, row["start"], row["end"])


def _compose_by_parent(batches: _Batches) -> _Tagged:
    """Compose the fragments that share a ``key`` and a ``parent``. Input must be sorted by ``key`` and ``place``."""
    slices = (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )
    rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
    for (_, parent), siblings in groupby(rows, lambda row: (row["key"], row["parent"])):
        children = list(siblings)
        fragment = compose_fragments(
            [Fragment(*map(child.pop, Fragment._fields)) for child in children]
        )
        yield children[0] | {"place": parent}, fragment


def _map_rows(
    df: DataFrame, generate_rows: Callable[[_Batches], Iterator[dict]], schema: str
) -> DataFrame:
    """Run a row generator through ``mapInArrow``, batching its output by byte size because rows can be large."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def generate_batches(batches: _Batches) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in generate_rows(batches):
            buffer.append(row)
            buffer_bytes += sum(
                len(value) if isinstance(value, bytes | np.ndarray) else 64
                for value in row.values()
            )
            if buffer_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(generate_batches, schema)


def _run_alignment(
    docs: DataFrame,
    aligner: Aligner,
    extract_fields: Callable[[TokenizerPair, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``schema`` fields that ``extract_fields`` computes from its full alignment."""
    pair = cache_per_worker(docs.sparkSession, TokenizerPair, *aligner.definitions())
    tokenize = partial(_tokenize_chunks, pair)

    def build_fragments(
        df: DataFrame, step: Callable[[_Batches], _Tagged]
    ) -> DataFrame:
        return _map_rows(
            df,
            lambda batches: (
                metadata | fragment._asdict() for metadata, fragment in step(batches)
            ),
            _FRAGMENT_SCHEMA,
        )

    def build_results(df: DataFrame, step: Callable[[_Batches], _Tagged]) -> DataFrame:
        def generate_rows(batches: _Batches) -> Iterator[dict]:
            return (
                metadata | extract_fields(pair(), finalize_tape(fragment))
                for metadata, fragment in step(batches)
            )

        return _map_rows(df, generate_rows, f"key {KEY_TYPE}, copies bigint, {schema}")

    def partition_by_parent(fragments: DataFrame) -> DataFrame:
        with_parent = fragments.withColumn(
            "parent", F.floor(F.col("place") / aligner.fan_in)
        )
        return with_parent.repartition("key", "parent").sortWithinPartitions(
            "key", "place"
        )

    texts = select_keyed_texts(docs).withColumns(
        {"copies": F.lit(1), "start": F.lit(0), "end": F.length("data") + 1}
    )
    is_long = F.length("data") > aligner.chunk_bytes
    raw_chunks = _map_rows(
        texts.where(is_long),
        partial(_chunk_documents, aligner.chunk_bytes),
        _CHUNK_SCHEMA,
    )
    chunks = settle(
        raw_chunks.groupBy(*raw_chunks.drop("copies").columns).agg(
            F.sum("copies").alias("copies")
        )
    )

    # Each text enters the tree reduction at the level that reduces it to a single fragment at the root.
    max_chunks = chunks.agg(F.max("places")).first()[0] or 0
    widths = [0, aligner.fan_in]
    while widths[-1] < max_chunks:
        widths.append(widths[-1] * aligner.fan_in)
    level = None
    for width, next_width in pairwise(reversed(widths)):
        leaves = build_fragments(
            chunks.where(F.col("places").between(next_width + 1, width)), tokenize
        )
        level = partition_by_parent(
            leaves
            if level is None
            else leaves.union(build_fragments(level, _compose_by_parent))
        )

    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    aligned = build_results(texts.where(~is_long), tokenize).union(
        build_results(level, _compose_by_parent).withColumn("copies", copy_index)
    )
    return aligned.select("key.doc_id", *aligned.drop("key", "copies").columns)


def _extract_ids_and_groups(pair: TokenizerPair, tokens: np.ndarray) -> dict:
    is_b = is_b_token(tokens)
    is_group_end = group_end_mask(tokens)
    return {
        "a_ids": tokens[~is_b] >> 1,
        "b_ids": tokens[is_b] >> 1,
        "a_ends": np.flatnonzero(is_group_end[~is_b]).astype(np.int32) + 1,
        "b_ends": np.flatnonzero(is_group_end[is_b]).astype(np.int32) + 1,
        "byte_ends": np.cumsum(pair.lengths[tokens[is_b]], dtype=np.int32)[
            is_group_end[is_b]
        ]
        - 1,
    }


def align_tokens(docs: DataFrame, aligner: Aligner = DEFAULT_ALIGNER) -> DataFrame:
    """Return each row's ``doc_id``, ``a_ids`` and ``b_ids``, and the token groups that decode to the same bytes.

    ``a_ends``, ``b_ends`` and ``byte_ends`` are each group's exclusive end offsets in the A ids, the B ids and the
    text's bytes. No special tokens are added, and special-token strings in the input are treated as plain text.

    A text that is null or empty, or that does not round-trip through a tokenizer, has no tokens or groups. Texts are
    never truncated. Each input row produces one output row, including duplicates and rows with a null id. Other
    columns are ignored, and empty input produces empty output.
    """
    schema = ", ".join(
        f"{name} array<int>"
        for name in ("a_ids", "b_ids", "a_ends", "b_ends", "byte_ends")
    )
    return _run_alignment(docs, aligner, _extract_ids_and_groups, schema)


def _summarize_alignment(pair: TokenizerPair, tokens: np.ndarray) -> dict:
    last_ids = tokens[group_end_mask(tokens)].astype(np.int64) >> 1
    links, counts = np.unique(last_ids[::2] << 32 | last_ids[1::2], return_counts=True)
    n_b = np.count_nonzero(tokens & 1)
    return {
        "n_a": len(tokens) - n_b,
        "n_b": n_b,
        "n_groups": len(last_ids) // 2,
        "groups_sha256": (
            hashlib.sha256(pair.written(tokens)).hexdigest() if len(tokens) else ""
        ),
        "link": links,
        "times": counts.astype(np.int32),
    }


class LinkStatistics(NamedTuple):
    """``pairs`` has each linked ``a_id`` and ``b_id``, its ``count``, and ``is_best`` (highest count for that B id).

    ``documents`` has one row per input row: its token, group and link counts, the number of links that are best pairs,
    the sum of its links' corpus-wide counts, and a SHA-256 of the groups (empty if there are none).
    """

    pairs: DataFrame
    documents: DataFrame


def compute_link_statistics(
    docs: DataFrame, aligner: Aligner = DEFAULT_ALIGNER
) -> LinkStatistics:
    """Count links across all rows. A link is an A token and a B token that end at the same byte offset.

    The best pairs, including ties, map one vocabulary to the other. Duplicate rows are each counted. Other edge
    cases are handled as in ``align_tokens``, so all counts are zero for a text without tokens.
    """
    schema = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, link array<bigint>, times array<int>"
    aligned = _run_alignment(docs, aligner, _summarize_alignment, schema)
    summaries = settle(aligned.withColumn("row", F.monotonically_increasing_id()))
    links = summaries.select("row", F.inline(F.arrays_zip("link", "times")))
    pairs = materialize(
        links.groupBy("link")
        .agg(F.sum("times").alias("count"))
        .withColumns(
            {"a_id": F.shiftright("link", 32), "b_id": F.col("link") % (1 << 32)}
        )
        .withColumn(
            "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )
    )
    # Safe to broadcast: one token of a link is a suffix of the other, so there are at most two pairs per vocabulary byte.
    totals = (
        links.join(F.broadcast(pairs), "link")
        .groupBy("row")
        .agg(
            F.sum("times").alias("n_links"),
            F.sum(F.when(F.col("is_best"), F.col("times"))).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum"),
        )
    )
    sum_columns = totals.drop("row").columns
    documents = summaries.join(totals, "row", "left").fillna(0, sum_columns)
    return LinkStatistics(
        pairs.select("a_id", "b_id", "count", "is_best"),
        documents.select(
            "doc_id", "n_a", "n_b", "n_groups", *sum_columns, "groups_sha256"
        ),
    )


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document alignment and link frequency statistics for the two default tokenizers."""
    return compute_link_statistics(read_documents(spark, data_dir)).documents
