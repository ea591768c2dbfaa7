"""Sentence-level passage deduplication, following Raffel et al. (2020) for the C4 corpus.

A span starts at every sentence. Spans are hashed and compared across the whole corpus. The first occurrence of each
is kept, and the sentences of all later occurrences are removed.

Sentence spans miss long passages that are quoted inside a sentence or have few sentence boundaries. A rule can
therefore also remove long duplicate word n-grams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import (
    KEY_TYPE,
    select_keyed_texts,
    read_documents,
    text_bytes,
    unpack_row,
)
from rollbook.llm.occurrences import (
    distinct_key_indices,
    flag_batch_repeats,
    flag_global_repeats,
)
from rollbook.llm.spans import remove_spans, merge_spans_by_document
from rollbook.llm.word_runs import find_repeated_runs
from rollbook.session import register_module_by_value
from rollbook.storage.workspace import settle

register_module_by_value(__name__)

# A sentence ends at a newline, at terminal punctuation followed by whitespace, or at full-width terminal punctuation.
_CLOSING_PUNCTUATION = r"""["')\]]*\s"""
_SENTENCE_END = re.compile(
    rf"(?:\n|\.{_CLOSING_PUNCTUATION}|!{_CLOSING_PUNCTUATION}|\?{_CLOSING_PUNCTUATION}|。|！|？)\s*".encode()
)
_SPANS_PER_BATCH = 20_000


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as a sliding window of ``sentences`` consecutive sentences of any length.

    ``fewest_characters`` sets a minimum length to exclude short spans, such as "Yes. No. Why?", that recur by chance.
    If ``passage_words`` is set, each n-gram of that many words is also a span, ignoring sentence boundaries and
    ASCII case. Only the n-gram's words are removed, not the rest of their sentences.
    """

    sentences: int = 3
    fewest_characters: int = 0
    passage_words: int | None = None

    def __post_init__(self) -> None:
        if self.sentences < 1:
            raise ValueError("a span has at least one sentence")
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("a passage has at least one word")

    def spans(self, data: bytes) -> Iterator[tuple[bytes, int, int]]:
        """Yield the 128-bit hash of each span's words, with its start and end. Sentences include trailing whitespace."""
        text_start = len(data) - len(data.lstrip())
        bounds = sorted(
            {
                text_start,
                *(match.end() for match in _SENTENCE_END.finditer(data, text_start)),
                len(data),
            }
        )
        sentences = [
            b" ".join(data[start:end].split()) for start, end in pairwise(bounds)
        ]
        for i, end in enumerate(bounds[self.sentences :]):
            span_text = b" ".join(sentences[i : i + self.sentences])
            if (
                not self.fewest_characters
                or len(span_text.decode(errors="replace")) >= self.fewest_characters
            ):
                yield xxhash.xxh3_128_digest(span_text), bounds[i], end


DEFAULT_RULE = SpanRule()
# Sequences of more than 50 words are unlikely to recur by chance.
LONG_PASSAGE_RULE = SpanRule(passage_words=51)


def find_repeated_sentences(
    docs: DataFrame, rule: SpanRule = DEFAULT_RULE
) -> DataFrame:
    """Return each affected document's ``key`` and the merged byte ``spans`` that duplicate an earlier span."""
    schema = f"key {KEY_TYPE}, digest binary, start int, end int, is_repeat boolean"
    spans = settle(
        select_keyed_texts(docs).mapInArrow(partial(_hash_spans, rule), schema)
    )
    duplicates = (
        flag_global_repeats(spans, ["digest"])
        .where("is_repeat")
        .select("key", "start", "end")
    )
    if rule.passage_words:
        duplicates = duplicates.union(find_repeated_runs(docs, rule.passage_words))
    return settle(merge_spans_by_document(duplicates))


def _hash_spans(
    rule: SpanRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = (
            (i, *span)
            for i in distinct_key_indices(batch["key"])
            for span in rule.spans(batch["data"][i].as_py())
        )
        for span_batch in batched(spans, _SPANS_PER_BATCH):
            row_indices, digests, *bounds = zip(*span_batch)
            hashed = pa.record_batch(
                [
                    batch["key"].take(pa.array(row_indices)),
                    pa.array(digests),
                    *(pa.array(offsets, pa.int32()) for offsets in bounds),
                ],
                names=["key", "digest", "start", "end"],
            )
            yield flag_batch_repeats(hashed, ["digest"])


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``removed_spans``, the UTF-8 byte ranges of removed sentences, and the deduplicated ``kept_text``.

    Spans are compared after normalizing whitespace. Occurrences are ordered by id (nulls first) and then by start
    offset, so duplicates within a document are removed too. Rows with the same id and text are treated as one
    document and get the same result. Null text stays null, text with too few sentences for a span is unchanged,
    and long text is scanned in full. Each input row produces one output row, even if all of its text is removed,
    and empty input produces empty output.
    """
    kept_text = F.when(F.isnotnull("row.text"), F.col("kept_bytes").cast("string"))
    deduplicated = remove_spans(docs, find_repeated_sentences(docs, rule)).withColumn(
        "kept_text", kept_text
    )
    return unpack_row(deduplicated, "removed_spans", "kept_text")


def sentence_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text and the number of bytes and spans removed."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_sentences(docs, LONG_PASSAGE_RULE).select(
        "doc_id",
        F.col("kept_text").alias("text"),
        F.coalesce(F.length(text_bytes()) - F.octet_length("kept_text"), F.lit(0))
        .cast("bigint")
        .alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
    )
