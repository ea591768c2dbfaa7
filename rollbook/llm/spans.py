"""Merge overlapping or adjacent byte spans and remove them from documents. End offsets are exclusive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import document_key, pack_row
from rollbook.llm.expressions import let

SPANS_TYPE = "array<struct<start int, end int>>"


def merge_spans() -> Column:
    """Return an aggregate that merges one document's ``start`` and ``end`` pairs into sorted, disjoint spans.

    Starts and ends are sorted independently; a merged span begins wherever a start exceeds the previous end. Spans are
    packed into integers and deduplicated, so memory scales with document length, not with the number of duplicate rows.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    spans = F.collect_set(F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("end"))
    starts = F.transform(spans, lambda span: F.shiftright(span, 32).cast("int"))
    ends = F.transform(spans, lambda span: (span % (1 << 32)).cast("int"))
    return let(
        F.struct(
            F.sort_array(starts).alias("starts"), F.sort_array(ends).alias("ends")
        ),
        merge_sorted_bounds,
    )


def merge_spans_by_document(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Group ``start`` and ``end`` rows by ``key``, returning the merged ``spans`` and any extra ``aggregates``."""
    return spans.groupBy("key").agg(merge_spans().alias("spans"), *aggregates)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans produced by ``merge_spans_by_document``, returning ``row``, ``removed_spans`` and ``kept_bytes``."""
    removed = F.col("removed_spans")

    def extract_kept_bytes(data: Column) -> Column:
        starts = F.array_prepend(removed["end"], 0)
        ends = F.array_append(removed["start"], F.length(data))
        # The casts reinterpret the bytes without decoding, so a span boundary may fall inside a multibyte character.
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "").cast("binary")

    return (
        docs.select(document_key(), pack_row(docs))
        .join(spans, "key", "left")
        .select(
            "row",
            F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("removed_spans"),
        )
        .withColumn(
            "kept_bytes",
            let(F.coalesce("row.text", F.lit("")).cast("binary"), extract_kept_bytes),
        )
    )
