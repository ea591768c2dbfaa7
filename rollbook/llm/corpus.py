"""Document table helpers and the schema conventions shared by all operators.

A document has an integer ``doc_id`` and a ``text``. A null text is treated as empty. IDs may be null or duplicated:
rows are keyed by both ID and text, so operators never conflate different texts that share an ID.
Other columns may have any name. A column added by an operator replaces any existing column of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import column_named, null_as_empty
from rollbook.session import SharedSettings, repartition_if_small
from rollbook.storage.filesystem import join
from rollbook.storage.workspace import materialize

# Computed and stored keys must have exactly the same type, or joining them would need a cast and an extra shuffle.
KEY_TYPE = "struct<doc_id bigint, variant bigint>"
# Default language code for documents without a language.
UNDETERMINED_LANGUAGE = "und"
# Maximum number of 64-bit Bloom filter blocks that ``filter_documents_by_key`` broadcasts.
MAX_BLOOM_BLOCKS = 1 << 21
# Sending a batch to Python holds several copies of it off-heap, so keep text batches small.
SMALL_BATCHES = SharedSettings({"spark.sql.execution.arrow.maxBytesPerBatch": "5m"})


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(join(data_dir, "documents.parquet")))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(join(data_dir, "embeddings.parquet"))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes."""
    return null_as_empty("text").cast("binary")


def document_key() -> Column:
    """Return the join key for per-document results. It is never null and sorts by ``doc_id`` first."""
    return F.struct("doc_id", F.xxhash64(text_bytes())).cast(KEY_TYPE).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and its UTF-8 text as ``data``."""
    return docs.select(document_key(), text_bytes().alias("data"))


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with an operator's columns."""
    return F.struct(*map(column_named, docs.columns)).alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns packed by ``pack_row``, followed by ``extra_cols``."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *extra_cols
    )


def filter_documents_by_key(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``key`` in ``keys_to_keep``.

    Among rows with the same ID and text, the one whose other columns sort first as JSON is kept. Dropped and
    duplicate keys are added to a bounded-size Bloom filter, and only rows that match the filter are shuffled.
    """
    keep_flags = keys_to_keep.select("key", F.lit(True).alias("stays")).distinct()
    key_counts = docs.groupBy(document_key()).count().join(keep_flags, "key", "left")
    affected_keys = materialize(
        key_counts.where(F.isnull("stays") | (F.col("count") > 1))
    )
    num_blocks = min(affected_keys.count() // 2 + 1, MAX_BLOOM_BLOCKS)
    block = F.pmod(F.shiftright(F.xxhash64("key"), 18), num_blocks).alias("block")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(key), {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_blocks = affected_keys.groupBy(block).agg(F.bit_or(mask).alias("marks"))

    tiebreaker = F.to_json(
        F.struct(*(column_named(name) for name in docs.columns if name != "text"))
    )
    rows = docs.select(
        document_key(), pack_row(docs), tiebreaker.alias("others")
    ).select("*", block)
    rows = rows.join(F.broadcast(bloom_blocks), "block", "left")
    is_bloom_match = F.col("marks").bitwiseAND(mask).eqNullSafe(mask)
    deduplicated = (
        rows.where(is_bloom_match)
        .groupBy("key")
        .agg(F.min_by("row", "others").alias("row"))
    )
    # Avoid an anti-join: Spark would push it below the aggregate and shuffle the texts once for each operation.
    retained = deduplicated.join(
        affected_keys.where(F.isnull("stays")), "key", "left"
    ).where(F.isnull("count"))
    return unpack_row(
        rows.where(~is_bloom_match).select("row").union(retained.select("row"))
    )
