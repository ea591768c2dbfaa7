"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
import re
from functools import reduce
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.expected import load_expected_sql
from tests.support import make_arrow_table, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es".split(),
    "bb": "sch ung ein ich ber keit zu ä lich ge pf ö".split(),
    "cc": "ción ñ os as que ll ar do mente í ez rr".split(),
}
# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMN_NAMES = (
    "key row data value name count size start end spans score shard draw copies position fingerprint bucket turn "
    "offset length rejected verdict others kept_bytes personal_spans copy_no a.b"
).split()


def generate_sentence(rng: random.Random, num_words: int, language: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def generate_text(rng: random.Random, num_sentences: int, language: str = "aa") -> str:
    return " ".join(
        generate_sentence(rng, rng.randint(4, 14), language)
        for _ in range(num_sentences)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    rng = random.Random(7)
    aa_text = generate_text(rng, 8)
    bb_text = generate_text(rng, 8, "bb")
    long_text = generate_text(rng, 1500, "cc")
    return [
        (1, aa_text, "aa", "web"),
        (1, aa_text, "aa", "web"),
        (1, bb_text, "bb", "web"),
        (2, aa_text.upper(), None, "web"),
        (3, None, "aa", None),
        (4, "", None, "books"),
        (5, " \t\n", "aa", "books"),
        (None, bb_text, "bb", None),
        (None, generate_text(rng, 6), "aa", "web"),
        (None, None, None, None),
        (6, long_text, "cc", "books"),
        (7, long_text[:-1] + "!", "cc", "books"),
        (-8, "Ä ß İ \U0001f600 \0 日本語。", None, "web"),
        (2**62, "x" * 5000, "aa", "web"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def make_skewed_documents(spark: SparkSession, num_rows: int = 8000) -> DataFrame:
    """Return a skewed DataFrame with 16 partitions, in which half the rows share the same ID and text."""
    doc_id = F.col("id") * (F.col("id") % 2)
    return spark.range(0, num_rows, 1, 16).select(
        doc_id.alias("doc_id"),
        F.format_string("text %05d", doc_id).alias("text"),
        F.lit("web").alias("source"),
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_documents(output_dir: Path, rows: list[tuple]) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), output_dir / "documents.parquet"
    )
    return str(output_dir)


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def spark_hash(*values: bytes) -> int:
    """Compute Spark's multi-column ``xxhash64`` as an unsigned integer, using each hash as the seed for the next."""
    return reduce(lambda seed, value: xxhash.xxh64_intdigest(value, seed), values, 42)


def run_reference_query(data_dir: str, query_name: str, table: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(load_expected_sql(query_name)).to_arrow_table()


def has_python_operator(plan: str) -> bool:
    return bool(re.search("Python|InArrow|InPandas", plan))
