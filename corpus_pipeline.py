"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but the last preserve
the input schema. Null texts are treated as empty, long texts are never truncated, ids may be null or duplicated,
other columns pass through unchanged, and empty input produces empty output.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import SMALL_BATCHES, read_documents
from rollbook.llm.exact_dedup import drop_exact_duplicates
from rollbook.llm.language_id import drop_unidentified, learn_dictionaries
from rollbook.llm.mixing import mix_sources, temperature_weights
from rollbook.llm.packing import pack_sequences
from rollbook.llm.personal_data import mask_pii
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.session import SharedSettings
from rollbook.storage.workspace import settle, store

log = logging.getLogger(__name__)

# Intermediate files are retained until the application ends, so use stronger compression than the default.
_ZSTD_COMPRESSION = SharedSettings({"spark.sql.parquet.compression.codec": "zstd"})


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    dictionaries: Mapping[str, bytes] | None = None,
) -> DataFrame:
    """Drop documents that clearly match no known language or contain no letters.

    Languages are learned from the documents' labels unless ``dictionaries`` is provided. If no language is known,
    the input is returned unfiltered.
    """
    if not (dictionaries := dictionaries or learn_dictionaries(docs)):
        log.warning(
            "No document has a language label, so none is dropped for its language."
        )
        return docs
    identified_df = drop_unidentified(docs, dictionaries)
    if SMALL_BATCHES.is_held(spark):
        return identified_df
    # When called outside ``run``, materialize eagerly so that the batch size limit still applies.
    with SMALL_BATCHES.held(spark), _ZSTD_COMPRESSION.held(spark):
        return settle(identified_df)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size."""
    return mix_sources(docs, temperature_weights(), numbered=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 4096 16-bit token ids, spacing copies of a document far apart."""
    with _ZSTD_COMPRESSION.held(spark):
        return pack_sequences(docs, id_bytes=2)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    dictionaries: Mapping[str, bytes] | None = None,
    masked: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    If ``output_dir`` is given, the sequences are written to that new directory. Train on them in id order. With
    ``masked``, PII is replaced with a placeholder for its type before packing.
    """
    docs = read_documents(spark, sf_dir)
    stages = dict(STAGES) | {
        "language_id": partial(identify_language, dictionaries=dictionaries)
    }
    *preprocessing_stages, packing_stage = stages.values()
    with SMALL_BATCHES.held(spark):
        for stage in preprocessing_stages:
            docs = settle(stage(spark, docs, sf_dir))
    sequences = packing_stage(spark, mask_pii(docs) if masked else docs, sf_dir)
    return store(sequences, str(output_dir)) if output_dir else settle(sequences)
