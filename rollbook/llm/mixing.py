"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each of its documents is replicated a
Poisson-distributed number of times, with that rate as the mean. Counts come from inverse CDF sampling on a hash of
the document, so they need no coordination and are deterministic across runs and retries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.corpus import read_documents, text_bytes, unpack_row, pack_row
from rollbook.operators.joins import null_safe_join, get_tile_partition_count
from rollbook.storage.workspace import materialize

# Counts more than this many standard deviations from the mean are too rare for a 53-bit sample to resolve.
_POISSON_STDDEVS = 10
COPIES_PER_BUNDLE = 1000


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Return a weight expression keyed by source name. Weights need not be normalized; unlisted sources get 0."""
    if any(not 0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("weights are finite and not negative")
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def temperature_weights(exponent: float = 0.5) -> Column:
    """Weight each source by ``size ** exponent``: 1 preserves the current mix, and 0 weights all sources equally."""
    return F.pow("size", exponent)


def compute_sampling_rates(
    docs: DataFrame, weight: Column, epochs: float = 1.0, source_col: str = "source"
) -> DataFrame:
    """Return each ``source`` with its ``size``, its target ``share`` and the sampling ``rate`` needed to reach it.

    A document's size is its UTF-8 byte length plus one. The expected mixture size is ``epochs`` times the corpus size.
    """
    if epochs < 0:
        raise ValueError("the number of epochs is not negative")
    doc_sizes = docs.select(
        F.col(source_col).alias("source"), (F.length(text_bytes()) + 1).alias("size")
    )
    sources = materialize(
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .withColumn("weight", weight)
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def _build_poisson_tables(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF (``cumulative``), starting at count ``fewest``, for each ``source`` with a positive rate."""
    rate, count = F.col("rate"), F.col("count")
    half_width = _POISSON_STDDEVS * (F.sqrt(rate) + 1)
    support = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    # P(count) = P(count - 1) * rate / count. Working relative to the first term avoids underflow and overflow.
    mass = F.exp(
        F.sum(F.when(count > 0, F.log(rate / count)).otherwise(0.0)).over(
            cumulative_window
        )
    )
    return (
        rates.where(rate > 0)
        .withColumn("count", F.explode(support))
        .withColumn("mass", mass)
        .withColumn(
            "chance",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(
            F.min("count").alias("fewest"),
            F.sort_array(F.collect_list("chance")).alias("cumulative"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    epochs: float = 1.0,
    seed: int = 0,
    source_col: str = "source",
    numbered: bool = True,
) -> DataFrame:
    """Return the shuffled mixture, one row per copy. ``numbered`` adds a zero-based ``copy_no`` and ``shuffle_key``.

    ``weight`` is an expression over ``source`` and ``size``, such as ``fixed_weights`` or ``temperature_weights``.
    Null is treated as a regular source, and the weight of a source with no documents is redistributed to the rest.
    Null text is treated as empty, and long texts are measured and copied without truncation. Rows with the same
    source, id and text get the same number of copies. The result is empty if the input is empty or all weights are 0.
    """
    cdf_tables = materialize(
        _build_poisson_tables(compute_sampling_rates(docs, weight, epochs, source_col))
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", text_bytes())
    hashed = docs.select(
        pack_row(docs), F.col(source_col).alias("source"), doc_hash.alias("draw")
    )
    uniform = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    num_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda probability: probability <= uniform)
    )
    copy_counts = null_safe_join(hashed, cdf_tables, ["source"]).select(
        "row", "draw", num_copies.alias("copies")
    )

    last_copy = F.col("copies") - 1
    bundles = copy_counts.where(F.col("copies") > 0).withColumn(
        "first_copy",
        F.explode(F.sequence(F.lit(0), last_copy, F.lit(COPIES_PER_BUNDLE))),
    )
    if not cdf_tables.where(F.col("fewest") > COPIES_PER_BUNDLE).isEmpty():
        # Avoid skew: otherwise one task would generate every copy of a small, heavily weighted source.
        bundles = bundles.repartition(
            get_tile_partition_count(docs.sparkSession), "draw", "first_copy"
        )
    copy_numbers = F.sequence(
        "first_copy", F.least(F.col("first_copy") + COPIES_PER_BUNDLE - 1, last_copy)
    )
    replicas = bundles.withColumn("copy_no", F.explode(copy_numbers))
    keyed = replicas.select(
        "row", "copy_no", F.xxhash64("draw", "copy_no").alias("shuffle_key")
    )
    # Duplicate rows share shuffle keys. Breaking ties by input partition lets the sort split them across partitions.
    ordered = keyed.withColumn("origin", F.spark_partition_id()).orderBy(
        "shuffle_key", "origin"
    )
    return unpack_row(ordered, *(["copy_no", "shuffle_key"] if numbered else []))


def mix_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of the documents, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, data_dir), temperature_weights())
