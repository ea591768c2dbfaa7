"""Estimate the number of distinct email addresses a mailing would reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import strip_text
from rollbook.sources.tables import read_table

# 2^14 buckets keep the standard error under 1%, with a sketch size of at most 16 KB.
HLL_LG_CONFIG_K = 14


def estimate_distinct_mailboxes(contacts: DataFrame) -> DataFrame:
    """Estimate distinct email addresses per school and overall using HyperLogLog.

    Only one sketch per school and task is shuffled, and the total merges the per-school sketches.
    """
    school_sketches = (
        contacts.where(F.col("email").contains("@"))
        .groupBy("school_id")
        .agg(
            F.count("*").alias("contact_rows"),
            F.hll_sketch_agg(F.lower(strip_text("email")), HLL_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
    )
    total = school_sketches.agg(
        F.lit("all"),
        F.coalesce(F.sum("contact_rows"), F.lit(0)),
        F.hll_union_agg("sketch"),
    )
    sketches = school_sketches.select(
        F.col("school_id").cast("string").alias("scope"), "contact_rows", "sketch"
    ).union(total)
    return sketches.select(
        "scope", "contact_rows", F.hll_sketch_estimate("sketch").alias("mailboxes")
    )


def approx_guardian_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of guardian email addresses, per school and across all schools."""
    return estimate_distinct_mailboxes(read_table(spark, data_dir, "family_contacts"))
