"""Holdout split of labelled rows for model evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_BUCKETS = 4096


def build_holdout_condition(
    labelled_df: DataFrame, keys: Sequence[str], fraction: float = 0.2
) -> Column:
    """Return a predicate on ``keys`` that selects very close to ``fraction`` of the labelled rows.

    Rows are hashed into a fixed number of buckets and the cutoff is chosen from the bucket counts. Unlike a
    random split, this stays close to the target fraction on small tables and does not depend on partitioning.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    counts = dict(labelled_df.groupBy(bucket).count().collect())
    cumulative_counts = list(
        accumulate((counts.get(i, 0) for i in range(_NUM_BUCKETS)), initial=0)
    )
    cutoff = min(
        range(_NUM_BUCKETS),
        key=lambda i: abs(cumulative_counts[i] - fraction * cumulative_counts[-1]),
    )
    return bucket < cutoff
