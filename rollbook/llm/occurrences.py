"""Flag every occurrence of a hashed passage after the first, using a single shuffle.

The hashing task flags duplicates within each batch on the map side. Only the remaining rows are shuffled and
ranked, so each batch shuffles a passage once, no matter how frequent it is.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.session import register_module_by_value

register_module_by_value(__name__)

# Sort order that determines the first occurrence among identical passages.
POSITION_COLUMNS = ("key.doc_id", "key.variant", "start")


def distinct_key_indices(keys: pa.Array) -> list[int]:
    """Return one row index per distinct document key, in Spark's sort order for the keys (null ids first)."""
    indices = {
        (key["doc_id"] is not None, key["doc_id"], key["variant"]): i
        for i, key in enumerate(keys.to_pylist())
    }
    return [indices[key] for key in sorted(indices)]


def flag_batch_repeats(
    batch: pa.RecordBatch, hash_cols: Sequence[str]
) -> pa.RecordBatch:
    """Add ``is_repeat``, which is true if an earlier row in the batch has the same ``hash_cols`` values.

    Rows must be sorted by position, and positions must be unique.
    """
    return batch.append_column(
        "is_repeat", pa.array(batch.select(hash_cols).to_pandas().duplicated())
    )


def has_earlier_occurrence(hash_cols: Sequence[str]) -> Column:
    """Check whether the same ``hash_cols`` values occur at an earlier position. Rows at the same position tie."""
    return F.rank().over(Window.partitionBy(*hash_cols).orderBy(*POSITION_COLUMNS)) > 1


def flag_global_repeats(df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
    """Extend the ``is_repeat`` flag from ``flag_batch_repeats`` across all batches. Scans the input twice."""
    ranked = df.where(~F.col("is_repeat")).withColumn(
        "is_repeat", has_earlier_occurrence(hash_cols)
    )
    return df.where("is_repeat").union(ranked)
