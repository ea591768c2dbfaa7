"""Unions, deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import ColumnOrName, quoted_name


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the last row in ``order_by`` order.

    Uses an aggregate rather than a window, so each task shuffles one candidate per key regardless of skew.
    """
    return _one_row_per_key(df, keys, order_by, F.max_by)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order_by`` order."""
    return _one_row_per_key(df, keys, order_by, F.min_by)


def _one_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    columns = df.columns
    values = F.expr(
        f"struct({', '.join(quoted_name(column) for column in columns if column not in keys)})"
    )
    deduplicated = df.groupBy(*_reorder_keys_for_sort(keys)).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.selectExpr(
        *(
            ("" if column in keys else "_row.") + quoted_name(column)
            for column in columns
        )
    )


def _reorder_keys_for_sort(keys: Sequence[str]) -> Sequence[str]:
    """Reverse the coarse-to-fine key order, since Spark sorts fastest when the leading key has high cardinality."""
    return keys[::-1]


def union_with_precedence(
    dfs: Sequence[DataFrame], keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Union and deduplicate by key, preferring later DataFrames and then the last row in ``order_by`` order."""
    ranked = union_by_name(
        df.withColumn("_precedence", F.lit(rank)) for rank, df in enumerate(dfs)
    )
    return last_row_per_key(ranked, keys, ["_precedence", *order_by]).drop(
        "_precedence"
    )


def top_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in the ``place`` column.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles at most ``limit`` rows
    per task.
    """
    numbered = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered.where(F.col(place) <= limit)


def pivot_slots(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    slots: Mapping[str, tuple[int, str]],
) -> DataFrame:
    """Pivot each key's first rows into columns.

    ``slots`` maps each output column to the 1-based row number and source column of its value.
    ``filled_slots`` counts the positions that have a row.
    """
    top_rows = top_rows_per_key(
        df, keys, order_by, max(position for position, _ in slots.values())
    )
    slot_columns = [
        F.max(F.when(F.col("place") == position, F.col(source))).alias(name)
        for name, (position, source) in slots.items()
    ]
    return top_rows.groupBy(*keys).agg(
        F.count("*").alias("filled_slots"), *slot_columns
    )
