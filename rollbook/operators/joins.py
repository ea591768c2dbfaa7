"""Equi-joins that tolerate skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import quoted_name
from rollbook.operators.heavy_hitters import find_heavy_hitters
from rollbook.session import get_task_count
from rollbook.storage.workspace import materialize

# Tiles are small enough to balance across tasks, but large enough to keep row replication below 1% of the output.
PAIRS_PER_TILE = 100_000
ROWS_PER_TILE = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping only the left side's key columns."""
    renamed = {key: f"_right_{key}" for key in on}
    condition = F.expr(
        " AND ".join(
            f"{quoted_name(key)} <=> {quoted_name(renamed[key])}"
            for key in reversed(on)
        )
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join against ``lookup_df``. Null keys never match.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions of ``df``.
    Splitting requires both sides to come directly from a shuffle, which is not the case for a table just grouped
    by the join keys. Null-safe keys hash differently, so they always force that shuffle.
    """
    non_null_lookup = lookup_df.where(
        " AND ".join(f"{quoted_name(key)} IS NOT NULL" for key in on)
    )
    return null_safe_join(df, non_null_lookup, on, how)


class LookupResult(NamedTuple):
    found: DataFrame
    missing: DataFrame


def lookup_required(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> LookupResult:
    """Join to ``lookup_df`` and return the matched and unmatched rows separately."""
    return LookupResult(
        lookup_join(df, lookup_df, on),
        lookup_join(df, lookup_df.select(*on), on, "left_anti"),
    )


def find_unreferenced_rows(
    df: DataFrame, references: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is absent from ``references``, which may contain duplicate keys."""
    return lookup_join(df, references.select(*on).distinct(), on, "left_anti")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: Column,
    right_id: Column,
    how: str = "inner",
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Perform a null-safe many-to-many inner or left join, balancing the output across tasks.

    A key with a few thousand rows on both sides is too small for Spark's skew detection, yet yields millions of
    pairs. Such keys are detected with a sketch and split into tiles. The keys of both inputs are scanned up front,
    so they should be cheap to compute.
    """
    tiling = Tiling(left, right, on, pairs_per_tile, keep_unmatched=how == "left")
    if tiling.grids is None:
        return null_safe_join(left, right, on, how)

    num_partitions = get_tile_partition_count(left.sparkSession)
    left_tiled = tiling.place_left(left_id).repartition(num_partitions, "_tile")
    right_tiled = (
        tiling.place_right(right_id)
        .drop(*on, "_copies")
        .repartition(num_partitions, "_tile")
    )
    joined = left_tiled.join(
        right_tiled.withColumn("_matched", F.lit(True)), "_tile", how
    )
    # A replicated row has a match in some tile, so an empty tile must not emit it as unmatched.
    return joined.where(F.col("_matched") | (F.col("_copies") == 1)).drop(
        "_tile", "_matched", "_copies"
    )


def get_tile_partition_count(spark: SparkSession) -> int:
    """Return an explicit partition count, which stops Spark from coalescing tiles because their input is small."""
    return max(
        get_task_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


class Tiling:
    """Splits each join key's rows from two tables into tiles with bounded row and pair counts.

    The tiles of a key form a grid. Each row is salted by its id along its own axis and replicated along the
    other, so every pair occurs in exactly one ``_tile``. Only keys that need more than one tile have a grid.
    If such a key has no match, its rows are dropped, except for left rows when ``keep_unmatched`` is set.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str],
        pairs_per_tile: int = PAIRS_PER_TILE,
        rows_per_tile: int = ROWS_PER_TILE,
        keep_unmatched: bool = False,
    ):
        self._left = left
        self._right = right
        self._on = on
        sizes = find_heavy_hitters(
            {"_height": left, "_width": right},
            on,
            min(math.sqrt(pairs_per_tile), rows_per_tile),
        )
        height, width = F.col("_height"), F.col("_width")

        def count_tiles(size: Column, other_size: Column) -> Column:
            """Count the tiles along one axis. Tiles are square if possible, else elongated along the longer side."""
            tile_breadth = F.least(
                F.greatest(other_size, F.lit(1.0)), F.lit(math.sqrt(pairs_per_tile))
            )
            return F.ceil(
                size / F.least(pairs_per_tile / tile_breadth, F.lit(rows_per_tile))
            )

        is_large = (height * width > pairs_per_tile) | (
            F.greatest(height, width) > rows_per_tile
        )
        row_tiles = count_tiles(height, width)
        column_tiles = F.greatest(
            count_tiles(width, height), F.lit(int(keep_unmatched))
        )
        grids = sizes and materialize(
            sizes.where(is_large).select(
                *on, row_tiles.alias("_row_tiles"), column_tiles.alias("_column_tiles")
            )
        )
        self.grids = None if grids is None or grids.isEmpty() else grids

    def place_left(self, row_id: Column) -> DataFrame:
        """Return each left row once per assigned ``_tile``, with its replication factor in ``_copies``."""
        return self._place(self._left, row_id, salted="row", copied="column")

    def place_right(self, row_id: Column) -> DataFrame:
        """Return each right row once per assigned ``_tile``, with its replication factor in ``_copies``."""
        return self._place(self._right, row_id, salted="column", copied="row")

    def _place(
        self, df: DataFrame, row_id: Column, salted: str, copied: str
    ) -> DataFrame:
        salt = F.coalesce(
            F.pmod(F.xxhash64(row_id), F.col(f"_{salted}_tiles")), F.lit(0)
        )
        replica_index = F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))
        if self.grids is None:
            with_grid = df.withColumns(
                dict.fromkeys(("_row_tiles", "_column_tiles"), F.lit(1).cast("bigint"))
            )
        else:
            with_grid = null_safe_join(df, self.grids, self._on, "left")
        return (
            with_grid.withColumn("_copies", F.coalesce(f"_{copied}_tiles", F.lit(1)))
            .where(F.col("_copies") > 0)
            .withColumns({f"_{salted}_tile": salt, f"_{copied}_tile": replica_index})
            .withColumn("_tile", F.struct(*self._on, "_row_tile", "_column_tile"))
            .drop("_row_tile", "_column_tile", "_row_tiles", "_column_tiles")
        )
