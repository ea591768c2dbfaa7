"""Sorting, numbering and run detection within groups of any size.

A window partitioned by group would sort the largest group in a single task. These operators instead split
the rows into evenly sized range partitions, process each one locally, and exchange only one summary row per
group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import column_named
from rollbook.operators.joins import null_safe_join
from rollbook.storage.workspace import materialize, with_size_stats


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, as spreadsheets do. Return ``df`` unchanged if ``columns`` is empty."""
    return df.orderBy(*_asc_nulls_last(columns)) if columns else df


def _asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [column_named(column).asc_nulls_last() for column in columns]


def _range_partition_and_sort(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort, adding the partition id ``_slice`` and a ``_position`` that is consecutive within it.

    Range boundaries are sampled, so the result is materialized to give all readers the same ones. Ties are
    broken by source partition id, which is stable across retries, so equal keys can also span partitions.
    """
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    sort_order = _asc_nulls_last([*columns, "_origin"])
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *sort_order
    )
    return materialize(
        partitioned.sortWithinPartitions(*sort_order)
        .withColumns(position_columns)
        .drop("_origin")
    )


def _sum_preceding_partitions(value: Column, group_by: Sequence[str]) -> Column:
    preceding = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(preceding), F.lit(0))


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Number each group's rows from 1 without gaps, in ascending order with nulls last."""
    sorted_df = _range_partition_and_sort(df, [*group_by, *order_by])
    sizes = sorted_df.groupBy(*group_by, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    offset = _sum_preceding_partitions(F.col("_rows"), group_by) - F.col("_first") + 1
    offsets = with_size_stats(sizes.select(*group_by, "_slice", offset.alias("_shift")))
    joined = null_safe_join(sorted_df, offsets, [*group_by, "_slice"])
    return joined.withColumn(output_column, F.col("_position") + F.col("_shift")).drop(
        "_slice", "_position", "_shift"
    )


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add the sum of ``value_column`` over all preceding rows in ascending order. Ties are ordered arbitrarily."""
    sorted_df = _range_partition_and_sort(df, order_by)
    sums = sorted_df.groupBy("_slice").agg(F.sum(value_column).alias("_sum"))
    offsets = with_size_stats(
        sums.select(
            "_slice", _sum_preceding_partitions(F.col("_sum"), []).alias("_shift")
        )
    )
    running_sum = F.sum(value_column).over(
        Window.partitionBy("_slice").orderBy("_position")
    )
    result = sorted_df.join(offsets, "_slice").withColumn(
        output_column, F.col("_shift") + running_sum - F.col(value_column)
    )
    return result.drop("_slice", "_position", "_shift")


def rank_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Rank the rows within each group like SQL ``RANK``, in ascending order with nulls last.

    Only the distinct keys and their counts are sorted, so ties add no sorting cost.
    """
    keys = [*group_by, *order_by]
    key_counts = _range_partition_and_sort(
        df.groupBy(*keys).agg(F.count("*").alias("_ties")), keys
    )
    sizes = key_counts.groupBy(*group_by, "_slice").agg(F.sum("_ties").alias("_rows"))
    offsets = sizes.select(
        *group_by,
        "_slice",
        _sum_preceding_partitions(F.col("_rows"), group_by).alias("_shift"),
    )
    running_count = F.sum("_ties").over(
        Window.partitionBy(*group_by, "_slice").orderBy("_position")
    )
    ranks = null_safe_join(key_counts, offsets, [*group_by, "_slice"]).select(
        *keys,
        (F.col("_shift") + running_count - F.col("_ties") + 1).alias(output_column),
    )
    return null_safe_join(df, with_size_stats(ranks), keys)


def collapse_runs(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per run of consecutive equal values within each group, using null-safe equality.

    The output has the group columns, a 1-based ``run_no``, the value and ``run_length``. ``run_start`` and
    ``next_start`` hold the first ``order_by`` column, which must not be null, at the start of this run and the next.
    """
    sorted_df = _range_partition_and_sort(df, [*group_by, *order_by]).withColumn(
        "_at", F.col(order_by[0])
    )
    local_runs = _find_partition_runs(sorted_df, group_by, value_column)
    is_last_run = F.col("_run") == F.col("_last_run")
    next_start = F.when(is_last_run, F.col("_next_slice_at")).otherwise(
        F.col("_next_at")
    )
    return (
        null_safe_join(
            local_runs,
            _resolve_partition_boundaries(local_runs, group_by, value_column),
            [*group_by, "_slice"],
        )
        .groupBy(
            *group_by,
            (F.col("_first_run_no") + F.col("_run")).alias("run_no"),
            value_column,
        )
        .agg(
            F.min("_at").alias("run_start"),
            F.max_by(next_start, "_slice").alias("next_start"),
            F.sum("_rows").alias("run_length"),
        )
    )


def _find_partition_runs(
    sorted_df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Find the runs within each partition, numbered from 0 in ``_run``. Runs that span partitions are split."""
    window = Window.partitionBy(*group_by, "_slice").orderBy("_position")
    changed = (F.row_number().over(window) > 1) & ~F.lag(value_column).over(
        window
    ).eqNullSafe(F.col(value_column))
    return (
        sorted_df.withColumns(
            {"_changed": changed, "_next_at": F.lead("_at").over(window)}
        )
        .withColumn("_run", F.count_if("_changed").over(window))
        .groupBy(*group_by, "_slice", "_run", value_column)
        .agg(
            F.min("_at").alias("_at"),
            F.max("_next_at").alias("_next_at"),
            F.count("*").alias("_rows"),
        )
    )


def _resolve_partition_boundaries(
    local_runs: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """For each group and partition, return its first run's group-wide number and where the next partition starts."""
    boundaries = local_runs.groupBy(*group_by, "_slice").agg(
        F.min_by(value_column, "_run").alias("_opening"),
        F.max_by(value_column, "_run").alias("_closing"),
        F.max("_run").alias("_last_run"),
        F.min("_at").alias("_opens_at"),
    )
    window = Window.partitionBy(*group_by).orderBy("_slice")
    continues_run = (F.row_number().over(window) > 1) & F.lag("_closing").over(
        window
    ).eqNullSafe(F.col("_opening"))
    preceding_runs = _sum_preceding_partitions(
        F.col("_opens_run") + F.col("_last_run"), group_by
    )
    return boundaries.withColumn("_opens_run", (~continues_run).cast("int")).select(
        *group_by,
        "_slice",
        "_last_run",
        (preceding_runs + F.col("_opens_run")).alias("_first_run_no"),
        F.lead("_opens_at").over(window).alias("_next_slice_at"),
    )
