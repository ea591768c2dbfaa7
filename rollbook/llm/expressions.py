"""Helpers for array expressions that must run in near-linear time in the text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row. Inside a lambda Spark would otherwise compute or copy it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array in O(log n) passes (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr)))), arr, scan_step
        ),
    )
