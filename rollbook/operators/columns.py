"""Column helpers for conforming a DataFrame to a fixed schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from rollbook.functions.text import column_named, null_string


def conform_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, in order, adding any missing ones as null strings."""
    existing = set(df.columns)
    return df.select(
        *(
            column_named(name) if name in existing else null_string().alias(name)
            for name in columns
        )
    )


def insert_column(
    df: DataFrame, name: str, value: Column | str | int, after: str
) -> DataFrame:
    """Add a constant or computed column directly after another one."""
    columns = [column_named(column) for column in df.columns]
    columns.insert(df.columns.index(after) + 1, F.lit(value).alias(name))
    return df.select(*columns)


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Fill nulls with each column's default, casting the column to string if its type cannot hold the default."""

    def fill_column(name: str, data_type: DataType) -> Column:
        if name not in defaults:
            return column_named(name)
        common_type = (
            data_type
            if _is_numeric_literal_for(defaults[name], data_type)
            else "string"
        )
        return F.coalesce(
            column_named(name).cast(common_type),
            F.lit(defaults[name]).cast(common_type),
        ).alias(name)

    return df.select(*(fill_column(field.name, field.dataType) for field in df.schema))


def _is_numeric_literal_for(text: str, data_type: DataType) -> bool:
    digits = text.removeprefix("-")
    if isinstance(data_type, FractionalType):
        digits = digits.replace(".", "", 1)
    return (
        isinstance(data_type, IntegralType | FractionalType)
        and digits.isascii()
        and digits.isdigit()
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and ensure it is evaluated only once.

    Spark re-evaluates an ordinary column for each filter on it, but not the output of a generator.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return a generator column that emits one row per label whose condition is true, and no rows if none match."""
    return F.explode(
        F.array_compact(
            F.array(
                *(F.when(condition, label) for label, condition in conditions.items())
            )
        )
    )
