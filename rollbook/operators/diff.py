"""Compare two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import ColumnOrName


def symmetric_difference(
    sides: dict[str, DataFrame], keys: Sequence[str], label_col: str
) -> DataFrame:
    """Return the distinct keys found in only one of two labelled tables, with that table's label in ``label_col``."""
    (first_label, first), (second_label, second) = sides.items()
    tagged = first.select(*keys, F.lit(True).alias("_in_first")).union(
        second.select(*keys, F.lit(False))
    )
    source_label = F.when(F.every("_in_first"), first_label).when(
        ~F.some("_in_first"), second_label
    )
    return (
        tagged.groupBy(*keys)
        .agg(source_label.alias(label_col))
        .where(F.col(label_col).isNotNull())
    )


def combined_digest(*columns: ColumnOrName) -> Column:
    """Aggregate a set of distinct rows into a 128-bit digest that is independent of row order and partitioning.

    Applying it to keys and their digests produces the next level of a Merkle tree.
    """
    halves = (F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in (0, 1))
    return F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves))


def find_changed_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose ``digest`` differs or that exist on only one side. Keys must be unique on each side."""
    grouped = (
        old.select(*keys, "digest").union(new.select(*keys, "digest")).groupBy(*keys)
    )
    differs = (F.count("*") == 1) | (F.min("digest") != F.max("digest"))
    return grouped.agg(differs.alias("differs")).where("differs").drop("differs")


def diff_records(
    records: DataFrame,
    keys: Sequence[str],
    is_new: Column,
    fields: ColumnOrName,
    position: Column,
) -> DataFrame:
    """Compare old and new records whose fields are stored as a map of strings.

    Returns one row per key that differs, with ``change`` (``added``, ``removed`` or ``changed``), the ``old``
    and ``new`` fields, and for changed records ``differences``, a map from field to ``old_value`` and
    ``new_value``. A missing field is treated as null. Duplicate keys on either side are resolved by keeping the
    record with the highest ``position``.
    """
    paired = records.groupBy(*keys).agg(
        F.max_by(fields, F.when(~is_new, position)).alias("old"),
        F.max_by(fields, F.when(is_new, position)).alias("new"),
    )
    value_pairs = F.map_zip_with(
        "old",
        "new",
        lambda _, old, new: F.struct(old.alias("old_value"), new.alias("new_value")),
    )
    differences = F.map_filter(
        value_pairs, lambda _, pair: ~pair["old_value"].eqNullSafe(pair["new_value"])
    )
    change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    compared = paired.withColumns({"change": change, "differences": differences})
    return compared.where((F.col("change") != "changed") | (F.size("differences") > 0))


def diff_tables(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compare ``columns`` of two tables that have one row per key. See ``diff_records`` for the output."""
    fields = F.map_from_arrays(
        F.lit(list(columns)), F.array(*(F.col(name).cast("string") for name in columns))
    )
    records = old.select(
        *keys, fields.alias("_fields"), F.lit(False).alias("_is_new")
    ).union(new.select(*keys, fields, F.lit(True)))
    return diff_records(records, keys, F.col("_is_new"), "_fields", F.lit(0))


def explode_field_changes(diff: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode a diff into one row per changed field. Added and removed records get one row with an empty ``field``."""
    exploded = diff.select(
        *keys, "change", F.explode_outer("differences").alias("field", "cell")
    )
    return exploded.select(
        *keys,
        F.coalesce("field", F.lit("")).alias("field"),
        "change",
        "cell.old_value",
        "cell.new_value",
    )
