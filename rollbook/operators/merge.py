"""Join two tables with the merge semantics that spreadsheet users expect."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from rollbook.functions.text import column_named
from rollbook.operators.columns import fill_defaults
from rollbook.operators.joins import PAIRS_PER_TILE, tiled_join

ROW_ID = "_row_id"
LEFT_SUFFIX, RIGHT_SUFFIX = "_x", "_y"


@dataclass(frozen=True)
class MergeSpec:
    """Configuration for merging two tables.

    Left keys, right keys and key defaults are paired by position; there may be fewer defaults than keys.
    ``default`` fills all remaining nulls on both sides. Defaults are applied before the join, so the right
    columns of an unmatched row stay null. Null keys match each other unless ``nulls_match`` is False.
    """

    left_keys: Sequence[str]
    right_keys: Sequence[str]
    how: str = "left"
    left_key_defaults: Sequence[str] = ()
    right_key_defaults: Sequence[str] = ()
    default: str | None = None
    sort_by: Sequence[str] = ()
    nulls_match: bool = True

    def __post_init__(self) -> None:
        if self.how not in ("inner", "left"):
            raise ValueError(f"a merge is 'inner' or 'left', not {self.how!r}")
        if not self.left_keys or len(self.left_keys) != len(self.right_keys):
            raise ValueError("both sides need the same number of keys, at least one")
        if max(len(self.left_key_defaults), len(self.right_key_defaults)) > len(
            self.left_keys
        ):
            raise ValueError("there are more key defaults than keys")

    def check_keys(self, left: DataFrame, right: DataFrame) -> None:
        for df, keys in ((left, self.left_keys), (right, self.right_keys)):
            if missing := [key for key in keys if key not in df.columns]:
                raise ValueError(f"no such key column: {', '.join(missing)}")


def merge_tables(
    left: DataFrame,
    right: DataFrame,
    spec: MergeSpec,
    within: Sequence[str] = (),
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Return one row per matching pair of rows, plus the unmatched left rows for a left merge.

    The ``within`` columns are additional join keys. They appear once in the output, as do same-named key pairs;
    other columns present on both sides get the suffix ``_x`` or ``_y``. Both inputs need a ``ROW_ID`` that
    distinguishes duplicate rows, and the result has one too. Sorting is left to the writer.
    """
    spec.check_keys(left, right)
    left = _apply_defaults(
        left, spec.left_keys, spec.left_key_defaults, spec.default, within
    )
    right = _apply_defaults(
        right, spec.right_keys, spec.right_key_defaults, spec.default, within
    )

    key_pairs = [*zip(within, within), *zip(spec.left_keys, spec.right_keys)]
    key_types = [
        _resolve_common_type(left.schema[lhs].dataType, right.schema[rhs].dataType)
        for lhs, rhs in key_pairs
    ]
    join_keys = [f"_key{position}" for position in range(len(key_pairs))]
    shared_keys = {lhs for lhs, rhs in key_pairs if lhs == rhs}
    left_names = [name for name in left.columns if name != ROW_ID]
    right_names = [
        name for name in right.columns if name != ROW_ID and name not in shared_keys
    ]
    collisions = {name.lower() for name in left_names} & {
        name.lower() for name in right_names
    }

    def project_side(
        df: DataFrame, names: list[str], key_names: Sequence[str], suffix: str
    ) -> DataFrame:
        return df.select(
            *(
                column_named(name).cast(dtype).alias(key)
                for name, dtype, key in zip(key_names, key_types, join_keys)
            ),
            *(
                column_named(name).alias(
                    name + suffix if name.lower() in collisions else name
                )
                for name in names
            ),
            F.col(ROW_ID).alias(ROW_ID + suffix),
        )

    left_side = project_side(left, left_names, [*within, *spec.left_keys], LEFT_SUFFIX)
    right_side = project_side(
        right, right_names, [*within, *spec.right_keys], RIGHT_SUFFIX
    )
    if not spec.nulls_match:
        right_side = right_side.dropna(subset=join_keys)
    row_ids: list[Column] = [F.col(ROW_ID + LEFT_SUFFIX), F.col(ROW_ID + RIGHT_SUFFIX)]
    merged = tiled_join(
        left_side, right_side, join_keys, *row_ids, spec.how, pairs_per_tile
    )
    return merged.withColumn(ROW_ID, F.xxhash64(*row_ids)).drop(*join_keys, *row_ids)


def _apply_defaults(
    df: DataFrame,
    keys: Sequence[str],
    key_defaults: Sequence[str],
    default: str | None,
    within: Sequence[str],
) -> DataFrame:
    base_defaults = (
        {}
        if default is None
        else {name: default for name in df.columns if name not in (ROW_ID, *within)}
    )
    return fill_defaults(df, base_defaults | dict(zip(keys, key_defaults)))


def _resolve_common_type(left: DataType, right: DataType) -> DataType | str:
    """Return the comparison type for two join keys. Differing types widen if both are numeric, else become string."""
    if left == right:
        return left
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return "bigint"
    return (
        "double"
        if isinstance(left, NumericType) and isinstance(right, NumericType)
        else "string"
    )
