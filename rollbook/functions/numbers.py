"""Expressions for decimal numbers stored as strings to preserve arbitrary precision."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?\d++(?:\.\d++)?\z"


def normalize_number(text: Column) -> Column:
    """Normalize a string matching ``NUMBER_PATTERN`` to its shortest form: ``+09.50`` to ``9.5``, ``-0`` to ``0``."""
    digits = F.regexp_replace(text, r"^[+-]?0*(?=\d)", "")
    trimmed = F.when(
        text.contains("."), F.rtrim(F.rtrim(digits, F.lit("0")), F.lit("."))
    ).otherwise(digits)
    return F.concat(F.when(text.rlike("^-[0.]*+[1-9]"), "-").otherwise(""), trimmed)


def numeric_sort_key(normalized: Column) -> Column:
    """Build a string key, prefixed with 0 or 1, that sorts ``normalize_number`` output in numeric order."""
    digits = F.ltrim(normalized, F.lit("-"))
    magnitude_key = F.concat(
        F.lpad(F.length(F.substring_index(digits, ".", 1)).cast("string"), 10, "0"),
        digits,
    )
    # Negative numbers sort in reverse order; if one is a prefix of another, the shorter one sorts last.
    negative_key = F.concat(
        F.lit("0"),
        F.translate(magnitude_key, string.digits, string.digits[::-1]),
        F.lit("~"),
    )
    return F.when(normalized.startswith("-"), negative_key).otherwise(
        F.concat(F.lit("1"), magnitude_key)
    )
