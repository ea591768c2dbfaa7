"""String helpers for cleaning manually entered text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode whitespace, including non-breaking spaces, plus the separators U+001C to U+001F.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks (e.g. from a file header)."""
    return F.col(quoted_name(name))


def null_string() -> Column:
    return F.lit(None).cast("string")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal in a single JVM call; ``lit`` would make several calls per element."""
    return F.expr(
        f"CAST(array({', '.join(map(sql_literal, values))}) AS array<string>)"
    )


def sql_literal(value: str | int) -> str:
    """Format a value as a SQL literal, also escaping braces to prevent Spark's ``${...}`` variable substitution."""
    return (
        str(value)
        if isinstance(value, int)
        else "'" + re.sub(r"(['\\{])", r"\\\1", value) + "'"
    )


def strip_text(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(WHITESPACE))


def remove_chars(text: ColumnOrName, characters: str) -> Column:
    """Remove a small set of characters. This operates on bytes, so it is several times faster than ``translate``."""
    return reduce(
        lambda acc, character: F.replace(acc, F.lit(character)),
        characters,
        as_column(text),
    )


def single_spaced(text: ColumnOrName) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, WHITESPACE_CLASS + "+", " "))


def normalize_for_matching(text: ColumnOrName) -> Column:
    """Normalize case and whitespace for name matching."""
    return F.lower(single_spaced(text))


def null_as_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def empty_as_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return strip_text(null_as_empty(text)) == ""


def recode(text: ColumnOrName, mapping: Mapping[str, str | int]) -> Column:
    """Look up the text in a small static mapping, returning null if the key is missing."""
    lookup_map = F.expr(
        f"map({', '.join(sql_literal(part) for entry in mapping.items() for part in entry)})"
    )
    return F.try_element_at(lookup_map, as_column(text))


def file_name(path: ColumnOrName = "file_path") -> Column:
    return F.substring_index(path, "/", -1)
