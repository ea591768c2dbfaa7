"""Validate, parse and clean JSON strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import ColumnOrName, as_column

_LONG_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end-of-document-5f1c7be2"

_LATIN1_ESCAPE = r"\\u00[0-9a-f]{2}"
_NON_LATIN1_ESCAPE = r"\\u(?!00)[0-9a-f]{4}"


def parses_natively(text: ColumnOrName) -> Column:
    """Check whether Spark parses the entire text as one well-formed JSON object or array. Never returns null.

    Spark also rejects valid documents with deep nesting or very long tokens; ``json_walk`` handles those.
    Spark stops parsing after the first value, so the text is wrapped in an array and followed by a sentinel.
    The sentinel is the second element only if the value has no trailing content.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    sentinel_matches = (
        F.get(F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == _END_SENTINEL
    )
    return F.coalesce(
        as_column(text).rlike(r"^\s*[\[{]") & sentinel_matches, F.lit(False)
    )


def get_json_member(document: ColumnOrName, key: str) -> Column:
    """Extract the value of a key from a JSON object as a string."""
    return F.from_json(document, f"`{key}` string", _LONG_STRING_OPTIONS)[key]


def parse_json_objects(document: ColumnOrName, schema: str) -> Column:
    """Parse the objects in a JSON array, or a single object, into an array of structs of type ``schema``.

    Arrays containing only objects need a single parse. Mixed-type arrays fail that parse and
    fall back to per-element parsing.
    """
    per_element = F.transform(
        _extract_object_strings(document), lambda text: F.from_json(text, schema)
    )
    return F.array_compact(
        F.coalesce(
            F.from_json(document, f"array<{schema}>", _LONG_STRING_OPTIONS), per_element
        )
    )


def _extract_object_strings(array_text: ColumnOrName) -> Column:
    """Return the elements of a JSON array as strings, replacing non-objects with null."""
    elements = F.from_json(array_text, "array<string>")
    # A string starting with a brace would look like an object, so detect types on a copy with those braces masked.
    masked_elements = F.from_json(
        F.regexp_replace(array_text, r'"(?:\{|\\u007[bB])', '" '), "array<string>"
    )
    return F.zip_with(
        elements,
        masked_elements,
        lambda element, masked: F.when(masked.startswith("{"), element),
    )


def repair_escapes(text: ColumnOrName) -> Column:
    """Decode lowercase ``\\uXXXX`` escapes up to U+00FF, then drop higher escapes and all backslashes."""
    latin1_only = F.regexp_replace(
        text, rf"{_NON_LATIN1_ESCAPE}|(?!{_LATIN1_ESCAPE})\\", ""
    )

    def decode(segment: Column, index: Column) -> Column:
        character = F.char(F.conv(F.substring(segment, 1, 2), 16, 10).cast("int"))
        return F.when(index == 0, segment).otherwise(
            F.overlay(segment, character, 1, 2)
        )

    decoded = F.array_join(F.transform(F.split(latin1_only, r"\\u00"), decode), "")
    return F.when(_has_backslash(text), F.replace(decoded, F.lit("\\"))).otherwise(
        as_column(text)
    )


def count_decoded_escapes(text: ColumnOrName) -> Column:
    """Count the Unicode escapes that ``repair_escapes`` decodes."""
    return _count_escapes(text, _LATIN1_ESCAPE)


def count_dropped_escapes(text: ColumnOrName) -> Column:
    """Count the Unicode escapes that ``repair_escapes`` drops."""
    return _count_escapes(text, _NON_LATIN1_ESCAPE)


def _count_escapes(text: ColumnOrName, pattern: str) -> Column:
    return (
        F.when(_has_backslash(text), F.regexp_count(text, F.lit(pattern)))
        .otherwise(0)
        .cast("bigint")
    )


def _has_backslash(text: ColumnOrName) -> Column:
    return as_column(text).contains("\\")
