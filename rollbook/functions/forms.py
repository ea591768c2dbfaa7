"""Extract registration form answers and derive learning portal codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import ColumnOrName, as_column

# Maps each report column to its form question and the default used when the question is absent.
FORM_QUESTIONS = {
    "PhotoRelease": ("PhotoRelease", "N"),
    "Nikolaus": ("Permission for Nikolaus", "None"),
    "Allergies": ("Allergies", ""),
    "IEPor504": ("IEP or 504 in regular school", ""),
}

# Portal code characters that do not shift to the next code point.
SHIFT_EXCEPTIONS = {"z": "a", "Z": "A", "9": "0", "-": "~"}

_ASCII = "".join(map(chr, range(0x20, 0x7F)))
_SHIFTED_ASCII = "".join(
    SHIFT_EXCEPTIONS.get(character, chr(ord(character) + 1)) for character in _ASCII
)
_LAST_BEFORE_SURROGATES = 0xD7FF
_FIRST_AFTER_SURROGATES = 0xE000
_LAST_CODE_POINT = 0x10FFFF


def get_custom_field(fields: ColumnOrName, question: str, default: str) -> Column:
    """Return the first answer to a question, even if null. Use ``default`` only if the question is absent."""
    entry = F.get(F.filter(fields, lambda field: field["field_name"] == question), 0)
    fallback = F.struct(
        F.lit(question).alias("field_name"), F.lit(default).alias("field_value")
    )
    return F.coalesce(entry, fallback)["field_value"]


def get_form_answer(column: str, fields: ColumnOrName = "custom_fields") -> Column:
    """Return the form answer for a report column listed in ``FORM_QUESTIONS``."""
    return get_custom_field(fields, *FORM_QUESTIONS[column])


def shift_code(code: ColumnOrName) -> Column:
    """Shift each character by one. The result is trivial to derive and must not be treated as a secret."""
    shifted_unicode = F.array_join(F.transform(F.split(code, ""), _shift_character), "")
    return F.when(_is_ascii(code), _shift_ascii(code)).otherwise(shifted_unicode)


def _is_ascii(text: ColumnOrName) -> Column:
    return ~as_column(text).rlike("[^ -~]")


def _shift_ascii(text: ColumnOrName) -> Column:
    return F.translate(text, _ASCII, _SHIFTED_ASCII)


def _shift_character(character: Column) -> Column:
    code_point = F.ascii(character)
    next_code_point = F.when(
        code_point == _LAST_BEFORE_SURROGATES, _FIRST_AFTER_SURROGATES
    ).otherwise(F.least(code_point + 1, F.lit(_LAST_CODE_POINT)))
    return F.when(_is_ascii(character), _shift_ascii(character)).otherwise(
        F.format_string("%c", next_code_point)
    )
