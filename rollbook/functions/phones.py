"""Select a contact's preferred phone number and format it for the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import (
    WHITESPACE_CLASS,
    ColumnOrName,
    empty_as_null,
    strip_text,
    remove_chars,
)

# Phone types mapped to contact columns, in priority order.
PHONE_COLUMNS = {"cell": "cell_phone", "work": "work_phone", "home": "home_phone"}

_NORTH_AMERICAN = r"^(?:\+?1)?[2-9]\d\d[2-9]\d{6}\z"
_INTERNATIONAL = r"^\+[2-9]\d{7,14}\z"


def preferred_phone() -> Column:
    """Return the contact's highest-priority non-empty phone number, without validating it."""
    return F.coalesce(*(empty_as_null(column) for column in PHONE_COLUMNS.values()))


def preferred_phone_kind() -> Column:
    return F.coalesce(
        *(
            F.when(F.col(column) != "", phone_type)
            for phone_type, column in PHONE_COLUMNS.items()
        )
    )


def compact_phone(number: ColumnOrName) -> Column:
    """Remove hyphens, parentheses and spaces from a phone number, keeping dots, ``+`` and letters."""
    return strip_text(remove_chars(number, "-() "))


def e164_phone(number: ColumnOrName) -> Column:
    """Format a phone number as E.164, defaulting to the US country code. Return null if the format is invalid."""
    cleaned = F.regexp_replace(number, f"[-.(){WHITESPACE_CLASS}]", "")
    us_e164 = F.concat(F.lit("+1"), F.substring(cleaned, -10, 10))
    return F.when(cleaned.rlike(_NORTH_AMERICAN), us_e164).when(
        cleaned.rlike(_INTERNATIONAL), cleaned
    )
