"""Format postal addresses for sheets and mailing labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import ColumnOrName, null_as_empty, strip_text

# State names that families often enter in full, mapped to postal abbreviations. The first match is used.
STATE_CODES = {"massachusetts": "MA", "new hampshire": "NH", "rhode island": "RI"}


def address_case(text: ColumnOrName) -> Column:
    """Replace everything except ASCII letters, digits and ``& # . -`` with spaces, then capitalize each word."""
    return F.initcap(
        F.regexp_replace(strip_text(null_as_empty(text)), "[^A-Za-z0-9&#.-]", " ")
    )


def state_code(state: ColumnOrName) -> Column:
    """Map a known state name to its postal abbreviation. Other values are trimmed and uppercased."""
    lowered = F.lower(state)
    matches = [
        F.when(lowered.contains(name), code) for name, code in STATE_CODES.items()
    ]
    return F.coalesce(*matches, F.upper(strip_text(null_as_empty(state))))


def street_address(line1: ColumnOrName, line2: ColumnOrName) -> Column:
    """Normalize and concatenate two address lines, skipping duplicate or blank lines."""
    first = address_case(line1)
    second = address_case(line2)
    non_blank_lines = [F.when(F.trim(line) != "", line) for line in (first, second)]
    return F.when(first == second, first).otherwise(F.concat_ws(", ", *non_blank_lines))


def city_state_zip(
    city: ColumnOrName, state: ColumnOrName, zip_code: ColumnOrName
) -> Column:
    """Return ``City, State ZIP`` as entered, or null if any part is null."""
    return F.concat(city, F.lit(", "), state, F.lit(" "), zip_code)


def normalize_city_state_zip(
    city: ColumnOrName, state: ColumnOrName, zip_code: ColumnOrName
) -> Column:
    """Return ``City, ST 12345`` for a mailing label, leaving missing parts empty."""
    zip5 = strip_text(F.substring(null_as_empty(zip_code), 1, 5))
    return city_state_zip(address_case(city), state_code(state), zip5)
