"""Parse and format dates, and derive school term boundaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import ColumnOrName, as_column

DAYS_BETWEEN_TERMS = 7


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict year-month-day string. Whitespace-padded, partial and invalid dates return null.

    A plain cast would also accept ``2025``, ``2025-09`` and trailing times.
    """
    return F.regexp_substr(text, F.lit(r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z")).try_cast(
        "date"
    )


def format_us_date(date: ColumnOrName) -> Column:
    return F.date_format(date, "MM/dd/yyyy")


def term_start(
    term: ColumnOrName, q1_start: ColumnOrName, q3_start: ColumnOrName
) -> Column:
    """Return the term's start date: the start of Q3 for the second term, otherwise the start of Q1."""
    return F.when(as_column(term) == "Second", as_column(q3_start)).otherwise(
        as_column(q1_start)
    )


def term_end(term: ColumnOrName, q3_start: ColumnOrName) -> Column:
    """Return the term's end date: one week before Q3 starts for the first term, otherwise null."""
    return F.when(as_column(term) == "First", F.date_sub(q3_start, DAYS_BETWEEN_TERMS))
