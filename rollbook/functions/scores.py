"""Parse scores and levels from exam report cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import ColumnOrName

# Matches the start of a heading such as "2026 Level 2 Reading".
LEVEL_HEADING = r"^\d{4} Level (\d) (?U:\w)"


def score_numerator(cell: ColumnOrName) -> Column:
    """Extract the numerator (``42`` from ``42/50``), or return ``0`` if the cell is not a single fraction."""
    parts = F.split(cell, "/")
    return F.when(F.size(parts) == 2, F.get(parts, 0)).otherwise("0")


def exam_level(headings: ColumnOrName) -> Column:
    """Extract the exam level from the first matching heading, defaulting to ``0``."""
    heading = F.get(F.filter(headings, lambda text: text.rlike(LEVEL_HEADING)), 0)
    return F.coalesce(F.regexp_extract(heading, LEVEL_HEADING, 1), F.lit("0"))


def parse_unsigned_int(cell: ColumnOrName, max_digits: int) -> Column:
    """Cast the cell to int if it consists of 1 to ``max_digits`` ASCII digits; otherwise return null."""
    return F.regexp_substr(cell, F.lit(rf"^\d{{1,{max_digits}}}\z")).cast("int")
