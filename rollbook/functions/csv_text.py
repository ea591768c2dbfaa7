"""Parse CSV text into records and cells, and serialize rows as CSV.

Spark's CSV reader maps all files in a scan to a single header by position. These expressions let each file
use its own header, so exports with reordered or missing columns can be read in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import ColumnOrName, as_column, quoted_name

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# A quote opens a quoted value only at the start of a cell; elsewhere it is a literal character.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_TEXT}"?|"|\r(?!\n))++'
_UP_TO_OPEN_QUOTE = rf'^(?:[^"]++|(?<![^,])"{_QUOTED_TEXT}"|(?<=[^,])")*+"'
_CELL_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_QUOTED_CELL = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'

BYTE_ORDER_MARK = "\ufeff"


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    column = as_column(text)
    return F.when(
        column.startswith(BYTE_ORDER_MARK), F.substr(column, F.lit(2))
    ).otherwise(column)


def split_records(file_text: ColumnOrName) -> Column:
    """Split CSV text into raw records, header first. Empty lines are skipped; quoted line breaks are preserved."""
    return F.regexp_extract_all(strip_byte_order_mark(file_text), F.lit(_RECORD), 0)


def first_record(file_text: ColumnOrName) -> Column:
    """Return the raw header record, or null if the file has none."""
    return F.regexp_substr(strip_byte_order_mark(file_text), F.lit(_RECORD))


def ends_in_quotes(line: ColumnOrName, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted cell, using the same rules as ``split_records``."""
    return (F.concat(F.lit('"'), line) if starts_in_quotes else as_column(line)).rlike(
        _UP_TO_OPEN_QUOTE
    )


def split_cells(record: ColumnOrName) -> Column:
    """Split a record into cells, unquoting them but leaving them otherwise unchanged."""

    def unquote(cell: Column) -> Column:
        quoted_text, trailing_text = (
            F.regexp_extract(cell, _QUOTED_CELL, group) for group in (1, 2)
        )
        unquoted = F.concat(
            F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text
        )
        return F.when(cell.startswith('"'), unquoted).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_CELL_AFTER_COMMA), 1
    )
    has_quotes = as_column(record).contains('"')
    return F.when(has_quotes, F.transform(raw_cells, unquote)).otherwise(
        F.split(record, ",")
    )


def writer_options(num_columns: int) -> dict[str, str]:
    """Return CSV writer options that preserve whitespace, escape quotes by doubling, and write null and '' as empty.

    Empty values are quoted in single-column output, as they would otherwise produce empty lines, which readers skip.
    """
    empty_value = '""' if num_columns == 1 else ""
    return {
        "escape": '"',
        "emptyValue": empty_value,
        "nullValue": empty_value,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def render_record(columns: Sequence[str]) -> Column:
    """Serialize the named columns as one CSV record."""
    return F.to_csv(F.struct(*map(quoted_name, columns)), writer_options(len(columns)))


def render_cells(cells: ColumnOrName) -> Column:
    """Serialize a string array as one CSV record, for rows too wide to have a column per cell."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)

    return F.regexp_replace(
        F.array_join(F.transform(cells, quote_if_needed), ",", ""), r"\A\z", '""'
    )
