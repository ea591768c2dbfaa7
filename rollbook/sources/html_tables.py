"""Extract tables from saved HTML pages as grids of text.

Web pages are rarely well-formed XML, which rules out Spark's XML functions. A lightweight parser extracts each
page's tables in the task that read the page; all downstream processing uses native Spark operations.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.columns import with_column_evaluated_once
from rollbook.session import register_module_by_value

register_module_by_value(__name__)

# Column indices are 32-bit integers, which caps the grid width.
_END_OF_GRID = 2**31 - 1
_COLUMNS_PER_STEP = 10_000

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        (/?(?:t[dhr]|table|thead|tbody|tfoot))(?![^\s/>])({_ATTRIBUTES_PATTERN})(?:>|\Z)
        | !--.*?(?:-->|\Z)
        | script(?![^\s/>]).*?(?:</script\s*>|\Z)
        | style(?![^\s/>]).*?(?:</style\s*>|\Z)
        | /?[a-z]{_ATTRIBUTES_PATTERN}(?:>|\Z)
        | [!?][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# A raw cell: (is_header, attributes, text fragments).
_Cell = tuple[bool, str, list[str]]
_Rows = list[list[_Cell]]
# The columns a cell covers in one row: (start, exclusive end, is_header, normalized text).
_CellSpan = tuple[int, int, bool, str]


def extract_html_cells(pages: DataFrame) -> DataFrame:
    """Explode ``html`` into one row per occupied grid position of each table.

    Adds zero-based ``table_no``, ``row_no`` and ``col_no``, plus ``is_header`` and ``cell_text``. Tables, including
    nested ones, are numbered in start-tag order, and a spanning cell is copied to every position it covers.
    """
    parse_spans_udf = F.arrow_udf(
        _parse_cell_spans,
        "array<struct<table_no int, row_no int, start int, end int, is_header boolean, cell_text string>>",
    )
    # Explode in two stages so that a very large colspan never needs a single array of all its columns.
    chunk_starts = F.sequence("start", F.col("end") - 1, F.lit(_COLUMNS_PER_STEP))
    chunk_end = F.col("start") + F.least(
        F.col("end") - F.col("start"), F.lit(_COLUMNS_PER_STEP)
    )
    return (
        pages.select("*", F.inline(parse_spans_udf("html")))
        .withColumn("start", F.explode(chunk_starts))
        .withColumn("start", F.explode(F.sequence("start", chunk_end - 1)))
        .withColumnRenamed("start", "col_no")
        .drop("html", "end")
    )


def extract_html_table_rows(pages: DataFrame, table_no: int) -> DataFrame:
    """Replace ``html`` with ``rows``: table ``table_no`` as an array of string arrays, or null if it is absent.

    Adjacent columns spanned by the same cells in every row are collapsed, keeping each cell aligned with its header.
    """
    parse_table_udf = F.arrow_udf(
        lambda html_batch: _parse_table(table_no, html_batch), "array<array<string>>"
    )
    return with_column_evaluated_once(pages, "rows", parse_table_udf("html")).drop(
        "html"
    )


def _parse_cell_spans(pages: pa.Array) -> pa.Array:
    spans_by_page = [
        [
            (table_no, row_no, *span)
            for table_no, rows in enumerate(_scan(page))
            for row_no, row_spans in enumerate(_resolve_cell_spans(rows))
            for span in row_spans
        ]
        for page in pages.to_pylist()
    ]
    position_fields = [
        (name, pa.int32()) for name in ("table_no", "row_no", "start", "end")
    ]
    return pa.array(
        spans_by_page,
        pa.list_(
            pa.struct(
                [
                    *position_fields,
                    ("is_header", pa.bool_()),
                    ("cell_text", pa.string()),
                ]
            )
        ),
    )


def _parse_table(table_no: int, pages: pa.Array) -> pa.Array:
    def iter_text_rows(grid: list[list[_CellSpan]]) -> Iterator[list[str]]:
        boundaries = sorted(
            {
                boundary
                for row_spans in grid
                for span in row_spans
                for boundary in span[:2]
            }
        )
        column_index = {boundary: index for index, boundary in enumerate(boundaries)}
        for row_spans in grid:
            row: list[str] = []
            for start, end, _, text in row_spans:
                row += [""] * (column_index[start] - len(row)) + [text] * (
                    column_index[end] - column_index[start]
                )
            yield row

    grids = [
        (
            list(iter_text_rows(_resolve_cell_spans(tables[table_no])))
            if table_no < len(tables)
            else None
        )
        for tables in map(_scan, pages.to_pylist())
    ]
    return pa.array(grids, pa.list_(pa.list_(pa.string())))


def _scan(page: str | None) -> list[_Rows]:
    """Parse each table on the page into rows of raw cells. Closing tags for cells and rows are optional."""
    tables: list[_Rows] = []
    table_stack = []
    rows = row = text_parts = None
    tokens = iter(_MARKUP_RE.split(page or "")[1:])
    for tag, attributes, following_text in zip(tokens, tokens, tokens):
        tag = tag and tag.lower()
        if tag == "table":
            table_stack.append((rows, row, text_parts))
            rows, row, text_parts = [], None, None
            tables.append(rows)
        elif tag is None or rows is None:
            pass
        elif tag in ("td", "th"):
            if row is None:
                rows.append(row := [])
            row.append((tag == "th", attributes, text_parts := []))
        elif tag in ("/td", "/th"):
            text_parts = None
        elif tag == "tr":
            rows.append(row := [])
            text_parts = None
        elif tag == "/table":
            rows, row, text_parts = table_stack.pop()
        else:
            row = text_parts = None
        if following_text and text_parts is not None:
            text_parts.append(following_text)
    return tables


def _resolve_cell_spans(rows: _Rows) -> list[list[_CellSpan]]:
    """Return each row's cell spans from left to right. Where spans overlap, the earlier cell takes precedence."""
    grid: list[list[_CellSpan]] = [[] for _ in rows]
    for row_no, row in enumerate(rows):
        row_spans, span_index, column = grid[row_no], 0, 0
        for is_header, attributes, text_parts in row:
            while span_index < len(row_spans) and row_spans[span_index][0] == column:
                span_index, column = span_index + 1, row_spans[span_index][1]
            span_attributes = (
                dict(_parse_span_attributes(attributes)) if attributes else {}
            )
            end = min(column + span_attributes.get("colspan", 1), _END_OF_GRID)
            normalized_text = " ".join("".join(map(html.unescape, text_parts)).split())
            for spanned_row in grid[
                row_no : row_no + span_attributes.get("rowspan", 1)
            ]:
                _fill_free_columns(spanned_row, column, end, is_header, normalized_text)
    return grid


def _fill_free_columns(
    row_spans: list[_CellSpan], start: int, end: int, is_header: bool, text: str
) -> None:
    """Assign the unoccupied columns in ``[start, end)`` to a cell, updating ``row_spans`` in place."""
    index = bisect_right(row_spans, start, key=itemgetter(1))
    while start < end:
        gap_end = min(row_spans[index][0], end) if index < len(row_spans) else end
        if start < gap_end:
            row_spans.insert(index, (start, gap_end, is_header, text))
        start, index = row_spans[index][1], index + 1


def _parse_span_attributes(attributes: str) -> Iterator[tuple[str, int]]:
    for name, *value_groups in _ATTRIBUTE_RE.findall(attributes):
        if match := re.match(r"\s*0*([1-9][0-9]*)", "".join(value_groups)):
            yield name.lower(), int(min(float(match[1]), _END_OF_GRID))
