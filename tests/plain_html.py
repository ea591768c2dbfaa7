"""Simple, unoptimized HTML table parser used as a reference implementation in tests."""

from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import product


@dataclass
class _Table:
    rows: list = field(default_factory=list)
    in_row: bool = False
    cell: dict | None = None


class _TableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables, self.open = [], []

    def handle_starttag(self, tag, attributes):
        if tag == "table":
            self.tables.append(_Table())
            self.open.append(self.tables[-1])
        elif self.open and tag in ("tr", "td", "th"):
            table = self.open[-1]
            if tag == "tr" or not table.in_row:
                table.rows.append([])
            table.in_row, table.cell = True, None
            if tag != "tr":
                table.cell = dict(attributes, text="", is_header=tag == "th")
                table.rows[-1].append(table.cell)
        else:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.open and tag == "table":
            self.open.pop()
        elif self.open and tag in ("td", "th", "tr", "thead", "tbody", "tfoot"):
            self.open[-1].cell = None
            self.open[-1].in_row &= tag in ("td", "th")

    def handle_data(self, data):
        if (
            self.open
            and self.open[-1].cell
            and self.cdata_elem not in ("script", "style")
        ):
            self.open[-1].cell["text"] += data


def parse_page_grids(page: str | None) -> list[tuple[int, dict]]:
    """Return each table's row count and a grid mapping ``(row, column)`` to ``(is_header, text)``."""
    parser = _TableParser()
    parser.feed(page or "")
    parser.close()
    return [(len(table.rows), _build_grid(table.rows)) for table in parser.tables]


def _build_grid(rows):
    grid = {}
    for row_idx, row in enumerate(rows):
        for cell in row:
            column = min(
                set(range(len(grid) + 1))
                - {grid_col for grid_row, grid_col in grid if grid_row == row_idx}
            )
            height, width = (
                int(cell[span]) if cell.get(span, "").isdigit() else 1
                for span in ("rowspan", "colspan")
            )
            for position in product(
                range(row_idx, min(row_idx + height, len(rows))),
                range(column, column + width),
            ):
                grid.setdefault(
                    position, (cell["is_header"], " ".join(cell["text"].split()))
                )
    return grid


def parse_table_rows(page: str | None, table_idx: int) -> list[list[str]] | None:
    """Return the given table's rows padded to equal length, or None if the page has no such table."""
    grids = parse_page_grids(page)
    if table_idx >= len(grids):
        return None
    height, grid = grids[table_idx]
    width = max((column + 1 for _, column in grid), default=0)
    return [
        [grid.get((row, column), (False, ""))[1] for column in range(width)]
        for row in range(height)
    ]
