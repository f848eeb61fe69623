"""Tables inside raw HTML pages, one output row per cell.

Pages are parsed where they lie, one Arrow batch at a time, with the
standard library's HTML parser; nothing is fetched.  Nested tables are
numbered in document order and their cells belong to the innermost table.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CELL_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("table_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("is_header", T.BooleanType()),
    T.StructField("text", T.StringType()),
])


class _TableCells(HTMLParser):
    """Collects (table_no, row_no, col_no, is_header, text) of every cell."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.cells: list[tuple[int, int, int, bool, str]] = []
        self._stack: list[dict] = []
        self._next_table = 0

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._stack.append({"no": self._next_table, "row": -1, "col": -1, "cell": None})
            self._next_table += 1
        elif not self._stack:
            return
        elif tag == "tr":
            t = self._stack[-1]
            self._close_cell(t)  # end tags may be left out
            t["row"] += 1
            t["col"] = -1
        elif tag in ("td", "th"):
            t = self._stack[-1]
            if t["row"] < 0:
                t["row"] = 0
            self._close_cell(t)
            t["col"] += 1
            t["cell"] = {"header": tag == "th", "text": []}

    def handle_endtag(self, tag):
        if not self._stack:
            return
        t = self._stack[-1]
        if tag in ("td", "th", "tr"):
            self._close_cell(t)
        elif tag == "table":
            self._close_cell(t)
            self._stack.pop()

    def handle_data(self, data):
        if self._stack and self._stack[-1]["cell"] is not None:
            self._stack[-1]["cell"]["text"].append(data)

    def _close_cell(self, t):
        cell = t["cell"]
        if cell is not None:
            text = " ".join("".join(cell["text"]).split())
            self.cells.append((t["no"], t["row"], t["col"], cell["header"], text))
            t["cell"] = None

    def close(self):
        super().close()
        while self._stack:
            self._close_cell(self._stack.pop())


def cells_of(html: str | None) -> list[tuple[int, int, int, bool, str]]:
    """Cells of every table in one page."""
    if not html:
        return []
    parser = _TableCells()
    parser.feed(html)
    parser.close()
    return parser.cells


def extract_html_tables(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``(page_id, table_no, row_no, col_no, is_header, text)`` for every table cell."""
    src = pages.select(pages[key].cast("long").alias("page_id"), pages[html].alias("html"))

    def parse(batches):
        for pdf in batches:
            out = [(pid, *cell) for pid, doc in zip(pdf["page_id"], pdf["html"])
                   for cell in cells_of(doc)]
            yield pd.DataFrame(out, columns=[f.name for f in CELL_SCHEMA.fields]).astype(
                {"page_id": "int64", "table_no": "int32", "row_no": "int32", "col_no": "int32",
                 "is_header": "bool"})

    return src.mapInPandas(parse, CELL_SCHEMA)
