"""Rows of HTML tables from stored web pages.

Spark has no HTML reader and its XPath functions reject the unclosed tags that real pages carry,
so each page is tokenised in the Python worker with the standard library's ``html.parser``,
inside ``mapInPandas`` (Arrow batches of pages in, table rows out). Pages are independent, so the
job parallelises over pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROW_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("list_pos", T.IntegerType()),
    T.StructField("table_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

_CELL_TAGS = {"td", "th"}
_TAG_START = re.compile(r"<(?:[A-Za-z/!?]|$)")


class _TableRows(HTMLParser):
    """Collects ``(table_no, [(tag, text), ...])`` per ``tr``.

    Missing end tags are implied: a ``tr`` closes the open cell and row, a ``td``/``th`` closes
    the open cell, and the end of a table or of the page closes everything inside it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables_seen = 0
        self.stack: list[dict] = []
        self.rows: list[tuple[int, list[tuple[str, str]]]] = []

    def _close_cell(self, table: dict) -> None:
        if table["cell"] is not None:
            tag, parts = table["cell"]
            table["row"].append((tag, " ".join("".join(parts).split())))
            table["cell"] = None

    def _close_row(self, table: dict) -> None:
        self._close_cell(table)
        if table["row"] is not None:
            self.rows.append((table["no"], table["row"]))
            table["row"] = None

    def _close_table(self) -> None:
        self._close_row(self.stack[-1])
        self.stack.pop()

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables_seen += 1
            self.stack.append({"no": self.tables_seen, "row": None, "cell": None})
        elif not self.stack:
            return
        elif tag == "tr":
            self._close_row(self.stack[-1])
            self.stack[-1]["row"] = []
        elif tag in _CELL_TAGS:
            table = self.stack[-1]
            self._close_cell(table)
            if table["row"] is None:
                table["row"] = []
            table["cell"] = (tag, [])
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag):
        if not self.stack:
            return
        if tag == "table":
            self._close_table()
        elif tag == "tr":
            self._close_row(self.stack[-1])
        elif tag in _CELL_TAGS:
            self._close_cell(self.stack[-1])

    def handle_data(self, data):
        if self.stack and self.stack[-1]["cell"] is not None:
            self.stack[-1]["cell"][1].append(data)

    def finish(self) -> None:
        self.close()
        while self.stack:
            self._close_table()


def without_open_tag(html: str) -> str:
    """The page without a tag at its end that was cut off before its ``>``."""
    cut = _TAG_START.search(html, html.rfind(">") + 1)
    return html if cut is None else html[:cut.start()]


def table_rows(html: str | None) -> list[tuple[int, int, list[str]]]:
    """``(table_no, row_no, cells)`` for every row that has a ``td`` cell, in document order.

    Tables are numbered from 1 in the order they open; ``row_no`` counts the returned rows of a
    table. Cell text has markup removed, entities decoded and white space squished.
    """
    if not html:
        return []
    parser = _TableRows()
    parser.feed(without_open_tag(html))
    parser.finish()
    out, counters = [], {}
    for table_no, cells in sorted(parser.rows, key=lambda r: r[0]):
        if not any(tag == "td" for tag, _ in cells):
            continue
        counters[table_no] = counters.get(table_no, 0) + 1
        out.append((table_no, counters[table_no], [text for _, text in cells]))
    return out


def _rows_of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        records = []
        for page_id, list_pos, html in zip(pages["page_id"], pages["list_pos"], pages["html"]):
            for table_no, row_no, cells in table_rows(html):
                records.append((page_id, list_pos, table_no, row_no, cells))
        yield pd.DataFrame.from_records(records, columns=[f.name for f in ROW_SCHEMA.fields])


def html_table_rows(pages: DataFrame) -> DataFrame:
    """Every data row of every table of ``pages`` (columns page_id, list_pos, html).

    Copies of a page (same page_id) are read once.
    """
    from seatwise.session import ship_package

    ship_package(pages.sparkSession)
    distinct = pages.dropDuplicates(["page_id"]).select("page_id", "list_pos", "html")
    return distinct.mapInPandas(_rows_of_pages, ROW_SCHEMA)
