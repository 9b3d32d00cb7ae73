"""Decoding HTML tables of landed pages on executors.

Spark's ``xpath`` needs well-formed XML and skips empty and nested cells, so
pages are parsed with Python's ``html.parser`` inside ``mapInArrow``: each
task decodes its own pages, and only the table rows leave Python.  Rows leave
after every few pages, so a task never holds more than those as Python
objects, however many pages a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from macropanel.executor_code import ship_by_value

ship_by_value(__name__)

# Pages that are decoded before their rows leave.
PAGES_AT_ONCE = 128

DECODED_FIELDS = "has_table boolean, headers array<string>, row_no int, cells array<string>"

# Elements that never have an end tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

TABLE_PARTS = {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"}
CELLS = {"td", "th", "caption"}


class _TableParser(HTMLParser):
    """Collects the first ``<table>`` inside the element with a given id.

    Header names are the ``th`` cells of its ``thead``; body rows are the
    ``tr`` rows of its ``tbody``.  A cell's text is the text of all its
    descendants, tags removed, not trimmed.  A new ``td``/``th`` or ``tr``
    closes an unclosed one, as browsers do.
    """

    def __init__(self, container_id: str):
        super().__init__(convert_charrefs=True)
        self.container_id = container_id
        self.open: list[str] = []  # open elements from the container inwards, none outside
        self.done = False
        self.found = False
        self.table_depth = 0  # nesting of tables inside the target table
        self.section = None  # "thead" / "tbody"
        self.headers: list[str] = []
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None
        self.cell_tag: str | None = None

    def _close_cell(self):
        if self.cell is not None:
            text = "".join(self.cell)
            if self.cell_tag == "th" and self.section == "thead":
                self.headers.append(text)
            elif self.cell_tag == "td" and self.section == "tbody" and self.row is not None:
                self.row.append(text)
            self.cell = None
            self.cell_tag = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None and self.section == "tbody":
            self.rows.append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        if self.done or tag in VOID_TAGS:
            return
        if not self.open:
            if dict(attrs).get("id") == self.container_id:
                self.open = [tag]
            return
        self.open.append(tag)
        if not self.found:
            if tag == "table":
                self.found = True
                self.table_depth = 1
            return
        if tag == "table":
            self.table_depth += 1
        if self.table_depth > 1:
            return
        if tag in ("thead", "tbody"):
            self._close_row()
            self.section = tag
        elif tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            self.cell = []
            self.cell_tag = tag

    def _closed_by(self, tag):
        """Position of the open element that an end tag closes, None for a stray one.

        As in browsers, an end tag inside a table reaches nothing outside it,
        and one inside a cell closes only parts of the table outside the cell.
        """
        for place in range(len(self.open) - 1, -1, -1):
            element = self.open[place]
            if element == tag:
                return place
            if element == "table" or (element in CELLS and tag not in TABLE_PARTS):
                return None
        return None

    def handle_endtag(self, tag):
        place = None if self.done else self._closed_by(tag)
        if place is None:
            return
        # An end tag also closes the unclosed elements inside its own.
        del self.open[place:]
        if not self.open:
            self._close_row()
            self.done = True
            return
        if not self.found:
            return
        if tag == "table":
            self.table_depth -= 1
            if self.table_depth == 0:
                self._close_row()
                self.done = True
            return
        if self.table_depth > 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in ("thead", "tbody"):
            self._close_row()
            self.section = None

    def handle_data(self, data):
        if self.found and not self.done and self.cell is not None:
            self.cell.append(data)


def parse_table(html: str, container_id: str = "results_box") -> tuple[bool, list[str], list[list[str]]]:
    """``(found, headers, body rows)`` of the first table inside ``#container_id``."""
    p = _TableParser(container_id)
    p.feed(html or "")
    p.close()
    if p.found and not p.done:
        p._close_row()
    return p.found, p.headers, p.rows


def _decode_batches(
    batches: Iterator[pa.RecordBatch], html: str, carry: list[str], container_id: str
) -> Iterator[pa.RecordBatch]:
    texts = pa.list_(pa.string())
    for batch in batches:
        for first in range(0, batch.num_rows, PAGES_AT_ONCE):
            pages = batch.slice(first, PAGES_AT_ONCE)
            page_of, has_table, header_rows, row_nos, cell_rows = [], [], [], [], []
            for page, text in enumerate(pages.column(html)):
                found, headers, rows = parse_table(text.as_py(), container_id)
                for row_no, cells in enumerate(rows, start=1) if found and rows else [(None, None)]:
                    page_of.append(page)
                    has_table.append(found)
                    header_rows.append(headers if found else None)
                    row_nos.append(row_no)
                    cell_rows.append(cells)
            carried = pages.select(carry).take(pa.array(page_of, pa.int32()))
            decoded = [pa.array(has_table), pa.array(header_rows, texts), pa.array(row_nos, pa.int32()), pa.array(cell_rows, texts)]
            yield pa.RecordBatch.from_arrays(
                [*carried.columns, *decoded], [*carry, "has_table", "headers", "row_no", "cells"]
            )


def html_table_rows(
    pages: DataFrame, html: str = "html", carry: list[str] | None = None, container_id: str = "results_box"
) -> DataFrame:
    """Decodes the table of every page into rows of ``carry`` columns plus
    ``has_table, headers, row_no, cells``.

    A page without the table gives one row with ``has_table`` false; a page
    whose table has no body rows gives one row with a null ``row_no``.
    Carried columns (page key, instrument, fetch time) pass through, so no
    join back to the pages is needed.
    """
    carry = carry if carry is not None else [c for c in pages.columns if c != html]
    src = pages.select(*carry, html)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in src.schema.fields if f.name in carry)
    schema = f"{fields}, {DECODED_FIELDS}"
    return src.mapInArrow(lambda it: _decode_batches(it, html, carry, container_id), schema)
