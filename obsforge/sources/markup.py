"""Extract tables from HTML pages and XML documents.

Only cell extraction runs in Python. Spark has no HTML reader, and its XML reader accepts text
after the root element and keeps nested tags in values.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from xml.etree import ElementTree

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import lit, udf

# Pickle this module by value so it runs on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Grid = list[list[str | None]]

# HTMLParser asserts on malformed declarations and fails on very long numeric character references.
_PARSER_ERRORS = (
    ElementTree.ParseError,
    AssertionError,
    ValueError,
    LookupError,
    OverflowError,
)


class _HtmlTableParser(HTMLParser):
    """Collects the rows of the first table with a given id as lists of [tag, text] cells."""

    def __init__(self, table_id: str):
        super().__init__()
        self.table_id = table_id
        self.rows = None
        self.depth = 0
        self.cell = None

    def handle_starttag(self, tag, attrs):
        if tag == "table" and self.depth:
            self.depth += 1
        elif tag == "table" and self.rows is None and ("id", self.table_id) in attrs:
            self.rows, self.depth = [[]], 1
        elif self.depth == 1 and tag == "tr":
            self.rows.append([])
            self.cell = None
        elif self.depth == 1 and tag in ("th", "td"):
            self.cell = [tag, ""]
            self.rows[-1].append(self.cell)

    def handle_endtag(self, tag):
        if self.depth == 1 and tag in ("th", "td", "tr", "table"):
            self.cell = None
        if self.depth and tag == "table":
            self.depth -= 1

    def handle_data(self, data):
        if self.cell:
            self.cell[1] += data


def _parse_html_grid(page: str, table_id: str) -> Grid | None:
    parser = _HtmlTableParser(table_id)
    try:
        parser.feed(page)
        parser.close()
    except _PARSER_ERRORS:
        return None
    rows = [row for row in parser.rows or () if row]
    if not rows or rows[0][0][0] != "th":
        return None
    records = [row for row in rows[1:] if any(tag == "td" for tag, _ in row)]
    return [[text for _, text in row] for row in (rows[0], *records)]


def _parse_xml_grid(document: str, record_tag: str) -> Grid | None:
    try:
        root = ElementTree.fromstring(document)
    except _PARSER_ERRORS:
        return None
    records = [
        {field.tag: "".join(field.itertext()) for field in reversed(record)}
        for record in root.iterfind(record_tag)
    ]
    header = sorted({name for record in records for name in record})
    return [header, *([record.get(name) for name in header] for record in records)]


def html_grid(page: Column | str, table_id: str) -> Column:
    """Return an HTML table's header and data rows, or null if the table or header is missing."""
    return udf(_parse_html_grid, "array<array<string>>", useArrow=True)(
        page, lit(table_id)
    )


def xml_grid(document: Column | str, record_tag: str) -> Column:
    """Return a header of field names and one row per top-level record, or null if malformed."""
    return udf(_parse_xml_grid, "array<array<string>>", useArrow=True)(
        document, lit(record_tag)
    )
