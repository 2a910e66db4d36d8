"""XLSX worksheet parsing, since Spark has no built-in reader for the format."""

from __future__ import annotations

import io
import sys
import zlib
from collections.abc import Sequence
from datetime import date, timedelta
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import udf

# Pickle these helpers by value so they run on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Epochs of the two Excel date systems, keyed by the workbook's date1904 flag.
_EPOCHS = {False: date(1899, 12, 30), True: date(1904, 1, 1)}
_ZIP_ERRORS = (BadZipFile, zlib.error, EOFError, RuntimeError)
_CORRUPT_WORKBOOK_ERRORS = (
    *_ZIP_ERRORS,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)


def _extract_text(element: ElementTree.Element) -> str:
    return "".join(node.text or "" for node in element.iterfind(".//{*}t"))


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    raw_value = cell.findtext("{*}v")
    match cell.get("t"):
        case "inlineStr":
            return _extract_text(cell)
        case "s" if raw_value:
            return shared_strings[int(raw_value)]
        case "b" if raw_value:
            return str(raw_value == "1")
    return raw_value


def _read_sheet_rows(content: bytes, sheet_name: str) -> tuple[list[dict], date]:
    """Return the sheet's non-empty rows, keyed by column letter, and the workbook's date epoch."""
    with ZipFile(io.BytesIO(content)) as archive:

        def read_xml(path: str) -> ElementTree.Element:
            return ElementTree.fromstring(
                archive.read(f"xl/{path.removeprefix('/xl/')}")
            )

        workbook = read_xml("workbook.xml")
        targets = {
            rel.get("Id"): rel.get("Target")
            for rel in read_xml("_rels/workbook.xml.rels")
        }
        sheet = {
            entry.get("name"): entry for entry in workbook.iterfind(".//{*}sheet")
        }[sheet_name]
        (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
        has_shared = "xl/sharedStrings.xml" in archive.namelist()
        shared_strings = (
            [_extract_text(item) for item in read_xml("sharedStrings.xml")]
            if has_shared
            else []
        )
        rows = [
            {
                cell.attrib["r"].rstrip("0123456789"): _parse_cell_value(
                    cell, shared_strings
                )
                for cell in row
            }
            for row in read_xml(targets[rel_id]).iterfind(".//{*}row")
        ]
    is_1904 = any(
        e.get("date1904") in ("1", "true") for e in workbook.iterfind("{*}workbookPr")
    )
    return [row for row in rows if any(row.values())], _EPOCHS[is_1904]


def parse_workbook_sheet(
    content: Column, sheet_name: str, date_columns: Sequence[str]
) -> Column:
    """Parse a sheet's header and data rows into arrays of strings.

    Returns null if the sheet is missing or the file is corrupt. Booleans become "True" or "False",
    and serial dates in `date_columns` are formatted as yyyy-MM-dd.
    """

    def format_serial_date(value: str | None, epoch: date) -> str | None:
        days = (value or "").removesuffix(".0")
        return (
            str(epoch + timedelta(int(days)))
            if days.isdecimal() and len(days) < 7
            else value
        )

    def parse_sheet(workbook: bytes) -> list[list[str | None]] | None:
        try:
            (header, *records), epoch = _read_sheet_rows(workbook, sheet_name)
        except _CORRUPT_WORKBOOK_ERRORS:
            return None
        date_letters = [
            letter for letter, name in header.items() if name in date_columns
        ]
        for record in records:
            record.update(
                {
                    letter: format_serial_date(record.get(letter), epoch)
                    for letter in date_letters
                }
            )
        return [[row.get(letter) for letter in header] for row in (header, *records)]

    return udf(parse_sheet, "array<array<string>>", useArrow=True)(content)
