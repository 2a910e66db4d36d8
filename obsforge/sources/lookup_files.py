"""Parse lookup files (JSON, CSV, TSV, HTML, XML, XLSX) into typed records.

`files` always has the columns file_path, source_name and file_text, whether it comes from a table
of delivered files or from `read_text_folder`. Each file declares its own columns, in any order.
Every format is first parsed into string cells, which then share the same type conversion rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    get,
    isnotnull,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from obsforge.functions.json_values import (
    json_literal,
    parse_json_objects,
    json_string,
    variant_schema,
    with_parsed_json,
)
from obsforge.functions.parsing import (
    to_iso_date,
    to_number,
    to_strict_flag,
    to_whole_number,
)
from obsforge.functions.text import trimmed
from obsforge.sources.files import read_text_folder
from obsforge.sources.layouts import HTML_TABLE_ID, Layout
from obsforge.sources.markup import html_grid, xml_grid
from obsforge.sources.workbooks import parse_workbook_sheet

_CSV_FIELD = r',("(?:[^"]++|"")*+"?+[^,]*+|[^,]*+)'
_QUOTED_FIELD = r'\A"((?:[^"]++|"")*+)"?+'

_PARSERS = {
    "string": lambda text: text,
    "bigint": to_whole_number,
    "double": to_number,
    "date": to_iso_date,
    "boolean": to_strict_flag,
}


def _split_lines(text: Column) -> Column:
    """Strip any byte order mark and split the text into non-empty lines."""
    return array_remove(split(ltrim(text, lit("\ufeff")), r"\r?\n"), "")


def _split_csv_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        value = replace(regexp_replace(field, _QUOTED_FIELD, "$1"), lit('""'), lit('"'))
        return when(field.startswith('"'), value).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def _trim_fields(row: Column) -> Column:
    return transform(row, trimmed)


def _read_grid_cells(
    files: DataFrame,
    layout: Layout,
    rows: Column,
    parse_row: Callable[[Column], Column],
) -> DataFrame:
    """Extract cells from each file's `rows` by header name. `parse_row` returns a row's fields."""
    indices = (
        f"int(array_position(header, '{name}')) - 1 AS {name}_at"
        for name in layout.columns
    )
    cells = (
        f"nullif(get(fields, {name}_at), '') AS {name}_text" for name in layout.columns
    )
    has_columns = " AND ".join(f"{name}_at >= 0" for name in layout.columns)
    return (
        files.select("file_path", rows.alias("rows"))
        .withColumn("header", parse_row(get("rows", 0)))
        .selectExpr("file_path", "header IS NOT NULL AS is_readable", "rows", *indices)
        .selectExpr(
            "*", "posexplode_outer(slice(rows, 2, array_size(rows))) AS (position, row)"
        )
        .withColumn("fields", parse_row(col("row")))
        .selectExpr(
            "file_path",
            "is_readable",
            f"{has_columns} AS has_columns",
            "position",
            *cells,
        )
    )


def _read_csv_cells(files: DataFrame, layout: Layout) -> DataFrame:
    return _read_grid_cells(
        files, layout, _split_lines(col("file_text")), _split_csv_fields
    )


def _read_tsv_cells(files: DataFrame, layout: Layout) -> DataFrame:
    lines = _split_lines(regexp_replace("file_text", r"#[^\n]*", ""))
    return _read_grid_cells(files, layout, lines, lambda line: split(line, "\t"))


def _read_html_cells(files: DataFrame, layout: Layout) -> DataFrame:
    return _read_grid_cells(
        files, layout, html_grid("file_text", HTML_TABLE_ID), _trim_fields
    )


def _read_xml_cells(files: DataFrame, layout: Layout) -> DataFrame:
    return _read_grid_cells(
        files, layout, xml_grid("file_text", "record"), _trim_fields
    )


def _read_workbook_cells(files: DataFrame, layout: Layout) -> DataFrame:
    """Read cells from the worksheet named after the lookup."""
    date_columns = [
        name for name, data_type in layout.columns.items() if data_type == "date"
    ]
    grid = parse_workbook_sheet(
        col("file_text").cast("binary"), layout.name, date_columns
    )
    return _read_grid_cells(files, layout, grid, lambda row: row)


def _read_json_cells(files: DataFrame, layout: Layout) -> DataFrame:
    """Read JSON cells. Numeric columns keep their JSON literals, so quoted numbers are rejected."""
    objects = when(
        isnotnull("document"),
        parse_json_objects("file_text", variant_schema(layout.columns)),
    )
    column_checks = (
        f"exists(objects, o -> o.{name} IS NOT NULL)" for name in layout.columns
    )
    cells = (
        (json_string if data_type == "string" else json_literal)(
            col("record")[name]
        ).alias(f"{name}_text")
        for name, data_type in layout.columns.items()
    )
    return (
        with_parsed_json(files, "array<string>")
        .select("file_path", objects.alias("objects"))
        .selectExpr(
            "*",
            "objects IS NOT NULL AS is_readable",
            f"{' AND '.join(column_checks)} AS has_columns",
        )
        .selectExpr("*", "posexplode_outer(objects) AS (position, record)")
        .select("file_path", "is_readable", "has_columns", "position", *cells)
    )


_CELL_READERS = {
    "JSON": _read_json_cells,
    "CSV": _read_csv_cells,
    "TXT": _read_tsv_cells,
    "HTML": _read_html_cells,
    "XML": _read_xml_cells,
    "XLSX": _read_workbook_cells,
}


def scan_records(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse the layout's files into typed columns, raw `<column>_text` columns and file flags.

    The flags are `is_readable` and `has_columns`. A file without records produces one row with a
    null record_no. `bad_cells` counts a record's non-empty cells that failed type conversion.
    """
    cells = _CELL_READERS[layout.file_format](
        files.filter(col("source_name") == layout.name), layout
    )
    typed_columns = {
        name: _PARSERS[dtype](col(f"{name}_text"))
        for name, dtype in layout.columns.items()
    }
    bad_cell_count = " + ".join(
        f"bigint({c}_text IS NOT NULL AND {c} IS NULL)" for c in layout.columns
    )
    return (
        layout.with_join_keys(cells.withColumns(typed_columns))
        .selectExpr(
            "*", "bigint(position + 1) AS record_no", f"{bad_cell_count} AS bad_cells"
        )
        .drop("position")
    )


def read_records(files: DataFrame, layout: Layout, *extra_columns: str) -> DataFrame:
    """Return the typed records of each readable file, numbered in order. Duplicates are kept."""
    columns = list(layout.columns)
    if "city" in columns:
        columns.insert(columns.index("city") + 1, "city_key")
    records = scan_records(files, layout).filter("record_no IS NOT NULL")
    return records.select("file_path", "record_no", *columns, *extra_columns)


def read_record_folder(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Apply `read_records` to a folder whose files all use the given layout."""
    return read_records(read_text_folder(spark, folder, layout.name), layout)
