"""Write lookup records in their delivery file formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from obsforge.functions.text import escape_markup, trimmed
from obsforge.sources.exchange import CSV_OPTIONS, to_exchange
from obsforge.sources.layouts import HTML_TABLE_ID, Layout

# Each file is parsed by a single task, so large lookups are split across many files.
RECORDS_PER_FILE = 20_000


def normalise_for_export(records: DataFrame, layout: Layout) -> DataFrame:
    """Select the layout's columns and normalize strings to what the file format can represent.

    HTML and XML values are trimmed, and delimited formats have line breaks replaced with spaces.
    In both cases, empty strings become null.
    """

    def clean_column(name: str) -> Column:
        if layout.columns[name] != "string" or layout.file_format == "JSON":
            return col(name)
        is_markup = layout.file_format in ("HTML", "XML")
        text = trimmed(name) if is_markup else regexp_replace(name, r"[\r\n]+", " ")
        return nullif(text, lit("")).alias(name)

    return records.select(*map(clean_column, layout.columns))


def _wrap_in_tag(tag: str, *content: Column) -> Column:
    return concat_ws("", lit(f"<{tag}>"), *content, lit(f"</{tag}>"))


def _document_parts(layout: Layout) -> tuple[str, Column, str, str]:
    """Return a document's prefix, serialized record expression, record separator and suffix."""
    if layout.file_format == "JSON":
        record = to_json(struct(*layout.columns), {"ignoreNullFields": "false"})
        return "[\n", record, ",\n", "\n]"
    values = {name: escape_markup(col(name).cast("string")) for name in layout.columns}
    if layout.file_format == "XML":
        record = _wrap_in_tag(
            "record", *(_wrap_in_tag(name, value) for name, value in values.items())
        )
        prefix = '<?xml version="1.0" encoding="utf-8"?>\n<parameters>\n'
        return prefix, record, "\n", "\n</parameters>"
    header = "".join(f"<th>{name}</th>" for name in layout.columns)
    prefix = (
        f'<!doctype html>\n<html><meta charset="utf-8"><title>{layout.name}</title>\n'
        f'<table id="{HTML_TABLE_ID}">\n<tr>{header}</tr>\n'
    )
    record = _wrap_in_tag(
        "tr", *(_wrap_in_tag("td", value) for value in values.values())
    )
    return prefix, record, "\n", "\n</table></html>"


def write_lookup(
    records: DataFrame,
    layout: Layout,
    folder: str,
    record_count: int,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write `records` to a new folder as self-contained files of about `records_per_file` rows."""
    if layout.file_format in ("CSV", "TXT"):
        separator = "," if layout.file_format == "CSV" else "\t"
        writer = to_exchange(records).sortWithinPartitions(*layout.key).write
        writer.options(
            **CSV_OPTIONS, sep=separator, maxRecordsPerFile=records_per_file
        ).csv(folder)
        return

    prefix, record, separator, suffix = _document_parts(layout)
    file_count = -(-record_count // records_per_file)
    # With no grouping key, the global aggregation produces a document even for an empty lookup.
    group_keys = (
        [pmod(xxhash64(*layout.key), lit(file_count))] if file_count > 1 else []
    )
    body = array_join(sort_array(collect_list(record)), separator)
    documents = records.groupBy(*group_keys).agg(
        concat(lit(prefix), body, lit(suffix)).alias("document")
    )
    documents.select("document").write.option("maxRecordsPerFile", 1).text(folder)
