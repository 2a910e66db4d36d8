"""Serialization and parsing for the CSV exchange format.

Files are UTF-8 with a header. Timestamps are ISO 8601 with an offset (UTC for columns ending in
`_utc`, local otherwise). Booleans are True or False, doubles keep full precision, and nulls are
empty fields.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from obsforge.functions.parsing import (
    to_iso_date,
    to_local_time,
    to_number,
    to_strict_flag,
    to_whole_number,
)
from obsforge.functions.times import format_iso_timestamp
from obsforge.schema import ZONE_OFFSET, to_ddl

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Every file's header must match the schema, and every row must have the expected field count.
STRICT_CSV_OPTIONS = CSV_OPTIONS | {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def _get_utc_offset(column: str) -> str:
    return "+00:00" if column.endswith("_utc") else ZONE_OFFSET


def to_exchange(df: DataFrame) -> DataFrame:
    """Format timestamp, date and boolean columns as exchange-format strings."""
    formatted_columns = {}
    for name, data_type in df.dtypes:
        if data_type == "timestamp_ntz":
            formatted_columns[name] = format_iso_timestamp(
                col(name), _get_utc_offset(name)
            )
        elif data_type == "boolean":
            formatted_columns[name] = when(col(name), "True").when(~col(name), "False")
        elif data_type == "date":
            formatted_columns[name] = col(name).cast("string")
    return df.withColumns(formatted_columns)


def _parse_column(name: str, data_type: str) -> Column:
    parsers = {
        "string": lambda text: coalesce(text, lit("")),
        "bigint": to_whole_number,
        "double": lambda text: to_number(text, signed_zero=True),
        "boolean": to_strict_flag,
        "date": to_iso_date,
        "timestamp_ntz": lambda text: to_local_time(text, _get_utc_offset(name)),
    }
    return parsers[data_type](col(name)).alias(name)


def read_exchange_text(
    spark: SparkSession, folder: str, columns: Iterable[str]
) -> DataFrame:
    """Read all columns as strings. Fail on mismatched or reordered columns, or missing fields."""
    schema = to_ddl(dict.fromkeys(columns, "string"))
    return spark.read.schema(schema).options(**STRICT_CSV_OPTIONS).csv(folder)


def read_exchange(
    spark: SparkSession, folder: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read typed rows. Unparseable values become null; empty strings are preserved."""
    raw_df = read_exchange_text(spark, folder, columns)
    return raw_df.select(
        *(_parse_column(name, data_type) for name, data_type in columns.items())
    )
