"""Strict parsing of JSON documents stored in string columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    sha2,
    to_json,
    transform,
    when,
    zip_with,
)

from obsforge.functions.parsing import to_number, to_whole_number

_UNLIMITED = str(2**31 - 1)
STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}


def is_json(text_col: str = "file_text") -> Column:
    """Check that the text is exactly one complete JSON value. Duplicate keys are allowed.

    Spark ignores trailing content and returns partial results for truncated input. To detect both,
    the text is wrapped in an array with its own hash as a sentinel. Text cannot contain its own
    hash, so the sentinel is parsed as the second element only if the text is one well-formed value.
    """
    sentinel = sha2(text_col, 256)
    wrapped = concat(lit("["), text_col, lit(',"'), sentinel, lit('"]'))
    return get(from_json(wrapped, "array<string>", STANDARD_JSON), 1).eqNullSafe(
        coalesce(sentinel, lit(""))
    )


def with_parsed_json(
    df: DataFrame, schema: str, text_col: str = "file_text"
) -> DataFrame:
    """Add a `document` column parsed with `schema`; null unless the text is one valid JSON value.

    Fields with a type mismatch become null without affecting the others. The envelope prevents
    Spark from coercing an object to a single-element array.
    """
    envelope = concat(lit('{"body":'), text_col, lit("}"))
    parsed = when(
        is_json(text_col), from_json(envelope, f"body {schema}", STANDARD_JSON)
    )
    # Use a generator so that predicate pushdown does not repeat the parsing inside filters.
    return (
        df.withColumn("_reading", explode_outer(array(parsed)))
        .withColumn("document", col("_reading.body"))
        .drop("_reading")
    )


def parse_json_objects(text_col: str, schema: str, field: str | None = None) -> Column:
    """Parse each object in a JSON array with `schema`. The array is top-level or under `field`.

    Non-object elements are dropped. Returns null if there is no such array.
    """

    def parse_array(json_col: Column | str) -> Column:
        if field is None:
            return from_json(json_col, "array<string>", STANDARD_JSON)
        return from_json(json_col, f"{field} array<string>", STANDARD_JSON)[field]

    # Parsing strips quotes, so mask a string's leading brace to distinguish it from an object.
    masked_items = parse_array(regexp_replace(text_col, r'"(\{|\\u007[bB])', '" '))
    objects = zip_with(
        parse_array(text_col),
        masked_items,
        lambda item, masked: when(masked.startswith("{"), item),
    )
    return transform(
        array_compact(objects), lambda item: from_json(item, schema, STANDARD_JSON)
    )


def variant_schema(fields: Iterable[str]) -> str:
    """Build a struct schema string with each field typed as variant."""
    return f"struct<{', '.join(f'{field}: variant' for field in fields)}>"


def is_absent(value: Column) -> Column:
    """Check whether a variant field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_boolean(value: Column) -> Column:
    """Cast a variant to boolean if it is a JSON boolean; otherwise return null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_literal(value: Column) -> Column:
    """Serialize a variant to JSON, with strings quoted. Return null if missing or JSON null."""
    return when(~is_absent(value), to_json(value))


def json_number(value: Column) -> Column:
    """Convert a variant to double if it is a finite JSON number; otherwise return null."""
    return to_number(to_json(value))


def json_whole_number(value: Column) -> Column:
    """Convert a variant to bigint if it is an integer-valued JSON number; otherwise return null."""
    return to_whole_number(to_json(value))
