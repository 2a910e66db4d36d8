"""Parse strings into typed values. Malformed input returns null and never fails the job.

Spark's built-in casts are too permissive for feed data: they accept `7d` as a number, `yes` as a
boolean and `2025` as a timestamp. These parsers validate the format before casting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    lit,
    nanvl,
    regexp_extract,
    replace,
    when,
)

from obsforge.functions.text import WHITE_SPACE
from obsforge.functions.times import null_if_ambiguous
from obsforge.schema import ZONE_OFFSET

_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_WALL_TIME = rf"{_DATE}[ T]{_HOUR_MINUTE}(?::[0-5][0-9])?"
_OFFSET = r"Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Above this limit, doubles cannot represent every integer exactly.
_ID_LIMIT = 2**53


def _full_match_pattern(pattern: str) -> str:
    return rf"\A{WHITE_SPACE}*+{pattern}{WHITE_SPACE}*+\z"


def to_number(text: Column, signed_zero: bool = False) -> Column:
    """Parse a finite decimal number such as `-3.`, `.5` or `1e3`, ignoring surrounding whitespace.

    -0 is normalized to 0 unless `signed_zero` is set.
    """
    # Fast path: most values contain only digits, dots and minus signs, where the cast is strict.
    needs_regex = text.rlike("[^-.0-9]")
    number_str = regexp_extract(text, _full_match_pattern(f"({_NUMBER})"), 1)
    return finite_or_null(
        when(needs_regex, number_str).otherwise(text).try_cast("double"), signed_zero
    )


def finite_or_null(value: Column, signed_zero: bool = False) -> Column:
    """Replace NaN and infinity with null. -0 is normalized to 0 unless `signed_zero` is set."""
    # A conditional would make Spark compute the value twice. This is 0 if it is finite, else NaN.
    zero_or_nan = value - value
    return nanvl(
        value - zero_or_nan if signed_zero else value + zero_or_nan,
        lit(None).cast("double"),
    )


def as_id(number: Column) -> Column:
    """Cast `number` to bigint if it is a positive, exactly representable integer, else null."""
    is_valid_id = (number > 0) & (number < _ID_LIMIT) & (number % 1 == 0)
    return when(is_valid_id, number.try_cast("bigint"))


def to_whole_number(text: Column) -> Column:
    """Parse an integer such as `7`, `7.0` or `7e0`. Plain digits keep full 64-bit precision."""
    number = to_number(text)
    return coalesce(
        regexp_extract(text, _full_match_pattern("([+-]?[0-9]++)"), 1).try_cast(
            "bigint"
        ),
        when(number % 1 == 0, number.try_cast("bigint")),
    )


def in_range(number: Column, low: float, high: float | None) -> Column:
    """Check that `low <= number <= high`. There is no upper bound if `high` is None."""
    return number >= low if high is None else number.between(low, high)


def null_if_out_of_range(number: Column, low: float, high: float | None) -> Column:
    """Replace out-of-range values with null."""
    return when(in_range(number, low, high), number)


def to_flag(text: Column) -> Column:
    """Parse `true`/`1`/`1.0` or `false`/`0`/`0.0`, ignoring case and surrounding whitespace."""
    return when(text.rlike(_full_match_pattern(r"(?i:true|1|1\.0)")), True).when(
        text.rlike(_full_match_pattern(r"(?i:false|0|0\.0)")), False
    )


def to_strict_flag(text: Column) -> Column:
    """Parse a boolean, accepting only the exact strings `True` and `False`."""
    return when(text == "True", True).when(text == "False", False)


def to_iso_date(text: Column) -> Column:
    """Parse a valid date in strict `yyyy-MM-dd` format."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def to_iso_minute(text: Column) -> Column:
    """Parse a valid timestamp in strict `yyyy-MM-ddTHH:mm` format."""
    return when(
        text.rlike(rf"\A{_ISO_DATE}T{_HOUR_MINUTE}\z"), text.try_cast("timestamp_ntz")
    )


def to_local_time(text: Column, zone: str = ZONE_OFFSET) -> Column:
    """Parse a timestamp with optional seconds and UTC offset into local time in `zone`.

    Input without an offset is treated as local. If `zone` is a region ID, such input returns null
    when it falls in a DST gap or overlap. The result is independent of the session time zone.
    """
    is_fixed_offset = zone[0] in "+-"

    def validate_local_time(timestamp: Column) -> Column:
        return timestamp if is_fixed_offset else null_if_ambiguous(timestamp, zone)

    timestamp_str = regexp_extract(
        text, _full_match_pattern(f"({_WALL_TIME})(?:{_OFFSET})?"), 1
    )
    wall_time = replace(timestamp_str, lit("/"), lit("-")).try_cast("timestamp_ntz")
    offset_regex = rf":[0-9]{{2}}({_OFFSET})"
    converted = convert_timezone(
        regexp_extract(text, offset_regex, 1), lit(zone), wall_time
    )
    # Fast path: the canonical format needs no conversion, and the cast ignores its optional offset.
    local_offset_regex = f"(?:{re.escape(zone)})?" if is_fixed_offset else ""
    is_canonical = text.rlike(
        rf"\A{_ISO_DATE}[ T]{_HOUR_MINUTE}:[0-5][0-9]{local_offset_regex}\z"
    )
    return (
        when(is_canonical, validate_local_time(text.try_cast("timestamp_ntz")))
        .when(text.rlike(offset_regex), converted)
        .otherwise(validate_local_time(wall_time))
    )
