"""Readers for the JSON responses of the five web services.

Each reader takes archive rows and adds `defect`, the response's first validation error (null if
valid), and `entries`, an array of its records. Readers never raise on malformed input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    expr,
    from_json,
    get_json_object,
    isnull,
    struct,
    transform,
    year,
)

from obsforge.functions.json_values import (
    STANDARD_JSON,
    json_number,
    parse_json_objects,
    json_string,
    json_whole_number,
    variant_schema,
    with_parsed_json,
)
from obsforge.functions.parsing import to_iso_date, to_iso_minute
from obsforge.functions.text import first_matching_name
from obsforge.functions.times import dates_between
from obsforge.schema import ZONE_NAME, ZONE_OFFSET_SECONDS

COUNTRY_CODE = "CO"

# Mappings from API field names to output columns.
WEATHER_FIELDS = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "wind_speed_kmh",
}
SOLAR_FIELDS = {
    "shortwave_radiation_sum": "shortwave_radiation_sum_mj_m2",
    "daylight_duration": "daylight_seconds",
    "sunshine_duration": "sunshine_seconds",
}
MUNICIPALITY_FIELDS = {
    "MPIO_CDPMP": ("municipality_code", json_string),
    "MPIO_CNMBRE": ("municipality_name", json_string),
    "DPTO_CCDGO": ("department_code", json_string),
    "DPTO_CNMBRE": ("department_name", json_string),
    "MPIO_NANO": ("divipola_year", json_whole_number),
}
PLACE_FIELDS = {
    "id": ("geoname_id", json_whole_number),
    "name": ("place_name", json_string),
    "latitude": ("place_latitude", json_number),
    "longitude": ("place_longitude", json_number),
    "elevation": ("elevation_m", json_number),
    "feature_code": ("feature_code", json_string),
    "country_code": ("country_code", json_string),
}


def _first_validation_error(**error_conditions: Column) -> Column:
    common_errors = {
        "NOT_JSON": col("document").isNull(),
        "API_ERROR": col("document.error"),
    }
    return first_matching_name(common_errors | error_conditions)


def _series_schema(fields: Iterable[str]) -> str:
    return f"struct<time: array<string>, {', '.join(f'{f}: array<double>' for f in fields)}>"


def _series_error_conditions(series: str, fields: Iterable[str]) -> dict[str, Column]:
    """Build the error conditions for a time series stored as parallel arrays.

    An array containing a non-numeric value parses as null, just like a missing array. The JSON
    is reparsed only when an array is null, to distinguish the two cases.
    """

    def get_array_length(field: str) -> Column:
        reparsed = from_json(
            "file_text", f"{series} struct<{field}: array<string>>", STANDARD_JSON
        )
        return coalesce(
            array_size(f"document.{series}.{field}"),
            array_size(reparsed[series][field]),
        )

    lengths = array(*map(get_array_length, ("time", *fields)))
    has_invalid_values = " OR ".join(
        f"{values} IS NULL OR array_max({values}) = double('inf')"
        f" OR array_min({values}) = double('-inf')"
        for values in (f"document.{series}.{field}" for field in fields)
    )
    return {
        "MISSING_ARRAY": exists(lengths, isnull),
        "RAGGED": array_size(array_distinct(lengths)) > 1,
        "BAD_VALUE": expr(has_invalid_values),
    }


def _zip_series(series: str, fields: dict[str, str]) -> Column:
    aliases = {"time": "time"} | fields
    return arrays_zip(
        *(col(f"document.{series}.{f}").alias(c) for f, c in aliases.items())
    )


def _parse_record(record: Column, fields: dict) -> Column:
    return struct(
        *(parse(record[field]).alias(name) for field, (name, parse) in fields.items())
    )


def read_weather(responses: DataFrame) -> DataFrame:
    """Parse hourly weather series. Each entry has a `time` string and the four weather values."""
    schema = f"struct<error: boolean, timezone: string, hourly: {_series_schema(WEATHER_FIELDS)}>"
    error_conditions = _series_error_conditions("hourly", WEATHER_FIELDS)
    error_conditions["BAD_VALUE"] |= exists(
        "document.hourly.time",
        lambda time: time.isNotNull() & to_iso_minute(time).isNull(),
    )
    timezone_mismatch = ~col("document.timezone").eqNullSafe(ZONE_NAME)
    return with_parsed_json(responses, schema).withColumns(
        {
            "defect": _first_validation_error(
                WRONG_ZONE=timezone_mismatch, **error_conditions
            ),
            "entries": _zip_series("hourly", WEATHER_FIELDS),
        }
    )


def read_solar(responses: DataFrame) -> DataFrame:
    """Parse daily solar series, which must contain exactly the requested dates.

    Also adds the string arrays `expected_dates` and `listed_dates`, and an `offset_matches` flag.
    """
    schema = (
        "struct<error: boolean, utc_offset_seconds: double, latitude: double, longitude: double,"
        f" elevation: double, daily_units: {variant_schema(SOLAR_FIELDS)},"
        f" daily: {_series_schema(SOLAR_FIELDS)}>"
    )
    requested_dates = dates_between(col("start_date"), col("end_date"))
    offset = col("document.utc_offset_seconds")
    parsed_df = with_parsed_json(responses, schema).withColumns(
        {
            "expected_dates": requested_dates.cast("array<string>"),
            "listed_dates": coalesce("document.daily.time", array()),
            "offset_matches": offset.eqNullSafe(ZONE_OFFSET_SECONDS),
            "entries": _zip_series("daily", SOLAR_FIELDS),
        }
    )
    defect = _first_validation_error(
        WRONG_ZONE=~col("offset_matches"),
        **_series_error_conditions("daily", SOLAR_FIELDS),
        WRONG_DATES=col("listed_dates") != col("expected_dates"),
    )
    return parsed_df.withColumn("defect", defect)


def read_geocoding(responses: DataFrame) -> DataFrame:
    """Parse geocoding matches. A response without `results` is valid and has no entries."""
    places = parse_json_objects("file_text", variant_schema(PLACE_FIELDS), "results")
    has_invalid_results = col("document.results").isNotNull() & places.isNull()
    return with_parsed_json(
        responses, "struct<error: boolean, results: string>"
    ).withColumns(
        {
            "defect": _first_validation_error(MISSING_ARRAY=has_invalid_results),
            "entries": transform(
                places, lambda place: _parse_record(place, PLACE_FIELDS)
            ),
        }
    )


def read_holidays(responses: DataFrame) -> DataFrame:
    """Parse one country's holidays for the year of start_date, keeping nationwide public ones."""
    schema = (
        "array<struct<date: string, localName: variant, countryCode: string, global: boolean,"
        " types: array<string>>>"
    )

    def has_wrong_year_or_country(holiday: Column) -> Column:
        year_matches = year(to_iso_date(holiday["date"])) == year("start_date")
        return ~(year_matches & (holiday["countryCode"] == COUNTRY_CODE)).eqNullSafe(
            True
        )

    def parse_holiday(holiday: Column) -> Column:
        return struct(
            to_iso_date(holiday["date"]).alias("local_date"),
            json_string(holiday["localName"]).alias("holiday_name"),
        )

    parse_failed = col("document").isNull()
    error_conditions = {
        "API_ERROR": parse_failed & (get_json_object("file_text", "$.error") == "true"),
        "NOT_JSON": parse_failed,
        "NO_YEAR": col("start_date").isNull(),
        "FOREIGN_ENTRY": exists("document", has_wrong_year_or_country),
    }
    holidays = F.filter(
        "document", lambda h: h["global"] & array_contains(h["types"], "Public")
    )
    return with_parsed_json(responses, schema).withColumns(
        {
            "defect": first_matching_name(error_conditions),
            "entries": transform(holidays, parse_holiday),
        }
    )


def read_municipalities(responses: DataFrame) -> DataFrame:
    """Parse municipality registry records. Municipality codes must be unique per response."""
    features_schema = (
        f"array<struct<attributes: {variant_schema(MUNICIPALITY_FIELDS)}>>"
    )
    records = transform(
        "document.features",
        lambda f: _parse_record(f["attributes"], MUNICIPALITY_FIELDS),
    )
    codes = array_compact("entries.municipality_code")
    defect = _first_validation_error(
        MISSING_ARRAY=col("entries").isNull(),
        REPEATED_CODE=array_size(array_distinct(codes)) < array_size(codes),
    )
    return (
        with_parsed_json(
            responses, f"struct<error: boolean, features: {features_schema}>"
        )
        .withColumn("entries", records)
        .withColumn("defect", defect)
    )


READERS = {
    "weather": read_weather,
    "solar": read_solar,
    "geocoding": read_geocoding,
    "holidays": read_holidays,
    "municipalities": read_municipalities,
}
PER_CITY_SERVICES = ("weather", "solar", "geocoding")
