"""The observation data model: column names, valid ranges and the schemas of the stored tables."""

from __future__ import annotations

# All local timestamps are wall-clock times in this time zone, which has a fixed offset (no DST).
ZONE_NAME = "America/Bogota"
ZONE_OFFSET = "-05:00"
ZONE_OFFSET_SECONDS = -18000

IDS = ("city_id", "time_id")
COORDINATES = ("latitude", "longitude")
WEATHER_VALUES = ("temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh")
MEASURES = (*WEATHER_VALUES, "energy_kwh")
SOLAR_VALUES = ("shortwave_radiation_sum_mj_m2", "daylight_seconds", "sunshine_seconds")

# The twelve columns of a reading, in table order. All are strings in the raw feed.
READING_COLUMNS = (
    *IDS,
    "observation_time",
    "city",
    *COORDINATES,
    *MEASURES,
    "synthetic_energy",
)
IDENTITY_COLUMNS = tuple(name for name in READING_COLUMNS if name not in MEASURES)
READING_KEY = ("city", "observation_time")
CITY_MONTH = ("city", "year", "month")

# Precipitation is never imputed, because the median would turn a missing value into "no rain".
IMPUTABLE_MEASURES = tuple(name for name in MEASURES if name != "precipitation_mm")

# Inclusive ranges of physically possible values; None means no upper bound.
RANGES = {
    "latitude": (-90, 90),
    "longitude": (-180, 180),
    "temperature_c": (-90, 60),
    "humidity_pct": (0, 100),
    "precipitation_mm": (0, None),
    "wind_speed_kmh": (0, None),
    "energy_kwh": (0, None),
}

TABLE_COLUMNS = {
    "raw_observations": {
        "row_id": "bigint",
        **dict.fromkeys(READING_COLUMNS, "string"),
        "received_at": "timestamp_ntz",
    },
    "cities": {
        "city_id": "bigint",
        "city": "string",
        "alt_name": "string",
        **dict.fromkeys(COORDINATES, "double"),
        "base_load_kwh": "double",
        "municipality_code": "string",
    },
    "time_slots": {"time_id": "bigint", "observation_time": "timestamp_ntz"},
    "hourly_facts": {
        **dict.fromkeys(("source_row", *IDS), "bigint"),
        **dict.fromkeys(MEASURES, "double"),
        "synthetic_energy": "boolean",
    },
    "geography_lookup": {
        "city": "string",
        "country_code": "string",
        "geoname_id": "bigint",
        "elevation_m": "double",
    },
    "calendar_lookup": {
        "local_date": "date",
        "holiday_name": "string",
        "is_holiday": "boolean",
        "is_weekend": "boolean",
    },
    "solar_lookup": {
        "city": "string",
        "local_date": "date",
        **dict.fromkeys(SOLAR_VALUES, "double"),
    },
    "municipality_lookup": {
        "city": "string",
        "municipality_code": "string",
        "municipality_name": "string",
        "department_code": "string",
        "department_name": "string",
        "divipola_year": "bigint",
    },
    "thermal_lookup": {
        "city": "string",
        "reference_temperature_c": "double",
        "parameter_scope": "string",
    },
    "hour_lookup": {"hour": "bigint", "day_period": "string"},
    "api_responses": {
        "file_path": "string",
        "source_name": "string",
        "city_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "retrieved_at": "timestamp_ntz",
        "file_text": "string",
    },
    "lookup_files": {
        "file_path": "string",
        "source_name": "string",
        "retrieved_at": "timestamp_ntz",
        "file_text": "string",
    },
    "file_manifest": {
        "file_path": "string",
        "sha256": "string",
        "source_url": "string",
        "http_status": "int",
    },
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
