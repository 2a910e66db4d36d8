"""Test data builders. All cities, readings and API responses are synthetic."""

from __future__ import annotations

import hashlib
import io
import json
from datetime import date, datetime, timedelta
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from obsforge.schema import TABLE_COLUMNS
from obsforge.sources.warehouse import Warehouse

NEW_YEAR = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _from_arrow(spark: SparkSession, arrow_table: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def make_df(spark: SparkSession, **columns) -> DataFrame:
    return _from_arrow(spark, pa.table(columns))


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_COLUMNS[name].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return _from_arrow(spark, make_arrow_table(name, rows))


def write_warehouse(
    spark: SparkSession, folder: Path, tables: dict[str, list[dict]]
) -> Warehouse:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return Warehouse(spark, str(folder))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def city(city_id: int, name: str, **overrides) -> dict:
    defaults = {"latitude": 4.5, "longitude": -74.0, "base_load_kwh": 100.0}
    return {
        "city_id": city_id,
        "city": name,
        **defaults,
        "municipality_code": "05001",
    } | overrides


CITIES = [city(1, "Villa Añil"), city(2, "Puerto Straße, Z.F.", alt_name="El Puerto")]


def make_reading(hour: int = 0, **overrides) -> dict:
    return {
        "city_id": "1",
        "time_id": str(hour + 1),
        "observation_time": str(NEW_YEAR + timedelta(hours=hour)),
        "city": "Villa Añil",
        "latitude": "4.5",
        "longitude": "-74.0",
        "temperature_c": "20",
        "humidity_pct": "80",
        "precipitation_mm": "0",
        "wind_speed_kmh": "5",
        "energy_kwh": "120",
        "synthetic_energy": "True",
        "received_at": NEW_YEAR + timedelta(hours=hour + 5, minutes=10),
    } | overrides


def add_row_numbers(
    rows: list[dict], key: str = "row_id", start: int = 1
) -> list[dict]:
    return [row | {key: number} for number, row in enumerate(rows, start)]


def fact(city_id: int, hour: int, **overrides) -> dict:
    return {
        "city_id": city_id,
        "time_id": hour + 1,
        "temperature_c": 20.0,
        "humidity_pct": 80.0,
        "precipitation_mm": 0.0,
        "wind_speed_kmh": 5.0,
        "energy_kwh": 120.0,
        "synthetic_energy": True,
    } | overrides


def time_slots(hours: int, start: datetime = NEW_YEAR) -> list[dict]:
    return [
        {"time_id": h + 1, "observation_time": start + timedelta(hours=h)}
        for h in range(hours)
    ]


def make_lookup_tables() -> dict[str, list[dict]]:
    """Build lookups for both cities, using variant spellings, for the first two days of 2025."""
    names = [" VILLA  ANIL ", "puerto strasse, z.f."]
    days = [date(2025, 1, 1), date(2025, 1, 2)]
    municipality = {
        "municipality_code": "05001",
        "municipality_name": "Añil & Mar",
        "department_code": "05",
        "department_name": "Costa",
        "divipola_year": 2025,
    }
    solar_metrics = {
        "shortwave_radiation_sum_mj_m2": 7.2,
        "daylight_seconds": 43200,
        "sunshine_seconds": 10800,
    }
    return {
        "geography_lookup": [
            {"city": name, "country_code": "CO", "geoname_id": 7, "elevation_m": 1495.0}
            for name in names
        ],
        "municipality_lookup": [{"city": name, **municipality} for name in names],
        "thermal_lookup": [
            {"city": name, "reference_temperature_c": 18.0, "parameter_scope": "trial"}
            for name in names
        ],
        "calendar_lookup": [
            {
                "local_date": day,
                "holiday_name": name,
                "is_holiday": day.day == 1,
                "is_weekend": False,
            }
            for day, name in zip(days, ("Año Nuevo", "No festivo"))
        ],
        "solar_lookup": [
            {"city": name, "local_date": day, **solar_metrics}
            for name in names
            for day in days
        ],
    }


def make_star_tables(facts: list[dict], hours: int = 72) -> dict[str, list[dict]]:
    return {
        "hourly_facts": add_row_numbers(facts, "source_row"),
        "cities": CITIES,
        "time_slots": time_slots(hours),
    }


def make_weather_document(temperatures: dict[int, float | None], **overrides) -> dict:
    """Build a weather API payload from temperatures keyed by hours since the start of 2025."""
    hourly = {
        "time": [
            f"{NEW_YEAR + timedelta(hours=hour):%Y-%m-%dT%H:%M}"
            for hour in temperatures
        ],
        "temperature_2m": list(temperatures.values()),
        "relative_humidity_2m": [80] * len(temperatures),
        "precipitation": [0.0] * len(temperatures),
        "wind_speed_10m": [5.0] * len(temperatures),
    }
    return {"timezone": "America/Bogota", "hourly": hourly | overrides}


def make_solar_document(days: list[str], **overrides) -> dict:
    daily = {
        "time": days,
        "shortwave_radiation_sum": [7.2] * len(days),
        "daylight_duration": [43200] * len(days),
        "sunshine_duration": [10800] * len(days),
    }
    return {"utc_offset_seconds": -18000, "daily": daily | overrides}


def make_response(path: str, source: str, document, day: int = 1, **overrides) -> dict:
    """Build an archived response retrieved on the given day of March. Strings are stored as is."""
    return {
        "file_path": path,
        "source_name": source,
        "city_id": 1,
        "start_date": date(2025, 1, 1),
        "end_date": date(2025, 1, 2),
        "retrieved_at": datetime(2025, 3, day),
        "file_text": document if isinstance(document, str) else json.dumps(document),
    } | overrides


def make_workbook(
    sheet_name: str, rows: list[tuple], day_zero: date = date(1899, 12, 30)
) -> bytes:
    """Build a single-sheet XLSX file. Like Excel, it uses shared strings and omits None cells."""
    shared_strings = []

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, bool):
            return f'<c r="{cell_ref}" t="b"><v>{value:d}</v></c>'
        number = (value - day_zero).days if isinstance(value, date) else value
        return "" if value is None else f'<c r="{cell_ref}"><v>{number}</v></c>'

    def render_row(number: int, row: tuple) -> str:
        cells = (
            render_cell(f"{letter}{number}", value)
            for letter, value in zip(ascii_uppercase, row)
        )
        return f"<row>{''.join(cells)}</row>"

    rows_xml = "".join(render_row(number, row) for number, row in enumerate(rows, 1))
    parts = {
        "workbook.xml": f'<workbookPr date1904="{day_zero.year == 1904:d}"/>'
        f'<sheets><sheet name="{sheet_name}" sheetId="1" r:id="one"/></sheets>',
        "_rels/workbook.xml.rels": '<Relationship Id="one" Target="/xl/worksheets/one.xml"/>',
        "worksheets/one.xml": f"<sheetData>{rows_xml}</sheetData>",
        "sharedStrings.xml": "".join(shared_strings),
    }
    content = io.BytesIO()
    with ZipFile(content, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(
                f"xl/{name}", f'<part xmlns="main" xmlns:r="links">{xml}</part>'
            )
    return content.getvalue()


def make_manifest(files: list[dict]) -> list[dict]:
    return [
        {
            "file_path": f["file_path"],
            "sha256": hashlib.sha256(f["file_text"].encode()).hexdigest(),
        }
        for f in files
    ]


def make_archive_tables(
    responses: list[dict], unlisted: tuple[str, ...] = ()
) -> dict[str, list[dict]]:
    listed = [file for file in responses if file["file_path"] not in unlisted]
    return {
        "api_responses": responses,
        "file_manifest": make_manifest(listed),
        "cities": CITIES,
    }
