"""End-to-end tests of pipelines run through the CLI."""

from __future__ import annotations

import csv
import hashlib
import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from obsforge.cli import EXIT_BAD_DATA, main
from obsforge.plans.deliveries import load_delivered_lookups
from obsforge.schema import TABLE_COLUMNS
from obsforge.sources.files import read_text_folder
from tests.builders import (
    make_archive_tables,
    fact,
    make_df,
    make_lookup_tables,
    make_response,
    collect_sorted_rows,
    make_star_tables,
    make_weather_document,
    make_workbook,
    write_warehouse,
)

WEATHER = make_weather_document(
    {0: 10, 1: 30, 2: 99, 3: 20, 48: 20}, precipitation=[0, 0, 0, None, 0]
)

# Synthetic contents for the six lookup files in a delivery.
LOOKUP_FILE_CONTENTS = {
    "geography.json": '[{"city":"Villa Añil","country_code":"CO","geoname_id":7,"elevation_m":9}]',
    "calendar.csv": "local_date,holiday_name,is_holiday,is_weekend\n"
    "2025-01-01,Año Nuevo,True,False",
    "solar.csv": "city,local_date,shortwave_radiation_sum_mj_m2,daylight_seconds,sunshine_seconds\n"
    "villa anil,2025-01-01,7.2,43200,10800",
    "municipalities.html": "<table id=divipola><tr><th>city<th>municipality_code"
    "<th>municipality_name<th>department_code<th>department_name<th>divipola_year"
    "<tr><td>Villa Anil<td>05001<td>Añil<td>05<td>Costa<td>2025</table>",
    "thermal.xml": "<p><record><city>VILLA AÑIL</city><parameter_scope>trial</parameter_scope>"
    "<reference_temperature_c>18</reference_temperature_c></record></p>",
    "hours.txt": "hour\tday_period\n0\tnight\n1\tnight\n2\tnight",
}


def run(spark, command: str, **options) -> int:
    arguments = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    return main([command, *arguments], spark)


def write_inputs(spark, folder: Path, weather: dict = WEATHER) -> Path:
    write_warehouse(
        spark,
        folder,
        make_archive_tables([make_response("w", "weather", weather)])
        | make_lookup_tables(),
    )
    return folder


def test_loads_calendar_lookup_from_excel_workbook(spark, tmp_path):
    calendar_rows = [
        tuple(TABLE_COLUMNS["calendar_lookup"]),
        (date(2025, 1, 1), "Año Nuevo", True, False),
    ]
    files = {
        name: text.encode()
        for name, text in LOOKUP_FILE_CONTENTS.items()
        if name != "calendar.csv"
    }
    files["calendar.xlsx"] = make_workbook("calendar", calendar_rows)
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    hashes = [hashlib.sha256(content).hexdigest() for content in files.values()]
    manifest_df = make_df(spark, file_path=list(files), sha256=hashes)
    lookups = load_delivered_lookups(
        read_text_folder(spark, str(tmp_path)), manifest_df
    )
    assert [
        collect_sorted_rows(lookup.rows)
        for lookup in lookups
        if lookup.name == "calendar"
    ] == [calendar_rows[1:]]


@pytest.mark.parametrize(("humidity", "code"), [(80.0, 0), (104.0, EXIT_BAD_DATA)])
def test_gate_store_exit_code_reflects_data_quality(spark, tmp_path, humidity, code):
    municipalities = {
        "municipality_lookup": make_lookup_tables()["municipality_lookup"][:1]
    }
    write_warehouse(
        spark,
        tmp_path,
        make_star_tables([fact(1, 0, humidity_pct=humidity)]) | municipalities,
    )
    assert run(spark, "gate_store", tables=tmp_path) == code
