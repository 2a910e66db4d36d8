"""Tests for reports and streaming queries on small datasets with hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from obsforge.cli import QUERIES
from obsforge.sources.releases import open_release
from tests.builders import (
    CITIES,
    NEW_YEAR,
    make_archive_tables,
    fact,
    make_lookup_tables,
    add_row_numbers,
    make_reading,
    make_response,
    collect_sorted_rows,
    make_solar_document,
    make_star_tables,
    write_warehouse,
)

VILLA, PUERTO = (city["city"] for city in CITIES)
HOLIDAY = date(2025, 1, 1)
WORKDAY = date(2025, 1, 2)
UNCOVERED = date(2025, 2, 1)
FEBRUARY_START_HOUR = 31 * 24


def timestamp_at(hour: int) -> datetime:
    return NEW_YEAR + timedelta(hours=hour)


# Each city totals 900 kWh. The last two facts are orphans with no matching dimension row.
FACTS = [
    fact(1, 0, temperature_c=10.0, energy_kwh=100.0, precipitation_mm=1.0),
    fact(1, 1, energy_kwh=300.0, precipitation_mm=2.0),
    fact(
        1,
        24,
        temperature_c=30.0,
        energy_kwh=200.0,
        precipitation_mm=None,
        humidity_pct=140.0,
    ),
    fact(1, FEBRUARY_START_HOUR, energy_kwh=300.0),
    fact(2, 0, energy_kwh=450.0),
    fact(2, 6, energy_kwh=450.0),
    fact(9, 0, energy_kwh=9999.0),
    fact(1, 5000, energy_kwh=9999.0),
]
FEED = [
    make_reading(0),
    make_reading(0),
    make_reading(1, temperature_c="10", city="VILLA ANIL"),
    make_reading(1, temperature_c="50", wind_speed_kmh="9"),
    make_reading(24, city="villa  anil"),
    make_reading(24, received_at=timestamp_at(24 + 5 + 2)),
]
GRID_METADATA = {
    "latitude": 4.4,
    "longitude": -74.1,
    "daily_units": {"daylight_duration": "s"},
}
RESPONSES = [
    make_response("w1", "weather", "é", day=3),
    make_response("w2", "weather", "{}", day=5, city_id=2),
    make_response("w3", "weather", "{}", day=4, city_id=None),
    make_response(
        "s1", "solar", make_solar_document(["2025-01-01", "2025-01-02"]) | GRID_METADATA
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    archive = make_archive_tables(RESPONSES, unlisted=("w3",))
    archive["file_manifest"] = [
        row | {"source_url": "one"} for row in archive["file_manifest"]
    ]
    tables = (
        archive
        | make_star_tables(FACTS, FEBRUARY_START_HOUR + 1)
        | make_lookup_tables()
    )
    tables["raw_observations"] = add_row_numbers(FEED)
    return str(write_warehouse(spark, tmp_path_factory.mktemp("tables"), tables).folder)


def read_csv_lines(folder: str) -> list[str]:
    """Return the lines of a folder's CSV files in filename order, skipping headers."""
    files = sorted(Path(folder).glob("*.csv"))
    return [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").splitlines()[1:]
    ]


def test_report_output_is_sorted_and_rounded(spark, tmp_path):
    facts = [
        *FACTS[:4],
        fact(2, 0, temperature_c=20.126, energy_kwh=450.002),
        *FACTS[5:],
    ]
    write_warehouse(spark, tmp_path, make_star_tables(facts, FEBRUARY_START_HOUR + 1))
    summary_df = QUERIES["publish_analysis_reports"](
        spark, str(tmp_path), str(tmp_path / "reports")
    )
    assert collect_sorted_rows(summary_df) == [
        (
            6,
            2,
            timestamp_at(0),
            timestamp_at(FEBRUARY_START_HOUR),
            PUERTO,
            900.002,
            6,
            450,
        )
    ]
    release = open_release(spark, str(tmp_path / "reports"))
    quoted_puerto = f'"{PUERTO}"'
    report_names = release.tables.keys() - {"headline"}
    assert {name: read_csv_lines(release.path(name)) for name in report_names} == {
        "energy_by_city": [
            f"{quoted_puerto},20.06,450.0,900.0",
            f"{VILLA},20.0,225.0,900.0",
        ],
        "energy_by_hour": ["6,450.0", "1,300.0", "0,262.5"],
        "energy_by_city_month": [
            f"{quoted_puerto},2025,1,20.06,900.0",
            f"{VILLA},2025,1,20.0,600.0",
            f"{VILLA},2025,2,20.0,300.0",
        ],
        "correlation_by_city": [f"{quoted_puerto},1.0", f"{VILLA},0.4264"],
    }


def test_export_is_globally_sorted_across_files(spark, folder, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    QUERIES["export_observations_csv"](session, folder, str(tmp_path))
    export_dir = open_release(spark, str(tmp_path)).path("export")
    assert len(list(Path(export_dir).glob("*.csv"))) > 1
    assert [line.partition(",")[0] for line in read_csv_lines(export_dir)] == list(
        "561234"
    )


@pytest.mark.parametrize(
    ("received_at", "figures"),
    [
        (datetime(2025, 3, 9, 3, 10), (0, 2400)),
        (datetime(2025, 3, 9, 2, 29, 59, 900_000), (1, -1)),
    ],
)
def test_delays_ignore_dst_transition_in_session_time_zone(
    spark, tmp_path, received_at, figures
):
    rows = add_row_numbers(
        [make_reading(observation_time="2025-03-08 21:30", received_at=received_at)]
    )
    write_warehouse(spark, tmp_path, {"raw_observations": rows, "cities": CITIES})
    freshness_df = QUERIES["stream_feed_freshness"](spark, str(tmp_path))
    assert collect_sorted_rows(freshness_df, "early_rows", "max_delay_seconds") == [
        figures
    ]
