from __future__ import annotations

from datetime import date

import pytest

from obsforge.errors import DataQualityError
from obsforge.plans import maintenance
from obsforge.sources.releases import open_release
from tests.builders import (
    make_archive_tables,
    fact,
    make_lookup_tables,
    make_response,
    collect_sorted_rows,
    make_solar_document,
    make_star_tables,
    make_weather_document,
    write_warehouse,
)

FEBRUARY, MARCH = 31 * 24, 59 * 24
THREE_DAYS = ["2025-01-01", "2025-01-02", "2025-01-03"]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    facts = [fact(1, 0), fact(1, 1), fact(1, FEBRUARY), fact(2, FEBRUARY)]
    solar_overrides = {"end_date": date(2025, 1, 3)}
    responses = [
        make_response(
            "w-new", "weather", make_weather_document({0: 20, 1: 25, MARCH: 9}), day=2
        ),
        make_response("w-old", "weather", make_weather_document({1: 30})),
        make_response(
            "s-old",
            "solar",
            make_solar_document(THREE_DAYS, sunshine_duration=[1, 1, 1]),
            **solar_overrides,
        ),
        make_response(
            "s-new",
            "solar",
            make_solar_document(THREE_DAYS, sunshine_duration=[-1, None, 5]),
            2,
            **solar_overrides,
        ),
    ]
    tables = (
        make_star_tables(facts, MARCH)
        | make_archive_tables(responses)
        | make_lookup_tables()
    )
    return write_warehouse(spark, tmp_path_factory.mktemp("tables"), tables)


def list_partition_files(table, month: int) -> list[str]:
    return [
        file
        for file in table.read().inputFiles()
        if f"/year=2025/month={month}/" in file
    ]


def test_overwrite_replaces_only_affected_partitions_and_is_idempotent(
    spark, warehouse, tmp_path
):
    observations_df = warehouse.star().observations()
    february_df = observations_df.filter("month(observation_time) = 2")
    table = maintenance.open_monthly_table(spark, str(tmp_path))
    maintenance.overwrite_months(table, observations_df.filter("city_id = 1"))
    january_files = list_partition_files(table, 1)
    folders = table.folders

    with pytest.raises(DataQualityError, match="primary_key"):
        maintenance.overwrite_months(table, february_df.union(february_df))
    assert maintenance.open_monthly_table(spark, str(tmp_path)).folders == folders

    for _ in range(2):
        maintenance.overwrite_months(table, february_df)
        assert collect_sorted_rows(
            maintenance.month_summary(table), "month", "row_count"
        ) == [(1, 2), (2, 2)]
    assert list_partition_files(table, 1) == january_files != []


def test_weather_merge_upserts_hours_and_is_idempotent(spark, warehouse, tmp_path):
    def run_merge() -> list[tuple]:
        table = maintenance.open_bucketed_table(spark, str(tmp_path))
        merged_df = maintenance.merge_weather(
            table, warehouse.star(), warehouse.archive()
        )
        return collect_sorted_rows(
            merged_df, "source_row", "temperature_c", "energy_kwh", "change_kind"
        )

    first_result = run_merge()
    assert first_result == [
        (None, 9.0, None, "INSERTED"),
        (1, 20.0, 120.0, "UNCHANGED"),
        (2, 25.0, 120.0, "UPDATED"),
        (3, 20.0, 120.0, "UNCHANGED"),
        (4, 20.0, 120.0, "UNCHANGED"),
    ]
    table = maintenance.open_bucketed_table(spark, str(tmp_path))
    assert (table.notes["inserted"], table.notes["updated"]) == (1, 1)
    assert run_merge() == [(*row[:-1], "UNCHANGED") for row in first_result]
    reopened_table = maintenance.open_bucketed_table(spark, str(tmp_path))
    assert reopened_table.folders == table.folders
    assert (reopened_table.notes["inserted"], reopened_table.notes["updated"]) == (0, 0)


def test_single_row_update_rewrites_one_bucket_of_one_month(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(maintenance, "BUCKET_BYTES", 100)
    facts = [fact(city_id, hour) for city_id in (1, 2) for hour in (0, FEBRUARY)]

    def merge_and_get_folders(temperature: float) -> set[str]:
        response = make_response(
            "w", "weather", make_weather_document({0: temperature, FEBRUARY: 20})
        )
        tables = make_star_tables(facts, MARCH) | make_archive_tables([response])
        inputs = write_warehouse(spark, tmp_path / str(temperature), tables)
        table = maintenance.open_bucketed_table(spark, str(tmp_path / "hours"))
        maintenance.merge_weather(table, inputs.star(), inputs.archive())
        return set(table.folders)

    before = merge_and_get_folders(20)
    after = merge_and_get_folders(21)
    assert len(before) == len(after) == 4 and len(after - before) == 1


def test_invalid_solar_record_does_not_overwrite_existing_row(
    spark, warehouse, tmp_path
):
    table = maintenance.open_bucketed_table(spark, str(tmp_path))
    merged_df = maintenance.merge_solar(
        table, warehouse.lookup("solar"), warehouse.archive()
    )
    city_df = merged_df.filter("city_key = 'villa anil'")
    assert [
        row[1:]
        for row in collect_sorted_rows(
            city_df, "local_date", "sunshine_seconds", "change_kind"
        )
    ] == [
        (10800.0, "UNCHANGED"),
        (None, "UPDATED"),
        (5.0, "INSERTED"),
    ]
    manifest = open_release(spark, str(tmp_path / "manifest"))
    assert manifest.report()["row_count"] == 5
    assert manifest["file_hashes"].count() == len(table.read().inputFiles())
