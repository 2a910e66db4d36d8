from __future__ import annotations

import json
from dataclasses import replace

import pytest

from obsforge.errors import DataQualityError
from obsforge.plans.archive_checks import require_replay_matches
from obsforge.plans.ingestion import load_ingested_star, run_extraction, run_ingestion
from obsforge.queries.archive import ingest_weather_archive
from obsforge.queries.cross_check import build_duckdb_sql
from obsforge.sources.archive import load_archive_from_files
from obsforge.sources.releases import open_release
from tests.builders import (
    make_archive_tables,
    fact,
    make_manifest,
    make_response,
    collect_sorted_rows,
    make_star_tables,
    make_weather_document,
    write_warehouse,
)
from tests.comparison import assert_same_table, run_duckdb

RESPONSES = [
    make_response(
        "a", "weather", make_weather_document({0: 22, 1: 20, 2: None, 3: 20, 8: 12})
    ),
    make_response(
        "b",
        "weather",
        make_weather_document({0: 22.0, 1: 21, 3: 20}, precipitation=[0, 0, None]),
    ),
    make_response(
        "c", "weather", make_weather_document({18: 71.0}, precipitation=[10]), city_id=2
    ),
    make_response("stranger", "weather", make_weather_document({0: 20}), city_id=9),
    make_response("unlisted", "weather", make_weather_document({0: 0})),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    tables = make_archive_tables(RESPONSES, ("unlisted",))
    return write_warehouse(spark, tmp_path_factory.mktemp("tables"), tables).archive()


@pytest.fixture(scope="module")
def target(tmp_path_factory):
    return str(tmp_path_factory.mktemp("ingestion"))


@pytest.fixture(scope="module")
def release(archive, target):
    return run_ingestion(archive, target, expected_rows=3)


def test_deduplicates_matching_hours_and_assigns_new_ids(release):
    facts = collect_sorted_rows(
        release["fact_weather_energy"], "city_id", "time_id", "expected_kwh"
    )
    assert facts == [
        (1, 3, pytest.approx(100 * 1.25 * 1.735 * 1.05)),
        (2, 1, 100.0),
        (2, 2, pytest.approx(100 * 1.15 * 1.15)),
    ]


def test_quarantines_rejected_files_and_conflicting_hours(release):
    assert collect_sorted_rows(release["refused_files"], "file_path", "refusal") == [
        ("stranger", "UNKNOWN_CITY"),
        ("unlisted", "NOT_INTACT"),
    ]
    conflicts = collect_sorted_rows(
        release["disagreeing_hours"], "file_path", "entry_no"
    )
    assert conflicts == [("a", 2), ("a", 4), ("b", 2), ("b", 3)]
    report = release.report()
    assert (
        report["raw_rows"],
        report["retained_rows"],
        report["tables"]["dim_city"],
    ) == (9, 3, 2)


@pytest.mark.parametrize(
    ("files", "options", "message"),
    [
        ("true", {"strict": True}, "were refused"),
        ("file_path <= 'c'", {"strict": True}, "different values"),
        ("true", {"expected_rows": 4}, "3 rows instead of the expected 4"),
    ],
)
def test_failed_ingestion_preserves_previous_release(
    archive, release, target, files, options, message
):
    with pytest.raises(DataQualityError, match=message):
        run_ingestion(
            replace(archive, responses=archive.responses.filter(files)),
            target,
            **options,
        )
    assert open_release(release.spark, target).path("dim_city") == release.path(
        "dim_city"
    )


def test_energy_depends_only_on_city_time_and_seed(archive, release):
    def collect_energy(ingestion):
        return collect_sorted_rows(
            ingestion["staging_weather"].filter("temperature_c = 71"), "energy_kwh"
        )

    single_file_archive = replace(
        archive, responses=archive.responses.filter("file_path = 'c'")
    )
    assert collect_energy(release) == collect_energy(
        run_ingestion(single_file_archive, strict=True)
    )
    assert collect_energy(release) != collect_energy(
        run_ingestion(single_file_archive, seed=7)
    )


def test_json_folder_ingestion_matches_table_ingestion(
    spark, archive, release, tmp_path
):
    folder = tmp_path / "files"
    index_path = tmp_path / "index.json"
    (folder / "weather").mkdir(parents=True)
    index_entries = []
    for response in (
        *RESPONSES,
        make_response("lost", "weather", make_weather_document({0: 5})),
    ):
        response = response | {"file_path": f"weather/{response['file_path']}.json"}
        if "lost" not in response["file_path"]:
            (folder / response["file_path"]).write_text(response["file_text"])
        if "unlisted" not in response["file_path"]:
            index_entries.append(
                response | make_manifest([response])[0] | {"file_text": None}
            )
    index_path.write_text(
        "\n".join(json.dumps(entry, default=str) for entry in index_entries)
    )
    ingested = run_ingestion(
        load_archive_from_files(str(folder), str(index_path), archive.cities)
    )
    assert collect_sorted_rows(ingested["fact_weather_energy"]) == collect_sorted_rows(
        release["fact_weather_energy"]
    )
    assert collect_sorted_rows(ingested["refused_files"], "file_path", "refusal") == [
        ("weather/lost.json", "NOT_INTACT"),
        ("weather/stranger.json", "UNKNOWN_CITY"),
        ("weather/unlisted.json", "NOT_INTACT"),
    ]


def test_ingestion_of_generated_tables_matches_duckdb(spark, tables):
    hourly_df = ingest_weather_archive(spark, tables)
    assert_same_table(
        hourly_df.drop("energy_kwh"),
        run_duckdb(build_duckdb_sql("ingested_weather"), tables),
    )
    noise_stats_df = hourly_df.selectExpr(
        "avg(energy_kwh / expected_kwh)",
        "stddev(energy_kwh / expected_kwh)",
        "count_if(energy_kwh <> round(energy_kwh, 2))",
    )
    assert tuple(noise_stats_df.first()) == pytest.approx((1, 0.05, 0), abs=0.002)


def test_replay_check_fails_on_mismatch(archive, release):
    star = load_ingested_star(release)
    single_city_star = replace(star, facts=star.facts.filter("city_id = 1"))
    remapped_df = archive.responses.filter("city_id = 2").replace(2, 1, "city_id")
    replay_archive = replace(archive, responses=remapped_df, cities=star.cities)
    require_replay_matches(replay_archive, single_city_star)
    with pytest.raises(DataQualityError, match="differ"):
        require_replay_matches(replay_archive, star)


def test_extraction_quarantines_orphans_and_rejects_invalid_dimensions(spark, tmp_path):
    facts = [fact(1, 5), fact(1, 0), fact(2, 9), fact(9, 0), fact(9, 999)]
    star = write_warehouse(spark, tmp_path, make_star_tables(facts)).star()
    release = run_extraction(star)
    assert collect_sorted_rows(
        release["observations"], "row_position", "source_row"
    ) == [(1, 3), (2, 2), (3, 1)]
    orphans = collect_sorted_rows(
        release["orphans"], "source_row", "lacks_city", "lacks_time"
    )
    assert orphans == [(4, True, False), (5, True, True)]
    assert release.report()["tables"] == {
        "cities": 2,
        "time_slots": 72,
        "hourly_facts": 5,
    }
    with pytest.raises(DataQualityError, match="lack their city or time"):
        run_extraction(star, strict=True)
    with pytest.raises(
        DataQualityError, match="cities has rows that break: primary_key city_id"
    ):
        run_extraction(replace(star, cities=star.cities.union(star.cities)))
