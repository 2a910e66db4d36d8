"""Tests for API response parsing and validation. Malformed and edge-case responses are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date

import pytest

from obsforge.errors import DataQualityError
from obsforge.plans import archive_checks, lookup_preparation
from obsforge.plans.fetching import find_missing_snapshots
from obsforge.sources.archive import Archive, get_latest_solar_days
from tests.builders import (
    make_archive_tables,
    city,
    make_response,
    collect_sorted_rows,
    make_solar_document,
    table,
    make_weather_document,
)

DAYS = ["2025-01-01", "2025-01-02"]


def make_archive(spark, responses, unlisted_paths=(), cities=None) -> Archive:
    tables = make_archive_tables(responses, unlisted_paths) | (
        {"cities": cities} if cities else {}
    )
    table_names = ("api_responses", "cities", "file_manifest")
    return Archive(*(table(spark, name, tables[name]) for name in table_names))


def test_weather_response_gets_first_matching_status(spark):
    hours = {0: 20, 1: None, 2: 21.5}
    valid_doc = make_weather_document(hours)
    cases = [
        ("OK", valid_doc),
        ("OK", make_weather_document({})),
        ("OK", valid_doc | {"error": "true"}),
        ("NOT_JSON", json.dumps(valid_doc)[:-1]),
        ("NOT_JSON", json.dumps(valid_doc) + " trailing"),
        ("NOT_JSON", json.dumps(valid_doc) + "," + json.dumps(valid_doc)),
        ("NOT_JSON", json.dumps(valid_doc) + '],"x":[1'),
        ("NOT_JSON", json.dumps(valid_doc) + '],"closed":true} junk'),
        ("NOT_JSON", json.dumps(valid_doc) + ',"x":1'),
        ("NOT_JSON", json.dumps(valid_doc) + ',"x"]'),
        ("OK", '{"twice": 1, "twice": 2, ' + json.dumps(valid_doc)[1:]),
        (
            "BAD_VALUE",
            '{"twice": 1, "twice": 2, '
            + json.dumps(valid_doc).replace("21.5", '"21"')[1:],
        ),
        ("OK", '{"long": ' + "7" * 5000 + ", " + json.dumps(valid_doc)[1:]),
        ("NOT_JSON", json.dumps(valid_doc).replace('"', "'")),
        ("NOT_JSON", json.dumps(valid_doc).replace("21.5", "NaN")),
        ("NOT_JSON", [valid_doc]),
        ("NOT_JSON", "null"),
        ("NOT_JSON", ""),
        ("API_ERROR", {"error": True, "reason": "no"}),
        ("WRONG_ZONE", valid_doc | {"timezone": "UTC"}),
        ("WRONG_ZONE", {}),
        ("MISSING_ARRAY", valid_doc | {"hourly": [1]}),
        ("MISSING_ARRAY", make_weather_document(hours, precipitation=None, time=[])),
        ("MISSING_ARRAY", make_weather_document(hours, precipitation="[1, 2, 3]")),
        ("RAGGED", make_weather_document(hours, precipitation=["wet"])),
        ("BAD_VALUE", make_weather_document(hours, precipitation=[1, "2", 3])),
        (
            "BAD_VALUE",
            make_weather_document(hours, temperature_2m=[[1], {"time": []}, True]),
        ),
        ("BAD_VALUE", make_weather_document({0: 20}, time=["2025-02-30T00:00"])),
        ("BAD_VALUE", make_weather_document({0: 20}, time=[20250101])),
    ]
    responses = [
        make_response(f"{i:02d}", "weather", document)
        for i, (_, document) in enumerate(cases)
    ]
    responses += [
        make_response(
            "98",
            "weather",
            make_weather_document(hours, zeta=1, alpha=None),
            city_id=None,
        )
    ]
    actual = collect_sorted_rows(
        archive_checks.validate_weather_responses(make_archive(spark, responses))
    )
    assert [status for _, status, _, _ in actual[:-1]] == [
        status for status, _ in cases
    ]
    assert [hour_count for _, _, hour_count, _ in actual[:4]] == [3, 0, 3, None]
    assert actual[-1] == ("98", "UNKNOWN_CITY", None, "alpha|zeta")


def test_json_validation_matches_python_parser_on_fuzzed_input(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(2)
    valid_json = json.dumps(make_weather_document({0: 20.5, 1: None}, more=[{"a": 1}]))
    payloads = []
    for _ in range(3000):
        pos = rng.randrange(len(valid_json))
        replacement = rng.choice(["", *'{}[],:"\\0-.e\n'])
        payloads.append(
            valid_json[:pos] + replacement + valid_json[pos + rng.randint(0, 2) :]
        )
    responses = [
        make_response(f"{i:04d}", "weather", text) for i, text in enumerate(payloads)
    ]
    actual = collect_sorted_rows(
        archive_checks.validate_weather_responses(make_archive(spark, responses)),
        "file_path",
        "status",
    )
    mismatches = [
        text
        for text, (_, status) in zip(payloads, actual)
        if (status != "NOT_JSON") != is_json_object(text)
    ]
    assert mismatches == []


def test_solar_series_report_compares_dates_with_requested_range(spark):
    responses = [
        make_response("exact", "solar", make_solar_document(DAYS)),
        make_response(
            "reversed",
            "solar",
            make_solar_document(DAYS[::-1]) | {"utc_offset_seconds": 0},
        ),
        make_response(
            "stray", "solar", make_solar_document([DAYS[0], DAYS[0], None, "2025-1-2"])
        ),
        make_response("undated", "solar", make_solar_document(DAYS), end_date=None),
        make_response("unread", "solar", '{"daily": {"time": ["2025-01-01"]}'),
    ]
    assert collect_sorted_rows(
        archive_checks.solar_series_report(table(spark, "api_responses", responses))
    ) == [
        ("exact", 2, 2, 0, 0, True, True),
        ("reversed", 2, 2, 0, 0, False, False),
        ("stray", 2, 4, 1, 3, False, True),
        ("undated", 0, 2, 0, 2, False, True),
        ("unread", 2, 0, 2, 0, False, False),
    ]


def test_solar_days_take_all_values_from_latest_valid_response(spark):
    revised_doc = make_solar_document(DAYS[1:], sunshine_duration=[None])
    responses = [
        make_response("a", "solar", make_solar_document(DAYS)),
        make_response("b", "solar", revised_doc, start_date=date(2025, 1, 2)),
        make_response(
            "ragged", "solar", make_solar_document(DAYS, daylight_duration=[1]), day=2
        ),
        make_response("short", "solar", make_solar_document(DAYS[:1]), day=3),
        make_response("tampered", "solar", make_solar_document(DAYS), day=4),
    ]
    solar_days_df = get_latest_solar_days(
        make_archive(spark, responses, ("tampered",)).screened("solar")
    )
    assert collect_sorted_rows(solar_days_df, "file_path", "sunshine_seconds") == [
        ("a", 10800.0),
        ("b", None),
    ]


def test_geocoding_selects_nearest_town_with_matching_name(spark):
    def make_town(place_id, name, latitude=4.5, **overrides):
        location = {"latitude": latitude, "longitude": -74.0, "country_code": "CO"}
        return {
            "id": place_id,
            "name": name,
            "feature_code": "PPL",
            **location,
        } | overrides

    results_by_city = {
        "Ava": [
            make_town(1, "Ava", 4.9),
            make_town(2, "ÁVA", 4.75, elevation="high"),
            make_town(3, "Ava", 4.25),
        ],
        "Bo": [make_town(4, "Other Bo", 5.0, elevation=12)],
        "Cy": [make_town(5, "Cy", 5.1)],
        "Di": [
            make_town(6, "Di", feature_code="AIRP"),
            make_town(7, "Di", country_code="co"),
            make_town(8, "Di", "4.5"),
        ],
        "Ed": None,
        "Flo": "none",
    }
    cities = [
        city(i, name, alt_name=f"Other {name}")
        for i, name in enumerate(results_by_city)
    ]
    responses = [
        make_response(name, "geocoding", {"results": places}, day=2, city_id=i)
        for i, (name, places) in enumerate(results_by_city.items())
    ]
    responses.append(
        make_response(
            "older", "geocoding", {"results": [make_town(9, "Ed")]}, city_id=4
        )
    )
    archive = make_archive(spark, responses, cities=cities)
    geography_df = lookup_preparation.city_geography(
        archive.screened("geocoding"), archive.cities
    )
    assert collect_sorted_rows(
        geography_df, "city", "status", "geoname_id", "elevation_m"
    ) == [
        ("Ava", "OK", 2, None),
        ("Bo", "OK", 4, 12.0),
        ("Cy", "TOO_FAR", None, None),
        ("Di", "NO_CANDIDATE", None, None),
        ("Ed", "NO_CANDIDATE", None, None),
        ("Flo", "NO_RESPONSE", None, None),
    ]


def test_holiday_list_expands_to_full_year_calendar(spark):
    def make_holiday(day, name, **overrides):
        defaults = {"countryCode": "CO", "global": True, "types": ["Bank", "Public"]}
        return {"date": day, "localName": name, **defaults} | overrides

    holidays = [
        make_holiday("2028-02-29", name) for name in ("Zeta", "Águila", "Zeta", None, 5)
    ]
    holidays += [make_holiday("2028-03-01", "Local", **{"global": False})]
    holidays += [make_holiday("2028-03-02", "Bank", types=["public"])]
    leap_year_kwargs = {"start_date": date(2028, 1, 1)}
    responses = [
        make_response("good", "holidays", holidays, **leap_year_kwargs),
        make_response(
            "foreign",
            "holidays",
            [make_holiday("2029-01-01", "Early")],
            day=2,
            **leap_year_kwargs,
        ),
        make_response("undated", "holidays", [], start_date=None),
    ]
    calendar_df = lookup_preparation.build_holiday_calendar(
        make_archive(spark, responses).screened("holidays")
    )
    days = collect_sorted_rows(calendar_df)
    assert len(days) == 366
    assert days[0] == (date(2028, 1, 1), "No festivo", False, True, False)
    assert [day for day in days if day[2]] == [
        (date(2028, 2, 29), "Zeta; Águila", True, False, False)
    ]


def make_registry_document(*records) -> dict:
    attributes = ({"MPIO_CDPMP": code, "MPIO_CNMBRE": name} for code, name in records)
    return {"features": [{"attributes": a | {"DPTO_CCDGO": "05"}} for a in attributes]}


def test_registry_response_with_duplicate_code_is_rejected_entirely(spark):
    responses = [
        make_response(
            "old",
            "municipalities",
            make_registry_document(("05001", "Añil"), (5002, "Number"), (None, "None")),
        ),
        make_response(
            "new",
            "municipalities",
            make_registry_document(("05001", "X"), ("9", "Y"), ("9", "Z")),
            day=2,
        ),
    ]
    cities = [city(1, "A"), city(2, "B"), city(3, "C", municipality_code="5002")]
    archive = make_archive(spark, responses, cities=cities)
    municipalities_df = lookup_preparation.city_municipalities(
        archive.screened("municipalities"), archive.cities
    )
    assert collect_sorted_rows(
        municipalities_df, "city", "is_found", "municipality_name", "department_code"
    ) == [
        ("A", True, "Añil", "05"),
        ("B", True, "Añil", "05"),
        ("C", False, None, None),
    ]


def test_lookup_preparation_reports_exclusions_and_raises_in_strict_mode(spark):
    responses = [
        make_response(
            "registry",
            "municipalities",
            make_registry_document(("05001", " <Añil> & Mar ")),
        ),
        make_response("good", "solar", make_solar_document(DAYS)),
        make_response("cut", "solar", "{"),
    ]
    archive = make_archive(spark, responses)
    release = lookup_preparation.run_lookup_preparation(archive)
    assert collect_sorted_rows(release["solar_refused"], "file_path", "refusal") == [
        ("cut", "NOT_JSON")
    ]
    assert collect_sorted_rows(release["solar_cities_left_out"]) == [
        ("Puerto Straße, Z.F.",)
    ]
    lookups = {
        lookup.name: lookup.rows
        for lookup in lookup_preparation.load_prepared_lookups(release)
    }
    assert collect_sorted_rows(
        release["manifest"], "lookup_name", "row_count", "snapshots"
    ) == [
        ("calendar", 0, 0),
        ("geography", 0, 0),
        ("hours", 24, 0),
        ("municipalities", 2, 1),
        ("solar", 2, 2),
        ("thermal", 2, 0),
    ]
    assert collect_sorted_rows(
        lookups["municipalities"], "city_key", "municipality_code", "municipality_name"
    ) == [
        ("puerto strasse, z.f.", "05001", "<Añil> & Mar"),
        ("villa anil", "05001", "<Añil> & Mar"),
    ]
    with pytest.raises(DataQualityError, match="solar lookup has refused responses"):
        lookup_preparation.run_lookup_preparation(archive, names=["solar"], strict=True)


def test_missing_snapshots_lists_cities_without_valid_response(spark):
    responses = [
        make_response("w1", "weather", make_weather_document({0: 20})),
        make_response("w2", "weather", "{"),
        make_response("s1", "solar", {"error": True}),
        make_response("s2", "solar", make_solar_document(DAYS)),
    ]
    archive = make_archive(spark, responses, ("s2",), [city(1, "A")])
    assert collect_sorted_rows(find_missing_snapshots(archive)) == [
        ("A", "geocoding", 0, ""),
        ("A", "solar", 2, "API_ERROR|NOT_INTACT"),
    ]
