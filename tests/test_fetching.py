"""Tests for API fetching, using stubbed services instead of network calls."""

from __future__ import annotations

import io
import json
from datetime import date
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from obsforge.commands import ingest_archive, merge_archive
from obsforge.errors import DataQualityError
from obsforge.plans.fetching import plan_backfill, plan_requests, run_fetch
from obsforge.sources import downloads
from obsforge.sources.archive import Archive
from obsforge.sources.responses import READERS
from tests.builders import (
    CITIES,
    fact,
    collect_sorted_rows,
    make_star_tables,
    table,
    make_weather_document,
    write_warehouse,
)


@pytest.fixture
def requests(spark):
    endpoints = {service: f"https://{service}.example" for service in READERS}
    return plan_requests(
        table(spark, "cities", CITIES), endpoints, date(2024, 12, 1), date(2025, 1, 2)
    )


def test_requests_cover_each_city_code_and_year_once(requests):
    urls = {}
    for service, _, url in collect_sorted_rows(
        requests, "source_name", "city_id", "source_url"
    ):
        urls.setdefault(service, []).append(url)
    assert [len(urls[service]) for service in READERS] == [2, 2, 2, 2, 1]
    assert parse_qs(urlsplit(urls["geocoding"][1]).query)["name"] == [CITIES[1]["city"]]
    assert parse_qs(urlsplit(urls["solar"][0]).query)["end_date"] == ["2025-01-02"]
    assert urls["holidays"][0] == "https://holidays.example/2024/CO"


def test_fetch_archives_valid_responses_and_records_failures(spark, requests):
    def fake_transport(url: str) -> tuple[int, str]:
        if "municipalities" in url:
            raise TimeoutError("no answer")
        responses = {
            "weather": (200, '{"error": true}'),
            "solar": (503, "{}"),
            "holidays": (200, "["),
        }
        return responses.get(
            urlsplit(url).hostname.partition(".")[0], (200, '{"results": []}')
        )

    fetched = run_fetch(requests, transport=fake_transport)
    assert set(collect_sorted_rows(fetched["failures"], "source_name", "failure")) == {
        ("weather", "API_ERROR"),
        ("solar", "HTTP 503"),
        ("holidays", "NOT_JSON"),
        ("municipalities", "TimeoutError('no answer')"),
    }
    archive = Archive(
        fetched["api_responses"],
        table(spark, "cities", CITIES),
        fetched["file_manifest"],
    )
    assert collect_sorted_rows(archive.screened("geocoding"), "city_id", "refusal") == [
        (1, None),
        (2, None),
    ]
    with pytest.raises(DataQualityError, match="Requests failed"):
        run_fetch(requests, strict=True, transport=fake_transport)


def test_ingestion_includes_responses_from_every_fetch(spark, requests, tmp_path):
    tables_path = tmp_path / "tables"
    archive_path = str(tmp_path / "archive")
    write_warehouse(spark, tables_path, {"cities": CITIES})
    weather_requests_df = requests.filter("source_name = 'weather'")
    for hour in (0, 1):
        response = (200, json.dumps(make_weather_document({hour: 20})))
        run_fetch(
            weather_requests_df,
            archive_path,
            transport=lambda _, response=response: response,
        )
    ingested = ingest_archive(
        spark, str(tables_path), archive_path, str(tmp_path / "star"), strict=True
    )
    keys = collect_sorted_rows(ingested["fact_weather_energy"], "city_id", "time_id")
    assert keys == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_backfill_requests_only_days_with_missing_hours(spark, tmp_path):
    facts = [fact(1, hour) for hour in range(120) if hour not in (3, 20, 24, 95)]
    facts += [fact(2, hour) for hour in range(120)]
    star = write_warehouse(spark, tmp_path, make_star_tables(facts, hours=120)).star()
    planned_requests = collect_sorted_rows(
        plan_backfill(star, "https://weather.example"), "city_id", "source_url"
    )
    query_params = [
        (city_id, parse_qs(urlsplit(url).query)) for city_id, url in planned_requests
    ]
    assert [
        (city_id, *query["start_date"], *query["end_date"])
        for city_id, query in query_params
    ] == [
        (1, "2025-01-01", "2025-01-02"),
        (1, "2025-01-04", "2025-01-04"),
    ]


def test_merging_backfill_inserts_missing_hours(spark, tmp_path):
    facts = [fact(1, 0), fact(2, 0), fact(2, 1)]
    star = write_warehouse(spark, tmp_path, make_star_tables(facts, hours=2)).star()
    response = (200, json.dumps(make_weather_document({0: 20, 1: 9})))
    archive_path = str(tmp_path / "fetched")
    run_fetch(
        plan_backfill(star, "https://weather.example"),
        archive_path,
        transport=lambda _: response,
    )
    merged_df = merge_archive(
        spark, str(tmp_path), archive_path, str(tmp_path / "hours")
    )
    changed_df = merged_df.filter("change_kind <> 'UNCHANGED'")
    assert collect_sorted_rows(
        changed_df, "city_id", "temperature_c", "change_kind"
    ) == [(1, 9.0, "INSERTED")]


def test_retries_only_transient_errors(monkeypatch):
    def make_http_error(status_code: int) -> HTTPError:
        return HTTPError("https://a.example", status_code, "", None, io.BytesIO(b"no"))

    def fake_urlopen(*_, **__):
        raise errors.pop(0)

    errors = [
        ConnectionError(),
        make_http_error(429),
        make_http_error(404),
        make_http_error(500),
    ]
    monkeypatch.setattr(downloads, "urlopen", fake_urlopen)
    monkeypatch.setattr(downloads, "RETRY_PAUSES_SECONDS", (0, 0, 0))
    assert downloads.http_get("https://a.example") == (404, "no")
