"""Streaming output must match the full-input result despite out-of-order batches and a crash."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from obsforge.errors import DataQualityError
from obsforge.queries import streams
from obsforge.streaming import feed
from tests.builders import (
    CITIES,
    make_archive_tables,
    fact,
    make_lookup_tables,
    add_row_numbers,
    make_reading,
    make_response,
    collect_sorted_rows,
    make_star_tables,
    make_weather_document,
    write_warehouse,
)

SOURCE_TABLE_BY_STREAM = {
    "stream_ingest_responses": "api_responses",
    "stream_enrich_facts": "hourly_facts",
    "stream_deduplicate_feed": "raw_observations",
    "stream_validate_and_route": "raw_observations",
    "stream_withdraw_conflicts": "raw_observations",
    "stream_daily_city_summary": "raw_observations",
    "stream_feed_freshness": "raw_observations",
    "stream_outlier_alerts": "raw_observations",
}


def test_quarantined_readings_preserve_raw_values(spark, tmp_path):
    rows = add_row_numbers(
        [make_reading(0, humidity_pct="140"), make_reading(1, precipitation_mm=" -1 ")]
    )
    warehouse = write_warehouse(
        spark, tmp_path, {"raw_observations": rows, "cities": CITIES}
    )
    job = feed.route_readings(
        warehouse.stream("raw_observations"), warehouse["cities"]
    ).catch_up()
    accepted = collect_sorted_rows(
        job.read("accepted"), "route", "temperature_c", "humidity_pct"
    )
    assert accepted == [("NEEDS_IMPUTATION", 20.0, None)]
    quarantined = collect_sorted_rows(
        job.read("quarantine"), "route", "delivered.precipitation_mm"
    )
    assert quarantined == [("MISSING_OR_INVALID_PRECIPITATION", " -1 ")]


def test_stream_without_input_produces_empty_tables(spark, tmp_path):
    write_warehouse(spark, tmp_path, {"cities": CITIES})
    (tmp_path / "raw_observations.parquet").mkdir()
    freshness_df = streams.stream_feed_freshness(spark, str(tmp_path))
    assert freshness_df.collect() == [] and "late_rows" in freshness_df.columns


def test_rejected_responses_and_orphan_facts_are_quarantined(spark, tmp_path):
    responses = [
        make_response("good", "weather", make_weather_document({0: 20})),
        make_response("cut", "weather", "{"),
    ]
    tables = (
        make_archive_tables(responses)
        | make_star_tables([fact(1, 0), fact(9, 0)])
        | make_lookup_tables()
    )
    write_warehouse(spark, tmp_path, tables)
    streams.stream_ingest_responses(spark, str(tmp_path), str(tmp_path / "weather"))
    streams.stream_enrich_facts(spark, str(tmp_path), str(tmp_path / "facts"))
    rejected_df = spark.read.parquet(str(tmp_path / "weather" / "refused"))
    assert collect_sorted_rows(rejected_df, "file_path", "refusal") == [
        ("cut", "NOT_JSON")
    ]
    orphans_df = spark.read.parquet(str(tmp_path / "facts" / "orphans"))
    assert collect_sorted_rows(orphans_df, "source_row", "lacks_city") == [(2, True)]


def test_enrichment_fails_fast_on_duplicate_lookup_key(spark, tmp_path):
    tables = make_star_tables([fact(1, 0)]) | make_lookup_tables()
    tables["solar_lookup"] *= 2
    write_warehouse(spark, tmp_path, tables)
    with pytest.raises(DataQualityError, match="solar_lookup"):
        streams.stream_enrich_facts(spark, str(tmp_path), str(tmp_path / "facts"))
    assert not (tmp_path / "facts").exists()
