"""Tests for job resource usage: intermediate storage, shuffles and per-task memory."""

from __future__ import annotations

import csv
import gzip
import re

import pytest
from pyspark.sql import DataFrameWriter

from obsforge import runtime
from obsforge.plans.ingestion import run_ingestion
from obsforge.queries import streams
from obsforge.queries.enrichment import enrich_clean_feed
from obsforge.sources import archive
from obsforge.storage import Location
from obsforge.streaming.feed import deduplicate_readings
from tests.builders import (
    CITIES,
    make_archive_tables,
    fact,
    make_lookup_tables,
    add_row_numbers,
    make_reading,
    make_response,
    collect_sorted_rows,
    make_weather_document,
    write_warehouse,
)
from tests.comparison import get_physical_plan


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Build a synthetic warehouse with three readings, a duplicate and a row for an unknown city."""
    rows = [
        make_reading(0),
        make_reading(0),
        make_reading(1),
        make_reading(2),
        make_reading(3, city="No, where"),
    ]
    tables = {
        "raw_observations": add_row_numbers(rows),
        "cities": CITIES,
    } | make_lookup_tables()
    return write_warehouse(spark, tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture
def staged(spark, monkeypatch):
    """Capture the columns, physical plan and partitioning of each staged table, keyed by label."""
    captured = {}
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        label = path.rpartition("/")[2].rpartition("-")[0]
        captured.setdefault(
            label,
            {"columns": writer._df.columns, "plan": get_physical_plan(writer._df)},
        )
        original_write(writer, path, **options)
        captured[label]["is_split"] = any(
            "=" in name for name in Location(spark, path).names()
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured


def requires_sort(table_info: dict) -> bool:
    """Return whether a staged table needs a sort, either in its plan or for a partitioned write."""
    return "Sort" in table_info["plan"] or table_info["is_split"]


def test_streaming_dedup_does_not_buffer_the_batch(spark, tmp_path):
    rows = [make_reading(0)] * 25_000 + [
        make_reading(0, city=None),
        make_reading(0, city=""),
    ] * 2
    warehouse = write_warehouse(
        spark, tmp_path, {"raw_observations": add_row_numbers(rows)}
    )
    job = deduplicate_readings(warehouse.stream("raw_observations"))
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert [state.operatorName for state in query.lastProgress.stateOperators] == [
        "dedupe"
    ]
    assert collect_sorted_rows(job.read("readings"), "city") == [
        (None,),
        ("",),
        ("Villa Añil",),
    ]


@pytest.fixture
def long_archive(spark, tmp_path, monkeypatch):
    """Build a synthetic archive of 201 hourly records (one a revision), at three hours per task."""
    monkeypatch.setattr(archive, "HOURS_PER_TASK", 3)
    original = make_response(
        "first", "weather", make_weather_document(dict.fromkeys(range(200), 20))
    )
    revised = make_response("revised", "weather", make_weather_document({0: 25}), day=2)
    return write_warehouse(spark, tmp_path, make_archive_tables([original, revised]))


def get_shuffle_partition_counts(table_info: dict) -> list[int]:
    return [
        int(n)
        for n in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\),", table_info["plan"]
        )
    ]


def test_ingestion_partition_count_scales_with_hours(spark, long_archive, staged):
    row_counts = run_ingestion(long_archive.archive()).report()["tables"]
    assert (row_counts["staging_weather"], row_counts["disagreeing_hours"]) == (199, 2)
    assert get_shuffle_partition_counts(staged["hours"]) == [
        max(67, spark.sparkContext.defaultParallelism)
    ]


def test_clean_feed_keys_are_counted_without_joining_statistics(
    spark, warehouse, staged
):
    enriched_df = enrich_clean_feed(spark, str(warehouse.folder))
    assert collect_sorted_rows(enriched_df, "source_row", "department_name") == [
        (n, "Costa") for n in (1, 3, 4)
    ]
    assert "Join" not in staged["city-keys"]["plan"]


def test_streaming_ingestion_partition_count_scales_with_hours(
    spark, long_archive, staged
):
    hourly_df = streams.stream_ingest_responses(spark, str(long_archive.folder))
    source_counts_df = hourly_df.groupBy("file_path", "temperature_c").count()
    assert collect_sorted_rows(source_counts_df) == [
        ("first", 20, 199),
        ("revised", 25, 1),
    ]
    assert get_shuffle_partition_counts(staged["_draft"]) == [
        max(67, spark.sparkContext.defaultParallelism)
    ]


@pytest.fixture
def small_tasks(monkeypatch, no_broadcast):
    """Use two rows per task and disable broadcasts so small inputs hit the large-data code paths."""
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 2, raising=False)


@pytest.fixture(scope="module")
def long_feed(spark, tmp_path_factory):
    """Write 94 synthetic rows: 30 duplicate pairs, 14 with unparseable precipitation and 20 clean."""
    rows = [make_reading(hour) for hour in range(30)] * 2
    rows += [make_reading(hour, precipitation_mm="none") for hour in range(30, 44)]
    rows += [make_reading(hour) for hour in range(44, 64)]
    tables = {"raw_observations": add_row_numbers(rows), "cities": CITIES}
    return str(write_warehouse(spark, tmp_path_factory.mktemp("feed"), tables).folder)


def at_least_default_parallelism(spark, num_tasks: int) -> int:
    return max(num_tasks, spark.sparkContext.defaultParallelism)
