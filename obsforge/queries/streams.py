"""Streaming jobs that run until all available input has been processed.

When rerun with the same `output`, a job processes only the files that arrived since its last run.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from obsforge.operators.joins import union_all
from obsforge.schema import READING_KEY, WEATHER_VALUES
from obsforge.sources.warehouse import Warehouse
from obsforge.streaming import feed, loads


def _read_stream_inputs(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, tables)
    return warehouse.stream("raw_observations"), warehouse["cities"]


def stream_ingest_responses(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest new weather responses; return the latest values for each city and hour."""
    warehouse = Warehouse(spark, tables)
    archive = replace(warehouse.archive(), responses=warehouse.stream("api_responses"))
    hourly_df = loads.ingest_weather(archive, output).catch_up().read("hours")
    return hourly_df.select(*READING_KEY, *WEATHER_VALUES, "file_path", "retrieved_at")


def stream_enrich_facts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Enrich newly loaded facts; return the main enrichment columns for all facts so far."""
    warehouse = Warehouse(spark, tables)
    star = replace(warehouse.star(), facts=warehouse.stream("hourly_facts"))
    enriched_df = (
        loads.enrich_facts(star, warehouse.lookups(), output)
        .catch_up()
        .read("enriched")
    )
    return enriched_df.select(
        "source_row",
        *READING_KEY,
        "elevation_m",
        "municipality_code",
        "is_business_day",
        "radiation_kwh_m2_day",
        "degrees_above_reference_c",
        "degrees_below_reference_c",
        "enrichment_status",
    )


def stream_deduplicate_feed(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming readings; return all distinct readings so far."""
    raw_df = Warehouse(spark, tables).stream("raw_observations")
    return feed.deduplicate_readings(raw_df, output).catch_up().read("readings")


def stream_validate_and_route(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Accept or quarantine each new reading; return the route of every reading so far."""
    job = feed.route_readings(*_read_stream_inputs(spark, tables), output).catch_up()
    return union_all(
        job.read(name).select(
            "row_id", *READING_KEY, "route", lit(accepted).alias("is_accepted")
        )
        for name, accepted in (("accepted", True), ("quarantine", False))
    )


def stream_withdraw_conflicts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Retract readings that conflict with new versions; return the state per city and timestamp."""
    return (
        feed.track_reading_states(*_read_stream_inputs(spark, tables), output)
        .catch_up()
        .read("states")
    )


def stream_daily_city_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update and return the daily aggregates per city, including late-arriving readings."""
    return (
        feed.aggregate_daily_weather(*_read_stream_inputs(spark, tables), output)
        .catch_up()
        .read("days")
    )


def stream_feed_freshness(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update and return the freshness and arrival lag of each city's feed."""
    return (
        feed.monitor_freshness(*_read_stream_inputs(spark, tables), output)
        .catch_up()
        .read("status")
    )


def stream_outlier_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Emit alerts for new readings outside their city's historical fences; return all alerts."""
    warehouse = Warehouse(spark, tables)
    job = feed.detect_outliers(
        warehouse.stream("raw_observations"), warehouse.star(), output
    )
    return job.catch_up().read("alerts")
