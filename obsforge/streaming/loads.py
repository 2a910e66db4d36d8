"""Streaming file ingestion and fact enrichment."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from obsforge.operators.lookups import Lookup, validate_lookups
from obsforge.plans.enrichment import enrich
from obsforge.runtime import run_concurrently
from obsforge.schema import READING_KEY
from obsforge.sources.archive import (
    ENTRY_RECENCY_ORDER,
    Archive,
    newest_weather_hours,
    refused,
)
from obsforge.sources.stored_star import StoredStarSchema
from obsforge.streaming.runner import TableSink, StreamJob


def ingest_weather(archive: Archive, output_dir: str | None = None) -> StreamJob:
    """Upsert a stream of weather responses into `hours`, appending rejected ones to `refused`.

    The most recent response for each hour takes precedence, regardless of arrival order.
    """

    def validate_responses(responses_df: DataFrame) -> DataFrame:
        return replace(archive, responses=responses_df).screened("weather")

    hours_sink = TableSink(
        partial(newest_weather_hours, city="city"), READING_KEY, ENTRY_RECENCY_ORDER
    )
    sinks = {"hours": hours_sink, "refused": TableSink(refused)}
    return StreamJob(archive.responses, sinks, output_dir, validate_responses)


def enrich_facts(
    star: StoredStarSchema, lookups: Sequence[Lookup], output_dir: str | None = None
) -> StreamJob:
    """Append streaming facts to `enriched`, or to `orphans` if a dimension row is missing.

    Fails before starting if a dimension or lookup has a null or duplicate key.
    """
    spark = star.cities.sparkSession
    run_concurrently(
        spark, star.require_dimension_keys, lambda: validate_lookups(lookups)
    )

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        return enrich(replace(star, facts=batch_df).base(), lookups)

    def find_orphans(batch_df: DataFrame) -> DataFrame:
        return replace(star, facts=batch_df).orphans()

    return StreamJob(
        star.facts,
        {"enriched": TableSink(enrich_batch), "orphans": TableSink(find_orphans)},
        output_dir,
    )
