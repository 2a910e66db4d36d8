"""Streaming jobs on the raw feed. Results are independent of arrival order and batch size.

Each micro-batch is pre-aggregated map-side before it reaches the state store, so a skewed city
or heavily duplicated reading does not overload one task. Joins run only within a micro-batch,
where hot keys can be counted and salted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    struct,
    when,
)

from obsforge.functions.numeric import all_not_null
from obsforge.functions.parsing import null_if_out_of_range
from obsforge.functions.text import first_matching_name
from obsforge.functions.times import calendar_fields, to_utc
from obsforge.operators.joins import join_many_to_one
from obsforge.operators.outliers import group_fences, outlier_side
from obsforge.operators.reshape import fan_out, sql_string_literal
from obsforge.plans import feed
from obsforge.runtime import scratch_folder, spread
from obsforge.schema import MEASURES, RANGES, READING_COLUMNS, READING_KEY
from obsforge.sources.releases import find_release, publishing
from obsforge.sources.stored_star import StoredStarSchema
from obsforge.streaming.runner import TableSink, StreamJob

LATE_AFTER_SECONDS = 3600

_ARRIVAL_COLUMNS = ("row_id", "received_at", "route")
_IS_ACCEPTED = "route IN ('NEEDS_IMPUTATION', 'VALID')"


def deduplicate_readings(raw: DataFrame, output_dir: str | None = None) -> StreamJob:
    """Append each distinct reading to `readings` once, no matter how late duplicates arrive.

    The state store processes rows one at a time, so no task holds its whole partition in memory.
    Each Arrow batch is deduplicated before the shuffle to reduce skew from repeated readings.
    """

    # Nested so that it is pickled by value and executors do not need to import this package.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    readings_df = raw.select(*READING_COLUMNS)
    distinct_df = readings_df.mapInArrow(
        deduplicate_batches, readings_df.schema
    ).dropDuplicates()
    return StreamJob(distinct_df, {"readings": TableSink()}, output_dir)


def _assign_routes(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Parse rows and assign a `route`, keeping the raw values of rejected rows in `delivered`."""
    route = first_matching_name(
        {
            feed.INVALID_IDENTITY: ~feed.has_valid_identity(),
            feed.INVALID_PRECIPITATION: isnull("precipitation_mm"),
            "NEEDS_IMPUTATION": ~all_not_null(MEASURES),
        },
        "VALID",
    )
    raw_values = when(~expr(_IS_ACCEPTED), struct(*feed.original_cells()))
    return (
        feed.parse_feed(spread(raw, raw, "row_id"), cities)
        .withColumn("route", route)
        .select(*_ARRIVAL_COLUMNS, *READING_COLUMNS, raw_values.alias("delivered"))
    )


def route_readings(
    raw: DataFrame, cities: DataFrame, output_dir: str | None = None
) -> StreamJob:
    """Route each reading to `accepted` with parsed values, or to `quarantine` with raw values.

    Only row-level rules apply. `route` is the violated rule, NEEDS_IMPUTATION or VALID.
    """

    def select_accepted(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(_IS_ACCEPTED).drop("delivered")

    def select_quarantined(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(f"NOT {_IS_ACCEPTED}").select(
            *_ARRIVAL_COLUMNS, *READING_KEY, "delivered"
        )

    sinks = {
        "accepted": TableSink(select_accepted),
        "quarantine": TableSink(select_quarantined),
    }
    return StreamJob(raw, sinks, output_dir, partial(_assign_routes, cities=cities))


def track_reading_states(
    raw: DataFrame, cities: DataFrame, output_dir: str | None = None
) -> StreamJob:
    """Upsert the status of each city and observation time into `states`.

    A key is ACCEPTED until its versions differ, then stays CONFLICT permanently. Comparing the
    minimum and maximum version is enough to detect this, so state size per key is constant.
    """
    version = struct(
        *(name for name in feed.VERSION_COLUMNS if name not in READING_KEY)
    )
    unique_version = when(F.min("version") == F.max("version"), F.min("version"))
    states_df = (
        feed.filter_valid_identity(feed.parse_feed_stream(raw))
        .withColumn("version", version)
        .groupBy(*READING_KEY)
        .agg(
            count("*").alias("deliveries"),
            F.min("row_id").alias("first_row_id"),
            unique_version.alias("agreed"),
        )
        .select(
            *READING_KEY,
            expr("if(agreed IS NULL, 'CONFLICT', 'ACCEPTED') AS status"),
            "deliveries",
            "first_row_id",
            *(
                null_if_out_of_range(col(f"agreed.{m}_number"), *RANGES[m]).alias(m)
                for m in MEASURES
            ),
        )
    )
    resolve_cities = partial(feed.registered, cities=cities, spread_by="first_row_id")
    return StreamJob(
        states_df, {"states": TableSink(resolve_cities, READING_KEY)}, output_dir
    )


def aggregate_daily_weather(
    raw: DataFrame, cities: DataFrame, output_dir: str | None = None
) -> StreamJob:
    """Upsert weather aggregates per city and local observation date into `days`."""
    key = ("city", "local_date")
    daily_df = (
        feed.parse_feed_stream(raw)
        .dropna(subset=READING_KEY)
        .withColumns(calendar_fields("local_date"))
        .groupBy(*key)
        .agg(
            count("*").alias("readings"),
            count("temperature_c").alias("temperature_readings"),
            F.min("temperature_c").alias("min_temperature_c"),
            F.max("temperature_c").alias("max_temperature_c"),
            avg("temperature_c").alias("avg_temperature_c"),
            F.max("wind_speed_kmh").alias("max_wind_speed_kmh"),
        )
    )
    return StreamJob(
        daily_df,
        {"days": TableSink(partial(feed.registered, cities=cities), key)},
        output_dir,
    )


def monitor_freshness(
    raw: DataFrame, cities: DataFrame, output_dir: str | None = None
) -> StreamJob:
    """Upsert each city's latest observation time and arrival delay metrics into `status`."""
    delay_seconds = (col("received_at") - to_utc("observation_time")).cast(
        "decimal(20,6)"
    )
    latest = F.max(struct("observation_time", "row_id"))
    status_df = (
        feed.parse_feed_stream(raw)
        .dropna(subset=READING_KEY)
        .withColumn("delay", floor(delay_seconds).cast("bigint"))
        .groupBy("city")
        .agg(
            count("*").alias("readings"),
            latest["observation_time"].alias("last_observation_time"),
            latest["row_id"].alias("last_row_id"),
            count_if(col("delay") > LATE_AFTER_SECONDS).alias("late_rows"),
            count_if(col("delay") < 0).alias("early_rows"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    resolve_cities = partial(feed.registered, cities=cities)
    return StreamJob(
        status_df, {"status": TableSink(resolve_cities, ("city",))}, output_dir
    )


def _get_or_create_outlier_bounds(
    history: StoredStarSchema, bounds_path: str
) -> DataFrame:
    """Load the outlier bounds from `bounds_path`, computing them from history on the first run."""
    spark = history.facts.sparkSession
    release = find_release(spark, bounds_path)
    if release is None:
        with publishing(spark, bounds_path) as release:
            bounds_df = group_fences(history.timed_facts(), ["city_id"], MEASURES)
            city_bounds_df = bounds_df.join(history.city_attributes(), "city_id")
            release.write("fences", city_bounds_df.drop("city_id"))
    return release["fences"]


def detect_outliers(
    raw: DataFrame, history: StoredStarSchema, output_dir: str | None = None
) -> StreamJob:
    """Append valid values outside their city's historical outlier bounds to `alerts`."""
    output_dir = output_dir or str(scratch_folder(raw.sparkSession, "stream"))
    bounds_df = _get_or_create_outlier_bounds(history, f"{output_dir}/fences")
    measure_exprs = [
        {
            "measure": sql_string_literal(name),
            "reading": name,
            "direction": outlier_side(name),
        }
        for name in MEASURES
    ]

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        readings_df = feed.filter_valid_city_time(batch_df, history.cities)
        joined_df = join_many_to_one(
            readings_df, bounds_df, ["city"], "row_id", "inner"
        )
        return (
            fan_out(joined_df, measure_exprs, keep=["row_id", *READING_KEY])
            .filter("direction IS NOT NULL")
            .select("row_id", "measure", *READING_KEY, "reading", "direction")
        )

    return StreamJob(raw, {"alerts": TableSink(build_alerts)}, output_dir)
