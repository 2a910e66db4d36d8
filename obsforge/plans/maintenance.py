"""Incremental table maintenance: monthly partition overwrites and upserts of archived data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from obsforge.functions.derived import is_impossible_solar_day
from obsforge.functions.text import city_key
from obsforge.functions.times import calendar_fields
from obsforge.operators.constraints import Rule, primary_key, require_rules
from obsforge.operators.lookups import Lookup
from obsforge.operators.merge import changed_rows, merge_rows
from obsforge.plans.model import SOLAR_RULES
from obsforge.runtime import (
    run_concurrently,
    estimated_bytes,
    job_scratch,
    scratch_folder,
    stage,
)
from obsforge.schema import READING_KEY, SOLAR_VALUES, WEATHER_VALUES
from obsforge.sources.archive import (
    Archive,
    get_latest_solar_days,
    newest_weather_hours,
)
from obsforge.sources.stored_star import StoredStarSchema
from obsforge.sources.versioned_table import VersionedTable

MONTH_COLUMNS = ("year", "month")
HOUR_KEY = ("city_id", "observation_time")
SOLAR_KEY = ("city_key", "local_date")

# Target size of each city bucket in a bucketed table, summed across all months.
BUCKET_BYTES = 8 * 2**30
MAX_BUCKETS = 4096

_PARTITION_COLUMNS = (*MONTH_COLUMNS, "bucket")


def open_monthly_table(spark: SparkSession, root: str | None = None) -> VersionedTable:
    """Open a table partitioned by local year and month; `root` defaults to a new scratch folder."""
    return VersionedTable(
        spark, root or str(scratch_folder(spark, "table")), MONTH_COLUMNS
    )


def open_bucketed_table(spark: SparkSession, root: str | None = None) -> VersionedTable:
    """Like `open_monthly_table`, but also partition by city bucket so merges rewrite less data."""
    return VersionedTable(
        spark, root or str(scratch_folder(spark, "table")), _PARTITION_COLUMNS
    )


def overwrite_months(table: VersionedTable, observations: DataFrame) -> None:
    """Overwrite the monthly partitions in `observations`, failing on duplicate city/time keys."""

    def validate(written_df: DataFrame) -> dict:
        return {
            "rows": require_rules(written_df, primary_key(*READING_KEY), "The reload")
        }

    table.replace_partitions(
        observations.withColumns(calendar_fields(*MONTH_COLUMNS)), validate
    )


def month_summary(table: VersionedTable) -> DataFrame:
    """Return row and city counts, time range and total energy for each month of observations."""
    return (
        table.read()
        .groupBy(*MONTH_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("city").alias("city_count"),
            F.min("observation_time").alias("first_time"),
            F.max("observation_time").alias("last_time"),
            F.sum("energy_kwh").alias("total_energy_kwh"),
        )
    )


def _build_partition_filter(rows: DataFrame) -> Column:
    """Build a filter for the partitions in `rows`, collecting at most months * buckets IDs."""
    partition_id = expr(f"(year * 12 + month) * {MAX_BUCKETS} + bucket")
    return partition_id.isin(
        [value for (value,) in rows.select(partition_id).distinct().collect()]
    )


def _estimate_bucket_count(df: DataFrame) -> int:
    return min(max(math.ceil(estimated_bytes(df) / BUCKET_BYTES), 1), MAX_BUCKETS)


def _upsert(
    table: VersionedTable,
    initial: DataFrame,
    buckets: int,
    source_df: DataFrame,
    key: tuple[str, str],
    value_cols: Sequence[str],
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Upsert into a table from `open_bucketed_table`.

    A new table is initialised from `initial` with `buckets` buckets. `key` is a city column and a
    time or date column. Only partitions present in `source_df` are read, and only those with
    inserts or updates are validated and overwritten. The counts are recorded in the table's
    notes. Returns the full table with each row's `change_kind` for this merge.
    """
    spark, buckets = table.spark, table.notes.get("buckets", buckets)
    partition_exprs = calendar_fields(*MONTH_COLUMNS, of=key[1])
    partition_exprs["bucket"] = pmod(xxhash64(key[0]), lit(buckets))

    def validate(written_df: DataFrame) -> dict:
        aggs = (
            f"count_if(change_kind = '{k.upper()}') AS {k}"
            for k in ("inserted", "updated")
        )
        _, counts = run_concurrently(
            spark,
            lambda: require_rules(
                written_df, [*primary_key(*key), *rules], "The merged table"
            ),
            written_df.selectExpr(*aggs).first,
        )
        return {**counts.asDict(), "buckets": buckets}

    def create_if_missing() -> None:
        if not table.exists():
            seed_df = initial.withColumns(
                {**partition_exprs, "change_kind": lit("INSERTED")}
            )
            table.replace_partitions(seed_df, validate)

    with job_scratch(spark):
        staged_df, _ = run_concurrently(
            spark,
            lambda: stage(
                source_df.select(*key, *value_cols).withColumns(partition_exprs),
                "incoming",
            ),
            create_if_missing,
        )
        target_df = table.read()
        merge_key = [*key, *_PARTITION_COLUMNS]
        affected_df = target_df.filter(_build_partition_filter(staged_df))
        changes_df = stage(
            changed_rows(affected_df, staged_df, key, value_cols), "changes"
        )
        in_changed_partition = _build_partition_filter(changes_df)
        merged_df = merge_rows(
            target_df.filter(in_changed_partition), changes_df, merge_key, value_cols
        )
        table.replace_partitions(merged_df, validate)
    change_kind = when(in_changed_partition, col("change_kind")).otherwise("UNCHANGED")
    return table.read().withColumn("change_kind", change_kind).drop(*_PARTITION_COLUMNS)


def merge_weather(
    table: VersionedTable, star: StoredStarSchema, archive: Archive
) -> DataFrame:
    """Upsert the latest archived weather into an hourly table initialised from the star schema.

    Only intact, well-formed responses are used. source_row and energy keep their stored values.
    """
    initial_df = star.observations().select(
        *HOUR_KEY, "source_row", *WEATHER_VALUES, "energy_kwh"
    )
    source_df = newest_weather_hours(
        stage(archive.screened("weather"), "weather-files"), "city_id"
    )
    return _upsert(
        table,
        initial_df,
        _estimate_bucket_count(star.facts),
        source_df,
        HOUR_KEY,
        WEATHER_VALUES,
    )


def merge_solar(table: VersionedTable, solar: Lookup, archive: Archive) -> DataFrame:
    """Upsert the latest archived solar days into a table initialised from the stored lookup.

    Days with physically impossible values are dropped, with no fallback to an older response.
    The table's new row count and file hashes are published as its manifest.
    """
    source_df = (
        get_latest_solar_days(archive.screened("solar"))
        .filter(~is_impossible_solar_day())
        .withColumn("city_key", city_key(col("city")))
    )
    initial_df = solar.rows.select(*SOLAR_KEY, *SOLAR_VALUES)
    buckets = _estimate_bucket_count(initial_df)
    merged_df = _upsert(
        table, initial_df, buckets, source_df, SOLAR_KEY, SOLAR_VALUES, SOLAR_RULES
    )
    table.publish_manifest()
    return merged_df
