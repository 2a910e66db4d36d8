"""Load and validate archived API responses, and extract their records."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    posexplode,
    posexplode_outer,
    substring_index,
    when,
)

from obsforge.functions.times import calendar_fields
from obsforge.operators.joins import join_many_to_one, union_all
from obsforge.operators.ordering import latest_per_key
from obsforge.runtime import spread
from obsforge.schema import SOLAR_VALUES, TABLE_COLUMNS, WEATHER_VALUES, to_ddl
from obsforge.sources.files import read_folder, with_integrity_flag
from obsforge.sources.releases import list_releases
from obsforge.sources.responses import PER_CITY_SERVICES, READERS

# When responses overlap, keep the one that sorts last by these columns, and its last entry per key.
RECENCY_ORDER = ("retrieved_at", "file_path")
ENTRY_RECENCY_ORDER = (*RECENCY_ORDER, "entry_no")

HOURS_PER_TASK = 100_000


@dataclass(frozen=True, eq=False)
class Archive:
    """API responses, registered cities and an optional file manifest for checksum verification."""

    responses: DataFrame
    cities: DataFrame
    manifest: DataFrame | None = None

    def read(self, service: str) -> DataFrame:
        """Parse a service's responses, adding city columns and a rejection reason in `refusal`.

        The reason is NOT_INTACT, the response's `defect` or UNKNOWN_CITY; null if it is valid.
        """
        responses = self.responses.filter(col("source_name") == service)
        rejection_reasons = [col("defect")]
        if self.manifest is not None:
            responses = with_integrity_flag(responses, self.manifest)
            rejection_reasons.insert(0, when(~col("is_intact"), "NOT_INTACT"))
        if service in PER_CITY_SERVICES:
            responses = join_many_to_one(
                responses, self.cities, ["city_id"], "file_path"
            )
            rejection_reasons.append(when(col("city").isNull(), "UNKNOWN_CITY"))
        responses = spread(responses, self.responses, "file_path")
        return READERS[service](responses).withColumn(
            "refusal", coalesce(*rejection_reasons)
        )

    def screened(self, service: str) -> DataFrame:
        """Select source metadata, city, `refusal` and `entries` from `read`, dropping raw text."""
        city_columns = self.cities.columns if service in PER_CITY_SERVICES else ()
        return self.read(service).select(
            "source_name",
            *RECENCY_ORDER,
            "start_date",
            *city_columns,
            "refusal",
            "entries",
        )


def load_archive_from_files(folder: str, index_path: str, cities: DataFrame) -> Archive:
    """Load an archive stored as one JSON file per response under `folder`.

    `index_path` points to a JSON Lines index of each file's path, checksum and originating request.
    Listed files that are missing fail the integrity check, as do unlisted files in a directory
    named after a service.
    """
    spark = cities.sparkSession
    metadata_columns = [
        name for name in TABLE_COLUMNS["api_responses"] if name != "file_text"
    ]
    schema = to_ddl(TABLE_COLUMNS["api_responses"] | TABLE_COLUMNS["file_manifest"])
    index_df = spark.read.schema(schema).json(index_path, mode="FAILFAST")
    requests_df = latest_per_key(
        index_df.select(*metadata_columns), ["file_path"], ["retrieved_at"]
    )
    files_df = read_folder(spark, folder).selectExpr(
        "file_path", "string(content) AS file_text"
    )
    parent_dir = substring_index(substring_index("file_path", "/", -2), "/", 1)
    found_df = files_df.join(requests_df, "file_path", "left").withColumn(
        "source_name", coalesce("source_name", parent_dir)
    )
    missing_df = requests_df.join(files_df, "file_path", "left_anti")
    return Archive(
        union_all([found_df, missing_df]),
        cities,
        index_df.select(*TABLE_COLUMNS["file_manifest"]),
    )


def load_archive_from_fetches(target: str, cities: DataFrame) -> Archive:
    """Load an archive from the union of all fetch releases under `target`."""
    releases = list_releases(cities.sparkSession, target)
    if not releases:
        raise FileNotFoundError(f"Nothing has been fetched into {target}")
    responses = union_all(release["api_responses"] for release in releases)
    return Archive(
        responses, cities, union_all(release["file_manifest"] for release in releases)
    )


def refused(screened: DataFrame) -> DataFrame:
    return screened.filter("refusal IS NOT NULL").select(
        "source_name", *RECENCY_ORDER, "refusal"
    )


def filter_valid_responses(screened: DataFrame) -> DataFrame:
    return screened.filter("refusal IS NULL").drop("refusal")


def explode_entries(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode `entries` into rows with a 1-based `entry_no`, keeping the other response columns.

    With `keep_empty`, a response without entries produces one row with null entry fields.
    """
    response_columns = [name for name in responses.columns if name != "entries"]
    entries = posexplode_outer("entries") if keep_empty else posexplode("entries")
    return responses.select(
        *response_columns, entries.alias("position", "entry")
    ).selectExpr(*response_columns, "bigint(position + 1) AS entry_no", "entry.*")


def extract_weather_entries(screened: DataFrame) -> DataFrame:
    """Return one row per array element of valid weather responses, including nulls and overlaps."""
    entries_df = explode_entries(filter_valid_responses(screened))
    return entries_df.withColumn(
        "observation_time", col("time").try_cast("timestamp_ntz")
    )


def extract_weather_hours(screened: DataFrame) -> DataFrame:
    """Return the weather entries with a non-null timestamp and temperature."""
    return extract_weather_entries(screened).dropna(
        subset=["observation_time", "temperature_c"]
    )


def repartition_weather_hours(screened: DataFrame, city: str = "city") -> DataFrame:
    """Extract hourly rows from stored responses; repartition by `city` and `local_date` if large.

    Responses are stored so compactly that one scan task can explode into millions of rows. This
    scales the partition count instead, and a grouping that includes both columns needs no further
    shuffle.
    """
    hourly_df = extract_weather_hours(screened).withColumns(
        calendar_fields("local_date")
    )
    row_count = (
        filter_valid_responses(screened)
        .agg(F.sum(array_size("entries.time")))
        .first()[0]
        or 0
    )
    if row_count <= HOURS_PER_TASK:
        return hourly_df
    cores = screened.sparkSession.sparkContext.defaultParallelism
    return hourly_df.repartition(
        max(cores, ceil(row_count / HOURS_PER_TASK)), city, "local_date"
    )


def newest_weather_hours(screened: DataFrame, city: str) -> DataFrame:
    """Return the latest archived values per hour and `city` column (either "city" or "city_id")."""
    key = [city, "observation_time", "local_date"]
    hourly_df = repartition_weather_hours(screened, city).select(
        *key, *ENTRY_RECENCY_ORDER, *WEATHER_VALUES
    )
    return latest_per_key(hourly_df, key, ENTRY_RECENCY_ORDER).drop("local_date")


def get_latest_solar_days(screened: DataFrame) -> DataFrame:
    """Return all three solar values from the latest response per city and date, including nulls."""
    daily_df = explode_entries(filter_valid_responses(screened)).select(
        "city",
        col("time").try_cast("date").alias("local_date"),
        *RECENCY_ORDER,
        *SOLAR_VALUES,
    )
    key = ["city", "local_date"]
    return latest_per_key(daily_df, key, RECENCY_ORDER).select(
        *key, *SOLAR_VALUES, "file_path"
    )
