"""Readers for the input tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from obsforge.errors import DataQualityError
from obsforge.operators.constraints import require_columns
from obsforge.operators.lookups import Lookup
from obsforge.operators.reconcile import content_hash
from obsforge.runtime import run_concurrently
from obsforge.schema import TABLE_COLUMNS, to_ddl
from obsforge.sources.archive import Archive
from obsforge.sources.custody import Input
from obsforge.sources.layouts import LAYOUTS, load_stored_lookup
from obsforge.sources.stored_star import StoredStarSchema
from obsforge.storage import Location

FEED_TABLES = ("raw_observations", "cities")
STAR_TABLES = ("hourly_facts", "cities", "time_slots")
ARCHIVE_TABLES = ("api_responses", "file_manifest", "cities")

# Limit micro-batch input per core so that a backlog is processed incrementally.
_TRIGGER_BYTES_PER_CORE = 256 * 2**20


class Warehouse:
    """Read-only access to the input tables using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_COLUMNS[name])).parquet(
            str(self.location(name))
        )

    def require(self, *names: str) -> Warehouse:
        """Check that the tables and their declared columns exist; errors name what is missing."""
        if missing := sorted(
            name for name in names if not self.location(name).exists()
        ):
            raise DataQualityError(
                f"{self.folder} lacks required tables: {', '.join(missing)}"
            )

        def validate_columns(name: str) -> None:
            stored_df = self.spark.read.parquet(str(self.location(name)))
            require_columns(stored_df, TABLE_COLUMNS[name], name)

        run_concurrently(
            self.spark,
            *(partial(validate_columns, name) for name in dict.fromkeys(names)),
        )
        return self

    def as_input(self, name: str, tables: Sequence[str]) -> Input:
        """Group `tables` into a single job input identified by their content hash."""
        return Input(
            name,
            str(self.folder),
            lambda: content_hash({table: self[table] for table in tables}),
        )

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_COLUMNS[name]))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        else:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", cores * _TRIGGER_BYTES_PER_CORE
            )
        # By default, Spark ignores files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        # The streaming file source only accepts a single file when given as a glob pattern.
        location = self.location(name)
        return reader.parquet(
            f"{self.folder}/{{{name}.parquet}}" if location.is_file() else str(location)
        )

    def feed(self) -> tuple[DataFrame, DataFrame]:
        """Return the raw feed and the city dimension used to resolve its city names."""
        return self["raw_observations"], self["cities"]

    def star(self) -> StoredStarSchema:
        return StoredStarSchema(*(self[name] for name in STAR_TABLES))

    def archive(self, verified: bool = True) -> Archive:
        """Return the API response archive, with checksum verification if `verified` is true."""
        manifest = self["file_manifest"] if verified else None
        return Archive(self["api_responses"], self["cities"], manifest)

    def lookup(self, name: str) -> Lookup:
        return load_stored_lookup(self.spark, self, name)

    def lookups(self, names: tuple[str, ...] = tuple(LAYOUTS)) -> list[Lookup]:
        return [self.lookup(name) for name in names]
