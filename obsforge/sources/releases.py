"""Atomic publishing of job outputs.

A job writes to a new folder under its target and validates the output there. It then creates the
next numbered entry in `<target>/_commits`, pointing to that folder. Readers use the latest commit,
so they see the complete previous release until the new one is committed. Nothing is overwritten
or moved, which also suits object stores.
"""

from __future__ import annotations

import logging
import time
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from obsforge.runtime import run_concurrently, job_scratch, scratch_folder
from obsforge.schema import to_ddl
from obsforge.sources.exchange import CSV_OPTIONS, STRICT_CSV_OPTIONS
from obsforge.sources.files import (
    file_hashes,
    folder_hashes,
    read_folder,
    require_intact,
)
from obsforge.storage import Location

logger = logging.getLogger(__name__)

# The row limits keep each file small enough for a single task to hash and, for CSV, to read.
_WRITE_OPTIONS = {
    "parquet": {"maxRecordsPerFile": 4_000_000, "compression": "zstd"},
    "json": {"maxRecordsPerFile": 200_000, "ignoreNullFields": False},
    "csv": {"maxRecordsPerFile": 500_000, **CSV_OPTIONS},
}
_READ_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}, "csv": STRICT_CSV_OPTIONS}
HASHES_TABLE = "file_hashes"
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class CommitLog:
    """A target's versioned commit log. `version` is the latest version, or 0 for an empty log."""

    def __init__(self, target: Location):
        self._folder = target / "_commits"
        # Streams commit once per batch, so binary search for the latest entry instead of listing.
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        self.version = bisect_left(range(1, upper_bound), True, key=self._is_free)
        self.latest = self._entry(self.version).read_json() if self.version else None

    def _entry(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"

    def _is_free(self, version: int) -> bool:
        return not self._entry(version).exists()

    def entries(self) -> list[dict]:
        return [
            self._entry(version).read_json() for version in range(1, self.version + 1)
        ]

    def commit(self, entry: dict) -> None:
        """Append an entry. Raise FileExistsError if a concurrent writer committed first."""
        self._entry(self.version + 1).create_json(entry)
        self.version, self.latest = self.version + 1, entry


class Release:
    """The tables and reports produced by a single job run."""

    def __init__(
        self, folder: Location, tables: dict | None = None, notes: dict | None = None
    ):
        self.folder = folder
        self.spark = folder.spark
        self.tables = tables or {}
        self.notes = notes or {}

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet", **options: str
    ) -> DataFrame:
        """Write a table as Parquet, JSON or CSV and return a DataFrame over the written files."""
        options = _WRITE_OPTIONS[file_format] | options
        df.write.format(file_format).options(**options).save(self.path(name))
        self.tables[name] = {"format": file_format, "columns": dict(df.dtypes)}
        logger.info("Wrote %s", self.path(name))
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table using the schema recorded at write time."""
        table = self.tables[name]
        reader = self.spark.read.format(table["format"]).options(
            **_READ_OPTIONS[table["format"]]
        )
        return reader.schema(to_ddl(table["columns"])).load(self.path(name))

    def row_counts(self, *names: str) -> dict[str, int]:
        """Count the rows in each named table's written files."""
        return dict(
            zip(
                names,
                run_concurrently(self.spark, *(self[name].count for name in names)),
            )
        )

    def write_report(self, report: dict[str, Any]) -> None:
        (self.folder / "report.json").create_json(report)

    def report(self) -> dict[str, Any]:
        return (self.folder / "report.json").read_json()

    def present_hashes(self) -> DataFrame:
        """Compute the current file hashes, excluding the `file_hashes` table itself."""
        hashes = folder_hashes(self.spark, str(self.folder))
        return hashes.filter(~col("file_path").startswith(f"{HASHES_TABLE}/"))

    def record_hashes(self) -> DataFrame:
        """Write the `file_hashes` table. Call this last: files added later count as UNLISTED."""
        files = read_folder(self.spark, str(self.folder), with_empty=False)
        return self.write(HASHES_TABLE, file_hashes(files), "json")

    def require_unchanged(self) -> None:
        """Raise if any file was modified, added or removed since `record_hashes`."""
        require_intact(self.present_hashes(), self[HASHES_TABLE])


Target = str | Release | None


@contextmanager
def publishing(spark: SparkSession, target: Target) -> Iterator[Release]:
    """Yield a new release under `target` and commit it if the block succeeds.

    Without a target, the release is kept in the shared scratch folder until the application ends.
    If `target` is an in-progress release, it is yielded as is and committing is left to its owner.
    """
    if isinstance(target, Release):
        yield target
        return
    root = (
        scratch_folder(spark, "output") if target is None else Location(spark, target)
    )
    commit_log = CommitLog(root)
    folder = root.new_folder("release-")
    release, start_time = Release(folder), time.time()
    try:
        with job_scratch(spark):
            yield release
    except BaseException:
        folder.discard()
        raise
    release.notes |= {
        "started_at": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(start_time)),
        "run_seconds": round(time.time() - start_time, 3),
    }
    commit_log.commit(
        {"folder": folder.name, "tables": release.tables, "notes": release.notes}
    )
    logger.info("Published %s after %s seconds", folder, release.notes["run_seconds"])


def publish_table(
    spark: SparkSession,
    target: Target,
    name: str,
    build_fn: Callable[[], DataFrame],
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the result of `build_fn` as a single-table release and return the written table."""
    with publishing(spark, target) as release:
        table = release.write(name, build_fn(), file_format)
    return table


def find_release(spark: SparkSession, target: str) -> Release | None:
    """Return the latest release under `target`, or None if nothing has been published."""
    root = Location(spark, target)
    entry = CommitLog(root).latest
    return (
        Release(root / entry["folder"], entry["tables"], entry["notes"])
        if entry
        else None
    )


def list_releases(spark: SparkSession, target: str) -> list[Release]:
    """Return all releases published under `target`, oldest first."""
    root = Location(spark, target)
    return [
        Release(root / e["folder"], e["tables"], e["notes"])
        for e in CommitLog(root).entries()
    ]


def open_release(spark: SparkSession, target: str) -> Release:
    """Return the latest release under `target`. Raise FileNotFoundError if there is none."""
    release = find_release(spark, target)
    if release is None:
        raise FileNotFoundError(f"Nothing has been published under {target}")
    return release
