"""A versioned Parquet table with atomic partition overwrites.

As with releases, each write creates new directories and then commits the list of directories that
make up the table. A failed or interrupted write is never visible to readers and is safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from obsforge.runtime import run_concurrently
from obsforge.schema import to_ddl
from obsforge.sources.files import file_hashes, read_folder
from obsforge.sources.releases import CommitLog, Release, publishing
from obsforge.storage import Location

# Validates newly written rows before the commit. Raises, or returns optional commit metadata.
ValidationCallback = Callable[[DataFrame], dict | None]


class VersionedTable:
    """A table stored under `root` as `_changes/change=<id>/<partition directories>/<files>`.

    Superseded directories are retained, so direct Parquet reads of the root are blocked.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: Sequence[str]):
        self.spark = spark
        self.root = Location(spark, root)
        self.partition_by = tuple(partition_by)
        self._changes = self.root / "_changes"
        self._log = CommitLog(self.root)

    def exists(self) -> bool:
        return self._log.latest is not None

    @property
    def folders(self) -> list[str]:
        """The partition directories of the current version. All others are superseded."""
        return self._log.latest["folders"] if self.exists() else []

    @property
    def notes(self) -> dict:
        """The metadata recorded with the latest commit."""
        return self._log.latest["notes"] if self.exists() else {}

    def read(self) -> DataFrame:
        """Read the current version. Filters on partition columns use partition pruning."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been written to {self.root}")
        return self._read(self.folders, self._log.latest["columns"])

    def replace_partitions(
        self, df: DataFrame, validate: ValidationCallback | None = None
    ) -> None:
        """Overwrite the partitions present in `df`, leaving other partitions' files untouched."""
        change_dir = self._changes.new_folder("change=c")
        column_types = dict(df.dtypes)
        try:
            # Rebalance to avoid small files while still splitting partitions too large for a task.
            rebalanced_df = df.hint("rebalance", *self.partition_by)
            rebalanced_df.write.partitionBy(*self.partition_by).parquet(str(change_dir))
            new_folders = self._partition_folders(change_dir.name)
            metadata = (
                validate(self._read(new_folders, column_types)) if validate else None
            )
        except BaseException:
            change_dir.discard()
            raise
        self.root.refuse_plain_readers("VersionedTable.read")
        by_partition = {
            folder.partition("/")[2]: folder for folder in self.folders + new_folders
        }
        folders = list(by_partition.values())
        self._log.commit(
            {"columns": column_types, "folders": folders, "notes": metadata or {}}
        )

    def publish_manifest(self) -> Release:
        """Publish the current row count and `file_hashes` as a release of `<root>/manifest`."""
        with publishing(self.spark, str(self.root / "manifest")) as release:
            files = read_folder(
                self.spark, str(self._changes), self.folders, with_empty=False
            )
            _, row_count = run_concurrently(
                self.spark,
                lambda: release.write("file_hashes", file_hashes(files), "json"),
                self.read().count,
            )
            release.write_report(
                {"version": self._log.version, "row_count": row_count, **self.notes}
            )
        return release

    def _partition_folders(self, change_name: str) -> list[str]:
        folders = [change_name]
        for column in self.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in (self._changes / folder).names()
                if name.startswith(f"{column}=")
            ]
        return folders

    def _read(self, folders: Sequence[str], column_types: dict[str, str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(column_types)).option(
            "basePath", str(self._changes)
        )
        return reader.parquet(
            *(str(self._changes / folder) for folder in folders)
        ).select(*column_types)
