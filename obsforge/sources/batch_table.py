"""A streaming sink table with one immutable Parquet directory per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsforge.storage import Location


class BatchTable:
    """A table whose batches are written to a hidden directory, then renamed to `batch_id=<n>`.

    Any Parquet reader can read an append-only table from its root. If later batches supersede
    earlier rows, partitions are stored under `_batches` instead, and direct reads of the root fail.
    """

    def __init__(self, spark: SparkSession, root: str, supersedes: bool = False):
        self.spark = spark
        self.root = Location(spark, root)
        self._batches = self.root / "_batches" if supersedes else self.root

    def _folder(self, batch_id: int) -> Location:
        return self._batches / f"batch_id={batch_id}"

    def has(self, batch_id: int) -> bool:
        return self._folder(batch_id).exists()

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        staging_dir = self.root.new_folder("_draft-")
        try:
            batch_df.write.parquet(str(staging_dir))
            if self._batches is not self.root:
                self.root.refuse_plain_readers("StreamJob.read")
            staging_dir.publish_as(self._folder(batch_id))
        finally:
            staging_dir.discard()

    def read(self) -> DataFrame:
        """Read all batches, including the `batch_id` partition column."""
        return self.spark.read.option("basePath", str(self._batches)).parquet(
            str(self._batches / "batch_id=*")
        )
