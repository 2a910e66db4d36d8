"""Write streams to tables with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from obsforge.operators.ordering import latest_per_key
from obsforge.runtime import job_scratch, scratch_folder, stage
from obsforge.sources.batch_table import BatchTable

Transform = Callable[[DataFrame], DataFrame]

_STATE = "org.apache.spark.sql.execution.streaming.state"

# Late data is always accepted, so there is no watermark and state is unbounded. RocksDB keeps it
# off-heap, and changelog checkpointing uploads only each micro-batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TableSink:
    """An output table that receives the result of applying `select` to each micro-batch.

    Without a `key`, rows are appended. With one, they are upserted, keeping the row with the
    highest `order` per key (by default, the one from the latest batch). Upserts are merge-on-read:
    each batch writes only its own rows, and superseded rows are filtered out at read time.
    """

    select: Transform = lambda batch_df: batch_df
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ("batch_id",)

    def current(self, rows: DataFrame) -> DataFrame:
        if not self.key:
            return rows
        return latest_per_key(rows, self.key, self.order).select(*rows.columns)


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob:
    """A streaming DataFrame and its output tables, stored with their checkpoint under `folder`.

    `prepare` runs once per micro-batch, before each sink's `select`. On restart, Spark replays
    the unfinished batch with the same input and batch ID. Each table has one directory per
    committed batch ID, so every batch is written to every table exactly once.
    """

    def __init__(
        self,
        rows: DataFrame,
        outputs: Mapping[str, TableSink],
        folder: str | None = None,
        prepare: Transform = lambda batch_df: batch_df,
    ):
        self.rows = rows
        self.outputs = outputs
        self.prepare = prepare
        self.spark = rows.sparkSession
        self.folder = folder or str(scratch_folder(self.spark, "stream"))

    def table(self, name: str) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/{name}", bool(self.outputs[name].key)
        )

    def start(self, **trigger) -> StreamingQuery:
        """Start the stream with a trigger such as `processingTime="1 minute"`."""
        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._write_batch)
        )
        with _with_default_settings(self.spark, STATE_STORE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> StreamJob:
        """Process all input that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def read(self, name: str) -> DataFrame:
        """Read the current rows of an output table.

        Keys are unique within a batch, so a table with only one batch needs no deduplication.
        """
        table, sink = self.table(name), self.outputs[name]
        if not table.has(0):
            return sink.select(
                self.prepare(self.spark.createDataFrame([], self.rows.schema))
            )
        df = table.read()
        return (sink.current(df) if table.has(1) else df).drop("batch_id")

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        tables = {name: self.table(name) for name in self.outputs}
        for table in tables.values():
            if table.has(batch_id + 1) or (batch_id and not table.has(batch_id - 1)):
                raise RuntimeError(
                    f"The checkpoint in {self.folder} does not belong to its tables"
                )
        pending_tables = [
            name for name, table in tables.items() if not table.has(batch_id)
        ]
        if not pending_tables:
            # Spark advances its state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with job_scratch(self.spark):
            prepared_df = self.prepare(batch_df)
            if len(pending_tables) > 1 and prepared_df is not batch_df:
                prepared_df = stage(prepared_df, "batch")
            for name in pending_tables:
                tables[name].add(self.outputs[name].select(prepared_df), batch_id)
