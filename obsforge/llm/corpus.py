"""Deduplicate documents by id and partition them into batches that fit in task memory."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from obsforge.llm.blocks import group_by_receiver
from obsforge.llm.cluster import ship_package

# Processing a batch takes roughly 40x its text size in task memory.
BATCH_BYTES = 4 * 2**20
# Below this size, the overhead of another group outweighs the extra parallelism.
_MIN_GROUP_BYTES = 512 * 2**10


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that use it as a unique key.

    Rows with a null id are dropped. Among rows with the same id, the one with the greatest text is
    kept. The text is shuffled only if there are duplicate ids.
    """
    return deduplicate_by_id(documents, "doc_id", "text")


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Return the row with the greatest `order_col` for each non-null id."""
    valid_df = df.filter(col(id_col).isNotNull())
    if valid_df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return valid_df
    sort_key = struct(order_col, to_json(struct("*")))
    max_row = max_by(struct("*"), sort_key).alias("row")
    return valid_df.groupBy(id_col).agg(max_row).select("row.*")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes empty."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def group_count(spark: SparkSession, total_bytes: int, group_bytes: int) -> int:
    """Return the number of groups of about `group_bytes` each, or more to avoid idle cores."""
    min_groups = min(
        3 * spark.sparkContext.defaultParallelism, total_bytes // _MIN_GROUP_BYTES
    )
    return max(1, min_groups, math.ceil(total_bytes / group_bytes))


@dataclass(frozen=True)
class Corpus:
    """Document ids and texts, hash-partitioned by id so batches are stable across task retries."""

    rows: DataFrame
    batches: int

    @classmethod
    def of(cls, documents: DataFrame, batch_bytes: int = BATCH_BYTES) -> Corpus:
        ship_package(documents.sparkSession)
        deduped_df = deduplicate_by_doc_id(select_id_and_text(documents))
        (total_bytes,) = deduped_df.agg(
            F.sum(octet_length("text").cast("long") + 8)
        ).first()
        return cls(
            deduped_df,
            group_count(deduped_df.sparkSession, total_bytes or 0, batch_bytes),
        )

    def addressed(self, df: DataFrame) -> DataFrame:
        """Add a `receiver` column with the batch id of each row's document."""
        return df.withColumn("receiver", pmod(xxhash64("doc_id"), lit(self.batches)))

    def _grouped(self) -> GroupedData:
        return group_by_receiver(self.addressed(self.rows), self.batches)

    def map_batches(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call `func` with each batch's id and its documents, sorted by `doc_id`."""

        def apply(key, documents):
            return func(key[0].as_py(), documents.sort_by("doc_id"))

        return self._grouped().applyInArrow(apply, schema)

    def map_batches_with(
        self,
        side_input: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like `map_batches`, but also pass `func` the `side_input` rows cogrouped on `receiver`."""

        def apply(key, documents, side_rows):
            return func(key[0].as_py(), documents.sort_by("doc_id"), side_rows)

        return (
            self._grouped()
            .cogroup(group_by_receiver(side_input, self.batches))
            .applyInArrow(apply, schema)
        )
