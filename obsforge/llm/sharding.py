"""Pack groups of rows into shards using best-fit decreasing, without splitting any group.

Groups of equal size are interchangeable, so the plan is computed from the histogram of sizes, which
is bounded regardless of corpus size. Spark then ranks the groups by descending size and uses each
rank to look up a shard in the plan.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    desc,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from obsforge.llm.arrays import lengths_to_offsets
from obsforge.llm.bin_packing import best_fit_decreasing, pack_balanced_bins
from obsforge.llm.cluster import salted_join, materialize, ship_package, work_tables
from obsforge.operators.ordering import number_rows

RECORD_OVERHEAD = 16
# For planning, sizes are rounded up to this many significant bits. This is exact below 16 KiB,
# within 0.013% above that, and yields fewer than half a million distinct values.
SIZE_BITS = 14


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    *,
    shards: int | None = None,
    capacity: int | None = None,
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both zero-based with no gaps.

    Pass either `capacity`, to use as few shards as best-fit decreasing allows, or `shards`, to
    balance rows across a fixed number of shards. Rows with the same `group_key` (including null)
    get consecutive slots in one shard, and an oversized group gets its own shard. A null `size`
    counts as 0, and the minimum group size is 1. Duplicate rows are preserved, and ties are broken
    by `group_key` and then by row contents. Existing `shard` and `slot` columns are replaced.
    Empty input produces an empty DataFrame.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "give either a positive number of shards or a positive capacity"
        )
    spark = df.sparkSession
    ship_package(spark)
    data_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    row = struct(*(df[f"`{name.replace('`', '``')}`"] for name in data_columns))
    with work_tables(spark, "shards") as persist:
        rows = df.select(
            row.alias("row"), group_key.alias("group"), size.cast("long").alias("size")
        )
        rows = materialize(
            rows.withColumn("serial", monotonically_increasing_id()), "rows"
        )
        rows = rows.withColumn("group", struct("group"))
        groups = rows.groupBy("group").agg(
            greatest(F.sum("size"), lit(1)).alias("size")
        )
        groups = materialize(
            groups.withColumn("size", _round_up_size("size")), "groups"
        )
        histogram = dict(groups.groupBy("size").count().collect())
        bins = (
            pack_balanced_bins(histogram, shards)
            if shards
            else best_fit_decreasing(histogram, capacity)
        )
        ranked = number_rows(groups, [desc("size"), "group"], "turn").drop("size")
        assigned = salted_join(rows, ranked, ["group"], "serial").drop("group", "size")
        assigned = materialize(
            assigned.withColumn("shard", _shard_for_rank(spark, bins, "turn")), "placed"
        )
        sort_keys = ["shard", "turn", xxhash64(to_json("row")), "serial"]
        numbered = number_rows(assigned, sort_keys, "place")
        shard_starts = materialize(
            numbered.groupBy("shard").agg(F.min("place").alias("first")), "firsts"
        )
        joined = salted_join(numbered, shard_starts, ["shard"], "place")
        return persist(joined.selectExpr("row.*", "shard", "place - first AS slot"))


def stored_size(text: Column) -> Column:
    """Return the UTF-8 byte length of `text` (0 for null) plus the per-record overhead."""
    return coalesce(octet_length(text).cast("long"), lit(0)) + RECORD_OVERHEAD


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of `text` as a grouping key, treating null as an empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def write_shards(
    assigned: DataFrame, output_dir: str, rows_per_file: int = 250_000
) -> None:
    """Write assigned rows to a new directory, with one Parquet file per `shard` and `shard_part`.

    Each part holds up to `rows_per_file` consecutive slots in order, so a large shard is written by
    multiple tasks. An existing `shard_part` column is replaced.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    partition_columns = ("shard", "shard_part")
    parts = assigned.withColumn("shard_part", expr(f"slot DIV {rows_per_file}"))
    ordered = parts.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, "slot"
    )
    ordered.write.partitionBy(*partition_columns).parquet(output_dir)


def _round_up_size(size_col: str) -> Column:
    unit = f"shiftleft(1L, greatest(length(bin({size_col})) - {SIZE_BITS}, 0))"
    return expr(f"({size_col} + {unit} - 1) DIV {unit} * {unit}")


def _shard_for_rank(spark: SparkSession, bins: list[Counter], rank_col: str) -> Column:
    """Map each group's one-based rank by descending size to its shard ID."""
    placements = [
        (-size, shard, n)
        for shard, items in enumerate(bins)
        for size, n in items.items()
    ]
    _, shard_ids, counts = np.array(sorted(placements), np.int64).reshape(-1, 3).T
    plan_bc = spark.sparkContext.broadcast(
        (lengths_to_offsets(counts), shard_ids.astype(np.int32))
    )

    @arrow_udf("int")
    def lookup_shard(ranks: pa.Array) -> pa.Array:
        rank_offsets, shard_ids = plan_bc.value
        return pa.array(shard_ids[np.searchsorted(rank_offsets, ranks.to_numpy()) - 1])

    return lookup_shard(rank_col)
