"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, pmod, xxhash64

from obsforge.runtime import estimated_bytes, fits_broadcast

# Any key outside the N most frequent accounts for at most 1/N of the rows.
SALTED_KEYS = 1000
ROWS_PER_SALT = 10_000
# Max stored bytes per partition for the build side of a shuffle hash join, which cannot spill.
_HASHED_BYTES = 8 * 2**20


def join_many_to_one(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str | None,
    how: str = "left",
    key_counts: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    unsorted: bool = False,
) -> DataFrame:
    """Join `rows` to a `table` with unique keys, choosing a strategy based on size and skew.

    A table within the broadcast threshold is broadcast to avoid shuffling `rows`. Otherwise, hot
    keys are salted by the `spread_by` ID column, and only their rows in `table` are replicated.
    Key counts affect the plan but never the result. Pass `spread_by=None` for data with no hot
    keys, such as aggregates.

    Counting keys recomputes `rows`. If that costs more than a scan, pass `key_counts` from a
    cheaper source, with the join keys and an approximate `count`.

    Set `unsorted` to prefer a shuffle hash join, which streams `rows` instead of buffering them.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    if unsorted:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if estimated_bytes(table) <= num_partitions * _HASHED_BYTES:
            table = table.hint("shuffle_hash")
    if spread_by is None:
        return rows.join(table, keys, how)

    counts_df = rows.groupBy(*keys).count() if key_counts is None else key_counts
    if (num_salts := _salt_count(counts_df, keys, rows_per_salt)) is None:
        return rows.join(table, keys, how)
    salted_df = rows.withColumn("_salt", pmod(xxhash64(spread_by), num_salts))
    replicated_df = table.withColumn("_salts", num_salts).selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0L, _salts - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _salt_count(
    key_counts: DataFrame, keys: list[str], rows_per_salt: int
) -> Column | None:
    """Return each key's salt bucket count (a power of two, capped), or None if no key is hot."""
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
    max_salts = 4 * int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = (
        key_counts.filter(col("count") > rows_per_salt)
        .selectExpr(f"{hash_sql} AS key", "count")
        .orderBy(desc("count"), "key")
        .take(SALTED_KEYS)
    )
    tiers = defaultdict(list)
    for key, count in hot_keys:
        tiers[min(1 << ((count - 1) // rows_per_salt).bit_length(), max_salts)].append(
            f"{key}L"
        )
    cases = [
        f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in tiers.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
