"""Gapless row numbering and top-k per group without single-task bottlenecks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from obsforge.runtime import stage

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Add a gapless bigint row number starting at 1. `order_by` must have no ties.

    Rows are range-partitioned on the full sort key, which splits even a skewed leading column, and
    numbered within each partition. The result is materialized so that the IDs cannot change, then
    each partition is offset by the sizes of those before it (collecting one count per partition).
    """
    indexed_df = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(id_col, monotonically_increasing_id()),
        "numbered",
    )
    partition_id = shiftright(id_col, _POSITION_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = expr(f"array({', '.join(f'{n}L' for n in offsets)})")[partition_id]
    return indexed_df.withColumn(id_col, offset + col(id_col) % 2**_POSITION_BITS)


def surrogate_keys(df: DataFrame, natural_key: Sequence[str], id_col: str) -> DataFrame:
    """Assign each distinct `natural_key` a surrogate key, starting at 1 in natural key order."""
    return number_rows(df.select(*natural_key).distinct(), natural_key, id_col)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
    spread_by: str,
) -> DataFrame:
    """Return the first `limit` rows of each group by `order_by`, ranked from 1 in `rank_col`.

    Spark also applies the row_number filter before the shuffle (a partial window group limit),
    so each task emits at most `limit` rows per group. Large limits disable that optimization, so
    in that case each group is salted by `spread_by` and pre-filtered per salt bucket.
    """

    def take_top_k(
        input_df: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return input_df.withColumn(rank_col, row_number().over(window)).filter(
            col(rank_col) <= limit
        )

    conf = df.sparkSession.conf
    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(
            xxhash64(spread_by), lit(int(conf.get("spark.sql.shuffle.partitions")))
        )
        df = take_top_k(df, [*group_cols, salt])
    return take_top_k(df, group_cols).withColumn(rank_col, col(rank_col).cast("bigint"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Aggregates map-side and supports streaming."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by, *other_cols)).alias("_newest"))
        .select(*keys, "_newest.*")
    )
