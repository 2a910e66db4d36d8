"""Gap detection for regularly spaced series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, shiftright


def missing_runs(
    df: DataFrame, series_df: DataFrame, position_col: str, length: int
) -> DataFrame:
    """Return each series' maximal gaps (first_missing, last_missing) in positions 1 to `length`.

    `series_df` lists the keys of the series expected to be complete; `df` has those keys and
    `position_col`. Positions are packed into 64-bit masks before the shuffle and only runs of set
    bits are sorted, so no series sends more than `length` / 2 rows to a single task.
    """
    keys = series_df.columns

    def bit_positions_sql(mask_sql: str) -> str:
        set_bits = f"filter(sequence(0, 63), bit -> getbit({mask_sql}, bit) = 1)"
        return f"transform({set_bits}, bit -> block * 64 + bit)"

    run_starts = bit_positions_sql("mask & ~shiftleft(mask, 1)")
    run_ends = bit_positions_sql("mask & ~shiftrightunsigned(mask, 1)")
    runs_df = (
        df.groupBy(*keys, shiftright(position_col, 6).alias("block"))
        .agg(expr(f"bit_or(shiftleft(1L, int({position_col} % 64))) AS mask"))
        .selectExpr(
            *keys,
            f"inline(arrays_zip({run_starts}, {run_ends})) AS (run_start, run_end)",
        )
    )
    sentinel_df = series_df.selectExpr(
        *keys, f"{length + 1}L AS run_start", "NULL AS run_end"
    )
    previous_end = lag("run_end", default=0).over(
        Window.partitionBy(*keys).orderBy("run_start")
    )
    return (
        runs_df.unionByName(sentinel_df)
        .select(
            *keys,
            (previous_end + 1).alias("first_missing"),
            (col("run_start") - 1).alias("last_missing"),
        )
        .filter("first_missing <= last_missing")
        .join(series_df, keys, "left_semi")
    )
