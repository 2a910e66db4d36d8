"""Table reconciliation, independent of row order and partitioning."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct

from obsforge.errors import DataQualityError
from obsforge.functions.numeric import TOLERANCE
from obsforge.operators.joins import union_all


def differs(left: Column, right: Column, rel_tol: float = TOLERANCE) -> Column:
    """Return whether two numbers differ beyond a relative tolerance. Null equals only null."""
    exceeds_tolerance = F.abs(left - right) > rel_tol * greatest(
        F.abs(left), F.abs(right)
    )
    return coalesce(exceeds_tolerance, left.isNotNull() | right.isNotNull())


def _hash_sql(columns: Sequence[str]) -> str:
    """Build the row hash SQL, with a null flag per column because xxhash64 skips nulls."""
    return f"xxhash64({', '.join(f'`{c}`, `{c}` IS NULL' for c in columns)})"


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of `columns`, aliased as `row_hash`."""
    return F.expr(f"{_hash_sql(columns)} AS row_hash")


def checksum_aggregates(
    columns: Sequence[str], condition: str = "true"
) -> dict[str, str]:
    """Return SQL aggregates for the count and hash sum of the rows matching `condition`."""
    return {
        "row_count": f"count_if({condition})",
        "hash_sum": f"sum(if({condition}, CAST({_hash_sql(columns)} AS decimal(20)), NULL))",
    }


def content_hash(tables: Mapping[str, DataFrame]) -> str:
    """Return a checksum of the named tables, independent of row order and file layout.

    Uses each table's row count and sum of 64-bit row hashes, which takes one scan and no shuffle
    of the rows. It detects accidental changes but does not protect against deliberate collisions.
    """
    hashes_df = union_all(
        df.select(lit(name).alias("name"), row_hash(df.columns))
        for name, df in tables.items()
    )
    sums_df = hashes_df.groupBy("name").agg(
        count("*"), F.sum(col("row_hash").cast("decimal(20)"))
    )
    lines = sorted(" ".join(map(str, row)) for row in sums_df.collect())
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def _signed_union(expected: DataFrame, found: DataFrame) -> DataFrame:
    return expected.withColumn("surplus", lit(-1)).unionByName(
        found.withColumn("surplus", lit(1))
    )


def row_differences(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with `surplus` as the count in `found` minus `expected`."""
    return (
        _signed_union(expected, found)
        .groupBy(*expected.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus <> 0")
    )


def require_same_rows(
    expected: DataFrame,
    found: DataFrame,
    subject: str,
    digest: Mapping[str, Any] | None = None,
) -> int:
    """Return the row count, raising unless both tables have the same rows, including duplicates.

    Compares row counts and sums of 64-bit row hashes, which avoids shuffling the rows and misses
    a difference with a probability of about 2^-64. A row-level diff runs only to report a failure.
    If `digest` holds the `checksum_aggregates` observed while writing `expected`, that table is
    reread only when the checksum of `found` does not match.
    """
    if schema_diff := set(expected.dtypes) ^ set(found.dtypes):
        raise DataQualityError(f"{subject}: columns differ in {sorted(schema_diff)}")
    aggs = (
        f"{expr} AS {name}"
        for name, expr in checksum_aggregates(expected.columns).items()
    )
    if digest and digest == found.selectExpr(*aggs).first().asDict():
        return digest["row_count"]
    hash_dfs = [df.select(row_hash(expected.columns)) for df in (expected, found)]
    row_count, *checksum_diffs = (
        _signed_union(*hash_dfs)
        .selectExpr(
            "count_if(surplus > 0)",
            "sum(surplus)",
            "sum(surplus * CAST(row_hash AS decimal(20)))",
        )
        .first()
    )
    if any(checksum_diffs):
        missing, unexpected = (
            row_differences(expected, found)
            .selectExpr("-sum(least(surplus, 0))", "sum(greatest(surplus, 0))")
            .first()
        )
        raise DataQualityError(
            f"{subject}: {missing} rows are missing and {unexpected} unexpected"
        )
    return row_count


def require_subset(
    subset_df: DataFrame, full_df: DataFrame, key: str, subject: str
) -> None:
    """Raise unless each `subset_df` row is unique and equals the `full_df` row with its key."""
    subset_hashes, full_hashes = (
        df.select(key, row_hash(subset_df.columns)) for df in (subset_df, full_df)
    )
    require_same_rows(
        full_hashes.join(subset_df.select(key).distinct(), key), subset_hashes, subject
    )


def compare_by_key(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key in either table, with `in_left`, `in_right` and `<column>_differs`.

    The comparison is null-safe, and differences are flagged only for keys present in both tables.
    """
    sides = [
        df.select(*keys, struct(*value_cols).alias(name))
        for name, df in (("_left", left_df), ("_right", right_df))
    ]
    in_both = "_left IS NOT NULL AND _right IS NOT NULL"
    return (
        sides[0]
        .join(sides[1], list(keys), "full")
        .selectExpr(
            *keys,
            "_left IS NOT NULL AS in_left",
            "_right IS NOT NULL AS in_right",
            *(
                f"{in_both} AND NOT _left.{c} <=> _right.{c} AS {c}_differs"
                for c in value_cols
            ),
        )
    )
