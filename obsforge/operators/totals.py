"""Floating-point sums that are bitwise reproducible regardless of row order or partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    log2,
    sort_array,
    when,
)

# Values are summed in separate magnitude buckets, each spanning this many powers of two.
_MAGNITUDE_BITS = 30
# The lowest bucket whose scale factor is still representable as a double.
_MIN_MAGNITUDE = -35
_FRACTION_UNITS = 2.0**53


def compute_deterministic_totals(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Compute `counts` (additive integer aggregates) and `sums` of finite values per key.

    Within a magnitude bucket, doubles convert to fixed-point integers, which sum exactly. Each
    key's few bucket subtotals are then added in sorted order. Inputs are never rounded, and the
    same method works at any magnitude. A sum is null if all its inputs are null.
    """

    def get_bucket_scale(name: str) -> Column:
        magnitude = greatest(
            floor(log2(F.abs(name)) / _MAGNITUDE_BITS), lit(_MIN_MAGNITUDE)
        )
        return F.pow(lit(2.0), magnitude * _MAGNITUDE_BITS)

    def sum_integer_parts(values: Column) -> Column:
        return F.sum(values.cast("bigint").cast("decimal(20)")).cast("double")

    def sum_bucket(name: str) -> Column:
        scaled = col(f"_{name}") / col(f"_{name}_unit")
        fraction_sum = sum_integer_parts(scaled % 1 * _FRACTION_UNITS) / _FRACTION_UNITS
        return (
            (sum_integer_parts(scaled) + fraction_sum) * col(f"_{name}_unit")
        ).alias(name)

    def sum_subtotals(name: str) -> Column:
        total = aggregate(
            sort_array(collect_list(name)), lit(0.0), lambda acc, x: acc + x
        )
        return when(F.count(name) > 0, total).alias(name)

    scale_cols = {f"_{name}_unit": get_bucket_scale(f"_{name}") for name in sums}
    return (
        df.withColumns({f"_{name}": value for name, value in sums.items()})
        .withColumns(scale_cols)
        .groupBy(*keys, *scale_cols)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            *map(sum_bucket, sums),
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in counts), *map(sum_subtotals, sums))
    )
