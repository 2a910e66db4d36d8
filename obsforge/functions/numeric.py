"""Numeric and boolean helpers with null or ordering semantics that Spark's built-ins lack."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    expr,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

# Differences below this threshold are treated as floating-point error.
TOLERANCE = 1e-9


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all the named columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def excess(value: Column, threshold: Column) -> Column:
    """Return `max(value - threshold, 0)`, or null if either input is null."""
    return when(value < threshold, 0.0).otherwise(value - threshold)


def snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < TOLERANCE, 0.0).otherwise(value)


def keyed_normal(seed: int, *key_cols: Column | str) -> Column:
    """Generate a deterministic standard normal sample from the seed and row key (Box-Muller).

    `randn` depends on the partitioning, so a rerun or a retried task would change its values.
    """

    def sample_uniform(stream_id: int) -> Column:
        bits = shiftrightunsigned(xxhash64(lit(seed), *key_cols, lit(stream_id)), 12)
        return (bits + 0.5) / 2.0**52

    return sqrt(-2 * log(sample_uniform(1))) * cos(2 * math.pi * sample_uniform(2))
