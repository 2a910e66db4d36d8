"""Helpers for unpivoting columns into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def unpivot_non_null(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` into (id_cols, measure, value) rows, dropping null values."""
    return df.unpivot(list(id_cols), list(columns), "measure", "value").filter(
        "value IS NOT NULL"
    )


def sql_string_literal(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fan_out(
    df: DataFrame, row_exprs: Sequence[Mapping[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per `row_exprs` entry, a map of column name to SQL expression.

    Reports compute all metrics in one wide aggregate and then explode it, so every metric gets a
    row even when it is zero or the table is empty.
    """
    structs = (
        ", ".join(f"{expr} AS `{name}`" for name, expr in row.items())
        for row in row_exprs
    )
    return df.selectExpr(
        *keep, f"inline(array({', '.join(f'struct({s})' for s in structs)}))"
    )
