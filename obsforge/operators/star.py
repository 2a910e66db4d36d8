"""Normalize a wide table into a star schema and denormalize it again."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from obsforge.operators.constraints import Rule, require_no_rows
from obsforge.operators.reconcile import row_hash
from obsforge.runtime import run_concurrently, stage


@dataclass(frozen=True)
class StarTable:
    """A star schema table: its key, the attributes that depend only on that key, and its rules."""

    name: str
    key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.key, *self.attributes)


@dataclass(frozen=True)
class Star:
    """A star schema with a fact table and its dimension tables (`around`).

    Each dimension's key must appear in the fact table or an earlier dimension. The fact table holds
    its declared columns plus any wide-table columns not assigned to a dimension. Each dimension is
    in one of the `branches`, groups of related tables that are much smaller than the fact table.
    """

    fact: StarTable
    around: tuple[StarTable, ...]
    branches: tuple[tuple[str, ...], ...]

    @property
    def tables(self) -> tuple[StarTable, ...]:
        return (*self.around, self.fact)

    def split(
        self, wide_df: DataFrame, write: Callable[[str, DataFrame], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write the fact and dimension tables, keeping attribute conflicts for validation to catch.

        `wide_df` is scanned once for the fact table and once per branch. Each branch's dimensions
        are derived from its deduplicated rows.
        """
        spark = wide_df.sparkSession

        def write_branch(table_names: tuple[str, ...]) -> dict[str, DataFrame]:
            dims = [table for table in self.around if table.name in table_names]
            columns = dict.fromkeys(name for table in dims for name in table.columns)
            branch_df = stage(wide_df.select(*columns).distinct(), "branch")
            writes = (
                partial(write, t.name, branch_df.select(*t.columns).distinct())
                for t in dims
            )
            return {
                table.name: df
                for table, df in zip(dims, run_concurrently(spark, *writes))
            }

        fact_df = wide_df.select(*self._fact_columns(wide_df))
        results = run_concurrently(
            spark,
            *(partial(write_branch, table_names) for table_names in self.branches),
            lambda: {self.fact.name: write(self.fact.name, fact_df)},
        )
        return {name: df for result in results for name, df in result.items()}

    def join(
        self, tables: Mapping[str, DataFrame], columns: Sequence[str]
    ) -> DataFrame:
        """Return a denormalized view of `columns`, joining only the required dimensions.

        Spark cannot eliminate unused joins because it is unaware of the key constraints. The
        result is lazy, so splitting skewed partitions is left to adaptive query execution.
        """
        wide_df = tables[self.fact.name]
        missing_cols = set(columns) - set(wide_df.columns)
        required_dims = []
        for table in reversed(self.around):
            if missing_cols & set(table.attributes):
                required_dims.insert(0, table)
                missing_cols |= set(table.key) - set(wide_df.columns)
        for table in required_dims:
            wide_df = wide_df.join(tables[table.name], list(table.key))
        return wide_df.select(*columns)

    def row_hashes(
        self, df: DataFrame, tables: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Hash all columns of each wide row, or each fact row joined to `tables`, as `row_hash`.

        The hash is updated incrementally as each table's columns become available, so a join that
        shuffles the fact table moves only the keys and the running hash.
        """
        df = df.withColumn("row_hash", row_hash(self._fact_columns(df)))
        for table in self.around:
            if tables is not None:
                df = df.join(tables[table.name], list(table.key))
            df = df.withColumn("row_hash", row_hash(["row_hash", *table.attributes]))
        return df.select("row_hash")

    def _fact_columns(self, df: DataFrame) -> list[str]:
        declared_cols = {name for table in self.tables for name in table.columns}
        return [
            *self.fact.columns,
            *(name for name in df.columns if name not in declared_cols),
        ]


def find_attribute_conflicts(
    df: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return keys with conflicting attributes, with their variants, row_count and minority_rows.

    Rows with a null in any key or attribute column are ignored.
    """
    return (
        df.groupBy(*key, *attributes)
        .count()
        .dropna()
        .groupBy(*key)
        .agg(
            count("*").alias("variants"),
            F.sum("count").alias("row_count"),
            (F.sum("count") - F.max("count")).alias("minority_rows"),
        )
        .filter("variants > 1")
    )


def require_unique_key(df: DataFrame, table: StarTable) -> None:
    """Raise an error naming the table if its already deduplicated rows have duplicate keys."""
    duplicate_keys_df = (
        df.groupBy(*table.key).count().filter("count > 1").select(*table.key)
    )
    require_no_rows(
        duplicate_keys_df, f"{table.name} has differing attributes for one key"
    )
