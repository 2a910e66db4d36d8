"""Table constraints. Parquet enforces none, so jobs count violations before publishing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, grouping_id

from obsforge.errors import DataQualityError
from obsforge.operators.joins import union_all
from obsforge.operators.reshape import fan_out, sql_string_literal


class Tables(Protocol):
    """A source of tables indexed by name, such as a dict, a warehouse or a release."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Check:
    """A SQL condition that every row must satisfy. As in SQL, a null result passes."""

    subject: str
    condition: str
    kind: str = "check"
    columns: ClassVar[tuple[str, ...]] = ()


@dataclass(frozen=True)
class Unique:
    """A uniqueness constraint. Every row with a duplicate key is a violation; null keys pass."""

    columns: tuple[str, ...]
    kind: str = "unique"

    @property
    def subject(self) -> str:
        return "|".join(self.columns)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key to the columns of the same name in the `parent` table. Null keys pass."""

    columns: tuple[str, ...]
    parent: str
    kind: str = "foreign_key"

    @property
    def subject(self) -> str:
        return "|".join(self.columns)


Rule = Check | Unique | ForeignKey

# Violation predicate for each rule type, evaluated after grouping rows by key.
_VIOLATION_CONDITIONS = {
    Check: "_is_flawed",
    Unique: "_rows > 1",
    ForeignKey: "NOT _has_parent",
}


def not_null(*columns: str) -> list[Check]:
    return [Check(name, f"`{name}` IS NOT NULL", "not_null") for name in columns]


def value_range(column: str, low: float, high: float | str | None = None) -> Check:
    """Build an inclusive range check. `high` may be a number, a column name or None (unbounded)."""
    bounds_sql = f">= {low}" if high is None else f"BETWEEN {low} AND {high}"
    return Check(column, f"`{column}` {bounds_sql}", "range")


def digits(column: str, length: int) -> Check:
    return Check(column, rf"`{column}` RLIKE '\\A[0-9]{{{length}}}\\z'", "digits")


def finite(column: str) -> Check:
    return Check(column, f"(abs(`{column}`) < double('Infinity')) IS TRUE", "finite")


def primary_key(*columns: str) -> list[Rule]:
    return [*not_null(*columns), Unique(columns, "primary_key")]


def require_columns(frame: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise if `frame` is missing any of `columns`, listing them in sorted order."""
    if missing := sorted(set(columns) - set(frame.columns)):
        raise DataQualityError(f"{table} lacks required columns: {', '.join(missing)}")


def key_counts(frame: DataFrame, candidate_keys: Sequence[Sequence[str]]) -> DataFrame:
    """Count nulls and duplicates for each candidate key in one scan and one shuffle of `frame`.

    Returns one row per candidate key: key_columns, row_count, null_key_rows, distinct_keys,
    repeated_keys and repeated_key_rows.
    """
    columns = list(dict.fromkeys(name for key in candidate_keys for name in key))
    grouped_df = frame.groupingSets(
        [list(key) for key in candidate_keys], *columns
    ).agg(grouping_id().alias("_set"), count("*").alias("_rows"))
    row_exprs = []
    for key in candidate_keys:
        in_set = (
            f"_set = {int(''.join('0' if name in key else '1' for name in columns), 2)}"
        )
        key_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in key)
        row_exprs.append(
            {
                "key_columns": sql_string_literal("|".join(key)),
                "row_count": _count_where_sql(in_set),
                "null_key_rows": _count_where_sql(f"{in_set} AND NOT ({key_not_null})"),
                "distinct_keys": f"count_if({in_set} AND {key_not_null})",
                "repeated_keys": f"count_if({in_set} AND {key_not_null} AND _rows > 1)",
                "repeated_key_rows": _count_where_sql(
                    f"{in_set} AND {key_not_null} AND _rows > 1"
                ),
            }
        )
    return fan_out(grouped_df, row_exprs)


def _count_where_sql(condition: str) -> str:
    return f"coalesce(sum(if({condition}, _rows, 0)), 0)"


def _rule_result_exprs(
    rule: Rule, checked_sql: str, violations_sql: str
) -> dict[str, str]:
    return {
        "rule_kind": sql_string_literal(rule.kind),
        "column_name": sql_string_literal(rule.subject),
        "checked": checked_sql,
        "violations": violations_sql,
    }


def _evaluate_row_rules(frame: DataFrame, rules: list[Check]) -> DataFrame:
    return fan_out(
        frame,
        [
            _rule_result_exprs(r, "count(*)", f"count_if(NOT ({r.condition}))")
            for r in rules
        ],
    )


def _evaluate_key_rules(
    frame: DataFrame, rules: list[Rule], parents: Tables | None
) -> DataFrame:
    """Evaluate all rules in one aggregation of their keys and parent keys, combined map-side.

    Row-level checks are grouped by whether the row violates them.
    """
    columns = list(dict.fromkeys(name for rule in rules for name in rule.columns))

    def build_key_exprs(rule: Rule, is_parent: bool) -> dict[str, str]:
        exprs = {c: f"`{c}`" if c in rule.columns else "NULL" for c in columns}
        exprs["_is_flawed"] = (
            f"NOT ({rule.condition})" if isinstance(rule, Check) else "false"
        )
        return {"_rule": str(rules.index(rule)), **exprs, "_is_parent": str(is_parent)}

    def build_result_exprs(rule: Rule) -> dict[str, str]:
        rule_filter = f"_rule = {rules.index(rule)}"
        not_null_filters = (f"`{name}` IS NOT NULL" for name in rule.columns)
        violated = " AND ".join(
            [rule_filter, *not_null_filters, _VIOLATION_CONDITIONS[type(rule)]]
        )
        return _rule_result_exprs(
            rule, _count_where_sql(rule_filter), _count_where_sql(violated)
        )

    key_dfs = [fan_out(frame, [build_key_exprs(rule, False) for rule in rules])] + [
        fan_out(parents[rule.parent], [build_key_exprs(rule, True)])
        for rule in rules
        if isinstance(rule, ForeignKey)
    ]
    aggs = ("count_if(NOT _is_parent) AS _rows", "bool_or(_is_parent) AS _has_parent")
    per_key_df = (
        union_all(key_dfs)
        .groupBy("_rule", "_is_flawed", *columns)
        .agg(*map(expr, aggs))
    )
    return fan_out(per_key_df, [build_result_exprs(rule) for rule in rules])


def violation_report(
    frame: DataFrame, rules: Sequence[Rule], parents: Tables | None = None
) -> DataFrame:
    """Return one row per rule: rule_kind, column_name, checked, violations and passed.

    Row-level rules share one scan. Key rules share a second scan of only the key columns.
    """
    rules = list(dict.fromkeys(rules))
    row_rules = [rule for rule in rules if isinstance(rule, Check)]
    result_dfs = [_evaluate_row_rules(frame, row_rules)] if row_rules else []
    if key_rules := [rule for rule in rules if not isinstance(rule, Check)]:
        result_dfs.append(_evaluate_key_rules(frame, key_rules, parents))
    return union_all(result_dfs).withColumn("passed", col("violations") == 0)


def require_rules(
    frame: DataFrame,
    rules: Sequence[Rule],
    table: str,
    parents: Tables | None = None,
) -> int:
    """Validate `frame` and return its row count, or raise naming the table and violated rules.

    A valid table is scanned once: row-level rules are evaluated separately only on failure.
    """
    conditions = (f"({rule.condition})" for rule in rules if isinstance(rule, Check))
    combined_check = Check("all", " AND ".join(conditions) or "true")
    key_rules = dict.fromkeys(rule for rule in rules if not isinstance(rule, Check))
    results = _evaluate_key_rules(
        frame, [combined_check, *key_rules], parents
    ).collect()
    if any(result.violations for result in results):
        failures = (
            violation_report(frame, rules, parents).filter("NOT passed").collect()
        )
        details = (
            f"{row.rule_kind} {row.column_name} ({row.violations})" for row in failures
        )
        raise DataQualityError(f"{table} has rows that break: {', '.join(details)}")
    return results[0].checked


def require_no_rows(invalid_df: DataFrame, message: str, max_examples: int = 5) -> None:
    """Raise with up to `max_examples` example rows if `invalid_df` is not empty."""
    if examples := invalid_df.take(max_examples):
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_row_count(actual: int, expected: int | None, table: str) -> None:
    """Raise if the `actual` row count differs from `expected`, unless `expected` is None."""
    if expected is not None and actual != expected:
        raise DataQualityError(
            f"{table} has {actual} rows instead of the expected {expected}"
        )
