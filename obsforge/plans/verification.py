"""Verify published enrichment outputs without sharing logic with the job that wrote them.

Only the written files and the base table are read. No lookups are queried and no sample is drawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from obsforge.errors import DataQualityError
from obsforge.functions.numeric import any_of
from obsforge.operators.constraints import digits, require_no_rows, require_row_count
from obsforge.operators.joins import union_all
from obsforge.operators.reconcile import differs, row_hash
from obsforge.operators.reshape import fan_out, sql_string_literal
from obsforge.operators.sampling import require_true_coverage
from obsforge.runtime import run_concurrently
from obsforge.schema import CITY_MONTH, READING_KEY
from obsforge.sources.releases import Release, Target, publishing

# (derived column, source column, factor that converts back to the source unit)
_CONVERSIONS = (
    ("radiation_kwh_m2_day", "shortwave_radiation_sum_mj_m2", 3.6),
    ("daylight_hours", "daylight_seconds", 3600),
    ("sunshine_hours", "sunshine_seconds", 3600),
)
_STRATUM = (
    "city",
    "year(observation_time) AS year",
    "month(observation_time) AS month",
)


def _aggregate_checks(df: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Sum each check's pair of row-level SQL expressions into `checked` and `violations`."""
    row_exprs = [
        {
            "check_name": sql_string_literal(name),
            "checked": f"coalesce(sum({checked_sql}), 0)",
            "violations": f"coalesce(sum(bigint({violations_sql})), 0)",
        }
        for name, (checked_sql, violations_sql) in checks.items()
    ]
    return fan_out(df, row_exprs)


def _run_row_checks(enriched_df: DataFrame) -> DataFrame:
    has_conversion_error = any_of(
        differs(col(derived) * factor, col(source))
        for derived, source, factor in _CONVERSIONS
    )
    return _aggregate_checks(
        enriched_df.withColumn("is_misconverted", has_conversion_error),
        local_date=("1", "NOT local_date <=> date(observation_time)"),
        unit_conversion=("1", "is_misconverted"),
        code_digits=("1", f"NOT {digits('municipality_code', 5).condition}"),
        synthetic_mark=("1", "synthetic_energy IS NOT TRUE"),
        complete=("1", "NOT enrichment_status <=> 'COMPLETE'"),
    )


def _compare_rows(output_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Count source (`originals`), output (`copies`) and `altered` output rows per source_row.

    Shuffles a hash of the source columns instead of the full rows.
    """
    hashed_dfs = (
        df.select(
            "source_row", row_hash(source_df.columns), lit(is_output).alias("is_copy")
        )
        for df, is_output in ((output_df, True), (source_df, False))
    )
    return (
        union_all(hashed_dfs)
        .groupBy("source_row", "row_hash")
        .agg(
            expr("count_if(is_copy) AS copies"),
            expr("count_if(NOT is_copy) AS originals"),
        )
        .groupBy("source_row")
        .agg(
            expr("sum(if(originals = 0, copies, 0)) AS altered"),
            expr("sum(copies) AS copies"),
            expr("sum(originals) AS originals"),
        )
    )


def _summarise_strata(
    base_df: DataFrame, sample_df: DataFrame, coverage_df: DataFrame
) -> DataFrame:
    """Return the population `size`, sample size (`drawn`) and `weight` of each base stratum.

    The weight is null unless `coverage_df` has exactly one weight for the stratum.
    """
    combined_df = union_all(
        [
            base_df.selectExpr(*_STRATUM, "true AS in_base"),
            sample_df.selectExpr(*_STRATUM, "true AS in_sample"),
            coverage_df.select(*CITY_MONTH, "sample_weight"),
        ]
    )
    return (
        combined_df.groupBy(*CITY_MONTH)
        .agg(
            count("in_base").alias("size"),
            count("in_sample").alias("drawn"),
            expr("if(count(sample_weight) = 1, max(sample_weight), NULL) AS weight"),
        )
        .filter("size > 0")
        .withColumn("is_misweighted", differs(expr("weight * drawn"), col("size")))
    )


def check_outputs(
    base_df: DataFrame,
    enriched_df: DataFrame,
    sample_df: DataFrame,
    coverage_df: DataFrame,
    quota: int,
) -> DataFrame:
    """Return one row per check_name, with counts of rows or strata `checked` and `violations`."""
    return union_all(
        [
            _aggregate_checks(
                _compare_rows(enriched_df, base_df),
                base_preserved=("copies", "altered"),
                base_present=("originals", "if(copies = 0, originals, 0)"),
            ),
            _aggregate_checks(
                enriched_df.groupBy(*READING_KEY).count(),
                unique_city_hour=("count", "if(count > 1, count, 0)"),
            ),
            _run_row_checks(enriched_df),
            _aggregate_checks(
                _compare_rows(sample_df, enriched_df),
                sample_subset=("copies", "if(copies > 1, copies, altered)"),
            ),
            _aggregate_checks(
                _summarise_strata(base_df, sample_df, coverage_df),
                sample_quota=("1", f"drawn <> least({quota}, size)"),
                sample_weights=("1", "is_misweighted"),
            ),
        ]
    )


def run_verification(
    enrichment: Release, base_df: DataFrame, target: Target = None
) -> Release:
    """Verify an enrichment release and publish `checks` with a verdict: FAIL on any violation.

    Raises instead if files differ from their recorded hashes, or if the counts in the audit or
    coverage table do not match the data.
    """
    spark = base_df.sparkSession
    report = enrichment.report()
    with publishing(spark, target) as release:
        enrichment.require_unchanged()
        outputs = [enrichment[name] for name in ("enriched", "sample", "coverage")]
        checks, _ = run_concurrently(
            spark,
            lambda: release.write(
                "checks", check_outputs(base_df, *outputs, report["quota"]), "json"
            ).collect(),
            lambda: _require_consistent_audit(enrichment, report["row_count"]),
        )
        failures = {
            check.check_name: check.violations for check in checks if check.violations
        }
        release.write_report(
            {"verdict": "FAIL" if failures else "PASS", "violations": failures}
        )
    return release


def _require_consistent_audit(enrichment: Release, expected_count: int) -> None:
    row_count = enrichment["enriched"].count()
    require_row_count(row_count, expected_count, "enriched")
    mismatched_df = enrichment["join_audit"].filter(
        f"NOT (before_rows = {row_count} AND after_rows = {row_count}"
        f" AND matched_rows + unmatched_rows = {row_count})"
    )
    require_no_rows(
        mismatched_df.select("lookup_name"), "The join audit does not match the data"
    )
    population_df, sample_df = (
        enrichment[name].selectExpr(*_STRATUM) for name in ("enriched", "sample")
    )
    require_true_coverage(enrichment["coverage"], population_df, sample_df, CITY_MONTH)


def require_passed(verification: Release) -> None:
    """Fail if the published verdict is not PASS."""
    report = verification.report()
    if report["verdict"] != "PASS":
        raise DataQualityError(
            f"The published outputs have violations: {report['violations']}"
        )
