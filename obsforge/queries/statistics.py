"""Standalone queries for imputation, outlier detection, scaling and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsforge.operators.outliers import (
    approximate_fences,
    count_outliers,
    flag_outliers,
)
from obsforge.operators.sampling import DEFAULT_QUOTA, DEFAULT_SEED
from obsforge.plans import samples
from obsforge.plans.feed import extract_city_measures
from obsforge.plans.statistics import median_fills, run_standardization
from obsforge.runtime import stage
from obsforge.schema import MEASURES
from obsforge.sources.warehouse import Warehouse


def impute_monthly_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Return each invalid measure value in the feed with the monthly median to impute for it."""
    return median_fills(*Warehouse(spark, tables).feed())


def outlier_fences(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the feed's exact quartiles, IQR fences and outlier counts per city and measure."""
    measures_df = stage(
        extract_city_measures(*Warehouse(spark, tables).feed()), "measures"
    )
    return count_outliers(measures_df, ["city"], MEASURES, "row_id")


def approx_outlier_fences(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate the feed's quartiles and IQR fences per city and measure in a single pass."""
    return approximate_fences(
        extract_city_measures(*Warehouse(spark, tables).feed()), ["city"], MEASURES
    )


def flag_outlier_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Flag the measures of each stored fact that fall outside its city's IQR fences."""
    facts_df = Warehouse(spark, tables)["hourly_facts"]
    flag_columns = (f"outlier_{name}" for name in MEASURES)
    return flag_outliers(facts_df, ["city_id"], MEASURES, "source_row").select(
        "source_row", "city_id", *flag_columns, "is_outlier", "outlier_fields"
    )


def standardize_measures(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish per-city scaling parameters and return the feed's standardized measures."""
    return run_standardization(*Warehouse(spark, tables).feed(), output)["standardized"]


def stratified_quota_sample(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    quota: int = DEFAULT_QUOTA,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a deterministic sample of raw rows per city and month; return it with weights."""
    raw_df, cities_df = Warehouse(spark, tables).feed()
    return samples.numbered_draws(
        samples.run_feed_sample(raw_df, cities_df, output, quota, seed)
    )


def sample_coverage_weights(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    quota: int = DEFAULT_QUOTA,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a sample of the observations and return its coverage per city and month."""
    observations_df = Warehouse(spark, tables).star().observations()
    return samples.run_observation_sample(observations_df, output, quota, seed)[
        "coverage"
    ]


def weighted_sample_estimates(
    spark: SparkSession,
    tables: str,
    quota: int = DEFAULT_QUOTA,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate monthly energy totals from the weighted quota sample."""
    observations_df = Warehouse(spark, tables).star().observations()
    return samples.monthly_energy_estimates(observations_df, quota, seed)
