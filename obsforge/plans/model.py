"""The published dimensional model: four dimensions, daily and hourly facts, and a wide view."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from obsforge.functions.derived import SECONDS_PER_DAY, solar_units
from obsforge.functions.text import first_matching_name
from obsforge.functions.times import calendar_fields
from obsforge.operators.constraints import (
    ForeignKey,
    Unique,
    digits,
    not_null,
    require_columns,
    require_no_rows,
    require_rules,
    value_range,
)
from obsforge.operators.lookups import Lookup, join_lookups
from obsforge.operators.reconcile import require_same_rows
from obsforge.operators.reshape import fan_out, sql_string_literal
from obsforge.operators.star import Star, StarTable, require_unique_key
from obsforge.plans.base import time_rules, with_time_columns
from obsforge.runtime import run_concurrently, is_file_scan, stage
from obsforge.schema import COORDINATES, IDS, MEASURES, RANGES, SOLAR_VALUES
from obsforge.sources.layouts import LAYOUTS
from obsforge.sources.releases import Release, Target, publishing
from obsforge.sources.stored_star import StoredStarSchema

VIEW_NAME = "enriched_data"

# Constraints an hourly row must satisfy to be published. Extreme temperatures are published as is.
MEASURE_RULES = (
    *not_null(*MEASURES),
    *(value_range(name, *RANGES[name]) for name in MEASURES if name != "temperature_c"),
)
SOLAR_RULES = (
    value_range("shortwave_radiation_sum_mj_m2", 0),
    value_range("daylight_seconds", 0, SECONDS_PER_DAY),
    value_range("sunshine_seconds", 0, "daylight_seconds"),
)


def _get_lookup_columns(*lookup_names: str) -> tuple[str, ...]:
    """Return the payload and match flag columns that enrichment adds for these lookups."""
    return tuple(
        c for name in lookup_names for c in (*LAYOUTS[name].payload, f"matched_{name}")
    )


_TIME_ATTRIBUTES = (
    "observation_time",
    "observation_time_utc",
    "timezone",
    "local_date",
    "hour",
)

DIM_CITY = StarTable(
    "dim_city",
    ("city_id",),
    (
        "city",
        *COORDINATES,
        *_get_lookup_columns("geography", "municipalities", "thermal"),
    ),
    (Unique(("city",)), digits("municipality_code", 5), digits("department_code", 2)),
)
DIM_TIME = StarTable(
    "dim_time",
    ("time_id",),
    _TIME_ATTRIBUTES,
    (
        Unique(("observation_time",)),
        *time_rules(_TIME_ATTRIBUTES),
        ForeignKey(("local_date",), "dim_date"),
        ForeignKey(("hour",), "dim_hour"),
    ),
)
DIM_DATE = StarTable(
    "dim_date",
    ("local_date",),
    ("year", "month", "day", *_get_lookup_columns("calendar"), "is_business_day"),
    (value_range("month", 1, 12), value_range("day", 1, 31)),
)
DIM_HOUR = StarTable(
    "dim_hour", ("hour",), _get_lookup_columns("hours"), (value_range("hour", 0, 23),)
)
FACT_SOLAR_DAY = StarTable(
    "fact_solar_day",
    ("city_id", "local_date"),
    (
        *_get_lookup_columns("solar"),
        "radiation_kwh_m2_day",
        "daylight_hours",
        "sunshine_hours",
    ),
    (
        *SOLAR_RULES,
        ForeignKey(("city_id",), "dim_city"),
        ForeignKey(("local_date",), "dim_date"),
    ),
)
FACT_HOURLY = StarTable(
    "fact_hourly",
    ("source_row",),
    IDS,
    (
        Unique(IDS),
        *MEASURE_RULES,
        ForeignKey(("city_id",), "dim_city"),
        ForeignKey(("time_id",), "dim_time"),
    ),
)
MODEL = Star(
    FACT_HOURLY,
    (DIM_CITY, DIM_TIME, DIM_DATE, DIM_HOUR, FACT_SOLAR_DAY),
    branches=(("dim_time", "dim_date", "dim_hour"), ("dim_city", "fact_solar_day")),
)

# Strict mode also requires one city per municipality and one timestamp per local hour.
STRICT_RULES = {
    "dim_city": (Unique(("municipality_code",)),),
    "dim_time": (Unique(("local_date", "hour")),),
}


def with_rejection_reason(enriched_df: DataFrame) -> DataFrame:
    """Add an `obstacle` column with the first rejection reason, or null for publishable rows."""
    violations = {"INCOMPLETE": "NOT enrichment_status <=> 'COMPLETE'"} | {
        f"{rule.kind} {rule.subject}": f"NOT ({rule.condition})"
        for rule in MEASURE_RULES
    }
    reason = first_matching_name(
        {name: expr(condition) for name, condition in violations.items()}
    )
    return enriched_df.withColumn("obstacle", reason)


def _check_table(table: StarTable, tables: dict[str, DataFrame], strict: bool) -> dict:
    """Validate a written table against its rules and return its catalog entry.

    The split keeps every distinct row, so conflicting attributes appear as duplicate primary keys.
    """
    df = tables[table.name]
    rules = [
        Unique(table.key, "primary_key"),
        *not_null(*df.columns),
        *table.rules,
        *(STRICT_RULES.get(table.name, ()) if strict else ()),
    ]
    return {
        "primary_key": "|".join(table.key),
        "row_count": require_rules(df, rules, table.name, tables),
        "columns": dict(df.dtypes),
        "foreign_keys": {
            r.subject: r.parent for r in table.rules if isinstance(r, ForeignKey)
        },
    }


def run_model(
    enriched_df: DataFrame, target: Target = None, strict: bool = False
) -> Release:
    """Split enriched rows into the six tables and publish them if every check passes.

    Incomplete rows and rows with invalid measures are quarantined in `unpublishable`; strict mode
    fails instead. The written tables must satisfy all constraints, and their view must reproduce
    the valid rows exactly. The report is a catalog of row counts, columns and foreign keys.
    `enriched_df` is read several times, so it is staged first unless it is already a file scan.
    """
    spark = enriched_df.sparkSession
    wide_df = with_time_columns(enriched_df)
    required_cols = [name for table in MODEL.tables for name in table.columns]
    require_columns(
        wide_df, [*required_cols, *MEASURES, "enrichment_status"], "The enriched table"
    )
    with publishing(spark, target) as release:
        flagged_df = with_rejection_reason(wide_df)
        if not is_file_scan(enriched_df):
            flagged_df = stage(flagged_df, "assessed")
        valid_df = flagged_df.filter("obstacle IS NULL").select(*wide_df.columns)
        rejected_df = flagged_df.filter("obstacle IS NOT NULL")
        if strict:
            require_no_rows(
                rejected_df.select("source_row", "obstacle"), "Rows are not publishable"
            )
        tables, _ = run_concurrently(
            spark,
            lambda: MODEL.split(valid_df, release.write),
            lambda: release.write("unpublishable", rejected_df),
        )
        view_df, *catalog_entries = run_concurrently(
            spark,
            lambda: MODEL.join(tables, valid_df.columns),
            *(partial(_check_table, table, tables, strict) for table in MODEL.tables),
        )
        view_hashes_df = MODEL.row_hashes(tables[MODEL.fact.name], tables)
        view_row_count = require_same_rows(
            MODEL.row_hashes(valid_df), view_hashes_df, VIEW_NAME
        )
        catalog = {
            table.name: entry for table, entry in zip(MODEL.tables, catalog_entries)
        }
        catalog[VIEW_NAME] = {
            "primary_key": "|".join(MODEL.fact.key),
            "row_count": view_row_count,
            "columns": dict(view_df.dtypes),
        }
        release.write_report(catalog)
    return release


def build_wide_view(model: Release, columns: Sequence[str] | None = None) -> DataFrame:
    """Join the published tables into a denormalised view, optionally limited to `columns`."""
    tables = {table.name: model[table.name] for table in MODEL.tables}
    return MODEL.join(tables, columns or list(model.report()[VIEW_NAME]["columns"]))


def register_view(model: Release) -> None:
    """Register `enriched_data` as a temporary view for Spark SQL."""
    build_wide_view(model).createOrReplaceTempView(VIEW_NAME)


def city_month_totals(model: Release) -> DataFrame:
    """Aggregate a published model's hours, temperature, energy and radiation by city and month.

    Each fact table is aggregated before the join to avoid counting a solar day 24 times.
    """
    group_cols = ("city_id", "year", "month")
    hourly_agg_df = (
        build_wide_view(model, [*group_cols, "temperature_c", "energy_kwh"])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("hours"),
            avg("temperature_c").alias("avg_temperature_c"),
            F.sum("energy_kwh").alias("total_energy_kwh"),
        )
    )
    solar_agg_df = (
        model[FACT_SOLAR_DAY.name]
        .join(model[DIM_DATE.name], "local_date")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("solar_days"),
            F.sum("radiation_kwh_m2_day").alias("radiation_kwh_m2"),
        )
    )
    cities_df = model[DIM_CITY.name].select("city_id", "city")
    return cities_df.join(
        hourly_agg_df.join(solar_agg_df, list(group_cols)), "city_id"
    ).drop("city_id")


def table_sizes(model: Release) -> DataFrame:
    """Return the catalog's table_name, primary_key and row_count for each table and the view."""
    row_exprs = [
        {
            "table_name": sql_string_literal(name),
            "primary_key": sql_string_literal(entry["primary_key"]),
            "row_count": f"{entry['row_count']}L",
        }
        for name, entry in model.report().items()
    ]
    return fan_out(model.spark.range(0, 1, 1, 1), row_exprs)


def run_solar_day_split(hourly_df: DataFrame, target: Target = None) -> Release:
    """Deduplicate solar values to one row per city and day, and publish as `fact_solar_day`.

    Summing them at hourly grain would count each up to 24 times. Fails if a day's hourly rows
    have conflicting values.
    """
    with publishing(hourly_df.sparkSession, target) as release:
        daily_df = (
            hourly_df.groupBy(*FACT_SOLAR_DAY.key, *SOLAR_VALUES)
            .agg(count("*").alias("hourly_rows"))
            .select(*FACT_SOLAR_DAY.key, "hourly_rows", *SOLAR_VALUES)
            .withColumns(solar_units())
        )
        require_unique_key(release.write(FACT_SOLAR_DAY.name, daily_df), FACT_SOLAR_DAY)
    return release


def join_hourly_solar(star: StoredStarSchema, solar: Lookup) -> DataFrame:
    """Join observations to their daily solar values, dropping unmatched rows."""
    hourly_df = star.observations("city_key").withColumns(calendar_fields("local_date"))
    return join_lookups(hourly_df, [solar]).filter(solar.matched)
