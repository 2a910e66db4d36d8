"""Validate delivered lookup files, then load or upsert the accepted ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    sha2,
)

from obsforge.errors import DataQualityError
from obsforge.functions.derived import has_consistent_codes, is_impossible_solar_day
from obsforge.functions.numeric import all_not_null, any_of
from obsforge.functions.parsing import to_number
from obsforge.functions.text import first_matching_name
from obsforge.operators.constraints import require_no_rows
from obsforge.operators.joins import union_all
from obsforge.operators.lookups import Lookup
from obsforge.operators.merge import merge_rows
from obsforge.operators.ordering import latest_per_key
from obsforge.runtime import run_concurrently, stage
from obsforge.schema import SOLAR_VALUES
from obsforge.sources.archive import RECENCY_ORDER
from obsforge.sources.files import with_integrity_flag
from obsforge.sources.layouts import LAYOUTS, LOOKUP_TABLES, Layout, load_stored_lookup
from obsforge.sources.lookup_files import read_records, scan_records
from obsforge.sources.releases import Release, Target, publishing


def _has_non_numeric_cells(*columns: str) -> Column:
    cells = (col(f"{name}_text") for name in columns)
    return any_of(cell.isNotNull() & to_number(cell).isNull() for cell in cells)


# Per-lookup predicates that flag invalid values. Nulls pass unless a rule explicitly rejects them.
_INVALID_VALUE_CHECKS = {
    "geography": lambda: _has_non_numeric_cells("geoname_id", "elevation_m"),
    "calendar": lambda: ~all_not_null(["is_holiday", "is_weekend"]),
    "solar": lambda: _has_non_numeric_cells(*SOLAR_VALUES) | is_impossible_solar_day(),
    "municipalities": lambda: ~has_consistent_codes(),
    "thermal": lambda: _has_non_numeric_cells("reference_temperature_c"),
    "hours": lambda: lit(False),
}


def _validate_records(files: DataFrame, layout: Layout) -> DataFrame:
    has_valid_key = all_not_null(layout.join_keys)
    if "hour" in layout.key:
        has_valid_key &= col("hour").between(0, 23)
    return scan_records(files, layout).select(
        "file_path",
        "is_readable",
        "has_columns",
        "record_no",
        concat_ws("|", *layout.join_keys).alias("key"),
        (isnotnull("record_no") & ~has_valid_key).alias("has_bad_key"),
        (isnotnull("record_no") & _INVALID_VALUE_CHECKS[layout.name]()).alias(
            "has_bad_value"
        ),
    )


def validate_files(
    files: DataFrame,
    manifest: DataFrame,
    layouts: Sequence[Layout] = tuple(LAYOUTS.values()),
) -> DataFrame:
    """Return each file's status (the first failed check, or OK), record_count and is_accepted.

    A file is accepted if its status is OK and it passes the integrity check. Each file is
    validated independently.
    """
    flag_cols = ("is_readable", "has_columns", "has_bad_key", "has_bad_value")
    flag_aggs = [bool_or(name).alias(name) for name in flag_cols]
    file_stats = (
        union_all(_validate_records(files, layout) for layout in layouts)
        .groupBy("file_path", "key")
        .agg(count("record_no").alias("records"), *flag_aggs)
        .groupBy("file_path")
        .agg(
            F.sum("records").alias("record_count"),
            F.max("records").alias("most_per_key"),
            *flag_aggs,
        )
    )
    status = first_matching_name(
        {
            "UNREADABLE": expr("is_readable IS NOT TRUE"),
            "MISSING_COLUMN": ~col("has_columns"),
            "BAD_KEY": col("has_bad_key"),
            "REPEATED_KEY": col("most_per_key") > 1,
            "BAD_VALUE": col("has_bad_value"),
        },
        "OK",
    )
    hashed = files.select(
        "file_path", "source_name", sha2("file_text", 256).alias("sha256")
    )
    return (
        with_integrity_flag(hashed, manifest)
        .join(file_stats, "file_path", "left")
        .withColumn("status", status)
        .selectExpr(
            "file_path",
            "source_name",
            "status",
            "if(is_readable, record_count, NULL) AS record_count",
            "status = 'OK' AND is_intact AS is_accepted",
        )
    )


def read_accepted_records(
    files: DataFrame, validation_results: DataFrame, layout: Layout
) -> DataFrame:
    """Read the layout's records from accepted files only."""
    accepted_files = files.join(
        validation_results.filter("is_accepted"), "file_path", "left_semi"
    )
    return read_records(accepted_files, layout)


def run_delivery_merge(
    files: DataFrame,
    manifest: DataFrame,
    stored_lookups: Sequence[Lookup],
    target: Target = None,
) -> Release:
    """Upsert accepted records into each stored lookup and publish the merged tables.

    Validation results for all files are published as `verdicts`. For each key, the latest
    accepted file takes precedence. The tables keep their names, store the city key in `city`,
    and have a `change_kind` for every row.
    """
    spark = files.sparkSession
    with publishing(spark, target) as release:
        validation_results = release.write("verdicts", validate_files(files, manifest))

        def upsert_lookup(lookup: Lookup) -> None:
            columns = (*lookup.keys, *lookup.payload)
            records = read_accepted_records(
                files, validation_results, LAYOUTS[lookup.name]
            )
            records_with_recency = records.join(
                files.select(*RECENCY_ORDER), "file_path"
            ).select(*columns, *RECENCY_ORDER)
            latest_records = latest_per_key(
                records_with_recency, lookup.keys, RECENCY_ORDER
            )
            merged = merge_rows(
                lookup.rows.select(*columns),
                latest_records,
                lookup.keys,
                lookup.payload,
            )
            release.write(lookup.table, merged.withColumnRenamed("city_key", "city"))

        run_concurrently(
            spark, *(partial(upsert_lookup, lookup) for lookup in stored_lookups)
        )
    return release


def load_merged_lookups(merge_release: Release) -> list[Lookup]:
    """Load the lookups published by `run_delivery_merge`, plus the hour bands, for enrichment."""
    return [
        load_stored_lookup(merge_release.spark, merge_release, name) for name in LAYOUTS
    ]


def count_changes(merge_release: Release) -> DataFrame:
    """Count rows by lookup_name and change_kind in the output of `run_delivery_merge`."""
    changes = union_all(
        merge_release[table].select(lit(table).alias("lookup_name"), "change_kind")
        for table in LOOKUP_TABLES
    )
    return changes.groupBy("lookup_name", "change_kind").agg(
        count("*").alias("row_count")
    )


def _detect_layouts(files: DataFrame) -> list[Layout]:
    """Detect each lookup's layout, using the workbook variant if all its files end in .xlsx."""
    is_workbook = dict(
        files.filter(col("source_name").isin(*LAYOUTS))
        .groupBy("source_name")
        .agg(bool_and(col("file_path").endswith(".xlsx")))
        .collect()
    )
    if missing := sorted(LAYOUTS.keys() - is_workbook.keys()):
        raise DataQualityError(f"The delivery lacks lookups: {', '.join(missing)}")
    return [x.as_workbook() if is_workbook[x.name] else x for x in LAYOUTS.values()]


def load_delivered_lookups(files: DataFrame, manifest: DataFrame) -> list[Lookup]:
    """Load a delivery's six lookups for enrichment, raising if any file is rejected."""
    layouts = _detect_layouts(files)
    rejected_files = validate_files(files, manifest, layouts).filter("NOT is_accepted")
    require_no_rows(rejected_files, "Lookup files were refused")

    def load_lookup(layout: Layout) -> Lookup:
        records = read_records(files, layout).select(*layout.columns)
        return layout.lookup(stage(records, layout.name))

    return run_concurrently(
        files.sparkSession, *(partial(load_lookup, layout) for layout in layouts)
    )
