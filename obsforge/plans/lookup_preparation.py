"""Build the six lookup tables from archived responses, without network access."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    year,
)

from obsforge.functions.derived import is_business_day
from obsforge.functions.text import first_matching_name, plain_form
from obsforge.functions.times import dates_between, is_weekend
from obsforge.operators.constraints import require_no_rows
from obsforge.operators.joins import join_many_to_one, union_all
from obsforge.operators.lookups import Lookup
from obsforge.operators.ordering import latest_per_key
from obsforge.operators.reconcile import require_same_rows
from obsforge.operators.reshape import fan_out, sql_string_literal
from obsforge.plans.archive_checks import list_source_urls
from obsforge.runtime import run_concurrently, stage
from obsforge.sources.archive import (
    RECENCY_ORDER,
    Archive,
    explode_entries,
    get_latest_solar_days,
    refused,
    filter_valid_responses,
)
from obsforge.sources.layouts import LAYOUTS, Layout, build_hour_bands
from obsforge.sources.lookup_files import read_record_folder
from obsforge.sources.lookup_writers import normalise_for_export, write_lookup
from obsforge.sources.releases import Release, Target, publishing
from obsforge.sources.responses import COUNTRY_CODE

# Gazetteer feature codes: capital, first- and second-level administrative seats, other towns.
TOWN_FEATURE_CODES = ("PPLC", "PPLA", "PPLA2", "PPL")
# A name match beyond this distance, in squared degrees, is treated as a different place.
MAX_SQUARED_DISTANCE = 0.25
# The holiday_name for dates that are not holidays.
NON_HOLIDAY_NAME = "No festivo"
# Default thermal parameters for every city.
DEFAULT_THERMAL = {
    "reference_temperature_c": 18.0,
    "parameter_scope": "academic_illustration",
}


def city_geography(geocoding: DataFrame, cities: DataFrame) -> DataFrame:
    """Match each city to the nearest same-named town in its latest response, with a status."""
    latest = latest_per_key(filter_valid_responses(geocoding), ["city"], RECENCY_ORDER)
    name_cols = ("place_name", "city", "alt_name")
    distance = expr(
        "pow(place_latitude - latitude, 2) + pow(place_longitude - longitude, 2)"
    )
    normalised = {f"plain_{name}": plain_form(col(name)) for name in name_cols}
    places = explode_entries(latest, keep_empty=True).withColumns(
        normalised | {"squared_distance": distance}
    )
    is_candidate = (
        (col("country_code") == COUNTRY_CODE)
        & col("feature_code").isin(*TOWN_FEATURE_CODES)
        & isnotnull("squared_distance")
        & expr("plain_place_name IN (plain_city, plain_alt_name)")
    )
    payload = LAYOUTS["geography"].payload
    candidate = when(is_candidate, struct("squared_distance", "entry_no", *payload))
    nearest = places.groupBy("city").agg(
        F.min(candidate).alias("place"), count("*").alias("seen")
    )
    status = first_matching_name(
        {
            "NO_RESPONSE": isnull("seen"),
            "NO_CANDIDATE": isnull("place"),
            "TOO_FAR": col("place.squared_distance") > MAX_SQUARED_DISTANCE,
        },
        "OK",
    )
    return (
        cities.select("city")
        .join(nearest, "city", "left")
        .withColumn("status", status)
        .selectExpr(
            "city",
            "status",
            *(f"if(status = 'OK', place.{name}, NULL) AS {name}" for name in payload),
            "place.squared_distance",
        )
    )


def build_holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Build a daily calendar with holiday names and flags from each year's latest holiday list."""
    responses = filter_valid_responses(holidays).select(
        year("start_date").alias("year"), *RECENCY_ORDER, "entries"
    )
    dates = dates_between(
        expr("make_date(year, 1, 1)"), expr("make_date(year, 12, 31)")
    )
    day_entries = F.filter(
        "entries", lambda entry: entry["local_date"] == col("local_date")
    )
    return (
        latest_per_key(responses, ["year"], RECENCY_ORDER)
        .withColumn("local_date", explode(dates))
        .withColumn("names", array_distinct(array_compact(day_entries["holiday_name"])))
        .withColumn("is_holiday", array_size("names") > 0)
        .select(
            "local_date",
            when(col("is_holiday"), array_join(sort_array("names"), "; "))
            .otherwise(NON_HOLIDAY_NAME)
            .alias("holiday_name"),
            "is_holiday",
            is_weekend("local_date").alias("is_weekend"),
        )
        .withColumn("is_business_day", is_business_day())
    )


def city_municipalities(municipalities: DataFrame, cities: DataFrame) -> DataFrame:
    """Join each city to the latest record for its municipality code; `is_found` flags matches."""
    payload = LAYOUTS["municipalities"].payload
    join_key = "municipality_code"
    records = explode_entries(filter_valid_responses(municipalities)).select(
        *RECENCY_ORDER, *payload
    )
    registry = stage(latest_per_key(records, [join_key], RECENCY_ORDER), "registry")
    return join_many_to_one(
        cities.select("city", join_key), registry, [join_key], "city"
    ).select(
        "city",
        join_key,
        isnotnull("file_path").alias("is_found"),
        *(name for name in payload if name != join_key),
    )


def build_thermal_defaults(cities: DataFrame) -> DataFrame:
    return cities.select(
        "city", *(lit(v).alias(name) for name, v in DEFAULT_THERMAL.items())
    )


@dataclass(frozen=True)
class _LookupSpec:
    """Specification for building a lookup table.

    `findings` builds candidate rows from the screened responses and the cities. `accepted` is the
    SQL predicate that selects the rows to export.
    """

    findings: Callable[[DataFrame | None, DataFrame], DataFrame]
    accepted: str = "true"


_LOOKUP_SPECS = {
    "geography": _LookupSpec(city_geography, "status = 'OK'"),
    "calendar": _LookupSpec(lambda responses, _: build_holiday_calendar(responses)),
    "solar": _LookupSpec(lambda responses, _: get_latest_solar_days(responses)),
    "municipalities": _LookupSpec(city_municipalities, "is_found"),
    "thermal": _LookupSpec(lambda _, cities: build_thermal_defaults(cities)),
    "hours": _LookupSpec(lambda _, cities: build_hour_bands(cities.sparkSession)),
}


def _prepare(
    release: Release, archive: Archive, layout: Layout, strict: bool
) -> DataFrame:
    """Write one lookup, verify that its files round-trip, and return its manifest row."""
    spark = release.spark
    name = layout.name
    spec = _LOOKUP_SPECS[layout.name]
    responses = (
        stage(archive.screened(layout.service), name) if layout.service else None
    )
    findings = release.write(
        f"{name}_findings", spec.findings(responses, archive.cities)
    )
    accepted = findings.filter(spec.accepted)
    records = normalise_for_export(accepted, layout)
    row_count = accepted.count()

    def write_files() -> None:
        folder = lookup_folder(release, name)
        write_lookup(records, layout, folder, row_count)
        reloaded = read_record_folder(spark, folder, layout).select(*layout.columns)
        require_same_rows(records, reloaded, f"The {name} lookup files")

    def report_issues(table: str, df: DataFrame, description: str) -> None:
        written = release.write(f"{name}_{table}", df)
        if strict:
            require_no_rows(written, f"The {name} lookup has {description}")

    tasks = [write_files]
    if layout.service:
        tasks.append(
            partial(report_issues, "refused", refused(responses), "refused responses")
        )
    if layout.service and "city" in layout.key:
        missing_cities = archive.cities.select("city").subtract(accepted.select("city"))
        tasks.append(
            partial(report_issues, "cities_left_out", missing_cities, "cities left out")
        )
    run_concurrently(spark, *tasks)

    intact_retrieved_at = "if(refusal <=> 'NOT_INTACT', NULL, retrieved_at)"
    retrieved_at_expr = (
        intact_retrieved_at if layout.service else "CAST(NULL AS timestamp_ntz)"
    )
    manifest_row = {
        "lookup_name": sql_string_literal(name),
        "file_format": sql_string_literal(layout.file_format),
        "row_count": f"{row_count}L",
        "snapshots": f"count({retrieved_at_expr})",
        "last_retrieved_at": f"max({retrieved_at_expr})",
        "keys": sql_string_literal("|".join(layout.key)),
        "columns": sql_string_literal("|".join(layout.columns)),
    }
    return fan_out(responses if layout.service else findings, [manifest_row])


def lookup_folder(release: Release, name: str) -> str:
    """Return the path to the named lookup's files within a release."""
    return release.path(f"lookups/{name}")


def run_lookup_preparation(
    archive: Archive,
    target: Target = None,
    names: Sequence[str] = tuple(LAYOUTS),
    strict: bool = False,
) -> Release:
    """Publish the named lookups, each in its export format under `lookups/<name>`.

    Only intact, well-formed responses are used. The release also contains `<name>_findings`
    (records with diagnostic columns), `<name>_refused` and `<name>_cities_left_out`. Strict mode
    raises if either of the last two has rows. `manifest`, `source_addresses` and `file_hashes`
    record the outputs and their lineage.
    """
    spark = archive.responses.sparkSession
    layouts = [LAYOUTS[name] for name in names]
    services = [layout.service for layout in layouts if layout.service]
    source_urls = list_source_urls(
        archive.responses.filter(col("source_name").isin(services)), archive.manifest
    )
    with publishing(spark, target) as release:
        *manifest_rows, _ = run_concurrently(
            spark,
            *(
                partial(_prepare, release, archive, layout, strict)
                for layout in layouts
            ),
            lambda: release.write("source_addresses", source_urls),
        )
        release.write("manifest", union_all(manifest_rows))
        release.record_hashes()
    return release


def load_prepared_lookups(release: Release) -> list[Lookup]:
    """Verify a release's file hashes, then load its six lookups."""
    spark = release.spark
    release.require_unchanged()

    def read_lookup(layout: Layout) -> Lookup:
        records = read_record_folder(spark, lookup_folder(release, layout.name), layout)
        return layout.lookup(stage(records.select(*layout.columns), layout.name))

    return run_concurrently(
        spark, *(partial(read_lookup, layout) for layout in LAYOUTS.values())
    )
