"""Refresh the archive from the web APIs. This is the only job that requires network access."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    format_string,
    isnull,
    lag,
    lit,
    sort_array,
    url_encode,
)

from obsforge.functions.json_values import is_json
from obsforge.operators.constraints import require_no_rows
from obsforge.operators.joins import union_all
from obsforge.plans.star_checks import find_series_gaps
from obsforge.runtime import run_concurrently, stage
from obsforge.schema import COORDINATES, TABLE_COLUMNS, ZONE_NAME
from obsforge.sources.archive import Archive
from obsforge.sources.downloads import Transport, download, http_get
from obsforge.sources.releases import Release, Target, publishing
from obsforge.sources.responses import (
    COUNTRY_CODE,
    MUNICIPALITY_FIELDS,
    PER_CITY_SERVICES,
    SOLAR_FIELDS,
    WEATHER_FIELDS,
)
from obsforge.sources.stored_star import StoredStarSchema

_PERIOD = ("start_date", "end_date")


def _build_url(endpoint: str, **query_params: Column | str) -> Column:
    pairs = (
        concat(lit(f"{name}="), url_encode(lit(value).cast("string")))
        for name, value in query_params.items()
    )
    return concat(lit(f"{endpoint}?"), concat_ws("&", *pairs))


def _build_series_url(endpoint: str, **fields: str) -> Column:
    """Build the time series request URL for a row's coordinates and date range."""
    query_params = {name: col(name) for name in (*COORDINATES, *_PERIOD)}
    return _build_url(endpoint, **query_params, timezone=ZONE_NAME, **fields)


def plan_requests(
    cities: DataFrame, endpoints: Mapping[str, str], start_date: date, end_date: date
) -> DataFrame:
    """Return one row per request needed to cover the date range, with its source_url.

    `endpoints` maps each service to query to its base URL. Weather, solar and geocoding are
    requested per city, municipalities per code and holidays per year.
    """
    period = {"start_date": lit(start_date), "end_date": lit(end_date)}
    years = cities.sparkSession.range(start_date.year, end_date.year + 1).selectExpr(
        "id",
        "make_date(int(id), 1, 1) AS start_date",
        "make_date(int(id), 12, 31) AS end_date",
    )

    def build_requests(service: str, endpoint: str) -> DataFrame:
        match service:
            case "weather":
                url = _build_series_url(endpoint, hourly=",".join(WEATHER_FIELDS))
                params_df = cities.withColumns(period)
            case "solar":
                url = _build_series_url(endpoint, daily=",".join(SOLAR_FIELDS))
                params_df = cities.withColumns(period)
            case "geocoding":
                url, params_df = (
                    _build_url(endpoint, name=col("city"), countryCode=COUNTRY_CODE),
                    cities,
                )
            case "holidays":
                url, params_df = (
                    concat_ws("/", lit(endpoint), "id", lit(COUNTRY_CODE)),
                    years,
                )
            case "municipalities":
                code_filter = format_string("MPIO_CDPMP='%s'", "municipality_code")
                url = _build_url(
                    endpoint,
                    where=code_filter,
                    outFields=",".join(MUNICIPALITY_FIELDS),
                    f="json",
                )
                params_df = cities.select("municipality_code").distinct()
            case _:
                raise ValueError(f"There is no service named {service}")
        request_cols = (c for c in ("city_id", *_PERIOD) if c in params_df.columns)
        return params_df.select(
            lit(service).alias("source_name"), *request_cols, url.alias("source_url")
        )

    empty = cities.limit(0).select("city_id").withColumns(period)
    return union_all(
        [empty, *(build_requests(service, url) for service, url in endpoints.items())]
    )


def find_gap_periods(star: StoredStarSchema) -> DataFrame:
    """Return start_date, end_date and missing_hours for each city's runs of incomplete dates.

    The weather API returns whole days, so gaps on the same or adjacent dates are merged into one
    request. A city has at most one gap per two time slots, which bounds the window partition size.
    """
    window = Window.partitionBy("city").orderBy("gap_start")
    starts_new_period = datediff("gap_start", lag("gap_end").over(window)) > 1
    return (
        find_series_gaps(star)
        .withColumn("period", count_if(starts_new_period).over(window))
        .groupBy("city", "period")
        .agg(
            F.min("gap_start").cast("date").alias("start_date"),
            F.max("gap_end").cast("date").alias("end_date"),
            F.sum("missing_hours").alias("missing_hours"),
        )
        .drop("period")
    )


def plan_backfill(star: StoredStarSchema, weather_endpoint: str) -> DataFrame:
    """Return weather requests for the `find_gap_periods` ranges, in the `plan_requests` format."""
    url = _build_series_url(weather_endpoint, hourly=",".join(WEATHER_FIELDS))
    return (
        find_gap_periods(star)
        .join(star.cities, "city")
        .select(
            lit("weather").alias("source_name"),
            "city_id",
            *_PERIOD,
            url.alias("source_url"),
        )
    )


def run_fetch(
    requests: DataFrame,
    target: Target = None,
    max_connections: int = 3,
    strict: bool = False,
    transport: Transport = http_get,
) -> Release:
    """Send the planned requests and publish `api_responses`, `file_manifest` and `failures`.

    The first two use the archive's schemas and record each response's URL, timestamp and hash.
    At most `max_connections` tasks call the APIs concurrently. Responses are staged immediately,
    so later steps do not resend requests. Strict mode raises if any request fails.
    """
    spark = requests.sparkSession
    file_name_expr = "sha2(source_url || ' ' || string(retrieved_at), 224)"
    failure_expr = """coalesce(transport_error, CASE
        WHEN http_status NOT BETWEEN 200 AND 299 THEN 'HTTP ' || http_status
        WHEN NOT is_json THEN 'NOT_JSON'
        WHEN get_json_object(file_text, '$.error') <> 'false' THEN 'API_ERROR' END)"""
    with publishing(spark, target) as release:
        downloads = stage(download(requests, max_connections, transport), "answers")
        downloads = downloads.withColumn("is_json", is_json()).selectExpr(
            "*",
            f"'raw/' || source_name || '/' || {file_name_expr} || '.json' AS file_path",
            "sha2(file_text, 256) AS sha256",
            f"{failure_expr} AS failure",
        )
        valid = downloads.filter("failure IS NULL")
        failed = downloads.filter("failure IS NOT NULL").select(
            *requests.columns, "failure"
        )
        failures, responses, _ = run_concurrently(
            spark,
            lambda: release.write("failures", failed),
            lambda: release.write(
                "api_responses", valid.select(*TABLE_COLUMNS["api_responses"])
            ),
            lambda: release.write(
                "file_manifest", valid.select(*TABLE_COLUMNS["file_manifest"])
            ),
        )
        if strict:
            require_no_rows(failures, "Requests failed")
        release.write_report(
            {"responses": responses.count(), "failures": failures.count()}
        )
    return release


def find_missing_snapshots(archive: Archive) -> DataFrame:
    """Return each registered city and per-city service pair with no valid archived response.

    `responses` counts the pair's rejected responses, and `refusals` lists the rejection reasons.
    """
    expected = archive.cities.select(
        "city_id", "city", explode(lit(list(PER_CITY_SERVICES))).alias("source_name")
    )
    archived = (
        union_all(
            archive.screened(service).select("source_name", "city_id", "refusal")
            for service in PER_CITY_SERVICES
        )
        .groupBy("source_name", "city_id")
        .agg(
            count("*").alias("responses"),
            bool_or(isnull("refusal")).alias("is_served"),
            sort_array(collect_set("refusal")).alias("refusals"),
        )
    )
    return (
        expected.join(archived, ["source_name", "city_id"], "left")
        .filter("is_served IS NOT TRUE")
        .selectExpr(
            "city",
            "source_name",
            "coalesce(responses, 0) AS responses",
            "concat_ws('|', refusals) AS refusals",
        )
    )
