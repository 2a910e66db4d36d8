"""Energy and weather reports built from the stored star schema.

Facts are aggregated by city_id before joining city names or city lookups, so the only
significant shuffle is of partial aggregates. Out-of-range values are included unless noted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    row_number,
    struct,
    try_divide,
)

from obsforge.functions.derived import reference_degrees, solar_units, valid_measure
from obsforge.functions.text import first_matching_name
from obsforge.functions.times import calendar_fields, day_period
from obsforge.operators.joins import join_many_to_one, union_all
from obsforge.operators.lookups import Lookup, join_lookups
from obsforge.operators.ordering import number_rows, top_per_group
from obsforge.runtime import run_concurrently, stage
from obsforge.schema import CITY_MONTH, MEASURES
from obsforge.sources.releases import Release, Target, publishing
from obsforge.sources.stored_star import StoredStarSchema

ELEVATION_BAND_M = 500

# Metrics shared across reports. Correlation is computed manually because Spark's corr fails on
# a constant column.
_METRICS = {
    "hours": "count(*)",
    "observations": "count(*)",
    "first_time": "min(observation_time)",
    "last_time": "max(observation_time)",
    "min_temperature_c": "min(temperature_c)",
    "max_temperature_c": "max(temperature_c)",
    "avg_temperature_c": "avg(temperature_c)",
    "total_precipitation_mm": "if(count_if(precipitation_mm >= 0) = count(*),"
    " sum(precipitation_mm), NULL)",
    "avg_energy_kwh": "avg(energy_kwh)",
    "total_energy_kwh": "sum(energy_kwh)",
    "correlation": """if(
        min(temperature_c) < max(temperature_c) AND min(energy_kwh) < max(energy_kwh),
        greatest(-1, least(1, try_divide(
            covar_pop(temperature_c, energy_kwh),
            stddev_pop(temperature_c) * stddev_pop(energy_kwh)))),
        NULL)""",
}
_CITY_METRICS = (
    "hours",
    "first_time",
    "last_time",
    "avg_temperature_c",
    "avg_energy_kwh",
    "total_energy_kwh",
)


def _metric_exprs(*names: str) -> list[Column]:
    return [expr(f"{_METRICS[name]} AS {name}") for name in names]


def _aggregate_by_city(
    star: StoredStarSchema, calendar_cols: tuple[str, ...], *metrics: str
) -> DataFrame:
    """Aggregate the given metrics by city and calendar columns."""
    grouped = (
        star.timed_facts(*calendar_cols)
        .groupBy("city_id", *calendar_cols)
        .agg(*_metric_exprs(*metrics))
    )
    return grouped.join(star.city_attributes(), "city_id").select(
        "city", *calendar_cols, *metrics
    )


def _energy_sort_order() -> list[Column]:
    return [F.round("total_energy_kwh", 2).desc(), col("city")]


def city_energy_ranking(star: StoredStarSchema) -> DataFrame:
    """Rank cities by total energy rounded to two decimals, breaking ties by ascending name."""
    return number_rows(
        _aggregate_by_city(star, (), *_CITY_METRICS),
        _energy_sort_order(),
        "energy_rank",
    )


def hourly_profile(star: StoredStarSchema) -> DataFrame:
    """Rank local hours of day by mean energy. The unpartitioned window has at most 24 rows."""
    rank = (
        row_number().over(Window.orderBy(desc("avg_energy_kwh"), "hour")).cast("bigint")
    )
    return (
        star.observations()
        .withColumns(calendar_fields("hour"))
        .groupBy("hour")
        .agg(*_metric_exprs("observations", "avg_energy_kwh"))
        .withColumns({"energy_rank": rank, "is_top_five": rank <= 5})
    )


def city_months(star: StoredStarSchema) -> DataFrame:
    """Return the hour count, mean temperature and total energy per city and local month."""
    return _aggregate_by_city(
        star, ("year", "month"), "hours", "avg_temperature_c", "total_energy_kwh"
    )


def city_correlations(star: StoredStarSchema) -> DataFrame:
    """Return the Pearson correlation of temperature and energy per city.

    The correlation is null if either column is constant.
    """
    return _aggregate_by_city(star, (), "hours", "correlation")


def _aggregate_city_days(
    star: StoredStarSchema, solar: Lookup, *metrics: str
) -> DataFrame:
    """Aggregate metrics by city and local date, then join the solar values once per day."""
    daily_metrics = (
        star.timed_facts("local_date")
        .groupBy("city_id", "local_date")
        .agg(*_metric_exprs(*metrics))
    )
    city_days = daily_metrics.join(star.city_attributes("city_key"), "city_id")
    return join_lookups(city_days, [solar]).withColumns(solar_units())


def annual_radiation(star: StoredStarSchema, solar: Lookup) -> DataFrame:
    """Sum solar radiation per city and year over the days that have observations."""
    return (
        _aggregate_city_days(star, solar, "hours")
        .filter(solar.matched)
        .withColumns(calendar_fields("year", of="local_date"))
        .groupBy("city", "year")
        .agg(
            count("*").alias("solar_days"),
            count("radiation_kwh_m2_day").alias("measured_days"),
            F.sum("radiation_kwh_m2_day").alias("radiation_kwh_m2"),
        )
    )


def daily_weather(star: StoredStarSchema, solar: Lookup) -> DataFrame:
    """Return daily weather, energy and solar metrics per city.

    Total precipitation is null if any hourly value is null or negative.
    """
    metrics = (
        "hours",
        "min_temperature_c",
        "max_temperature_c",
        "avg_temperature_c",
        "total_precipitation_mm",
        "total_energy_kwh",
    )
    return _aggregate_city_days(star, solar, *metrics).select(
        "city",
        "local_date",
        *metrics,
        "radiation_kwh_m2_day",
        try_divide("sunshine_seconds", "daylight_seconds").alias("sunshine_fraction"),
    )


def load_by_day_type(star: StoredStarSchema, calendar: Lookup) -> DataFrame:
    """Aggregate energy by city, day type and day period, with each share of the city's total."""
    day_type = first_matching_name(
        {
            "UNKNOWN": ~col(calendar.matched),
            "HOLIDAY": col("is_holiday"),
            "WEEKEND": col("is_weekend"),
        },
        "BUSINESS",
    )
    metrics = ("hours", "avg_energy_kwh", "avg_temperature_c")
    city_total = F.sum("total_energy_kwh").over(Window.partitionBy("city_id"))
    return (
        join_lookups(star.timed_facts("local_date", "hour"), [calendar], "source_row")
        .groupBy(
            "city_id",
            day_type.alias("day_type"),
            day_period(col("hour")).alias("day_period"),
        )
        .agg(*_metric_exprs(*metrics, "total_energy_kwh"))
        .withColumn("energy_share", try_divide("total_energy_kwh", city_total))
        .join(star.city_attributes(), "city_id")
        .select("city", "day_type", "day_period", *metrics, "energy_share")
    )


def department_degree_hours(
    star: StoredStarSchema, municipalities: Lookup, thermal: Lookup
) -> DataFrame:
    """Sum energy and degree-hours above/below the reference temperature by department and month."""
    city_attributes = join_lookups(
        star.city_attributes("city_key"), [municipalities, thermal]
    ).selectExpr(
        "city_id",
        "coalesce(department_code, 'UNKNOWN') AS department_code",
        "reference_temperature_c",
    )
    facts = star.timed_facts("year", "month")
    enriched_facts = join_many_to_one(
        facts, stage(city_attributes, "cities"), ["city_id"], "source_row", "inner"
    )
    return (
        enriched_facts.withColumns(reference_degrees())
        .groupBy("department_code", "year", "month")
        .agg(
            count_distinct("city_id").alias("city_count"),
            *_metric_exprs("hours"),
            count("reference_temperature_c").alias("rated_hours"),
            F.sum("degrees_above_reference_c").alias("degree_hours_above"),
            F.sum("degrees_below_reference_c").alias("degree_hours_below"),
            *_metric_exprs("total_energy_kwh"),
        )
    )


def holiday_effect(star: StoredStarSchema, calendar: Lookup) -> DataFrame:
    """Compare each holiday's energy with the business-day mean for the same city, month and hour.

    Business days are aggregated to one row per city, month and hour, so the window that
    propagates the baseline to holidays has at most one month of dates per partition.
    """
    baseline_keys = ("city_id", "year", "month", "hour")
    business_day_mean = expr("if(local_date IS NULL, avg_energy_kwh, NULL)")
    metrics = ("city_count", "hours", "energy_kwh", "baseline_kwh")
    return (
        join_lookups(
            star.timed_facts("local_date", "year", "month", "hour"),
            [calendar],
            "source_row",
        )
        .filter("is_holiday OR NOT is_weekend")
        .groupBy(*baseline_keys, expr("if(is_holiday, local_date, NULL) AS local_date"))
        .agg(*_metric_exprs("hours", "avg_energy_kwh", "total_energy_kwh"))
        .withColumn(
            "baseline",
            F.max(business_day_mean).over(Window.partitionBy(*baseline_keys)),
        )
        .filter("local_date IS NOT NULL AND baseline IS NOT NULL")
        .join(star.cities, "city_id", "left_semi")
        .groupBy("local_date")
        .agg(
            count_distinct("city_id").alias("city_count"),
            F.sum("hours").alias("hours"),
            F.sum("total_energy_kwh").alias("energy_kwh"),
            F.sum(col("baseline") * col("hours")).alias("baseline_kwh"),
        )
        .join(calendar.rows, "local_date")
        .select(
            "local_date",
            "holiday_name",
            *metrics,
            try_divide("energy_kwh", "baseline_kwh").alias("energy_ratio"),
        )
    )


def elevation_bands(star: StoredStarSchema, geography: Lookup) -> DataFrame:
    """Average the in-range values of each measure by elevation band and month."""
    partial_sums = (
        struct(F.sum(value).alias("total"), count(value).alias("values")).alias(name)
        for name, value in ((name, valid_measure(name)) for name in MEASURES)
    )
    city_month = (
        star.timed_facts("year", "month")
        .groupBy("city_id", "year", "month")
        .agg(*_metric_exprs("hours"), *partial_sums)
        .join(star.city_attributes("city_key"), "city_id")
    )
    band = floor(col("elevation_m") / ELEVATION_BAND_M) * ELEVATION_BAND_M
    return (
        join_lookups(city_month, [geography])
        .filter("elevation_m IS NOT NULL")
        .groupBy(band.alias("band_m"), "year", "month")
        .agg(
            count("*").alias("city_count"),
            F.sum("hours").alias("hours"),
            *(
                expr(f"try_divide(sum({m}.total), sum({m}.values)) AS avg_{m}")
                for m in MEASURES
            ),
        )
    )


def peak_hours(star: StoredStarSchema, calendar: Lookup, top_n: int = 5) -> DataFrame:
    """Return the `top_n` hours by energy per city and year, breaking ties by earliest time."""
    peaks = top_per_group(
        star.timed_facts("year", "local_date"),
        ["city_id", "year"],
        [desc("energy_kwh"), "observation_time"],
        top_n,
        "peak_rank",
        "source_row",
    )
    return join_lookups(
        peaks.join(star.city_attributes(), "city_id"), [calendar]
    ).select(
        "city",
        "year",
        "peak_rank",
        "observation_time",
        "energy_kwh",
        "temperature_c",
        "is_holiday",
    )


def _build_headline_metrics(cities: DataFrame, hourly_metrics: DataFrame) -> DataFrame:
    """Build a single row of summary metrics from the per-city and per-hour reports."""
    sort_key = "struct(-round(total_energy_kwh, 2), city, total_energy_kwh)"
    top_city_expr = f"min(if(city IS NULL, NULL, {sort_key}))"
    top_hour = hourly_metrics.filter("energy_rank = 1").selectExpr(
        "hour", "avg_energy_kwh AS hour_energy"
    )
    return union_all([cities, top_hour]).selectExpr(
        "coalesce(sum(hours), 0) AS observations",
        "count(city) AS city_count",
        "min(first_time) AS first_time",
        "max(last_time) AS last_time",
        f"{top_city_expr}.city AS top_city",
        f"{top_city_expr}.total_energy_kwh AS top_city_energy_kwh",
        "max(hour) AS top_hour",
        "max(hour_energy) AS top_hour_avg_energy_kwh",
    )


def _round_for_display(report: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, rounding `correlation` to four decimals and other doubles to two."""
    double_cols = {name for name, data_type in report.dtypes if data_type == "double"}
    return report.select(
        *(
            (
                F.round(c, 4 if c == "correlation" else 2).alias(c)
                if c in double_cols
                else c
            )
            for c in columns
        )
    )


def run_reports(star: StoredStarSchema, target: Target = None) -> Release:
    """Publish the four standard reports as CSV, plus the unrounded `headline` metrics."""
    spark = star.facts.sparkSession
    with publishing(spark, target) as release:
        monthly_report = _round_for_display(
            city_months(star).orderBy(*CITY_MONTH),
            *CITY_MONTH,
            "avg_temperature_c",
            "total_energy_kwh",
        )
        city_metrics, hourly_metrics, _ = run_concurrently(
            spark,
            lambda: stage(
                _aggregate_by_city(star, (), *_CITY_METRICS, "correlation"), "cities"
            ),
            lambda: stage(hourly_profile(star), "hours"),
            lambda: release.write("energy_by_city_month", monthly_report, "csv"),
        )
        reports = {
            "energy_by_city": _round_for_display(
                city_metrics.orderBy(*_energy_sort_order()),
                "city",
                "avg_temperature_c",
                "avg_energy_kwh",
                "total_energy_kwh",
            ),
            "energy_by_hour": _round_for_display(
                hourly_metrics.orderBy("energy_rank"), "hour", "avg_energy_kwh"
            ),
            "correlation_by_city": _round_for_display(
                city_metrics.orderBy("city"), "city", "correlation"
            ),
        }
        run_concurrently(
            spark,
            *(
                partial(release.write, name, report, "csv")
                for name, report in reports.items()
            ),
            lambda: release.write(
                "headline", _build_headline_metrics(city_metrics, hourly_metrics)
            ),
        )
    return release
