"""Energy and weather reports, plus energy and climate models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsforge.plans import analysis, energy_models
from obsforge.plans.climates import run_climate_clustering
from obsforge.sources.warehouse import Warehouse


def publish_analysis_reports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the four standard reports as CSV and return the headline metrics."""
    return analysis.run_reports(Warehouse(spark, tables).star(), output)["headline"]


def city_energy_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rank cities by total energy, with their mean temperature and observation period."""
    return analysis.city_energy_ranking(Warehouse(spark, tables).star())


def hourly_energy_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return mean energy by hour of day, flagging the top five hours."""
    return analysis.hourly_profile(Warehouse(spark, tables).star())


def city_month_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return mean temperature and total energy by city and month."""
    return analysis.city_months(Warehouse(spark, tables).star())


def temperature_energy_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation between temperature and energy for each city."""
    return analysis.city_correlations(Warehouse(spark, tables).star())


def annual_solar_radiation(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate solar radiation by city and year, counting each observed day once."""
    warehouse = Warehouse(spark, tables)
    return analysis.annual_radiation(warehouse.star(), warehouse.lookup("solar"))


def business_day_load_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate energy by city, day type (business day, weekend or holiday) and period of day."""
    warehouse = Warehouse(spark, tables)
    return analysis.load_by_day_type(warehouse.star(), warehouse.lookup("calendar"))


def degree_hours_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """Compute degree hours above and below the reference temperature by department and month."""
    warehouse = Warehouse(spark, tables)
    lookups = warehouse.lookups(("municipalities", "thermal"))
    return analysis.department_degree_hours(warehouse.star(), *lookups)


def daily_weather_solar_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate weather and energy by city and day, and join the daily solar values."""
    warehouse = Warehouse(spark, tables)
    return analysis.daily_weather(warehouse.star(), warehouse.lookup("solar"))


def holiday_energy_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each holiday's energy with a baseline of comparable business-day hours."""
    warehouse = Warehouse(spark, tables)
    return analysis.holiday_effect(warehouse.star(), warehouse.lookup("calendar"))


def elevation_band_climate(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate weather and energy by elevation band and month."""
    warehouse = Warehouse(spark, tables)
    return analysis.elevation_bands(warehouse.star(), warehouse.lookup("geography"))


def peak_hours_per_city(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five hours by energy for each city and year."""
    warehouse = Warehouse(spark, tables)
    return analysis.peak_hours(warehouse.star(), warehouse.lookup("calendar"))


def predict_hourly_energy(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train and publish an hourly energy model; return its predictions for the test period."""
    warehouse = Warehouse(spark, tables)
    lookups = warehouse.lookups(("calendar", "thermal"))
    release = energy_models.run_energy_prediction(warehouse.star(), *lookups, output)
    return release["predictions"].drop("city_mean_kwh")


def forecast_day_ahead_energy(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train and publish a day-ahead energy model; return its forecasts for the test period."""
    warehouse = Warehouse(spark, tables)
    star = warehouse.star()
    calendar = warehouse.lookup("calendar")
    return energy_models.run_day_ahead_forecast(star, calendar, output)["forecasts"]


def fit_temperature_response(spark: SparkSession, tables: str) -> DataFrame:
    """Fit each city's energy increase per degree of deviation from its reference temperature."""
    warehouse = Warehouse(spark, tables)
    return energy_models.temperature_response(
        warehouse.star(), warehouse.lookup("thermal")
    )


def cluster_city_climates(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cluster cities by mean weather, publish the clusters and return each city's assignment."""
    return run_climate_clustering(Warehouse(spark, tables).star(), output)[
        "city_clusters"
    ]
