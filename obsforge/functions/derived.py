"""Values derived from weather, solar and calendar columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, substring, when

from obsforge.functions.numeric import excess, keyed_normal
from obsforge.functions.parsing import null_if_out_of_range
from obsforge.schema import RANGES, READING_KEY

MEGAJOULES_PER_KWH = 3.6
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Synthetic load model parameters: morning and evening peak multipliers (hours inclusive), the
# minimum-demand temperature, the relative load increase per degree of deviation from it and per
# millimetre of rain, and the standard deviation of the noise factor.
PEAK_FACTORS = {(7, 9): 1.15, (18, 21): 1.25}
COMFORT_TEMPERATURE_C = 22
LOAD_PER_DEGREE = 0.015
LOAD_PER_RAIN_MM = 0.005
NOISE_DEVIATION = 0.05


def valid_measure(name: str) -> Column:
    """Return the named numeric column with physically impossible values set to null."""
    return null_if_out_of_range(col(name), *RANGES[name])


def expected_energy() -> Column:
    """Compute modelled energy in kWh from base load, local hour, temperature and precipitation."""
    hour = F.hour("observation_time")
    peak_factors = (
        when(hour.between(*hours), factor) for hours, factor in PEAK_FACTORS.items()
    )
    temperature_deviation = F.abs(col("temperature_c") - COMFORT_TEMPERATURE_C)
    return (
        col("base_load_kwh")
        * coalesce(*peak_factors, lit(1.0))
        * (1 + LOAD_PER_DEGREE * temperature_deviation)
        * (1 + LOAD_PER_RAIN_MM * coalesce("precipitation_mm", lit(0.0)))
    )


def noisy_energy(expected: Column, seed: int) -> Column:
    """Apply deterministic noise, keyed by city and time, to `expected` and round to 2 decimals."""
    return F.round(
        expected * (1 + NOISE_DEVIATION * keyed_normal(seed, *READING_KEY)), 2
    )


def solar_units() -> dict[str, Column]:
    """Convert daily solar measures to kWh and hours."""
    return {
        "radiation_kwh_m2_day": col("shortwave_radiation_sum_mj_m2")
        / MEGAJOULES_PER_KWH,
        "daylight_hours": col("daylight_seconds") / SECONDS_PER_HOUR,
        "sunshine_hours": col("sunshine_seconds") / SECONDS_PER_HOUR,
    }


def is_impossible_solar_day() -> Column:
    """Flag negative values, sunshine > daylight, or daylight > 24 hours. Nulls are not flagged."""
    return expr(
        "(least(shortwave_radiation_sum_mj_m2, daylight_seconds, sunshine_seconds) < 0"
        f" OR sunshine_seconds > daylight_seconds OR daylight_seconds > {SECONDS_PER_DAY}) IS TRUE"
    )


def has_consistent_codes() -> Column:
    """Check that the municipality code has five digits, the first two being the department code."""
    code = col("municipality_code")
    is_valid = code.rlike(r"\A[0-9]{5}\z") & (
        substring(code, 1, 2) == col("department_code")
    )
    return is_valid.eqNullSafe(True)


def reference_degrees() -> dict[str, Column]:
    """Compute degrees above and below the city's reference temperature; one of the two is 0."""
    temperature = col("temperature_c")
    reference = col("reference_temperature_c")
    return {
        "degrees_above_reference_c": excess(temperature, reference),
        "degrees_below_reference_c": excess(reference, temperature),
    }


def is_business_day() -> Column:
    """Return false for holidays and weekends; otherwise true, or null if either flag is null."""
    return expr("NOT (is_holiday OR is_weekend)")
