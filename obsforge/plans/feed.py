"""Parse the raw text feed into typed values and apply row-level validation rules."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, isnull, when

from obsforge.functions import parsing
from obsforge.functions.numeric import all_not_null
from obsforge.functions.text import (
    concat_matching_names,
    plain_form,
    normalize_whitespace,
    trimmed,
)
from obsforge.functions.times import calendar_fields, to_utc
from obsforge.operators.constraints import require_columns
from obsforge.operators.duplicates import mark_shared_keys
from obsforge.operators.joins import join_many_to_one
from obsforge.operators.ordering import number_rows
from obsforge.runtime import spread, stage
from obsforge.schema import (
    IDENTITY_COLUMNS,
    IDS,
    MEASURES,
    RANGES,
    READING_COLUMNS,
    READING_KEY,
)

NUMERIC_COLUMNS = (*IDS, *RANGES)
CELL_COLUMNS = tuple(f"{name}_cell" for name in READING_COLUMNS)
# Parser output. Validated ids, coordinates and measures are derived from the `_number` columns.
PARSED_COLUMNS = (
    *READING_KEY,
    *(f"{name}_number" for name in NUMERIC_COLUMNS),
    "synthetic_energy",
)

# Rejection reasons, in the order the rules are applied.
INVALID_IDENTITY = "INVALID_IDENTITY_COORDINATE_OR_PROVENANCE"
CONFLICTING_KEY = "CONFLICTING_CITY_TIME_KEY"
INVALID_PRECIPITATION = "MISSING_OR_INVALID_PRECIPITATION"
NO_DONOR = "MISSING_METRIC_WITHOUT_GROUP_DONOR"


@cache
def cell_number(column: str, data_type: str) -> Column:
    """Convert a string or numeric column to finite numbers, with null for any other value."""
    if data_type in ("double", "bigint", "int"):
        return parsing.finite_or_null(col(column).cast("double"))
    return parsing.to_number(col(column).cast("string"))


@cache
def valid_numbers() -> dict[str, Column]:
    """Map each numeric column to an expression that validates its `<column>_number`."""
    numbers = {name: col(f"{name}_number") for name in NUMERIC_COLUMNS}
    return {name: parsing.as_id(numbers[name]) for name in IDS} | {
        name: parsing.null_if_out_of_range(numbers[name], *bounds)
        for name, bounds in RANGES.items()
    }


def _rename_raw_columns(raw: DataFrame) -> DataFrame:
    require_columns(raw, ("row_id", *READING_COLUMNS), "raw_observations")
    return raw.withColumnsRenamed(dict(zip(READING_COLUMNS, CELL_COLUMNS)))


def _with_parsed_values(df: DataFrame) -> DataFrame:
    """Add each `<column>_number`, its validated value, and the `synthetic_energy` flag."""
    types = dict(df.dtypes)
    numbers = {
        f"{c}_number": cell_number(f"{c}_cell", types[f"{c}_cell"])
        for c in NUMERIC_COLUMNS
    }
    flag = col("synthetic_energy_cell")
    if types["synthetic_energy_cell"] != "boolean":
        flag = parsing.to_flag(flag.cast("string"))
    return df.withColumns(numbers | {"synthetic_energy": flag}).withColumns(
        valid_numbers()
    )


def _with_observation_time(df: DataFrame) -> DataFrame:
    time = col("observation_time_cell")
    if dict(df.dtypes)["observation_time_cell"] != "timestamp_ntz":
        time = parsing.to_local_time(time.cast("string"))
    return df.withColumn("observation_time", time)


def _with_normalised_city(df: DataFrame) -> DataFrame:
    return df.withColumn("city", plain_form(col("city_cell")))


def registered(
    rows: DataFrame, cities: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Replace each normalised `city` with its registered name, dropping unmatched rows."""
    lookup = cities.select(plain_form(col("city")).alias("_plain"), "city")
    keyed = rows.withColumnRenamed("city", "_plain")
    return join_many_to_one(keyed, lookup, ["_plain"], spread_by, "inner").select(
        *rows.columns
    )


def count_spellings(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Count rows per `city_cell` and look up its registered `city`, normalising each value once."""
    spellings = _rename_raw_columns(raw).groupBy("city_cell").count()
    lookup = cities.select(plain_form(col("city")).alias("_plain"), "city")
    normalised = spellings.withColumn("_plain", plain_form(col("city_cell")))
    return stage(normalised.join(lookup, "_plain", "left").drop("_plain"), "spellings")


def _with_reading_key(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add the local observation time and the registered city name."""
    matched = spellings.filter("city IS NOT NULL").drop("count")
    return join_many_to_one(
        _with_observation_time(df),
        matched,
        ["city_cell"],
        "row_id",
        key_counts=spellings,
        unsorted=True,
    )


def parse_feed(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Parse each reading column to its target type, setting invalid values to null.

    `city` becomes the registered name. Raw values are kept as `<column>_cell`, and parsed numbers
    as `<column>_number` even if out of range. Columns the caller does not use are pruned without
    being read or parsed, and columns that are already typed are only validated.

    Filter the result with `dropna` on a subset that includes `city`. Spark pushes any predicate
    that does not reference the city below the parsing step, which parses those values twice.
    """
    return _with_reading_key(
        _with_parsed_values(_rename_raw_columns(raw)), count_spellings(raw, cities)
    )


def parse_feed_stream(raw: DataFrame) -> DataFrame:
    """Parse a streaming feed like `parse_feed`, but without the city join.

    `city` is only normalised. Call `registered` to resolve it to the registered name.
    """
    return _with_normalised_city(
        _with_observation_time(_with_parsed_values(_rename_raw_columns(raw)))
    )


def flag_duplicate_candidates(raw: DataFrame, spellings: DataFrame) -> DataFrame:
    """Parse like `parse_feed` and flag potential duplicates and conflicts with `may_repeat`.

    Computing the flag reads only the city and time, and filtering on it avoids parsing the
    remaining rows. `spellings` is the output of `count_spellings`.
    """
    flagged = mark_shared_keys(
        _with_reading_key(_rename_raw_columns(raw), spellings), READING_KEY, "row_id"
    )
    return _with_parsed_values(spread(flagged, raw, "row_id"))


def filter_valid_city_time(
    raw: DataFrame, cities: DataFrame, *fields: str
) -> DataFrame:
    """Return parsed rows that have a valid city and time, adding the given calendar fields."""
    return (
        parse_feed(raw, cities)
        .dropna(subset=READING_KEY)
        .withColumns(calendar_fields(*fields))
    )


def filter_valid_identity(parsed: DataFrame) -> DataFrame:
    """Keep parsed rows with valid identity columns and apply `with_comparison_columns`."""
    return with_comparison_columns(parsed.dropna(subset=IDENTITY_COLUMNS))


def extract_city_measures(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Return row_id, city and the validated measures for rows that have a valid city."""
    return (
        parse_feed(raw, cities)
        .filter("city IS NOT NULL")
        .select("row_id", "city", *MEASURES)
    )


def has_valid_identity() -> Column:
    """Return whether a parsed row's ids, time, city, coordinates and flag are all valid."""
    return all_not_null(IDENTITY_COLUMNS)


def original_cells() -> list[Column]:
    """Return a parsed row's twelve raw columns, aliased to their original names."""
    return [col(f"{name}_cell").alias(name) for name in READING_COLUMNS]


def get_comparison_columns(column: str) -> tuple[str, ...]:
    """Return the columns from `with_comparison_columns` used to compare values of `column`."""
    return (f"{column}_number", f"{column}_unread") if column in MEASURES else (column,)


# Rows that match on these columns are the same version of a reading, regardless of raw formatting.
VERSION_COLUMNS = tuple(
    c for name in READING_COLUMNS for c in get_comparison_columns(name)
)


def with_comparison_columns(parsed: DataFrame) -> DataFrame:
    """Add `<measure>_unread`, the trimmed raw text of each value that fails numeric parsing.

    Missing, unparseable and out-of-range measures are all null after validation. Comparing parsed
    numbers and unparsed text instead distinguishes, for example, a humidity of 140 from 180.
    """
    raw_text = {name: trimmed(col(f"{name}_cell").cast("string")) for name in MEASURES}
    return parsed.withColumns(
        {f"{m}_unread": when(isnull(f"{m}_number"), raw_text[m]) for m in MEASURES}
    )


def build_typed_rows(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one parsed row per raw row, with its UTC time, local date and invalid field names."""
    return parse_feed(raw, cities).select(
        "row_id",
        *READING_COLUMNS,
        to_utc("observation_time").alias("observation_time_utc"),
        col("observation_time").cast("date").alias("local_date"),
        concat_matching_names({name: isnull(name) for name in READING_COLUMNS}).alias(
            "invalid_fields"
        ),
    )


def assign_source_rows(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Assign consecutive `source_row` numbers by city, time and row_id, with invalid keys last."""
    keys = parse_feed(raw, cities).select("row_id", *READING_KEY)
    sort_order = [asc_nulls_last(name) for name in (*READING_KEY, "row_id")]
    return number_rows(keys, sort_order, "source_row")


def city_spellings(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Match each city spelling to a registered name, both by normalised name and by `city_key`.

    The feed is aggregated first, so each spelling is normalised only once.
    """
    name_lookup = cities.select(plain_form(col("city")).alias("plain"), "city")
    key_lookup = name_lookup.select(
        normalize_whitespace("plain").alias("city_key"), col("city").alias("key_city")
    )
    return (
        raw.filter("city IS NOT NULL")
        .groupBy(col("city").alias("spelling"))
        .agg(count("*").alias("row_count"))
        .withColumn("plain", plain_form(col("spelling")))
        .withColumn("city_key", normalize_whitespace("plain"))
        .join(name_lookup, "plain", "left")
        .join(key_lookup, "city_key", "left")
        .select("spelling", "city_key", "city", "key_city", "row_count")
    )
