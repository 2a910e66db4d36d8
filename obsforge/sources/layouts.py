"""Schemas, keys, file formats and sources of the six lookup tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from obsforge.functions.text import city_key
from obsforge.functions.times import day_period
from obsforge.operators.constraints import Tables, require_columns
from obsforge.operators.lookups import Lookup
from obsforge.schema import TABLE_COLUMNS


@dataclass(frozen=True)
class Layout:
    """A lookup table definition. `service` names its archived API source, if it has one."""

    name: str
    table: str
    file_format: str
    key: tuple[str, ...]
    service: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        return TABLE_COLUMNS[self.table]

    @property
    def payload(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name not in self.key)

    @property
    def join_keys(self) -> tuple[str, ...]:
        """The join key columns, with `city` replaced by the normalized `city_key`."""
        return tuple("city_key" if name == "city" else name for name in self.key)

    def as_workbook(self) -> Layout:
        """Return a copy of this layout with the file format set to XLSX."""
        return replace(self, file_format="XLSX")

    def with_join_keys(self, records: DataFrame) -> DataFrame:
        """Add `city_key` if the key includes `city`. Blank city names get a null key."""
        if "city" not in self.key:
            return records
        keyed_df = records.withColumn("city_key", city_key(col("city")))
        return keyed_df.withColumn("city_key", expr("nullif(city_key, '')"))

    def lookup(self, records: DataFrame) -> Lookup:
        """Check the required columns and build a `Lookup` to join to observations."""
        require_columns(records, self.columns, self.table)
        keyed_df = self.with_join_keys(records)
        return Lookup(self.name, self.table, keyed_df, self.join_keys, self.payload)


LAYOUTS = {
    layout.name: layout
    for layout in (
        Layout("geography", "geography_lookup", "JSON", ("city",), "geocoding"),
        Layout("calendar", "calendar_lookup", "CSV", ("local_date",), "holidays"),
        Layout("solar", "solar_lookup", "CSV", ("city", "local_date"), "solar"),
        Layout(
            "municipalities", "municipality_lookup", "HTML", ("city",), "municipalities"
        ),
        Layout("thermal", "thermal_lookup", "XML", ("city",)),
        Layout("hours", "hour_lookup", "TXT", ("hour",)),
    )
}
STORED_LOOKUPS = tuple(name for name in LAYOUTS if name != "hours")
LOOKUP_TABLES = tuple(LAYOUTS[name].table for name in STORED_LOOKUPS)

# The id of the HTML table that holds the records in a municipalities page.
HTML_TABLE_ID = "divipola"


def build_hour_bands(spark: SparkSession) -> DataFrame:
    """Map each of the 24 hours to its day period."""
    hour = col("id")
    return spark.range(0, 24, 1, 1).select(
        hour.alias("hour"), day_period(hour).alias("day_period")
    )


def load_stored_lookup(spark: SparkSession, tables: Tables, name: str) -> Lookup:
    """Load the named lookup from its table. Hour bands are generated rather than stored."""
    layout = LAYOUTS[name]
    return layout.lookup(
        tables[layout.table] if name in STORED_LOOKUPS else build_hour_bands(spark)
    )
