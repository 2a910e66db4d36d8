"""Star schema of hourly facts with city and time dimensions."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from obsforge.functions.text import city_key
from obsforge.functions.times import calendar_fields
from obsforge.operators.constraints import primary_key, require_no_rows, require_rules
from obsforge.operators.joins import join_many_to_one
from obsforge.runtime import run_concurrently, fits_broadcast, spread, stage
from obsforge.schema import COORDINATES, IDS, READING_COLUMNS

OBSERVATION_COLUMNS = ("source_row", *READING_COLUMNS)


@dataclass(frozen=True, eq=False)
class StoredStarSchema:
    """The fact table and its dimensions.

    Facts that match both a city and a time slot are observations; the rest are orphans.
    """

    facts: DataFrame
    cities: DataFrame
    time_slots: DataFrame

    def spread(self) -> StoredStarSchema:
        """Return a copy with facts partitioned for compute-heavy jobs; see `runtime.spread`."""
        return replace(self, facts=spread(self.facts, self.facts, "source_row"))

    def city_attributes(self, *columns: str) -> DataFrame:
        """Select city_id, city and `columns` from the cities, deriving `city_key` if requested."""
        cities = self.cities
        if "city_key" in columns:
            cities = cities.withColumn("city_key", city_key(col("city")))
        return cities.select("city_id", "city", *columns)

    def timed_facts(self, *fields: str) -> DataFrame:
        """Inner join facts to time slots, adding observation_time and the given calendar fields.

        Reports aggregate these by city_id first and join the cities to the much smaller result.
        """
        time_df = self.time_slots.select("time_id", "observation_time")
        time_df = time_df.withColumns(calendar_fields(*fields))
        return join_many_to_one(self.facts, time_df, ["time_id"], "source_row", "inner")

    def located_facts(self, *city_columns: str) -> DataFrame:
        """Inner join `timed_facts` to cities, adding the city name and `city_columns`."""
        cities = self.city_attributes(*city_columns)
        key_counts = self.facts.groupBy("city_id").count()
        timed_df = self.timed_facts()
        return join_many_to_one(
            timed_df, cities, ["city_id"], "source_row", "inner", key_counts
        )

    def observations(self, *city_columns: str) -> DataFrame:
        """Return facts denormalized with their time, city name, coordinates and `city_columns`."""
        denormalized_df = self.located_facts(*COORDINATES, *city_columns)
        return denormalized_df.select(*OBSERVATION_COLUMNS, *city_columns)

    def base(self) -> DataFrame:
        """Return `observations` with city_key, for jobs that read them several times.

        Unless both dimensions can be broadcast, the result is staged to avoid repeating shuffles.
        """
        df = self.spread().observations("city_key")
        can_broadcast = fits_broadcast(self.cities) and fits_broadcast(self.time_slots)
        return df if can_broadcast else stage(df, "observations")

    def orphans(self) -> DataFrame:
        """Return facts missing a dimension row, flagged with `lacks_city` and `lacks_time`."""
        facts = self.facts
        for key, dimension, flag in zip(
            IDS, (self.cities, self.time_slots), ("lacks_city", "lacks_time")
        ):
            dimension_keys = dimension.select(key, lit(False).alias(flag))
            key_counts = self.facts.groupBy(key).count()
            facts = join_many_to_one(
                facts, dimension_keys, [key], "source_row", key_counts=key_counts
            )
            facts = facts.fillna(True, flag)
        return facts.filter("lacks_city OR lacks_time").select(
            *self.facts.columns, "lacks_city", "lacks_time"
        )

    def require_no_orphans(self) -> None:
        require_no_rows(
            self.orphans().select("source_row", *IDS), "Facts lack their city or time"
        )

    def require_dimension_keys(self) -> dict[str, int]:
        """Validate each dimension's primary key and return the row counts.

        Raises on a null or duplicate key, which would drop or duplicate facts in a join.
        """
        city_count, time_slot_count = run_concurrently(
            self.cities.sparkSession,
            partial(require_rules, self.cities, primary_key("city_id"), "cities"),
            partial(
                require_rules, self.time_slots, primary_key("time_id"), "time_slots"
            ),
        )
        return {"cities": city_count, "time_slots": time_slot_count}
