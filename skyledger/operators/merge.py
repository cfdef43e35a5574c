"""Merge prepared staging rows into the city and fact tables.

Loading batches sequentially amounts to last-write-wins for a place's coordinates and
first-write-wins for facts. Any number of batches can therefore be merged in one pass.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from skyledger.functions.readings import build_payload
from skyledger.functions.times import utc_date
from skyledger.operators.ids import assign_ids
from skyledger.operators.keyed import (
    get_first_per_key,
    join_null_safe,
    get_last_per_key,
)
from skyledger.schemas import COORDINATE_COLUMNS, FACT_KEY, PLACE_KEY, READING_COLUMNS


@dataclass(frozen=True)
class Extent:
    """The key bounds of a set of observations, used to prune stored facts whose keys cannot match.

    `days` has one entry per calendar day, regardless of row count. `first` and `last` are epoch microseconds.
    """

    days: list[date]
    first: int | None
    last: int | None
    sources: list[str]
    kinds: list[str]

    @staticmethod
    def aggregates(condition: Column) -> list[Column]:
        """Return one aggregate expression per field, computed over the rows that satisfy `condition`."""
        ts = when(condition, col("ts"))
        return [
            sort_array(collect_set(utc_date(ts))).alias("days"),
            F.min(unix_micros(ts)).alias("first"),
            F.max(unix_micros(ts)).alias("last"),
            collect_set(when(condition, col("source"))).alias("sources"),
            collect_set(when(condition, col("kind"))).alias("kinds"),
        ]

    @classmethod
    def of(cls, df: DataFrame) -> "Extent":
        return cls(*df.agg(*cls.aggregates(lit(True))).first())

    def narrow(self, facts: DataFrame) -> DataFrame:
        """Filter facts to this extent. The time, source and kind predicates are pushed down to the scan."""
        time_bounds = (
            timestamp_micros(lit(micros).cast("long"))
            for micros in (self.first, self.last)
        )
        obs_date = col("obs_date") if "obs_date" in facts.columns else utc_date("ts")
        in_time_range = col("ts").between(*time_bounds) & obs_date.isin(self.days)
        return facts.filter(
            in_time_range
            & col("source").isin(self.sources)
            & col("kind").isin(self.kinds)
        )


def get_canonical_city_ids(cities: DataFrame) -> DataFrame:
    """Return one `city_id` per place, using the lowest id if the place has duplicates."""
    return cities.groupBy(*PLACE_KEY).agg(F.min("city_id").alias("city_id"))


def resolve_city(df: DataFrame, cities: DataFrame, how: str = "inner") -> DataFrame:
    """Look up the `city_id` of each row's place. Null countries match each other.

    Without the join hint, Spark treats the parsed documents as the smaller side, regardless of row count, and broadcasts them.
    """
    return join_null_safe(
        df, get_canonical_city_ids(cities).hint("shuffle_hash"), PLACE_KEY, how
    )


def get_latest_coordinates(staging_df: DataFrame) -> DataFrame:
    """Return each staged place with the coordinates from its latest `batch`."""
    return get_last_per_key(
        staging_df.select(*PLACE_KEY, *COORDINATE_COLUMNS, "batch"),
        PLACE_KEY,
        ["batch"],
    )


def match_cities(cities: DataFrame, staged_places: DataFrame) -> DataFrame:
    """Add each place's `city_id` (null if unmatched) and a `moves` flag for changed coordinates, including changes to null."""
    existing_cities = get_first_per_key(
        cities.select(
            *PLACE_KEY, "city_id", struct(*COORDINATE_COLUMNS).alias("stored")
        ),
        PLACE_KEY,
        ["city_id"],
    )
    coordinates_changed = isnotnull("city_id") & ~struct(
        *COORDINATE_COLUMNS
    ).eqNullSafe(col("stored"))
    return (
        join_null_safe(staged_places, existing_cities, PLACE_KEY, "left")
        .withColumn("moves", coordinates_changed)
        .drop("stored")
    )


def deduplicate_observations(staging_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the readings of the first staged row for each city, timestamp, source and kind."""
    resolved = resolve_city(staging_df, cities).select(
        *FACT_KEY, *READING_COLUMNS, "batch", "position"
    )
    return get_first_per_key(resolved, FACT_KEY, ["batch", "position"]).drop(
        "batch", "position"
    )


def filter_new_observations(observations: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the observations whose key is not in `facts`. Existing facts take precedence, regardless of their readings."""
    # Force a sort-merge join: stored keys compress so well that Spark would otherwise broadcast millions of them.
    return observations.join(
        facts.select(*FACT_KEY).distinct().hint("merge"), FACT_KEY, "left_anti"
    )


def build_fact_rows(observations: DataFrame, after_id: int) -> DataFrame:
    """Convert observations with distinct keys into fact table rows with payloads and new ids."""
    facts = observations.select(*FACT_KEY, build_payload().alias("payload"))
    return assign_ids(facts, "id", FACT_KEY, after_id)
