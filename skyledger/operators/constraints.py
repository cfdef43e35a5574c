"""Checks for the store's key and data integrity constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.times import timestamp_to_epoch
from skyledger.operators.keyed import join_null_safe, has_multiple_values
from skyledger.schemas import CURRENT, FACT_KEY, FORECAST, PLACE_KEY

# Non-nullable columns, with the table's primary key first.
REQUIRED_CITY_COLUMNS = ["city_id", "name"]
REQUIRED_FACT_COLUMNS = ["id", "ts", "kind", "payload"]


class ConstraintViolation(ValueError):
    """Raised when rows violate a key constraint or lack a required value."""


def count_key_violations(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Count the `violations` per `rule_name`: nulls in required columns and duplicate ids."""
    counts_per_id = df.groupBy(required_columns[0]).agg(
        *(count_if(isnull(name)).alias(f"null_{name}") for name in required_columns),
        greatest(count(required_columns[0]) - 1, lit(0)).alias(
            f"repeated_{required_columns[0]}"
        ),
    )
    rules = counts_per_id.columns[1:]
    totals = counts_per_id.agg(
        *(coalesce(F.sum(rule), lit(0)).alias(rule) for rule in rules)
    )
    return totals.unpivot([], rules, "rule_name", "violations")


def validate_import(
    df: DataFrame, table_name: str, required_columns: Sequence[str]
) -> None:
    """Raise `ConstraintViolation` if there are duplicate ids or nulls in required columns."""
    violations = dict(
        count_key_violations(df, required_columns)
        .filter(col("violations") > 0)
        .collect()
    )
    if violations:
        raise ConstraintViolation(
            f"rows for {table_name} break its constraints: {violations}"
        )


def has_coordinate_conflict() -> Column:
    """Return an aggregate expression that checks whether a named place's rows have conflicting coordinates."""
    return isnotnull("name") & (has_multiple_values("lat") | has_multiple_values("lon"))


def find_rejected_batches(staging_df: DataFrame) -> DataFrame:
    """Return the `batch` and `reason` of every batch with a `fault` or conflicting coordinates for a place."""
    reason = coalesce(
        F.min("fault"), when(has_coordinate_conflict(), "conflicting_coordinates")
    )
    per_place = staging_df.groupBy("batch", *PLACE_KEY).agg(reason.alias("reason"))
    return (
        per_place.filter(isnotnull("reason"))
        .groupBy("batch")
        .agg(F.min("reason").alias("reason"))
    )


def audit_constraints(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row (`table_name`, `row_id`, `rule_name`) for each rule that a stored row violates."""
    city_lookup = cities.select("city_id", lit(True).alias("has_city"))
    fact_rules = {
        "no_city": isnull("has_city"),
        "unknown_kind": ~col("kind").isin(CURRENT, FORECAST),
        "dt_mismatch": ~col("payload.dt").eqNullSafe(timestamp_to_epoch("ts")),
    }
    city_violations = _find_rule_violations(
        cities, "city_id", {"bad_coordinates": ~has_valid_coordinates()}
    ).union(_find_duplicate_keys(cities, "city_id", PLACE_KEY, "repeated_place"))
    fact_violations = _find_rule_violations(
        facts.join(city_lookup, "city_id", "left"), "id", fact_rules
    ).union(_find_duplicate_keys(facts, "id", FACT_KEY, "repeated_fact"))
    return city_violations.select(lit("cities").alias("table_name"), "*").union(
        fact_violations.select(lit("weather_raw").alias("table_name"), "*")
    )


def count_violations(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the `violations` per `table_name` and `rule_name`, omitting rules that have none."""
    counts = (
        audit_constraints(cities, facts)
        .groupBy("table_name", "rule_name")
        .agg(count("*").alias("violations"))
    )
    for table_name, df, required_columns in [
        ("cities", cities, REQUIRED_CITY_COLUMNS),
        ("weather_raw", facts, REQUIRED_FACT_COLUMNS),
    ]:
        counts = counts.union(
            count_key_violations(df, required_columns).select(lit(table_name), "*")
        )
    return counts.filter(col("violations") > 0)


def _find_rule_violations(
    df: DataFrame, id_column: str, rules: Mapping[str, Column]
) -> DataFrame:
    violated_rules = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.select(
        col(id_column).alias("row_id"), explode(violated_rules).alias("rule_name")
    ).dropna()


def _find_duplicate_keys(
    df: DataFrame, id_column: str, keys: Sequence[str], rule_name: str
) -> DataFrame:
    row_keys = df.select(col(id_column).alias("row_id"), *keys)
    key_counts = row_keys.groupBy(*keys).agg(
        F.min("row_id").alias("first_id"), count("*").alias("copies")
    )
    duplicates = join_null_safe(row_keys, key_counts.filter("copies > 1"), keys).filter(
        "row_id > first_id"
    )
    return duplicates.select("row_id", lit(rule_name).alias("rule_name"))
