"""The weather store: a city table hash-partitioned by place key, and a fact table partitioned by UTC date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger import files, schemas
from skyledger.functions.readings import extract_payload_readings
from skyledger.functions.times import utc_date
from skyledger.operators.constraints import (
    REQUIRED_CITY_COLUMNS,
    REQUIRED_FACT_COLUMNS,
    validate_import,
)
from skyledger.operators.ids import get_max_id
from skyledger.sources.tables import HashPartitionedTable, Table


def rejected_batches_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of batches rejected by jobs that write to `folder`."""
    return Table(spark, folder, "refusals", "job STRING, batch STRING, reason STRING")


class Store:
    """The weather tables under one folder. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.cities = HashPartitionedTable(
            spark, folder, "cities", schemas.CITIES_SCHEMA, key=schemas.PLACE_KEY
        )
        self.facts = Table(
            spark,
            folder,
            "weather_raw",
            schemas.FACTS_SCHEMA,
            "obs_date",
            sort_by=("city_id", "ts"),
        )
        self.refusals = rejected_batches_table(spark, folder)
        self._last_id_note = f"{folder}/_last_fact_id"

    def create(self) -> "Store":
        """Create any missing tables. Existing rows are never modified or dropped."""
        for table in (self.cities, self.facts, self.refusals):
            table.create()
        return self

    def has_facts(self) -> bool:
        return self.facts.exists() and not self.facts.read().isEmpty()

    def import_tables(
        self, cities: DataFrame | None = None, facts: DataFrame | None = None
    ) -> "Store":
        """Import rows from an existing store as is, preserving ids and duplicates.

        Nothing is written if an id is duplicated or a required value is null. Rows that are already
        stored are skipped, so an interrupted import can be rerun safely.
        """
        self.create()
        if cities is not None:
            cities = _prepare_import_rows(self.cities, cities, REQUIRED_CITY_COLUMNS)
        if facts is not None:
            facts = _prepare_import_rows(
                self.facts, _with_fact_defaults(facts), REQUIRED_FACT_COLUMNS
            )
        if cities is not None:
            self.cities.append(cities)
        if facts is not None:
            self.append_facts(facts)
        return self

    def last_fact_id(self) -> int:
        """Return the highest fact id ever assigned, including ids of deleted facts.

        A marker file caches this high-water mark to avoid a table scan. A trailing '+' means higher ids may exist.
        """
        marker = files.read_marker(self.spark, self._last_id_note) or "0+"
        last_id = int(marker.rstrip("+"))
        if marker.endswith("+") and files.list_directory(self.spark, self.facts.path):
            last_id = get_max_id(
                self.facts.read().filter(col("id") > last_id), "id", default=last_id
            )
            files.write_marker(self.spark, self._last_id_note, str(last_id))
        return last_id

    def append_facts(self, facts: DataFrame) -> None:
        """Append facts that already have ids, and update the id high-water mark."""
        last_id = self.last_fact_id()
        files.write_marker(self.spark, self._last_id_note, f"{last_id}+")
        max_appended_id = self.facts.append(
            _with_fact_defaults(facts), measuring=F.max("id")
        )
        files.write_marker(
            self.spark, self._last_id_note, str(max(last_id, max_appended_id or 0))
        )

    def rewrite_facts(self, facts: DataFrame, days: Iterable[date]) -> None:
        """Replace the partitions for `days` with `facts`. Ids of deleted facts are never reused."""
        self.last_fact_id()
        self.facts.replace_partitions(facts, days)

    def observations(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return facts with flattened readings, joined to their city's place key and coordinates."""
        facts = self.facts.read(days).select(
            "id", *schemas.FACT_KEY, "payload.dt", *extract_payload_readings()
        )
        return facts.join(self.cities.read(), "city_id")

    def register(self, database: str) -> None:
        """Register the city and fact tables in the Spark catalog. Call again to pick up later loads."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        for table in (self.cities, self.facts):
            qualified_name = f"{database}.{table.name}"
            location = table.path.replace("\\", "\\\\").replace("'", "\\'")
            partition_clause = (
                f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.stored_schema}) "
                f"USING parquet {partition_clause} LOCATION '{location}'",
                {"name": qualified_name},
            )
            if table.partition_by:
                self.spark.catalog.recoverPartitions(qualified_name)
            self.spark.catalog.refreshTable(qualified_name)


def _with_fact_defaults(facts: DataFrame) -> DataFrame:
    if "source" not in facts.columns:
        facts = facts.withColumn("source", lit(schemas.LIVE_SOURCE))
    return facts.withColumn("obs_date", utc_date("ts"))


def _prepare_import_rows(
    table: Table, df: DataFrame, required_columns: list[str]
) -> DataFrame:
    df, existing_df = table.conform(df), table.read()
    validate_import(df, table.name, required_columns)
    if existing_df.isEmpty():
        return df
    new_df = df.subtract(existing_df)
    validate_import(existing_df.unionByName(new_df), table.name, required_columns)
    return new_df
