"""Store maintenance jobs. Each rewrites only the affected date partitions and is safe to rerun if interrupted."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    min_by,
    regexp_extract,
    struct,
)

from skyledger.files import list_input_files
from skyledger.functions.times import utc_date
from skyledger.operators import merge
from skyledger.operators.flatten import current_rows
from skyledger.operators.keyed import (
    get_first_per_key,
    join_without_broadcast,
    join_null_safe,
    get_last_per_key,
)
from skyledger.operators.stage import tag_provenance
from skyledger.plans.loading import collect_observation_dates
from skyledger.schemas import (
    COORDINATE_COLUMNS,
    CURRENT,
    FACT_KEY,
    LIVE_SOURCE,
    PLACE_KEY,
    READING_COLUMNS,
)
from skyledger.scratch import materialize, workspace
from skyledger.sources.store import Store
from skyledger.sources.tables import Table

_PATHS_PER_TASK = 10_000


def backfill(store: Store, documents: DataFrame) -> DataFrame:
    """Backfill observations for known cities that were skipped because of rejected runs or the same-day filter.

    Returns counts of source, already stored and inserted observations per city and day.
    """
    store.create()
    df = merge.resolve_city(
        current_rows(documents).filter(isnotnull("ts")), store.cities.read()
    )
    df = tag_provenance(df, LIVE_SOURCE, CURRENT).select(
        *FACT_KEY, *READING_COLUMNS, "doc_id", "fetched_at"
    )
    candidates = materialize(get_first_per_key(df, FACT_KEY, ["doc_id"]))
    dates = collect_observation_dates(candidates)
    max_id = store.last_fact_id()
    store.append_facts(
        merge.build_fact_rows(
            merge.filter_new_observations(candidates, store.facts.read(dates)), max_id
        )
    )

    inserted = (
        store.facts.read(dates).filter(col("id") > max_id).select("city_id", "ts", "id")
    )
    is_inserted = isnotnull("id")
    return (
        join_without_broadcast(candidates, inserted, ["city_id", "ts"], "left")
        .groupBy("city_id", utc_date("ts").alias("obs_date"))
        .agg(
            count("*").alias("on_file"),
            count_if(~is_inserted).alias("already_stored"),
            count_if(is_inserted).alias("added"),
            count_if(is_inserted & (utc_date("fetched_at") != utc_date("ts"))).alias(
                "added_off_day"
            ),
        )
    )


def deduplicate_cities(store: Store) -> DataFrame:
    """Merge duplicate cities, keeping the lowest `city_id` and the coordinates of the highest.

    Facts are remapped first so that they never reference a deleted city. Facts that then share a key
    are deduplicated, keeping the lowest id. Returns a change summary for each duplicated place.
    """
    store.create()
    cities = store.cities.read()
    places = cities.groupBy(*PLACE_KEY).agg(
        F.min("city_id").alias("kept_id"),
        max_by(struct(*COORDINATE_COLUMNS), "city_id").alias("newest"),
        (count("*") - 1).alias("removed_cities"),
    )
    city_id_mapping = materialize(
        join_null_safe(cities, places.filter("removed_cities > 0"), PLACE_KEY).select(
            "city_id", "kept_id", "removed_cities"
        )
    )
    merge_plan = materialize(
        store.facts.read()
        .join(city_id_mapping, "city_id")
        .groupBy("kept_id", "ts", "source", "kind")
        .agg(
            F.min("id").alias("id"),
            (min_by("city_id", "id") != col("kept_id")).alias("moved"),
            (count("*") - 1).alias("removed"),
        )
    )
    affected_dates = collect_observation_dates(
        merge_plan.filter("moved OR removed > 0")
    )
    if affected_dates:
        facts = store.facts.read(affected_dates)
        unchanged = facts.join(city_id_mapping, "city_id", "left_anti")
        deduplicated = facts.drop("city_id").join(
            merge_plan.select("id", col("kept_id").alias("city_id")), "id"
        )
        store.rewrite_facts(unchanged.unionByName(deduplicated), affected_dates)
    store.cities.replace(
        places.select(col("kept_id").alias("city_id"), *PLACE_KEY, "newest.*")
    )

    canonical_cities = city_id_mapping.filter("city_id = kept_id").select(
        "city_id", "removed_cities"
    )
    fact_counts = (
        store.facts.read().groupBy("city_id").agg(count("*").alias("kept_facts"))
    )
    change_counts = merge_plan.groupBy(col("kept_id").alias("city_id")).agg(
        count_if("moved").alias("moved_facts"), F.sum("removed").alias("removed_facts")
    )
    merged_cities = (
        store.cities.read()
        .join(canonical_cities, "city_id")
        .join(fact_counts, "city_id", "left")
    )
    return merged_cities.join(change_counts, "city_id", "left").fillna(
        0, ["kept_facts", "moved_facts", "removed_facts"]
    )


def get_partition_stats(store: Store, dates: Sequence[date] | None = None) -> DataFrame:
    """Count rows (`facts`), non-empty files (`files`) and all files (`listed_files`) per `obs_date` partition.

    `listed_files` comes from the file listing, so selecting only that count avoids scanning the facts.
    """
    facts = store.facts.read(dates)
    partition_date = regexp_extract("file_path", "/obs_date=([^/]+)/[^/]+$", 1).alias(
        "obs_date"
    )
    listing_stats = (
        list_input_files(facts, _PATHS_PER_TASK)
        .groupBy(partition_date)
        .agg(count("*").alias("listed_files"))
    )
    file_row_counts = facts.groupBy("_metadata.file_path").count()
    scan_stats = file_row_counts.groupBy(partition_date).agg(
        F.sum("count").alias("facts"), count("*").alias("files")
    )
    stats = listing_stats.join(scan_stats, "obs_date", "left").fillna(
        0, ["facts", "files"]
    )
    return stats.select(
        col("obs_date").try_cast("date"), "facts", "files", "listed_files"
    )


def compact(
    store: Store, dates: Sequence[date] | None = None, rows_per_file: int = 2_000_000
) -> list[date]:
    """Compact the small files left by repeated loads in the given date partitions (default: all).

    The data is unchanged. Partitions with no more files than their row count requires are skipped.
    Returns the dates that were compacted.
    """
    fragmented = get_partition_stats(store.create(), dates).filter(
        col("files") > ceil(col("facts") / rows_per_file)
    )
    row_counts = fragmented.select("obs_date", col("facts").alias("count")).toArrow()
    dates_to_compact = sorted(row_counts["obs_date"].to_pylist())
    if dates_to_compact:
        # Safe to broadcast: one row per date, regardless of the fact table's size.
        partition_sizes = broadcast(store.spark.createDataFrame(row_counts))
        table = replace(
            store.facts, rows_per_file=rows_per_file, partition_sizes=partition_sizes
        )
        table.replace_partitions(store.facts.read(dates_to_compact))
    return dates_to_compact


def expire(store: Store, cutoff_date: date) -> Table:
    """Move facts dated before `cutoff_date` (UTC) to the store's archive table, and return that table.

    The latest fact per city and kind is retained regardless of age. Facts are archived before they
    are deleted from the fact table, and are never archived twice.
    """
    store.create()
    archive = replace(store.facts, name=f"{store.facts.name}_archive").create()
    facts = store.facts.read()
    series_key = ["city_id", "kind"]
    old_facts = facts.filter(col("obs_date") < cutoff_date)
    with workspace(store.spark) as materializer:
        latest_old_facts = get_last_per_key(
            old_facts.select(*series_key, "ts", "id"), series_key, ["ts", "id"]
        )
        active_series = (
            facts.filter(col("obs_date") >= cutoff_date).select(*series_key).distinct()
        )
        retained_ids = materializer(
            join_null_safe(
                latest_old_facts, active_series, series_key, "left_anti"
            ).select("id")
        )
        expired = old_facts.join(retained_ids, "id", "left_anti")
        dates = collect_observation_dates(expired)
        if dates:
            archive.append(expired.join(archive.read(dates), "id", "left_anti"))
            store.rewrite_facts(
                old_facts.filter(col("obs_date").isin(dates)).join(
                    retained_ids, "id", "left_semi"
                ),
                dates,
            )
    return archive
