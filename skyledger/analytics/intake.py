"""Ingestion audits for API responses, staged batches and CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)

from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.json_shapes import json_shape, parse_shape_entries
from skyledger.functions.text import normalize_text
from skyledger.functions.times import seconds_between, utc_date
from skyledger.operators.constraints import has_coordinate_conflict
from skyledger.operators.flatten import (
    current_rows,
    flatten_current,
    deduplicate_document_rows,
    prepare_series_documents,
    extract_stage_values,
)
from skyledger.operators.keyed import get_first_per_key, join_null_safe, join_skewed
from skyledger.operators.merge import resolve_city
from skyledger.operators.observations import get_city_observations, filter_to_time_span
from skyledger.operators.sequences import (
    five_minute_bucket,
    exact_median,
    runs,
    with_preceding_aggregates,
)
from skyledger.operators.stage import nullify_empty_strings, drop_unnamed_rows
from skyledger.schemas import (
    COORDINATE_COLUMNS,
    LIVE_SOURCE,
    PLACE_KEY,
    READING_COLUMNS,
)
from skyledger.scratch import materialize
from skyledger.sources.documents import (
    union_current_and_forecasts,
    parse_series,
    request_succeeded,
)
from skyledger.sources.stage_csv import parse_records


def audit_runs(documents: DataFrame) -> DataFrame:
    """Count each run's current-weather responses by load outcome and report whether a load would accept the run."""
    rows = deduplicate_document_rows(flatten_current(documents))
    rows = rows.withColumn("name", when(col("sound"), col("name")))
    has_name = isnotnull("name")
    same_day_ts = when(has_name & (utc_date("ts") == utc_date("fetched_at")), col("ts"))
    per_place = rows.groupBy("run_id", *PLACE_KEY).agg(
        F.min("fetched_at").alias("started_at"),
        count("*").alias("documents"),
        count_if(~col("sound")).alias("broken"),
        count_if(col("sound") & ~has_name).alias("nameless"),
        count_if(has_name & same_day_ts.isNull()).alias("off_day"),
        (count(same_day_ts) - count_distinct(same_day_ts)).alias("repeated"),
        count_distinct(same_day_ts).alias("loadable"),
        has_coordinate_conflict().cast("int").alias("conflicting_places"),
    )
    count_cols = [
        "documents",
        "broken",
        "nameless",
        "off_day",
        "repeated",
        "loadable",
        "conflicting_places",
    ]
    per_run = per_place.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    rejection_reason = when(col("broken") > 0, "broken").when(
        col("conflicting_places") > 0, "conflict"
    )
    return per_run.withColumn("verdict", rejection_reason.otherwise("accepted"))


def validate_batches(stage_rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute validation counts per staged batch and report whether a daily or history load would accept it."""
    per_place = (
        nullify_empty_strings(stage_rows)
        .groupBy("batch_id", *PLACE_KEY)
        .agg(
            count("*").alias("rows"),
            count("ts").alias("timed"),
            count_distinct("ts").alias("times"),
            has_coordinate_conflict().alias("conflict"),
        )
    )
    has_name = isnotnull("name")
    per_batch = (
        resolve_city(per_place, cities, "left")
        .groupBy("batch_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(has_name, 0).otherwise(col("rows"))).alias("nameless_rows"),
            F.sum(when(has_name, col("rows") - col("timed")).otherwise(0)).alias(
                "missing_ts_rows"
            ),
            F.sum(when(has_name, col("timed") - col("times")).otherwise(0)).alias(
                "repeated_rows"
            ),
            count_if(has_name).alias("places"),
            count_if(has_name & isnull("city_id")).alias("new_places"),
            count_if("conflict").alias("conflicting_places"),
        )
    )
    daily_ok = col("conflicting_places") == 0
    return per_batch.withColumns(
        {"daily_ok": daily_ok, "history_ok": daily_ok & (col("missing_ts_rows") == 0)}
    )


def find_ignored_corrections(
    stage_rows: DataFrame, cities: DataFrame, facts: DataFrame
) -> DataFrame:
    """Find staged rows whose readings differ from the matching stored fact. A load would ignore these updates."""
    join_keys = ["city_id", "ts"]
    staged = resolve_city(nullify_empty_strings(stage_rows), cities).select(
        "row_id", *join_keys, struct(*READING_COLUMNS).alias("staged")
    )
    live_facts = filter_to_time_span(get_city_observations(facts), stage_rows).filter(
        col("source") == LIVE_SOURCE
    )
    matched_facts = join_skewed(
        live_facts, staged.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    stored = get_first_per_key(
        matched_facts.select(
            *join_keys, "id", struct(*READING_COLUMNS).alias("stored")
        ),
        join_keys,
        ["id"],
    )
    changed_fields = (
        when(~col(f"staged.{name}").eqNullSafe(col(f"stored.{name}")), name)
        for name in READING_COLUMNS
    )
    compared = join_skewed(staged, stored, join_keys).select(
        "row_id",
        col("id").alias("fact_id"),
        *join_keys,
        concat_ws(",", *changed_fields).alias("changed_fields"),
        col("stored.temp").alias("stored_temp"),
        col("staged.temp").alias("staged_temp"),
    )
    return compared.filter(col("changed_fields") != "")


def find_csv_errors(records: DataFrame) -> DataFrame:
    """Return each invalid CSV record with the failing column and the record count of the file it blocks."""
    file_counts = (
        records.filter(col("record_no") != 0)
        .groupBy("file_path")
        .agg(count("*").alias("file_records"))
    )
    invalid_records = parse_records(records).filter(isnotnull("reason"))
    return join_skewed(
        invalid_records.select("file_path", "record_no", "reason", "bad_column"),
        file_counts,
        ["file_path"],
    )


def profile_json_fields(documents: DataFrame) -> DataFrame:
    """Profile the JSON paths and types of each response `kind`, with counts and first and last seen times.

    Each body is first reduced to its shape. There are few distinct shapes, so documents are counted
    per shape before the shapes are exploded into paths.
    """
    successful_docs = documents.filter(request_succeeded(documents))
    shapes = (
        deduplicate_document_rows(
            successful_docs.select(
                "kind", "doc_id", "fetched_at", json_shape("body").alias("shape")
            )
        )
        .groupBy("kind", "shape")
        .agg(
            count("*").alias("documents"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    return (
        shapes.select(
            "kind", "documents", "first", "last", inline(parse_shape_entries("shape"))
        )
        .groupBy("kind", "json_path", "json_type")
        .agg(
            F.sum(col("count") * col("documents")).alias("occurrences"),
            F.sum("documents").alias("documents"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def summarize_health_by_list(
    current: DataFrame, forecasts: DataFrame, locations: DataFrame
) -> DataFrame:
    """Summarize requests, failures and observation age at fetch time per location list, kind and day."""
    common_cols = [
        "doc_id",
        "run_id",
        "location_id",
        "fetched_at",
        "http_status",
        "sound",
    ]
    age = when(col("sound"), seconds_between("ts", "fetched_at"))
    documents = union_current_and_forecasts(
        flatten_current(current).select(*common_cols, age.alias("age")),
        parse_series(forecasts).select(*common_cols, lit(None).alias("age")),
    )
    with_list_id = deduplicate_document_rows(documents).join(
        locations.select("location_id", "list_id"), "location_id", "left"
    )
    requests = materialize(
        with_list_id.withColumn("fetch_date", utc_date("fetched_at"))
    )
    group_keys = ["list_id", "kind", "fetch_date"]
    totals = requests.groupBy(*group_keys).agg(
        count("*").alias("requests"),
        count_distinct("run_id").alias("runs"),
        count_if(isnull("http_status")).alias("timeouts"),
        count_if(col("http_status") != 200).alias("http_errors"),
        count_if((col("http_status") == 200) & ~col("sound")).alias("bad_bodies"),
        F.max("age").alias("max_age"),
    )
    health = join_null_safe(
        totals,
        exact_median(requests, group_keys, "age", slice_width=1.0),
        group_keys,
        "left",
    )
    return health.select(
        *totals.columns[:-1], col("median").alias("median_age"), "max_age"
    )


def resolve_location_places(locations: DataFrame, documents: DataFrame) -> DataFrame:
    """Resolve each location to the place the API returns most often and report whether their names match."""
    responses = deduplicate_document_rows(drop_unnamed_rows(current_rows(documents)))
    per_place = responses.groupBy("location_id", *PLACE_KEY).agg(
        count("*").alias("votes"), F.max("doc_id").alias("last_id")
    )
    per_location = per_place.groupBy("location_id").agg(
        F.sum("votes").alias("answers"),
        count("*").alias("places"),
        F.max(struct("votes", "last_id", *PLACE_KEY)).alias("top"),
    )
    name_match = (
        when(isnull("top"), "unresolved")
        .when(col("name") == col("top.name"), "same")
        .when(normalize_text("name") == normalize_text("top.name"), "loose")
        .otherwise("different")
    )
    mapping = locations.join(per_location, "location_id", "left").select(
        "location_id",
        "answers",
        "places",
        col("top.name").alias("place_name"),
        col("top.country").alias("place_country"),
        col("top.votes").alias("place_answers"),
        name_match.alias("name_match"),
    )
    return mapping.fillna(0, ["answers", "places", "place_answers"])


def build_coordinate_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each place's coordinates, which the city table overwrites."""
    rows = deduplicate_document_rows(
        drop_unnamed_rows(current_rows(documents)).filter(
            isnotnull("lat") & isnotnull("lon")
        )
    )
    versions = materialize(
        runs(rows, PLACE_KEY, "fetched_at", COORDINATE_COLUMNS, tie_break="doc_id")
    )
    aggregates = {"earlier": (F.sum, lit(1))}
    numbered = with_preceding_aggregates(
        versions,
        PLACE_KEY,
        ["first_at", "tie_break"],
        five_minute_bucket("first_at"),
        aggregates,
    )
    return numbered.select(
        *PLACE_KEY,
        (coalesce("earlier", lit(0)) + 1).cast("int").alias("version_no"),
        *COORDINATE_COLUMNS,
        col("length").alias("documents"),
        col("first_at").alias("valid_from"),
        col("next_run.first_at").alias("valid_to"),
    )


def find_duplicate_series(documents: DataFrame) -> DataFrame:
    """Find history files that contain the same set of readings as a file for another place.

    Series are compared by a SHA-256 digest of their sorted items, so only digests are shuffled.
    """

    def serialize_item(item: Column) -> Column:
        values = extract_stage_values(item)
        # Adding zero normalizes -0.0 to 0.0, so values that compare equal serialize identically.
        numeric_cols = [
            (values[name] + 0).alias(name)
            for name in READING_COLUMNS
            if name != "description"
        ]
        row = struct(
            unix_micros(values["ts"]).alias("ts"),
            *numeric_cols,
            values["description"].alias("description"),
        )
        return when(values["ts"].isNotNull(), to_json(row))

    series = sort_array(
        array_distinct(array_compact(transform("doc.list", serialize_item)))
    )
    parsed = drop_unnamed_rows(
        prepare_series_documents(documents).filter("sound")
    ).withColumn("series", evaluate_once(series))
    digests = materialize(
        parsed.filter(size("series") > 0).select(
            "doc_id",
            *PLACE_KEY,
            sha2(array_join("series", "\n"), 256).alias("digest"),
            size("series").cast("long").alias("series_size"),
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("group_doc_id"),
        count_distinct(struct(*PLACE_KEY)).alias("group_places"),
    )
    duplicates = join_skewed(digests, groups.filter("group_places > 1"), ["digest"])
    return duplicates.select(
        "doc_id", *PLACE_KEY, "group_doc_id", "group_places", "series_size"
    )
