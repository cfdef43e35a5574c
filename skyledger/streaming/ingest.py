"""Streaming ingestion of current-weather responses into the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators import merge, stage
from skyledger.operators.flatten import deduplicate_document_rows
from skyledger.operators.keyed import join_null_safe, join_skewed
from skyledger.plans.loading import stage_rows, write_cities, write_facts
from skyledger.schemas import PLACE_KEY
from skyledger.scratch import workspace
from skyledger.sources.store import Store
from skyledger.streaming.runtime import UpsertTable, start_update_stream


def dead_letter_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the dead-letter table, which stores invalid responses unmodified."""
    return UpsertTable(spark, f"{folder}/broken", ["doc_id"])


def start_loading(
    answers: DataFrame,
    store: Store,
    folder: str,
    zone: str = "UTC",
    interval: str | None = None,
) -> StreamingQuery:
    """Load responses as they arrive, accepting or rejecting each one independently of its run.

    Facts are deduplicated against the fact table, so replays are idempotent. The response that supplied
    each place's coordinates is tracked, so a replay cannot overwrite them with stale values.
    """
    store.create()
    dead_letter_sink = dead_letter_table(store.spark, folder)
    coordinate_versions = UpsertTable(store.spark, f"{folder}/positions", PLACE_KEY)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(store.spark) as materialize:
            staged = stage_rows(
                store, stage.from_current(batch_df, "doc_id", zone), materialize
            )
            invalid_ids = staged.rows.filter(isnotnull("fault")).select(
                col("batch").alias("doc_id")
            )
            dead_letter_sink.upsert(
                deduplicate_document_rows(
                    join_skewed(batch_df, invalid_ids.distinct(), ["doc_id"])
                ),
                batch_id,
            )

            valid_df = stage.drop_unnamed_rows(staged.rows.filter(isnull("fault")))
            latest_coordinates, is_newer = merge.get_latest_coordinates(valid_df), lit(
                True
            )
            if batch_id:
                stored_versions = coordinate_versions.look_up(
                    valid_df.select(*PLACE_KEY), batch_id
                )
                stored_versions = stored_versions.select(
                    *PLACE_KEY, col("batch").alias("known")
                )
                latest_coordinates = materialize(
                    join_null_safe(
                        latest_coordinates, stored_versions, PLACE_KEY, "left"
                    )
                )
                is_newer = isnull("known") | (col("batch") > col("known"))
            coordinate_versions.upsert(
                latest_coordinates.filter(is_newer).select(*PLACE_KEY, "batch"),
                batch_id,
            )
            cities = write_cities(
                store,
                latest_coordinates,
                materialize,
                staged.city_parts,
                may_move=is_newer,
            )
            write_facts(store, valid_df, cities, staged.extent)

    return start_update_stream(answers, folder, interval, load_batch)
