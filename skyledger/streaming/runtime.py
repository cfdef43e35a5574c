"""Shared streaming components: the file source, trigger setup and a Parquet upsert sink.

Each job takes a stream of responses and a folder. It stores its checkpoint and tables there, and
resumes from the checkpoint when restarted with the same folder.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from skyledger import files
from skyledger.functions.times import utc_date
from skyledger.operators.keyed import join_null_safe, get_last_per_key
from skyledger.schemas import RESPONSES_SCHEMA
from skyledger.scratch import Materializer, materialize_with_metrics
from skyledger.sources.tables import Table


def read_response_stream(
    spark: SparkSession, input_dir: str, max_bytes_per_batch: int = 1 << 36
) -> DataFrame:
    """Stream responses from Parquet files anywhere under `input_dir`. A backlog is split across batches."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes_per_batch
    )
    return reader.parquet(input_dir)


def with_optional_watermark(
    df: DataFrame, ts_column: str, horizon: str | None
) -> DataFrame:
    """Apply a watermark if `horizon` is set. Otherwise, all late rows are accepted and state never expires.

    With a horizon such as '30 days', state is evicted and rows are dropped once `ts_column` falls that far
    behind the latest event time. Forecasts extend five days ahead, so their horizon must allow for that.
    """
    return df.withWatermark(ts_column, horizon) if horizon else df


def start_update_stream(
    df: DataFrame,
    folder: str,
    interval: str | None,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start an update-mode query that passes each batch's new or changed rows to `process_batch`.

    The query triggers every `interval`, such as '1 minute'. Without one, it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = df.writeStream.option("checkpointLocation", f"{folder}/progress").trigger(
        **trigger
    )
    return writer.outputMode("update").foreachBatch(process_batch).start()


def materialize_batch_with_history(
    batch_df: DataFrame,
    ts_column: str,
    history_table: Table,
    batch_id: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized batch and the rows in its time range that earlier batches wrote to `history_table`.

    The table must have a `batch_no` and be partitioned by the UTC date of `ts_column`, so other dates are never listed.
    """
    distinct_dates = collect_set(utc_date(ts_column)).alias("days")
    ts_micros = unix_micros(ts_column)
    incoming_df, metrics = materialize_with_metrics(
        materialize,
        batch_df,
        distinct_dates,
        F.min(ts_micros).alias("first"),
        F.max(ts_micros).alias("last"),
    )
    time_range = (
        timestamp_micros(lit(metrics[bound]).cast("long"))
        for bound in ("first", "last")
    )
    return incoming_df, history_table.read(metrics["days"]).filter(
        col(ts_column).between(*time_range) & (col("batch_no") < batch_id)
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, updated by streaming micro-batches.

    Each batch writes only its changed rows to its own partition, and reads return the latest row
    per key. A retried batch overwrites its own partition, so writes are idempotent. Every
    `full_every`-th batch writes a full snapshot, which supersedes all earlier partitions.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    full_every: int = 32

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.full_every == 0:
            versioned_df = updates_df.withColumn("batch_no", lit(batch_id))
            updates_df = self._newest(
                self._versions(batch_id).unionByName(versioned_df)
            )
        writer = updates_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._partition(batch_id), mode="overwrite")

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows a batch wrote: its changed rows, or all rows if it wrote a full snapshot."""
        return self.spark.read.parquet(self._partition(batch_id))

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the table as of the last committed batch, or just before `before_batch`, which must be positive."""
        return self._newest(
            self._versions(
                self._complete_batches() if before_batch is None else before_batch
            )
        )

    def look_up(self, keys_df: DataFrame, before_batch: int) -> DataFrame:
        """Like `read`, but return only rows matching `keys_df`, which has some or all of the key columns."""
        versions = self._versions(before_batch)
        return self._newest(
            join_null_safe(versions, keys_df.distinct(), keys_df.columns, "left_semi")
        )

    def _partition(self, batch_id: int) -> str:
        return f"{self.path}/batch_no={batch_id}"

    def _complete_batches(self) -> int:
        suffixes = (
            name.removeprefix("batch_no=")
            for name in files.list_directory(self.spark, self.path)
        )
        last_batch_id = max(
            (int(suffix) for suffix in suffixes if suffix.isdigit()), default=0
        )
        return last_batch_id + files.exists(
            self.spark, f"{self._partition(last_batch_id)}/_SUCCESS"
        )

    def _versions(self, before_batch: int) -> DataFrame:
        if not before_batch:
            raise LookupError(f"no batch has been written to {self.path} yet")
        snapshot_batch_id = (before_batch - 1) // self.full_every * self.full_every
        partition_paths = map(self._partition, range(snapshot_batch_id, before_batch))
        return self.spark.read.option("basePath", self.path).parquet(*partition_paths)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return get_last_per_key(versions, self.key, ["batch_no"]).drop("batch_no")
