"""Replay recorded responses through a streaming job to rebuild its tables or test it."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from skyledger import files
from skyledger.schemas import RESPONSES_SCHEMA
from skyledger.scratch import create_scratch_folder
from skyledger.streaming.runtime import read_response_stream


def replay(
    start_query: Callable[..., StreamingQuery],
    *recordings: DataFrame,
    num_batches: int = 3,
) -> None:
    """Feed recordings to a job in `doc_id` order, split into `num_batches` batches of similar size.

    `start_query` takes one stream per recording. The query stops after each batch and is restarted
    for the next, so all state is restored from its checkpoint and stored tables.
    """
    spark = recordings[0].sparkSession
    folders = [_split_recording(recording, num_batches) for recording in recordings]
    partition_counts = (
        spark.read.schema(RESPONSES_SCHEMA)
        .parquet(f"{folder}/held")
        .rdd.getNumPartitions()
        for folder in folders
    )
    session = _create_streaming_session(
        spark, max(spark.sparkContext.defaultParallelism, *partition_counts)
    )
    streams = [read_response_stream(session, f"{folder}/inbox") for folder in folders]
    for batch_index in range(num_batches):
        for folder, recording in zip(folders, recordings):
            staged_path = f"{folder}/held/delivery={batch_index}"
            input_path = f"{folder}/inbox/{batch_index}"
            if files.exists(spark, staged_path):
                files.move_path(spark, staged_path, input_path)
            else:
                recording.limit(0).write.parquet(input_path)
        start_query(*streams).awaitTermination()


def _create_streaming_session(spark: SparkSession, max_partitions: int) -> SparkSession:
    """Create a session with the configuration of `spark`, capping shuffle partitions at `max_partitions`.

    A stream's state partition count is fixed at startup, and every batch commits each partition, even if empty.
    """
    session = spark.newSession()
    partitions_key = "spark.sql.shuffle.partitions"
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(name, value)
        except AnalysisException as exc:
            # Attaching to a running session can leave cluster-level configs in it, which cannot be set per session.
            if exc.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    session.conf.set(
        partitions_key, min(int(spark.conf.get(partitions_key)), max_partitions)
    )
    return session


def _split_recording(recording: DataFrame, num_batches: int) -> str:
    folder = create_scratch_folder(recording.sparkSession)
    files.create_directory(recording.sparkSession, f"{folder}/inbox")
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    upper_bounds = (
        recording.agg(percentile_approx("doc_id", quantiles, 1000)).first()[0] or []
    )
    batch_index = sum(
        ((col("doc_id") > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    recording.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        f"{folder}/held"
    )
    return folder
