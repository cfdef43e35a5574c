"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from skyledger import files

Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage and return its path."""
    return files.create_unique_directory(spark, get_scratch_root(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and read them back from Parquet, truncating their lineage.

    The files are not deleted, because the result is read lazily. A job that finishes its work before
    it returns should use `workspace` instead.
    """
    return _write_and_read(
        rows.sparkSession, create_scratch_folder(rows.sparkSession), rows
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose files are deleted when the context exits."""
    with files.working_folder(spark, get_scratch_root(spark)) as folder:
        yield partial(_write_and_read, spark, folder)


def materialize_with_metrics(
    materializer: Materializer, rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict]:
    """Return `materializer(rows)` and the values of the named aggregates, which are computed during the write."""
    observation = Observation()
    return materializer(rows.observe(observation, *aggregates)), observation.get


def _write_and_read(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
