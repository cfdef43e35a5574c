"""Utilities for any Hadoop-compatible file system that Spark can access."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from math import ceil
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_hidden_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return paths in a directory that match a glob pattern but are hidden from Spark's readers by a `_` or `.` prefix."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/[_.]*")
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return [
        status.getPath().toString()
        for status in fs.globStatus(hadoop_path, glob_filter) or []
    ]


def paths_to_dataframe(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Convert a list of paths to a DataFrame with a `file_path` column."""
    return spark.createDataFrame(pa.table({"file_path": pa.array(paths, pa.string())}))


def list_input_files(df: DataFrame, files_per_task: int) -> DataFrame:
    """Return the `file_path` of every input file, including empty ones, with at least one partition per core.

    The paths stay in the JVM: `DataFrame.inputFiles` would fetch them into Python with one Py4J call each.
    """
    spark = df.sparkSession
    scala_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(df._jdf.inputFiles())
    uris = getattr(spark._jvm, "scala.collection.JavaConverters").seqAsJavaList(
        scala_seq
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(uris.size() / files_per_task)
    )
    paths_rdd = spark._jsc.parallelize(uris, num_partitions).rdd()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, string_encoder).toDF(), spark
    ).toDF("file_path")


def move_path(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def write_marker(spark: SparkSession, path: str, line: str) -> None:
    """Write a one-line marker file. The trailing newline tells `read_marker` that the write completed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(f"{line}\n".encode()))


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the line written by `write_marker`, or None if the file is missing or truncated."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    return content[:-1].decode() if content.endswith(b"\n") else None


def reserve_output_path(
    spark: SparkSession, folder: str, name: str, output_type: str
) -> str:
    """Reserve `folder/name` for one output type and return the path.

    Any existing data at the path must have been reserved for the same `output_type`, so that
    overwriting an output never affects unrelated files.
    """
    if not name.strip(".") or "/" in name:
        raise ValueError(f"{name!r} is not a plain name")
    path = f"{folder}/{name}"
    marker_path = f"{folder}/_contents/{name}"
    if read_marker(spark, marker_path) != output_type:
        if list_directory(spark, path):
            raise FileExistsError(
                f"{path} exists, but was not created for {output_type}"
            )
        write_marker(spark, marker_path, output_type)
    return path


def create_unique_directory(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under `parent` and return its path."""
    folder = f"{parent}/run-{uuid4().hex}"
    create_directory(spark, folder)
    return folder


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory that is deleted on success and kept for recovery on failure."""
    folder = create_unique_directory(spark, parent)
    yield folder
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
