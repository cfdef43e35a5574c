"""Parquet tables that support appends and crash-safe replacement."""

import json
import secrets
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from skyledger import files
from skyledger.operators.keyed import join_null_safe, join_skewed

_UNPARSED_COLUMNS = {"body", "record_text", "text"}
# Half of Spark's default minimum split size for a file scan.
_BYTES_PER_CORE = 2 << 20


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: `<name>.parquet` in a data folder, or the table of that name in a store.

    Columns prefixed with an underscore are internal to the store and are dropped. Raw text is expensive
    to process, so a text table small enough to leave most cores idle is repartitioned across all of them.
    """
    path = f"{data_dir}/{name}"
    _require_settled(spark, data_dir, name)
    path = path if files.exists(spark, path) else f"{path}.parquet"
    df, num_cores = spark.read.parquet(path), spark.sparkContext.defaultParallelism
    df = df.drop(*(column for column in df.columns if column.startswith("_")))
    if (
        _UNPARSED_COLUMNS.intersection(df.columns)
        and files.size(spark, path) <= num_cores * _BYTES_PER_CORE
    ):
        return df.repartition(num_cores)
    return df


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in names]


class IncompleteReplacementError(RuntimeError):
    """Raised when a table replacement is in progress or was interrupted."""


@dataclass(frozen=True)
class Table:
    """The Parquet table `name` under `folder`. Supports only one writer at a time.

    Spark cannot overwrite a path it is reading, and an interrupted overwrite loses rows.
    A replacement is therefore written in full to a staging directory first and retained until
    the overwrite succeeds; `create` completes an interrupted replacement.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: str
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    many_partitions: bool = True
    # If set, each write produces at most ceil(row count / rows_per_file) files per partition.
    rows_per_file: int | None = None
    # Precomputed `count` of incoming rows per partition, used with `rows_per_file` to avoid an extra pass.
    partition_sizes: DataFrame | None = None

    @property
    def stored_schema(self) -> str:
        return self.schema

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @property
    def _staging(self) -> str:
        return f"{self.folder}/_staging/{self.name}"

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def create(self) -> "Table":
        """Prepare the table for writing: create it if missing and complete any interrupted replacement.

        The schema is recorded alongside the table, and a folder that contains other data is rejected.
        """
        files.reserve_output_path(
            self.spark,
            self.folder,
            self.name,
            StructType.fromDDL(self.stored_schema).simpleString(),
        )
        for staging_dir in _find_pending_replacements(
            self.spark, self.folder, self.name
        ):
            self._publish(staging_dir)
        files.create_directory(self.spark, self.path)
        return self

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing files in the other partitions."""
        self._require_settled()
        reader = self.spark.read.schema(self.stored_schema).option(
            "basePath", self.path
        )
        if partitions is None:
            return reader.parquet(self.path)
        existing_paths = {
            f"{self.path}/{child}"
            for child in files.list_directory(self.spark, self.path)
        }
        return reader.parquet(
            *sorted(existing_paths.intersection(map(self._partition_path, partitions)))
        )

    def append(self, df: DataFrame, measuring: Column | None = None) -> object:
        """Append rows and return the optional aggregate `measuring` over them, computed without an extra pass."""
        self._require_settled()
        output_df = self._dealt_to_files(self.conform(df))
        observation = Observation()
        if measuring is not None:
            output_df = output_df.observe(observation, measuring.alias("value"))
        # With Hadoop's default attempt id, this job would also commit output left behind by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)
        }
        self._writer(output_df).options(**attempt_options).mode("append").parquet(
            self.path
        )
        return None if measuring is None else observation.get["value"]

    def append_unseen(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, so reruns are idempotent."""
        self.append(
            join_null_safe(
                self.conform(df),
                self.read().select(*key_columns),
                key_columns,
                "left_anti",
            )
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df` without staging. Use only for data that a rerun can recompute."""
        self._require_settled()
        self._overwrite(self.conform(df), "dynamic")

    def replace(self, df: DataFrame) -> None:
        """Replace all rows with `df`, which may be derived from this table."""
        self._stage_and_publish(df, None)

    def replace_partitions(self, df: DataFrame, partitions: Iterable = ()) -> None:
        """Like `replace`, but for the partitions present in `df`. Listed `partitions` absent from `df` are emptied."""
        self._stage_and_publish(df, [str(value) for value in partitions])

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of `df` to match the table schema."""
        return df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )

    def _partition_path(self, value) -> str:
        return f"{self.path}/{self.partition_by}={value}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partition_by is None:
            return df.write
        return df.sortWithinPartitions(
            self.partition_by, *self.sort_by
        ).write.partitionBy(self.partition_by)

    def _dealt_to_files(self, df: DataFrame) -> DataFrame:
        if self.rows_per_file:
            row_counts = (
                df.groupBy(self.partition_by).count()
                if self.partition_sizes is None
                else self.partition_sizes
            )
            file_counts = row_counts.select(
                self.partition_by,
                ceil(col("count") / self.rows_per_file).alias("_files"),
            )
            file_index = pmod(xxhash64(*df.columns), "_files")
            joined_df = join_skewed(df, file_counts, [self.partition_by], "left")
            return joined_df.repartition(self.partition_by, file_index).drop("_files")
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        # With only a few partitions, skip the shuffle and let every task write to each partition.
        return (
            df.hint("rebalance", self.partition_by)
            if self.partition_by and self.many_partitions
            else df
        )

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = self._writer(self._dealt_to_files(df))
        writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(self.path)

    def _stage_and_publish(self, df: DataFrame, partitions: list[str] | None) -> None:
        self._require_settled()
        with files.working_folder(self.spark, self._staging) as staging_dir:
            self.conform(df).write.parquet(f"{staging_dir}/rows")
            files.write_marker(
                self.spark, f"{staging_dir}/pending", json.dumps(partitions)
            )
            self._publish(staging_dir)

    def _publish(self, staging_dir: str) -> None:
        partitions = json.loads(files.read_marker(self.spark, f"{staging_dir}/pending"))
        staged_df = self.spark.read.schema(self.schema).parquet(f"{staging_dir}/rows")
        self._overwrite(staged_df, "static" if partitions is None else "dynamic")
        if partitions:
            # Dynamic overwrite skips partitions with no incoming rows, so truncate those explicitly.
            written_partitions = {
                str(row[0])
                for row in staged_df.select(self.partition_by).distinct().collect()
            }
            paths_to_truncate = [
                self._partition_path(value)
                for value in set(partitions) - written_partitions
            ]
            empty_df = staged_df.drop(self.partition_by).limit(0)
            with ThreadPoolExecutor(max_workers=8) as pool:
                list(
                    pool.map(
                        lambda path: empty_df.write.parquet(path, mode="overwrite"),
                        paths_to_truncate,
                    )
                )
        files.write_marker(self.spark, f"{staging_dir}/pending", "")

    def _require_settled(self) -> None:
        _require_settled(self.spark, self.folder, self.name)


@dataclass(frozen=True)
class HashPartitionedTable(Table):
    """A table partitioned by a hash of `key`, so lookups and updates touch only the relevant partitions."""

    partition_by: str = "_part"
    key: Sequence[str] = ()
    n_parts: int = 16

    def part(self) -> Column:
        return pmod(F.hash(*self.key), lit(self.n_parts))

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        return super().read(partitions).drop(self.partition_by)

    @property
    def stored_schema(self) -> str:
        return f"{self.schema}, {self.partition_by} INT"

    def _dealt_to_files(self, df: DataFrame) -> DataFrame:
        return super()._dealt_to_files(df.withColumn(self.partition_by, self.part()))


def _find_pending_replacements(
    spark: SparkSession, folder: str, name: str
) -> list[str]:
    staging_root = f"{folder}/_staging/{name}"
    staging_dirs = (
        f"{staging_root}/{child}" for child in files.list_directory(spark, staging_root)
    )
    return [
        staging_dir
        for staging_dir in staging_dirs
        if files.read_marker(spark, f"{staging_dir}/pending")
    ]


def _require_settled(spark: SparkSession, folder: str, name: str) -> None:
    if _find_pending_replacements(spark, folder, name):
        raise IncompleteReplacementError(
            f"{folder}/{name} is being replaced; if that job was stopped, run it again"
        )
