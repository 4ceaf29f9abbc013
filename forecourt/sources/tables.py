"""Readers and writers for Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from forecourt import files
from forecourt.schemas import TABLES
from forecourt.scratch import SizedTable, materialize, write_and_measure
from forecourt.session import micro_batch_bytes, shuffle_partitions

_LINE_BYTES_PER_TASK = 512 * 1024


def _repartition_lines(df: DataFrame, path: str) -> DataFrame:
    """Repartition lines from a single file with too few row groups, as parsing is expensive."""
    spark = df.sparkSession
    if "line" not in df.columns or not files.is_file(spark, path):
        return df
    file_bytes = files.size(spark, path)
    num_partitions = min(file_bytes // _LINE_BYTES_PER_TASK, shuffle_partitions(spark))
    has_enough_splits = file_bytes > micro_batch_bytes(spark)
    return (
        df
        if num_partitions < 2 or has_enough_splits
        else df.repartition(num_partitions, "line_id")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from the file or directory `<name>.parquet` in `data_dir`."""
    path = f"{data_dir}/{name}.parquet"
    return _repartition_lines(spark.read.schema(TABLES[name]).parquet(path), path)


def file_stream(spark: SparkSession, bounded: bool = True) -> DataStreamReader:
    """Return a stream reader that reads each file once, oldest first, regardless of file age.

    If `bounded`, a backlog is split into micro-batches small enough for the cluster, so an
    interruption loses at most one micro-batch of work.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", micro_batch_bytes(spark))
        if bounded
        else reader
    )


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Adapt `path` for the file source: a directory is unchanged, a single file becomes a glob."""
    parent_dir, separator, name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{name}}}" if files.is_file(spark, path) else path


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bounded: bool = True
) -> DataFrame:
    """Read the input table `name` as a stream.

    Files in a backlog have no guaranteed order. A job that depends on row order should disable
    `bounded` and split the backlog into ordered batches itself.
    """
    reader = file_stream(spark, bounded).schema(TABLES[name])
    path = f"{data_dir}/{name}.parquet"
    return _repartition_lines(reader.parquet(to_stream_path(spark, path)), path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = [
        lit(None).cast(field.dataType.simpleString()).alias(field.name)
        for field in schema
    ]
    return spark.range(0).select(*null_cols).limit(0)


def _require_replaceable(spark: SparkSession, path: str) -> None:
    spark_output_glob = (
        f"{path}/{{part-*,*=*,_SUCCESS,_temporary,.*.crc,.spark-staging-*}}"
    )
    if files.count_entries(spark, path) > files.count_matches(spark, spark_output_glob):
        raise FileExistsError(f"{path} holds something other than an earlier result")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` if the block succeeds.

    Existing output stays readable during the write and after a failure. On success it is moved to
    the sibling directory `.<name>.replaced`, never deleted. Raises `FileExistsError` if `path`
    contains anything other than Spark output.
    """
    _require_replaceable(spark, path)
    parent_dir, _, name = files.qualify_path(spark, path).rpartition("/")
    staging_dir = files.ManagedDirectory(spark, parent_dir, f".{name}.draft")
    try:
        yield f"{staging_dir.path}/result"
        if files.exists(spark, path):
            timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            files.move(spark, path, f"{parent_dir}/.{name}.replaced/{timestamp}")
        files.move(spark, f"{staging_dir.path}/result", path)
        spark.catalog.refreshByPath(path)
    finally:
        staging_dir.remove()


def write_table(
    df: DataFrame,
    path: str,
    append: bool = False,
    verify: Callable[[DataFrame], None] = lambda staged_df: None,
) -> DataFrame:
    """Create, replace or `append` to the table at `path`, and return the stored table.

    Unless appending, `verify` is called on the staged table before it is published. It can raise
    to keep the existing table.
    """
    if append:
        df.write.mode("append").parquet(path)
    else:
        with replacing(df.sparkSession, path) as staging_path:
            verify(materialize(df, path=staging_path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_measured(df: DataFrame, path: str) -> SizedTable:
    """Like `write_table`, but also measure the table for use as the lookup side of a join."""
    return write_and_measure(df, lambda observed_df: write_table(observed_df, path))


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, keep_others: bool = False
) -> DataFrame:
    """Write `df` partitioned by `partition_col` and return the full stored table.

    With `keep_others`, use dynamic partition overwrite to replace only the partitions in `df`.
    """
    spark = df.sparkSession
    writer = df.write.partitionBy(partition_col)
    if keep_others:
        _require_replaceable(spark, path)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )
    else:
        with replacing(spark, path) as staging_path:
            writer.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name. Spark only supports bucketing for catalog tables."""
    table_name = f"forecourt_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _register_bucketed_table(
    spark: SparkSession,
    table_name: str,
    schema: StructType,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet CLUSTERED BY ({keys[0]})"
        f" SORTED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
    )
    return spark.table(table_name)


def write_buckets(
    df: DataFrame, path: str, sort_keys: Sequence[str], num_buckets: int
) -> None:
    """Write one file per bucket, bucketed by the first of `sort_keys` and sorted by all of them."""
    spark, bucket_key = df.sparkSession, sort_keys[0]
    writer = (
        df.repartition(num_buckets, bucket_key)
        .write.bucketBy(num_buckets, bucket_key)
        .sortBy(*sort_keys)
    )
    with _temporary_table(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=files.qualify_path(spark, path)
        )


def read_buckets(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    bucket_key: str,
    num_buckets: int,
) -> DataFrame:
    """Read directories from `write_buckets` as one table that needs no shuffle on `bucket_key`."""
    with _temporary_table(spark) as table_name:
        return _register_bucketed_table(
            spark, table_name, schema, pattern, [bucket_key], num_buckets
        )


def write_bucketed(
    df: DataFrame,
    table_name: str,
    path: str,
    sort_keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Write a catalog table bucketed by the first of `sort_keys` and sorted by all of them.

    Tables with the same bucket key and bucket count join without a shuffle.
    """
    spark = df.sparkSession
    if (
        spark.catalog.tableExists(table_name)
        and spark.catalog.getTable(table_name).tableType != "EXTERNAL"
    ):
        raise FileExistsError(f"{table_name} is something other than an earlier result")
    with replacing(spark, path) as staging_path:
        write_buckets(df, staging_path, sort_keys, num_buckets)
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    return _register_bucketed_table(
        spark, table_name, df.schema, path, sort_keys, num_buckets
    )
