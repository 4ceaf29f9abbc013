"""Read lines from plain or gzip text files, along with their source file name."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    length,
    lit,
    rtrim,
    sort_array,
    struct,
    xxhash64,
)

from forecourt import files
from forecourt.scratch import materialize
from forecourt.session import micro_batch_bytes, shuffle_partitions
from forecourt.sources.tables import file_stream, to_stream_path

# Repartition a gzip file only if it exceeds this size and this multiple of the mean bytes per task.
SMALL_GZIP_BYTES = 16 * 1024 * 1024
_FILE_SKEW_FACTOR = 1.5


def _is_gzip() -> Column:
    return col("_metadata.file_name").endswith(".gz")


def _is_oversized_gzip(spark: SparkSession, total_bytes: int) -> Column:
    threshold = max(
        SMALL_GZIP_BYTES,
        int(_FILE_SKEW_FACTOR * total_bytes / shuffle_partitions(spark)),
    )
    return _is_gzip() & (col("_metadata.file_size") > threshold)


def _lines_with_file_name(text_df: DataFrame, *extra_columns: Column) -> DataFrame:
    file_name = col("_metadata.file_name").alias("file_name")
    return text_df.select(file_name, col("value").alias("line"), *extra_columns)


def _repartition_large_files(
    text_df: DataFrame, total_bytes: int, reused: bool = False
) -> DataFrame:
    """Repartition the lines of oversized gzip files, since gzip is not splittable.

    Spark pushes `_metadata` filters down to the file listing, so no file is read twice and
    lines from the other files are not shuffled.
    """
    is_oversized = _is_oversized_gzip(text_df.sparkSession, total_bytes)
    repartitioned_df = _lines_with_file_name(text_df.filter(is_oversized)).repartition(
        shuffle_partitions(text_df.sparkSession)
    )
    if reused and total_bytes > SMALL_GZIP_BYTES:
        repartitioned_df = materialize(repartitioned_df, "unpacked")
    return _lines_with_file_name(text_df.filter(~is_oversized)).unionByName(
        repartitioned_df
    )


def _merge_continuation_lines(text_df: DataFrame) -> DataFrame:
    """Merge each line that ends in an escaped newline with the next line in the same file split.

    Relies on tasks reading their splits in order, as a window would shuffle all lines. Each record
    has a `file` hash, its split's `start` offset, and a `leads` flag set if it is first in that split.
    """

    def get_split_ids(batch: pa.RecordBatch) -> np.ndarray:
        return batch["file"].to_numpy() ^ batch["start"].to_numpy()

    def concat_lines(batch: pa.RecordBatch, end_offsets: np.ndarray) -> pa.RecordBatch:
        fragments = pa.ListArray.from_arrays(np.append(0, end_offsets), batch["line"])
        merged_lines = pc.binary_join(fragments, pa.scalar("\n", batch["line"].type))
        return (
            batch.drop_columns("line")
            .take(end_offsets - 1)
            .append_column("line", merged_lines)
        )

    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            line = batch["line"]
            is_split_end = np.append(np.diff(get_split_ids(batch)) != 0, False)
            stripped = pc.ascii_rtrim(line, "\\")
            backslash_count = pc.subtract(
                pc.binary_length(line), pc.binary_length(stripped)
            ).to_numpy()
            end_offsets = np.flatnonzero((backslash_count % 2 == 0) | is_split_end) + 1
            yield concat_lines(batch, end_offsets)
            pending = [batch[end_offsets.max(initial=0) :]]
        yield from (
            concat_lines(batch, np.array([len(batch)]))
            for batch in pending
            if len(batch)
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_split_id = None
        for batch in filter(len, assemble_records(batches)):
            split_ids = get_split_ids(batch)
            is_split_start = np.append(
                split_ids[0] != previous_split_id, np.diff(split_ids) != 0
            )
            yield batch.append_column("leads", pa.array(is_split_start))
            previous_split_id = split_ids[-1]

    file_hash = xxhash64("_metadata.file_path").alias("file")
    lines = _lines_with_file_name(
        text_df, file_hash, col("_metadata.file_block_start").alias("start")
    )
    schema = "file_name string, file long, start long, line string, leads boolean"
    return lines.mapInArrow(merge_partition, schema)


def _merge_across_splits(records: DataFrame) -> DataFrame:
    """Reassemble records that span split boundaries. At most two rows per split are shuffled."""
    backslash_count = length("line") - length(rtrim("line", lit("\\")))
    is_incomplete = backslash_count % 2 == 1
    at_boundary = col("leads") | is_incomplete
    sort_keys = col("start"), ~col("leads")
    preceding_window = (
        Window.partitionBy("file")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fragments = sort_array(collect_list(struct(*sort_keys, "line")))["line"]
    merged_df = (
        records.filter(at_boundary)
        .withColumn("record", count_if(~is_incomplete).over(preceding_window))
        .groupBy("file", "record", "file_name")
        .agg(array_join(fragments, "\n").alias("line"))
    )
    return (
        records.filter(~at_boundary)
        .select("file_name", "line")
        .union(merged_df.drop("file", "record"))
    )


def read_lines(spark: SparkSession, path: str, reused: bool = False) -> DataFrame:
    """Read text lines. If `reused`, materialize oversized gzip files to decompress them once."""
    return _repartition_large_files(
        spark.read.text(path), files.size(spark, path), reused
    )


def read_continued_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, but end a `line` only at a newline not escaped by a backslash.

    Continuation lines are merged by the task that reads them. Spark may split non-gzip files
    anywhere, so they are scanned a second time for the records at split boundaries.
    """
    text_df = spark.read.text(path, lineSep="\n")
    is_oversized = _is_oversized_gzip(spark, files.size(spark, path))
    small_gzip_df, oversized_gzip_df = (
        _merge_continuation_lines(text_df.filter(file_filter)).select(
            "file_name", "line"
        )
        for file_filter in (_is_gzip() & ~is_oversized, is_oversized)
    )
    plain_df = _merge_across_splits(
        _merge_continuation_lines(text_df.filter(~_is_gzip()))
    )
    return small_gzip_df.union(plain_df).union(
        oversized_gzip_df.repartition(shuffle_partitions(spark))
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    batch_bytes = min(files.size(spark, path), micro_batch_bytes(spark))
    return _repartition_large_files(
        file_stream(spark).text(to_stream_path(spark, path)), batch_bytes
    )
