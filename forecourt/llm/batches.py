"""Helpers for running NumPy and Arrow code on size-bounded slices within Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB unless already configured. Spark's default suits short rows."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 8 << 20)


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split `sizes` into consecutive slices, each exceeding `limit` by at most its last item."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_by_size(values: pa.Array, limit: int) -> Iterator[slice]:
    """Split a string or list array into slices of about `limit` bytes or elements."""
    length_fn = pc.list_value_length if hasattr(values, "values") else pc.binary_length
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    return bounded_ranges(sizes + _ROW_BYTES, limit)


def with_arrow_columns(
    df: DataFrame,
    batch_fn: Callable[..., Sequence],
    inputs: Sequence[str | Column],
    schema: str,
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_fn` to Arrow arrays of the `inputs`.

    Only the input columns are sent to Python. The first one determines the slice size.
    """
    configure_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    @arrow_udf(return_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(batch.field(0), slice_bytes):
                outputs = zip(
                    batch_fn(*batch[row_slice].flatten()), fields, strict=True
                )
                arrays = [pa.array(output, field.type) for output, field in outputs]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it in a downstream filter.
    result_struct = compute_columns.asNondeterministic()(struct(*inputs))
    return df.withColumn("_computed", result_struct).select(*df.columns, "_computed.*")


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Apply `batch_fn` to each batch's columns and sum the resulting `size` values element-wise.

    Each task computes a partial sum and Spark aggregates them, so only `size` values are collected.
    """
    configure_arrow_batch_size(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += batch_fn(*batch.columns).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total[indices]})

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    total = np.zeros(size)
    total[indices.to_numpy()] = values.to_numpy()
    return total


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between each pair of consecutive `offsets`."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.int64)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `to_utf8_bytes`, but return code points and code point offsets."""
    code_points = np.frombuffer(
        str(to_utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())
