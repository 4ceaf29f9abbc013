"""Intermediate results, written to the shared folder named in `spark.checkpoint.dir`.

A result that is used twice is written once as Parquet. That cuts its lineage, survives the
loss of any executor, and measures its size, on which the choice of join rests.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, count, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from forecourt.files import ManagedDirectory

_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 16
_METRICS_TIMEOUT_SECONDS = 30

_application_folders: dict[tuple[str, str], ManagedDirectory] = {}
_scope: ContextVar[ManagedDirectory | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _current_folder(spark: SparkSession) -> ManagedDirectory:
    if directory := _scope.get():
        return directory
    root = shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        directory = ManagedDirectory(spark, root, "forecourt")
        directory.remove_at_exit()
        _application_folders[key] = directory
    return _application_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, cleaned up when the application or `scratch_scope` exits."""
    return f"{_current_folder(spark).path}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Write any final output before then."""
    directory = ManagedDirectory(spark, _current_folder(spark).path, "scope")
    token = _scope.set(directory)
    try:
        yield
    finally:
        _scope.reset(token)
        directory.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(
    rows: DataFrame, label: str = "rows", path: str | None = None
) -> DataFrame:
    """Eagerly write `rows` as Parquet to `path` or a scratch directory, and read them back."""
    path = path or scratch_path(rows.sparkSession, label)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with known upper bounds on its row count and uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    def reduced_to(self, frame: DataFrame) -> SizedTable:
        """Reuse the size bounds for a filter, projection or aggregate that cannot be larger."""
        return replace(self, frame=frame)


def _variable_bytes(value: Column, kind: DataType) -> Column | None:
    """Return the byte size of a value's variable-length data, or None for fixed-width types."""
    if isinstance(kind, (StringType, BinaryType)):
        size = octet_length(value).cast("long")
    elif isinstance(kind, StructType):
        size = _row_bytes([(value[field.name], field.dataType) for field in kind])
    elif isinstance(kind, ArrayType):
        size = aggregate(
            value,
            _row_bytes([]),
            lambda acc, x: acc + _row_bytes([(x, kind.elementType)]),
        )
    elif isinstance(kind, MapType):
        raise TypeError("cannot measure a map")
    else:
        return None
    return coalesce(size, lit(0))


def _row_bytes(fields: Sequence[tuple[Column, DataType]]) -> Column:
    fixed_size = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(fields)).cast("long")
    variable_sizes = (_variable_bytes(value, data_type) for value, data_type in fields)
    return sum((size for size in variable_sizes if size is not None), fixed_size)


def _observed(observation: Observation) -> dict | None:
    """Return a finished write's metrics, or None on timeout (Spark may drop events under load)."""
    results = []
    thread = threading.Thread(
        target=lambda: results.append(observation.get), daemon=True
    )
    thread.start()
    thread.join(_METRICS_TIMEOUT_SECONDS)
    return results[0] if results else None


def write_and_measure(
    rows: DataFrame, write: Callable[[DataFrame], DataFrame] = materialize
) -> SizedTable:
    """Save `rows` with `write` (to scratch by default) and measure their size in the same pass."""
    row_bytes = _row_bytes([(col(field.name), field.dataType) for field in rows.schema])
    metrics = count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    observation = Observation()
    written_df = write(rows.observe(observation, *metrics))
    stats = _observed(observation) or written_df.agg(*metrics).first()
    return SizedTable(written_df, stats["rows"], stats["bytes"] or 0)
