"""Read the input tables: `documents`, `pages`, `benchmark` and `labels`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt import files
from forecourt.session import micro_batch_bytes

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_BYTES_PER_TASK = 1 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning a single file that is too small for Spark to split."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if not files.is_file(spark, path):
        return df
    size = files.size(spark, path)
    num_partitions = min(size // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
    if num_partitions < 2 or size > micro_batch_bytes(spark):
        return df
    return df.repartition(num_partitions)
