"""Batch JSON records into arrays of bounded length."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    floor,
    format_string,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from forecourt.scratch import SizedTable

_BODIES_PER_BUCKET = 20


def batch_json_records(
    records: SizedTable,
    key: str,
    json_col: str,
    batch_size: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return JSON arrays (`body`) of 1 to `batch_size` records, with a `name` unique per group.

    Records are hashed into buckets of a few batches each and numbered within their bucket, so a
    task only processes its own buckets and only the last batch of a bucket can be partial.
    """
    num_buckets = max(1, math.ceil(records.rows / (batch_size * _BODIES_PER_BUCKET)))
    row_index = (
        row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(key)) - 1
    )
    items = array_join(collect_list(json_col), ",")
    return (
        records.frame.withColumn("_bucket", pmod(xxhash64(key), lit(num_buckets)))
        .withColumn("_number", floor(row_index / batch_size))
        .groupBy(*group_cols, "_bucket", "_number")
        .agg(concat(lit("["), items, lit("]")).alias("body"))
        .select(
            *group_cols,
            format_string("%d-%d", "_bucket", "_number").alias("name"),
            "body",
        )
    )
