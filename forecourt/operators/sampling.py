"""Reproducible hash-based sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 2**53


def sample_records(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample each row with probability `fraction`.

    Selection is based on a hash of the seed and key. Unlike `DataFrame.sample`, it does not
    depend on partitioning or row order.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be from 0 to 1, not {fraction}")
    bucket = pmod(xxhash64(lit(seed), key), lit(_HASH_BUCKETS))
    return df.filter(bucket < int(fraction * _HASH_BUCKETS))
