"""SparkSession builders and accessors for the configuration that the jobs use."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.forecourt.hotKeyRows"
VALUES_PER_ROW = "spark.forecourt.valuesPerRow"

_RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Micro-batches and repeated passes rerun the same plans, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Size metrics arrive as listener events and must not be dropped in a burst of task completions.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Recording a Python call site for every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Favor throughput over GC pause time in a single JVM. Transparent huge pages are Linux-only.
LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    " -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m -Xms1g"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("forecourt")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_RECOMMENDED_CONFIG, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession."""
    local_defaults = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
        # Every sort and hash table starts by zeroing a full page, which is up to 64 MB by default.
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(f"local[{cores}]", {**local_defaults, **(settings or {})})


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings` to queries started in the block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if broadcasting is disabled."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "20000"))


def values_per_row(spark: SparkSession) -> int:
    """Return the maximum number of distinct values per group to collect into one row."""
    return int(spark.conf.get(VALUES_PER_ROW, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def micro_batch_bytes(spark: SparkSession) -> int:
    """Return the input limit of a micro-batch: one full file split per shuffle partition."""
    return shuffle_partitions(spark) * _get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
