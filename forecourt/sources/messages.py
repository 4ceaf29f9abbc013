"""Publish and consume keyed JSON messages through Kafka or a directory-backed substitute."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, expr, from_json
from pyspark.sql.types import StructField, StructType

from forecourt.functions.json_text import to_json_record
from forecourt.schemas import RECORD_NAMES
from forecourt.sources.tables import file_stream


def to_messages(
    df: DataFrame, key_column: str, json_names: Mapping[str, str] = RECORD_NAMES
) -> DataFrame:
    """Serialize each row as a string `key` and a JSON `value` containing all its columns."""
    value = to_json_record(df.columns, json_names)
    return df.select(col(key_column).cast("string").alias("key"), value.alias("value"))


def from_messages(
    messages: DataFrame,
    schema: StructType,
    json_names: Mapping[str, str] = RECORD_NAMES,
) -> DataFrame:
    """Deserialize messages produced by `to_messages`, failing on any malformed message."""
    json_fields = [
        StructField(json_names.get(field.name, field.name), field.dataType)
        for field in schema
    ]
    record = from_json("value", StructType(json_fields), {"mode": "FAILFAST"})
    return (
        messages.select(record.alias("record")).select("record.*").toDF(*schema.names)
    )


def _cast_to_strings(messages: DataFrame) -> DataFrame:
    return messages.select(col("key").cast("string"), col("value").cast("string"))


@dataclass(frozen=True)
class MessageSink:
    """An append-only sink: a Kafka topic, or a directory with one subdirectory per publish call."""

    format: str
    options: Mapping[str, str]

    @classmethod
    def folder(cls, path: str) -> MessageSink:
        return cls("parquet", {"path": path, "recursiveFileLookup": "true"})

    @classmethod
    def kafka(cls, servers: str, topic: str) -> MessageSink:
        """Create a Kafka sink. Requires Spark's Kafka connector on the classpath."""
        options = {
            "kafka.bootstrap.servers": servers,
            "topic": topic,
            "subscribe": topic,
        }
        return cls("kafka", options)

    @classmethod
    def at(cls, location: str) -> MessageSink:
        """Create a Kafka sink for a `kafka://SERVERS/TOPIC` URI, or a directory sink otherwise."""
        scheme, _, address = location.partition("://")
        if scheme != "kafka":
            return cls.folder(location)
        servers, topic = address.split("/")
        return cls.kafka(servers, topic)

    def publish(self, messages: DataFrame) -> DataFrame:
        """Append `messages`, then read back and return only those published by this call."""
        publication_id = uuid.uuid4().hex
        spark = messages.sparkSession
        if self.format != "kafka":
            publication_sink = self._with(
                path=f"{self.options['path']}/{publication_id}"
            )
            publication_sink._append(messages)
            return publication_sink.read(spark)
        header = expr(
            f"named_struct('key', 'publication', 'value', binary('{publication_id}'))"
        )
        self._append(messages.withColumn("headers", array(header)))
        topic_df = self._with(includeHeaders="true")._load(spark)
        return _cast_to_strings(topic_df.filter(array_contains("headers", header)))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages."""
        return _cast_to_strings(self._load(spark))

    def _with(self, **options: str) -> MessageSink:
        return replace(self, options={**self.options, **options})

    def _append(self, messages: DataFrame) -> None:
        messages.write.format(self.format).options(**self.options).mode("append").save()

    def _load(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load()

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of the messages, starting from the earliest."""
        if self.format == "kafka":
            reader = spark.readStream.option("startingOffsets", "earliest")
        else:
            reader = file_stream(spark).schema("key string, value string")
        return _cast_to_strings(
            reader.format(self.format).options(**self.options).load()
        )
