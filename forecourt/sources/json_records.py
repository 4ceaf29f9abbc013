"""Parse incoming JSON Lines feeds and write JSON Lines for downstream services."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    inline_outer,
    isnull,
    lit,
    map_entries,
    map_keys,
    reverse,
    size,
    struct,
    when,
)
from pyspark.sql.types import MapType, StructType

from forecourt.functions.json_text import (
    JsonType,
    unquote_numbers,
    infer_json_type,
    prefix_ambiguous_strings,
    parse_with_envelope,
    quote_numbers,
    unwrap_single_object,
)
from forecourt.functions.text import clean_text
from forecourt.operators.standardize import with_pushdown_barrier, standardize
from forecourt.schemas import AD_FIELDS, TEXT, Field, build_schema
from forecourt.sources.tables import replacing

# JSON types that each inferred type accepts, narrowest first. Any other mix falls back to string.
_KINDS_BY_TYPE = {
    "long": JsonType.INTEGER,
    "double": JsonType.INTEGER | JsonType.OTHER_NUMBER,
    "boolean": JsonType.BOOLEAN,
    "array": JsonType.ARRAY,
    "struct": JsonType.OBJECT,
}


def _parse_objects(
    lines: DataFrame, line: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse `line` with `schema` into `record`, which is null unless it is a single JSON object."""
    wrapped_df = with_pushdown_barrier(
        lines, "record", parse_with_envelope(line, schema)
    )
    return wrapped_df.withColumn("record", unwrap_single_object(col("record")))


def parse_text_fields(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each `line` into a `record` struct of `fields` as strings, with camelCase names.

    Numbers in string fields keep their original format, so the ids 1.10 and 1.1 remain distinct.
    """
    string_fields = [field.json_name for field in fields if field.type == TEXT]
    schema = build_schema(Field(field.json_name) for field in fields)
    parsed_df = _parse_objects(lines, quote_numbers(col("line"), string_fields), schema)
    record = col("record")
    values = [
        (unquote_numbers(record[n]) if n in string_fields else record[n]).alias(n)
        for n in schema.names
    ]
    return with_pushdown_barrier(
        parsed_df, "record", when(record.isNotNull(), struct(*values))
    )


def parse_records(
    lines: DataFrame,
    fields: Sequence[Field] = AD_FIELDS,
    required_column: str = "unique_id",
) -> DataFrame:
    """Parse lines into cleaned, typed `fields` and add the validation result from `standardize`.

    Each field is first read as a string, which is retained in `record` under its camelCase name.
    This way quoted and unquoted numbers are cast identically, and numeric model names are valid.
    """
    parsed_df = parse_text_fields(lines, fields)
    cleaned_columns = {
        field.name: clean_text(col(f"record.{field.json_name}"), field.width)
        for field in fields
    }
    return standardize(
        parsed_df.withColumns(cleaned_columns),
        fields,
        required_column,
        isnull("record"),
    )


def infer_fields(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Infer a common type for each top-level `field` of the JSON objects in `line`.

    The `lines` column counts objects that have the field and `null_values` those where it is null;
    `extra_aggs` are additional per-field aggregates. This uses a plain aggregation because Spark's
    schema inference fails on names that differ only in case and reads an array as multiple records.
    """
    entries = map_entries("record")
    keys = map_keys("record")
    last_entry_per_key = F.filter(
        reverse(entries),
        lambda entry, index: array_position(reverse(keys), entry["key"]) == index + 1,
    )
    has_duplicate_keys = size(array_distinct(keys)) < size(keys)
    entries_df = (
        _parse_objects(
            lines, prefix_ambiguous_strings(col("line")), MapType(TEXT, TEXT)
        )
        .withColumn(
            "record", when(has_duplicate_keys, last_entry_per_key).otherwise(entries)
        )
        .select("*", inline_outer("record"))
        .dropna(subset="key")
    )
    type_mask = bit_or(infer_json_type(col("value")))
    candidate_types = [
        when(type_mask.bitwiseAND(~allowed.value) == 0, name)
        for name, allowed in _KINDS_BY_TYPE.items()
    ]
    return entries_df.groupBy(col("key").alias("field")).agg(
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        count("*").alias("lines"),
        count_if(isnull("value")).alias("null_values"),
        *extra_aggs,
    )


def write_json(
    df: DataFrame, path: str, json_names: Mapping[str, str], omit_nulls: bool = False
) -> DataFrame:
    """Overwrite `path` with UTF-8 JSON Lines, renaming columns according to `json_names`.

    Returns the written records, read back with their original column names.
    """
    records = df.toDF(*(json_names.get(name, name) for name in df.columns))
    with replacing(df.sparkSession, path) as staging_path:
        records.write.json(staging_path, ignoreNullFields=omit_nulls)
    reader = df.sparkSession.read.schema(records.schema)
    return reader.json(path, mode="FAILFAST").toDF(*df.columns)
