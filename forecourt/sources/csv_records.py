"""Parse and write the headerless, backslash-escaped CSV format used for insight exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, get, lit, nullif

from forecourt.functions.escaped_csv import escape, join_fields, split_fields
from forecourt.operators.standardize import with_pushdown_barrier, standardize
from forecourt.schemas import EXPORT_FIELDS, TEXT, Field
from forecourt.sources.lines import read_continued_lines
from forecourt.sources.tables import replacing


def _with_text_columns(
    lines: DataFrame, columns: Sequence[str], null_text: str = ""
) -> DataFrame:
    split_df = with_pushdown_barrier(lines, "record", split_fields(col("line")))
    null_marker = lit(null_text)
    return split_df.withColumns(
        {
            name: nullif(get("record", index), null_marker)
            for index, name in enumerate(columns)
        }
    )


def parse_csv_records(
    lines: DataFrame,
    fields: Sequence[Field] = EXPORT_FIELDS,
    required_column: str = "unique_id",
    null_text: str = "",
) -> DataFrame:
    """Parse each `line` into typed `fields` and add the validation result from `standardize`.

    Fields equal to `null_text` become null. A line is malformed if it has the wrong number of
    fields or ends in an unescaped backslash.
    """
    raw_df = _with_text_columns(lines, [field.name for field in fields], null_text)
    return standardize(
        raw_df, fields, required_column, ~array_size("record").eqNullSafe(len(fields))
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Overwrite `path` with gzip CSV, and return the records read back with their original types.

    The round trip is lossless, except that empty strings become null. With `single_file`, lines
    are still serialized in parallel, but a single task writes them all.
    """
    fields = [
        (
            escape(col(field.name))
            if field.dataType == TEXT
            else col(field.name).cast("string")
        )
        for field in df.schema
    ]
    lines = df.select(join_fields(fields).alias("line"))
    with replacing(df.sparkSession, path) as staging_path:
        (lines.repartition(1) if single_file else lines).write.text(
            staging_path, compression="gzip"
        )
    raw_df = _with_text_columns(read_continued_lines(df.sparkSession, path), df.columns)
    return raw_df.select(*(col(name).cast(data_type) for name, data_type in df.dtypes))
