"""Ad column definitions and table schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


@dataclass(frozen=True)
class Field:
    """A column definition: name, data type and, for strings, maximum length in code points."""

    name: str
    type: DataType = TEXT
    width: int | None = None

    @property
    def json_name(self) -> str:
        """The camelCase name of this column in the source JSON."""
        return camel_case(self.name)


def build_schema(fields: Iterable[Field]) -> StructType:
    return StructType([StructField(field.name, field.type) for field in fields])


# Ad columns in table order. Strings are truncated to these widths on load.
AD_FIELDS = (
    Field("city", TEXT, 60),
    Field("content_chunk", TEXT),
    Field("country", TEXT, 10),
    Field("date", DATE),
    Field("make", TEXT, 30),
    Field("mileage", INT),
    Field("model", TEXT, 30),
    Field("price", DOUBLE),
    Field("region", TEXT, 60),
    Field("title_chunk", TEXT, 200),
    Field("unique_id", TEXT, 200),
    Field("url_anonymized", TEXT, 200),
    Field("year", INT),
    Field("doors", INT),
    Field("fuel", TEXT, 20),
    Field("car_type", TEXT, 30),
    Field("transmission", TEXT, 20),
    Field("color", TEXT, 20),
)


def ad_fields(*names: str) -> tuple[Field, ...]:
    fields_by_name = {field.name: field for field in AD_FIELDS}
    return tuple(fields_by_name[name] for name in names)


AD_COLUMNS = tuple(field.name for field in AD_FIELDS)
LONG_TEXT_COLUMNS = ("content_chunk", "title_chunk", "url_anonymized")
SHORT_COLUMNS = tuple(name for name in AD_COLUMNS if name not in LONG_TEXT_COLUMNS)
GRADING_COLUMNS = ("unique_id", "make", "model", "mileage", "price", "year")

INSIGHT_FIELDS = (*ad_fields(*SHORT_COLUMNS), Field("deal"))
INSIGHT_COLUMNS = tuple(field.name for field in INSIGHT_FIELDS)

# Exports pass through unchanged: strings are not truncated and the date stays a string.
EXPORT_FIELDS = tuple(
    Field(field.name, TEXT if field.type == DATE else field.type)
    for field in INSIGHT_FIELDS
)
DESCRIBED_EXPORT_FIELDS = (EXPORT_FIELDS[0], Field("content_chunk"), *EXPORT_FIELDS[1:])

# Output JSON field names: service records rename one column; samples use the feed's names.
RECORD_NAMES = {"car_type": "carType"}
SAMPLE_NAMES = {field.name: field.json_name for field in INSIGHT_FIELDS}

RECORD_ID = Field("record_id", LONG)
MESSAGE_ID = Field("message_id", LONG)
LINE_ID = Field("line_id", LONG)
QUEUED_AT = Field("queued_at", TIMESTAMP)
EXPORTED_ON = Field("exported_on", DATE)

TABLES = {
    "raw_ads": build_schema([RECORD_ID, *AD_FIELDS]),
    "ad_updates": build_schema(
        [MESSAGE_ID, Field("crawled_at", TIMESTAMP), QUEUED_AT, *AD_FIELDS]
    ),
    "ad_feed": build_schema(
        [LINE_ID, Field("file_name"), Field("delivered_at", TIMESTAMP), Field("line")]
    ),
    "export_lines": build_schema([LINE_ID, EXPORTED_ON, Field("line")]),
    "mileage_readings": build_schema(
        [Field("reading_id", LONG), *ad_fields("unique_id", "date", "mileage")]
    ),
    "saved_searches": build_schema(
        [
            Field("search_id", LONG),
            Field("user_id", LONG),
            *ad_fields("make", "model", "region"),
            Field("max_price", DOUBLE),
        ]
    ),
}
