"""DuckDB SQL for the expected final output of the ingest stream."""

from forecourt.cars_sql import ADS
from forecourt.plans.feed_sql import VALIDATED_LINES

STREAM_FEED_INGEST = (
    f"SELECT line_id, file_name, {ADS} FROM {VALIDATED_LINES} WHERE reason IS NULL"
)
