"""Pipeline from exported CSV lines to user-facing services. Posts and emails are staged, not sent.

lines ─► ExportPublisher ─► messages ─► ExportConsumer ─► lookup store
              └─► rejects                      └─► NewsOutbox ─► posts and emails
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    from_json,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType

from forecourt.cars import SEARCH_FILTERS, is_recommendable
from forecourt.functions.json_text import to_json_record
from forecourt.operators.dedup import keep_latest
from forecourt.operators.packing import batch_json_records
from forecourt.operators.snapshots import diff_snapshots
from forecourt.operators.standardize import (
    filter_accepted,
    filter_rejected,
    drop_raw_input,
)
from forecourt.plans.delivery import build_digests
from forecourt.schemas import (
    EXPORT_FIELDS,
    EXPORTED_ON,
    INSIGHT_COLUMNS,
    INT,
    LONG,
    RECORD_NAMES,
    Field,
    ad_fields,
    build_schema,
)
from forecourt.scratch import cached, materialize, write_and_measure, scratch_path
from forecourt.sources.csv_records import parse_csv_records
from forecourt.sources.messages import MessageSink, from_messages, to_messages
from forecourt.sources.store import WRITTEN_IN, Batch, Store, Table
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming.job import StreamJob
from forecourt.streaming.latest import InsightsStore

_RECORDS = InsightsStore.RECORDS
_OFFER_SCHEMA = build_schema(
    [Field("place", INT), Field("unique_id"), Field("deal"), *ad_fields("price")]
)
_latest_per_export = partial(
    keep_latest, keys=["exported_on"], version=[WRITTEN_IN.name]
)


class ExportPublisher(StreamJob):
    """Publish each valid record as a message keyed by ad ID, with at-least-once delivery.

    Each export also emits a marker message with no ad, so that consumers see the export even if
    all of its lines were rejected.
    """

    TABLES = (InsightsStore.REJECTS,)

    def __init__(self, spark: SparkSession, path: str, sink: MessageSink):
        super().__init__(spark, path)
        self._sink = sink

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_raw_input(parse_csv_records(stream))

    def process(self, df: DataFrame, batch: Batch) -> None:
        with cached(df):
            valid_df = filter_accepted(df).select(*_RECORDS.schema.names)
            markers_df = df.select("exported_on").distinct()
            outgoing_df = valid_df.unionByName(markers_df, allowMissingColumns=True)
            self._sink.publish(to_messages(outgoing_df, "unique_id"))
            batch.write(InsightsStore.REJECTS, filter_rejected(df))

    def rejects(self) -> DataFrame:
        return self.store.read(InsightsStore.REJECTS)


class ExportConsumer(StreamJob):
    """Maintain the latest record per ad for lookups, plus the full export history."""

    HISTORY = Table("history", _RECORDS.fields)
    ARRIVALS = Table("arrivals", (EXPORTED_ON, WRITTEN_IN), _latest_per_export)
    TABLES = (_RECORDS, HISTORY, ARRIVALS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return from_messages(stream, _RECORDS.schema)

    def process(self, df: DataFrame, batch: Batch) -> None:
        df = batch.write(self.HISTORY, df)
        batch.write(_RECORDS, _RECORDS.merge(df.dropna(subset="unique_id")))
        batch.write(self.ARRIVALS, df.select("exported_on").distinct())

    def records(self) -> DataFrame:
        return self.store.read(_RECORDS).drop("line_id")

    def arrivals(self) -> dict[date, int]:
        """Map each export date to its latest batch ID. Safe to collect: one row per date."""
        return dict(self.store.read(self.ARRIVALS).collect())

    def exports(self, days: list[date]) -> DataFrame:
        """Return the records for the given export dates, deduplicated by export and ad."""
        history_df = self.store.read(self.HISTORY).filter(col("exported_on").isin(days))
        ads_df = history_df.dropna(subset="unique_id")
        return keep_latest(ads_df, ["exported_on", "unique_id"], ["line_id"]).drop(
            "line_id"
        )


class NewsOutbox:
    """Outbox of posts and emails for each export's new or changed records, committed atomically.

    If late data arrives for an export or its predecessor, the export's posts and emails are
    recomputed and supersede the earlier ones.
    """

    POSTS = Table(
        "posts", (EXPORTED_ON, Field("request_id"), Field("body"), WRITTEN_IN)
    )
    MAILS = Table(
        "mails",
        (
            EXPORTED_ON,
            Field("user_id", LONG),
            Field("offers", ArrayType(_OFFER_SCHEMA)),
            WRITTEN_IN,
        ),
    )
    PREPARED = Table(
        "prepared", (EXPORTED_ON, Field("as_of", LONG), WRITTEN_IN), _latest_per_export
    )

    def __init__(
        self, spark: SparkSession, path: str, offers: int = 5, body_records: int = 500
    ):
        self.store = Store(spark, path, [self.POSTS, self.MAILS, self.PREPARED])
        self._offers = offers
        self._body_records = body_records

    def update(self, consumer: ExportConsumer, searches_df: DataFrame) -> None:
        """Build posts and emails for exports whose diff may have changed since the last update."""
        arrivals = consumer.arrivals()
        days = sorted(arrivals)
        previous_export = dict(zip(days, days[:1] + days))
        prepared = dict(
            self.store.read(self.PREPARED).select("exported_on", "as_of").collect()
        )
        as_of = {
            day: max(arrivals[day], arrivals[previous_export[day]]) for day in days
        }
        stale_days = [day for day in days if as_of[day] > prepared.get(day, 0)]
        if not stale_days:
            return
        with self.store.batch() as batch:
            records_df = consumer.exports(
                stale_days + [previous_export[day] for day in stale_days]
            )
            diff_df = diff_snapshots(records_df, "unique_id", "exported_on", days)
            is_upsert = col("exported_on").isin(stale_days) & (
                col("change") != "removed"
            )
            upserts_df = materialize(
                diff_df.filter(is_upsert).select("exported_on", "unique_id", "new.*")
            )
            batch.write(self.POSTS, self._posts(upserts_df))
            batch.write(self.MAILS, self._mails(upserts_df, searches_df))
            progress = [
                struct(lit(day), lit(as_of[day]).cast("long")) for day in stale_days
            ]
            progress_df = self.store.spark.range(1, numPartitions=1).select(
                inline(array(*progress))
            )
            batch.write(self.PREPARED, progress_df.toDF("exported_on", "as_of"))

    def posts(self) -> DataFrame:
        return self._current(self.POSTS)

    def mails(self) -> DataFrame:
        return self._current(self.MAILS)

    def _posts(self, upserts_df: DataFrame) -> DataFrame:
        json_record = to_json_record(INSIGHT_COLUMNS, RECORD_NAMES).alias("record")
        records = write_and_measure(
            upserts_df.select("exported_on", "unique_id", json_record)
        )
        bodies_df = batch_json_records(
            records, "unique_id", "record", self._body_records, ["exported_on"]
        )
        return bodies_df.withColumn("request_id", concat_ws("-", "exported_on", "name"))

    def _mails(self, upserts_df: DataFrame, searches_df: DataFrame) -> DataFrame:
        columns = ["exported_on", *SEARCH_FILTERS, "unique_id", "deal", "price"]
        candidates_df = upserts_df.filter(is_recommendable()).select(*columns)
        return build_digests(searches_df, candidates_df, self._offers, ["exported_on"])

    def _current(self, table: Table) -> DataFrame:
        # Small enough to broadcast: one row per export.
        prepared_df = broadcast(self.store.read(self.PREPARED))
        df = self.store.read(table).join(
            prepared_df, ["exported_on", WRITTEN_IN.name], "semi"
        )
        return df.drop(WRITTEN_IN.name)


def exports_to_users_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and publish the exported lines, then build lookups, posts and emails from the messages.

    Writes `publisher` (rejected lines), `messages`, `consumer` (lookup store) and `outbox` under
    `output_dir`. Rerun to resume or to ingest new exports. The result lists the records in each
    `channel`: 'store', 'post' or 'mail'.
    """
    path = output_dir or scratch_path(spark, "to-users")
    topic = MessageSink.folder(f"{path}/messages")
    publisher = ExportPublisher(spark, f"{path}/publisher", topic)
    publisher.catch_up(stream_table(spark, data_dir, "export_lines"))
    consumer = ExportConsumer(spark, f"{path}/consumer")
    if publisher.store.last_batch():
        consumer.catch_up(topic.stream(spark))
    outbox = NewsOutbox(spark, f"{path}/outbox")
    outbox.update(consumer, read_table(spark, data_dir, "saved_searches"))

    post_records = inline(from_json("body", ArrayType(build_schema(EXPORT_FIELDS))))
    channels = {
        "mail": outbox.mails().select("exported_on", "user_id", inline("offers")),
        "post": outbox.posts().select("exported_on", post_records),
        "store": consumer.records(),
    }
    mail_df, post_df, store_df = (
        df.withColumn("channel", lit(name)) for name, df in channels.items()
    )
    combined_df = mail_df.unionByName(
        post_df.unionByName(store_df), allowMissingColumns=True
    )
    return combined_df.select(
        "channel", "exported_on", "user_id", "unique_id", "place", "deal", "price"
    )
