"""Jobs that prepare insights for downstream delivery services. Nothing is sent to users here."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from forecourt.cars import (
    DEAL_SCORECARD,
    METRICS,
    MODEL,
    SEARCH_FILTERS,
    get_latest_ads,
    is_recommendable,
    latest_messages,
    deal_score,
)
from forecourt.functions.text import words
from forecourt.operators.baseline import baseline
from forecourt.operators.dedup import top_n_per_key
from forecourt.operators.matching import find_cheapest_matches, count_matches
from forecourt.operators.packing import batch_json_records
from forecourt.operators.scoring import grade
from forecourt.plans.grading import graded_ads
from forecourt.schemas import (
    GRADING_COLUMNS,
    SHORT_COLUMNS,
    Field,
    ad_fields,
    build_schema,
)
from forecourt.scratch import (
    materialize,
    write_and_measure,
    scratch_path,
    scratch_scope,
)
from forecourt.sources.messages import MessageSink, to_messages
from forecourt.sources.store import Store, Table
from forecourt.sources.tables import read_table, write_table

_INDEXED_COLUMNS = ("make", "model", "city", "region")


class RequestOutbox:
    """Outbox of request bodies, each a JSON array of graded ads. An ad is batched at most once."""

    BODIES = Table("bodies", (Field("request_id"), Field("body")))
    PACKED = Table.of_new_keys("packed", ad_fields("unique_id"), "unique_id")

    def __init__(self, spark: SparkSession, path: str, records_per_body: int = 500):
        self.store = Store(spark, path, [self.BODIES, self.PACKED])
        self.records_per_body = records_per_body

    def add(self, insights_df: DataFrame) -> None:
        with self.store.batch() as batch:
            new_df = insights_df.join(self.store.read(self.PACKED), "unique_id", "anti")
            records = write_and_measure(
                to_messages(new_df.select(*insights_df.columns), "unique_id")
            )
            bodies_df = batch_json_records(
                records, "key", "value", self.records_per_body
            )
            request_id = concat(lit(f"{batch.number}-"), "name")
            batch.write(self.BODIES, bodies_df.withColumn("request_id", request_id))
            batch.write(
                self.PACKED, records.frame.withColumnRenamed("key", "unique_id")
            )

    def bodies(self) -> DataFrame:
        return self.store.read(self.BODIES)


def _collect_top_offers(
    offers: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return one row per key with its top `limit` offers as a ranked array."""
    top_df = top_n_per_key(
        offers, keys, [deal_score().desc(), col("price"), col("unique_id")], limit
    )
    offer_struct = struct(
        "place", *(name for name in offers.columns if name not in keys)
    )
    return top_df.groupBy(*keys).agg(
        sort_array(collect_list(offer_struct)).alias("offers")
    )


def build_digests(
    searches_df: DataFrame,
    candidates_df: DataFrame,
    offers: int,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Collect the top `offers` ads matching each user's searches, per user and `extra_keys`."""
    matches_df = find_cheapest_matches(
        searches_df,
        candidates_df,
        SEARCH_FILTERS,
        [*extra_keys, "deal"],
        tie_break="unique_id",
        limit=offers,
    )
    user_offers_df = matches_df.select(
        *extra_keys, "user_id", "unique_id", "deal", "price"
    ).distinct()
    return _collect_top_offers(user_offers_df, [*extra_keys, "user_id"], offers)


def _recommendable_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    graded_df = graded_ads(spark, data_dir, [*GRADING_COLUMNS, "region"])
    return graded_df.filter(is_recommendable()).select(
        *SEARCH_FILTERS, "unique_id", "deal", "price"
    )


def publish_insight_messages(
    spark: SparkSession, data_dir: str, sink: MessageSink | None = None
) -> DataFrame:
    """Publish every graded ad as a JSON message keyed by its id, and read the messages back."""
    sink = sink or MessageSink.folder(scratch_path(spark, "messages"))
    with scratch_scope(spark):
        published_df = sink.publish(
            to_messages(graded_ads(spark, data_dir), "unique_id")
        )
    return published_df.toDF("message_key", "message_value")


def top_deals_per_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, offers: int = 10
) -> DataFrame:
    """Write a lookup table of each model's top offers that have a price, by grade and then price."""
    path = output_dir or scratch_path(spark, "top-deals")
    with scratch_scope(spark):
        candidates_df = (
            graded_ads(spark, data_dir, GRADING_COLUMNS)
            .dropna(subset=MODEL)
            .filter(col("price") > 0)
            .select(*MODEL, "unique_id", "deal", "price", "mileage", "year")
        )
        top_offers_df = write_table(
            _collect_top_offers(candidates_df, MODEL, offers), path
        )
    return top_offers_df.select(*MODEL, inline("offers"))


def mail_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, offers: int = 5
) -> DataFrame:
    """Write one digest per user to an outbox: the best current deals for their saved searches."""
    path = output_dir or scratch_path(spark, "digests")
    searches_df = read_table(spark, data_dir, "saved_searches")
    with scratch_scope(spark):
        outbox_df = write_table(
            build_digests(searches_df, _recommendable_ads(spark, data_dir), offers),
            path,
        )
    return outbox_df.select("user_id", inline("offers"))


def saved_search_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current good deals per saved search to identify overly narrow or broad searches."""
    searches_df = read_table(spark, data_dir, "saved_searches")
    match_counts_df = count_matches(
        searches_df, _recommendable_ads(spark, data_dir), SEARCH_FILTERS
    )
    return match_counts_df.select("search_id", "user_id", col("matches").alias("deals"))


def insights_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an inverted index of graded ads on make, model and location, and count ads per term.

    The index has one row per field, term and ad. Sorting by term within partitions lets readers
    skip most of each file and avoids shuffling all rows of a common term to a single task.
    """
    path = output_dir or scratch_path(spark, "search-index")
    with scratch_scope(spark):
        texts_df = graded_ads(
            spark, data_dir, [*GRADING_COLUMNS, "city", "region"]
        ).unpivot(["unique_id", "deal"], list(_INDEXED_COLUMNS), "field", "text")
        term = explode(array_distinct(words(col("text")))).alias("term")
        postings_df = texts_df.select("field", term, "unique_id", "deal")
        index_df = write_table(postings_df.sortWithinPartitions("term", "field"), path)
    return index_df.groupBy("field", "term").agg(
        count("*").alias("ads"), count_if(col("deal") == "Good").alias("good_ads")
    )


def post_request_bodies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade ads first seen in the updates, batch them into an outbox, and return its records."""
    outbox = RequestOutbox(spark, output_dir or scratch_path(spark, "requests"))
    with scratch_scope(spark):
        existing_df = materialize(
            get_latest_ads(read_table(spark, data_dir, "raw_ads"), GRADING_COLUMNS)
        )
        updates_df = latest_messages(read_table(spark, data_dir, "ad_updates"))
        new_df = materialize(
            updates_df.join(existing_df, "unique_id", "anti").select(*SHORT_COLUMNS)
        )
        outbox.add(grade(new_df, DEAL_SCORECARD, baseline(existing_df, MODEL, METRICS)))
    body_schema = ArrayType(
        build_schema([*ad_fields("unique_id", "price"), Field("deal")])
    )
    return outbox.bodies().select(inline(from_json("body", body_schema)), "request_id")
