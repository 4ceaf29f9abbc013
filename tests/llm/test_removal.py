import pytest
from pyspark.sql.functions import lit, nullif

from forecourt.llm import removal
from forecourt.operators.skew import join_lookup
from forecourt.scratch import write_and_measure
from tests.helpers import assert_same_rows, isolated_session


# A 4k limit allows an 8192-bit bitmap, giving about 100 false positives for the 300 excluded keys.
@pytest.mark.parametrize(
    "limit, joined", [("1m", 3000), ("4k", 450), ("100", 3000), ("-1", 3000)]
)
def test_removes_same_rows_at_any_threshold_and_bitmap_prunes_join(
    spark, monkeypatch, limit, joined
):
    def checked_join_lookup(df, **kwargs):
        assert 300 <= df.count() <= joined
        return join_lookup(df, **kwargs)

    monkeypatch.setattr(removal, "join_lookup", checked_join_lookup)
    session = isolated_session(spark, {"spark.sql.autoBroadcastJoinThreshold": limit})
    df = session.range(3000).withColumn("key", nullif("id", lit(10)))
    excluded_keys = write_and_measure(df.filter("id % 10 = 0").select("key"))
    assert_same_rows(
        removal.without(df, excluded_keys, ["key"]), df.filter("id % 10 != 0")
    )
