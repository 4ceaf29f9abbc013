import re

from pyspark.sql.functions import array, col, lit, repeat, struct

from forecourt.llm import spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS[1:],
    "😀 " * 700 + generate_text(1, 2000),
    "x" * 512,
    "y " * 512,
]


def test_matches_use_code_point_offsets_and_can_be_replaced(spark):
    matches_df = documents(spark, TEXTS).withColumn(
        "found", spans.find_matches(col("text"), "[a-m]+")
    )
    masked = spans.replace_spans(
        col("text"), col("found"), lambda _, n: repeat(lit("#"), n)
    )
    for row in collect_sorted(matches_df.withColumn("masked", masked)):
        expected = [
            (m.start(), m.end(), m[0]) for m in re.finditer("[a-m]+", row["text"])
        ]
        assert [tuple(span.values()) for span in row["found"]] == expected
        assert row["masked"] == re.sub("[a-m]", "#", row["text"])


def test_overlapping_and_nested_spans_are_counted_and_replaced_once(spark):
    offsets = [(1, 6), (2, 3), (4, 8), (8, 9), (11, 12)]
    spans_col = array(
        *(struct(lit(a).alias("start"), lit(b).alias("end")) for a, b in offsets)
    )
    replaced = spans.replace_spans(
        lit("abcdefghijklm"), spans_col, lambda _, n: n.cast("string")
    )
    assert spark.range(1).select(spans.covered_length(spans_col), replaced).first() == (
        9,
        "a521jk1m",
    )
