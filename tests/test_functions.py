"""Tests for column expressions. All input strings, including malformed JSON, are synthetic."""

import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forecourt.functions.escaped_csv import escape, join_fields, split_fields
from forecourt.functions.json_text import parse_with_envelope, unwrap_single_object
from forecourt.functions.text import clean_text, fold, words
from forecourt.functions.values import clamp, try_cast_strict, utc_day
from forecourt.schemas import DATE, DOUBLE, INT, Field, build_schema


def assert_expression_results(spark, expression, expected, input_type="string"):
    df = spark.createDataFrame([(value,) for value in expected], f"value {input_type}")
    assert [
        actual for (actual,) in df.select(expression(col("value"))).collect()
    ] == list(expected.values())


def test_clean_text_nullifies_blanks_and_truncates_by_code_point(spark):
    expected = {
        None: None,
        "": None,
        " \t\r\n ": None,
        " a": " a",
        "\u00a0": "\u00a0",
        "    a": "   ",
        "🚗🚗🚗🚗": "🚗🚗🚗",
    }
    assert_expression_results(spark, lambda text: clean_text(text, width=3), expected)


@pytest.mark.parametrize(
    ("target", "converted", "refused"),
    [
        (
            INT,
            {"+7": 7, "007": 7, "-2147483648": -(2**31)},
            ["12.0", " 1", "1\n", "2147483648"],
        ),
        (
            DOUBLE,
            {"1e3": 1000.0, "-.5": -0.5, "5.": 5.0},
            ["NaN", "1e999", "12d", "1,5", ""],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2023", "2023-1-1", "0000-01-01"],
        ),
    ],
)
def test_try_cast_strict_returns_null_for_invalid_input(
    spark, target, converted, refused
):
    assert_expression_results(
        spark,
        lambda text: try_cast_strict(text, target),
        converted | dict.fromkeys(refused),
    )


def test_clamp_preserves_null(spark):
    assert_expression_results(
        spark, lambda value: clamp(value, 1, 3), {0: 1, 2: 2, 9: 3, None: None}, "int"
    )


def test_utc_day_ignores_session_time_zone(spark):
    expected = {
        datetime(2024, 2, 1, 23, 59, 59, 999999, UTC): date(2024, 2, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC): date(1969, 12, 31),
    }
    assert_expression_results(spark, utc_day, expected, "timestamp")


def test_fold_normalizes_case_accents_unicode_form_and_whitespace(spark):
    variants = ["Ávor One", "A\u0301VOR one", " avor \t\n ONE "]
    assert_expression_results(
        spark, fold, dict.fromkeys(variants, "avor one") | {None: "", "Ø": "ø"}
    )


def test_words_preserves_accents_and_splits_on_non_alphanumerics(spark):
    assert_expression_results(
        spark, words, {"Logron\u0303o-ÉST_4x4 🚗": ["logron\u0303o", "ést", "4x4"]}
    )


def test_json_parsing_requires_exactly_one_object_per_line(spark):
    def parse(line):
        return unwrap_single_object(
            parse_with_envelope(line, build_schema([Field("a")]))
        )["a"]

    valid = {
        ' {"a": "x"} ': "x",
        '{"a": 1, "a": 2}': "2",
        '{"a": {"b": [1]}}': '{"b":[1]}',
    }
    invalid = [
        "",
        '{"a": 1',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
        "{'a': 1}",
    ]
    invalid += [
        '{"a": 1} x',
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 1},null],"_closed":true}',
    ]
    invalid += ['{"a":"a"},{"a":"b"}],"x":[1', '{"a":"a"},null],"x":[1', '{"a":1}]}']
    assert_expression_results(spark, parse, valid | dict.fromkeys(invalid))


def test_split_fields_treats_escaped_characters_as_literals(spark):
    expected = {
        'a,,"b"': ["a", "", '"b"'],
        r"a\,b,c\\,\n,": ["a,b", "c\\", "n", ""],
        "a,b\\": None,
    }
    assert_expression_results(spark, split_fields, expected)


FIELD_TEXT_STRATEGY = st.text(',\\nr\n\r"$1 \ufeffé🚗', max_size=8)


@given(st.lists(st.tuples(FIELD_TEXT_STRATEGY, FIELD_TEXT_STRATEGY), min_size=100))
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
def test_escaped_fields_round_trip_as_single_record(spark, pairs):
    line = join_fields([escape(col("a")), escape(col("b"))])
    df = spark.createDataFrame(pairs, "a string, b string")
    actual = df.select(line, split_fields(line)).collect()
    assert [tuple(fields) for _, fields in actual] == pairs
    assert not any(
        re.search(r"[\n\r]", re.sub(r"(?s)\\.", "", text)) for text, _ in actual
    )
