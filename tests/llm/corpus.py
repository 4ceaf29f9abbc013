"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  leading and   trailing  ",
    "a b c a b c\na b c\na b c\n\n \na b c ",
    "İstanbul ΣΊΣΥΦΟΣ ﬁ é e\u0301 \u00a0no break \x1c\x85 \ufeff",
    "😀 𝒳 \U0010ffff \x00 ▁marked▁ <s> <|endoftext|> <0x41>",
    "漢字だけの文章で空白がない" * 20,
    "12345 67890 !!! ###",
]

# Column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key",
    "words",
    "host",
    "rank",
    "_computed",
    "_salt",
    "a.b",
    "c`d",
    "x0",
)


def generate_text(seed, num_words):
    """Generate synthetic text in which a few words are common and most are rare."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si tu vo we".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def collect_sorted(df, key="doc_id"):
    """Collect rows as dicts, sorted by `key` with nulls first."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: (row[key] is not None, row[key], repr(row)))


def with_conflicting_columns(df, *output_cols):
    """Add pass-through columns, including a map, and stale `output_cols` to be overwritten."""
    literal_cols = {name: lit(name) for name in (*CONFLICTING_COLUMNS, *output_cols)}
    return df.withColumns(literal_cols | {"tags": create_map(lit("k"), lit(1))})


def assert_conflicting_columns_preserved(rows):
    assert rows
    for row in rows:
        assert [row[name] for name in CONFLICTING_COLUMNS] == list(
            CONFLICTING_COLUMNS
        ) and row["tags"] == [("k", 1)]
