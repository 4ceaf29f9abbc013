"""All addresses, numbers, credentials and names in these tests are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from forecourt.llm import queries
from forecourt.llm.identifiers import DETECTORS, find_mentions, build_name_detector
from forecourt.llm.sanitisation import Sanitiser
from tests.helpers import physical_plan, isolated_session, collect_stage_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    )
    return sum(terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_mentions(text):
    mentions = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(mentions, key=lambda span: span[1])


def test_detectors_match_reference_on_random_fragments(spark):
    fragments = [
        "a",
        "é😀",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "0",
        "25",
        "256",
        "007",
        "_",
        "x.y",
    ]
    fragments += ["a@b.c", "1.2.3", "4111 1111 1111 1111", "+1 (555) 010-9999", "\n"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(4000)]
    for row in collect_sorted(
        documents(spark, texts).withColumn("found", find_mentions(col("text")))
    ):
        actual = [(span["kind"], span["start"], span["end"]) for span in row["found"]]
        assert actual == reference_mentions(row["text"]), row["text"]


def test_sample_audit_lists_every_base_span(sample, sample_documents):
    result = queries.personal_data_spans(*sample)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    for row, document in zip(collect_sorted(result), sample_documents, strict=True):
        base_spans = [
            "{}:{}:{}".format(*span) for span in reference_mentions(document["text"])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:email|ip|card|phone):\d+:\d+", row["spans"]) == base_spans
        )
        assert all(
            row[f"n_{kind}"] == sum(kind in span for span in base_spans)
            for kind in REFERENCE_DETECTORS
        )


def make_cooccurrence_corpus():
    """Build texts where Quillon and Kalozz occur only with one email and "kal" is a common prefix."""
    pii_texts = [
        f"{generate_text(n, 9)} Quillon Kalozz writes to q@example.org today"
        for n in range(8)
    ]
    return [
        *pii_texts,
        *(f"{generate_text(100 + n, 400)} writes to them today" for n in range(60)),
    ]


def test_disclosing_terms_are_generalised_or_removed(cramped):
    texts = make_cooccurrence_corpus()
    rows = collect_sorted(Sanitiser().sanitise(documents(cramped, texts)))
    expected = [
        f"{generate_text(n, 9)} [REMOVED] kal* writes to [EMAIL] today"
        for n in range(8)
    ]
    assert [row["text"] for row in rows] == expected + texts[8:]
    assert [span["kind"] for span in rows[0]["spans"]] == ["term", "term", "email"]


@pytest.mark.parametrize("prefixes, general", [((3, 1), "kal*"), ((), "[REMOVED]")])
def test_prefix_class_counts_are_preserved_when_other_terms_are_truncated(
    spark, prefixes, general
):
    texts = make_cooccurrence_corpus()
    rows = collect_sorted(
        Sanitiser(prefixes=prefixes).sanitise(documents(spark, texts))
    )
    expected = [
        f"{generate_text(n, 9)} [REMOVED] {general} writes to [EMAIL] today"
        for n in range(8)
    ]
    assert [row["text"] for row in rows] == expected + texts[8:]


def test_weakly_associated_term_is_masked_only_at_lower_threshold(spark):
    # P(c) = 8/76 and P(c | t) = 1/2, so the term discloses 69% of the entity's information.
    docs = documents(
        spark,
        [
            *make_cooccurrence_corpus(),
            *(f"Quillon {generate_text(n, 5)}" for n in range(8)),
        ],
    )
    strict = collect_sorted(Sanitiser(disclosure=0.68, everywhere=True).sanitise(docs))
    lenient = collect_sorted(Sanitiser(disclosure=0.70).sanitise(docs))
    assert sum("Quillon" in row["text"] for row in strict) == 0
    assert sum("Quillon" in row["text"] for row in lenient) == 16


def sanitise_in_corpus(session, texts):
    """Return `texts` sanitised within a corpus where only their capitalised words are rare."""
    common_words = " ".join(
        sorted(set(re.findall(r"(?<!\S)[a-z]+(?!\S)", " ".join(texts))))
    )
    background_texts = [f"{common_words} {n}" for n in range(200)]
    rows = collect_sorted(
        Sanitiser().sanitise(documents(session, [*texts, *background_texts]))
    )
    assert [row["text"] for row in rows[len(texts) :]] == background_texts
    return [row["text"] for row in rows[: len(texts)]]


def test_masks_names_of_entities_in_one_or_two_documents(spark):
    texts = [
        "ask Quillon at q@example.org",
        "ask Zeddo at 10.0.0.1",
        "tell Zeddo at 10.0.0.1",
    ]
    expected = [
        "ask [REMOVED] at [EMAIL]",
        "ask [REMOVED] at [IP]",
        "tell [REMOVED] at [IP]",
    ]
    assert sanitise_in_corpus(spark, texts) == expected


def test_masks_name_in_signature_shared_across_documents(cramped):
    templates = [
        f"{generate_text(n, 9)} {generate_text(50, 60)} {{}} at {{}} {generate_text(51, 60)}"
        for n in range(20)
    ]
    texts = [template.format("Quillon", "q@example.org") for template in templates]
    expected = [template.format("[REMOVED]", "[EMAIL]") for template in templates]
    assert sanitise_in_corpus(cramped, texts) == expected


def test_masks_name_despite_duplicates_and_email_containing_it(spark):
    texts = ["ask Quillon at quillon@example.org"] * 100
    texts += [f"{verb} quillon@example.org" for verb in ("ask", "tell")]
    expected = ["ask [REMOVED] at [EMAIL]"] * 100 + ["ask [EMAIL]", "tell [EMAIL]"]
    assert sanitise_in_corpus(spark, texts) == expected


@pytest.mark.parametrize("near", [0, 3])
def test_masks_name_in_heading_when_email_is_in_signature(spark, near):
    templates = [
        f"{{}} {generate_text(n, 5 if n < near else 100)} {{}}" for n in range(10)
    ]
    texts = [template.format("Quillon", "q@example.org") for template in templates]
    expected = [template.format("[REMOVED]", "[EMAIL]") for template in templates]
    assert sanitise_in_corpus(spark, texts) == expected


@pytest.mark.parametrize("limit", ["1m", "64", "-1"])
def test_masks_disclosing_name_in_documents_without_the_email(spark, limit):
    session = isolated_session(spark, {"spark.sql.autoBroadcastJoinThreshold": limit})
    templates = [
        f"{verb} {{0}} at {{1}}" for verb in ("ask", "tell", "thank", "call", "meet")
    ]
    templates += ["{0} is ill 😀 , so -- {0}"] * 2
    texts = [
        template.format("Quillon Zeddo", "q@example.org") for template in templates
    ]
    expected = [
        template.format("[REMOVED] [REMOVED]", "[EMAIL]") for template in templates
    ]
    assert sanitise_in_corpus(session, texts) == expected


@pytest.mark.parametrize("everywhere, apart", [(False, "Zeddo"), (True, "[REMOVED]")])
def test_corpus_wide_masking_is_opt_in_for_single_cooccurrence(
    spark, everywhere, apart
):
    # P(c) = 1/202 and P(c | t) = 2/5, so the term discloses 83% of the entity's information.
    docs = documents(spark, ["Zeddo q@example.org", "Zeddo", *map(str, range(200))])
    rows = collect_sorted(
        Sanitiser(disclosure=0.8, everywhere=everywhere).sanitise(docs)
    )
    assert [row["text"] for row in rows[:2]] == ["[REMOVED] [EMAIL]", apart]


def test_masks_name_with_final_sigma_regardless_of_following_text(spark):
    texts = ["ask ΣΊΣΥΦΟΣ.ask q@example.org"]
    assert sanitise_in_corpus(spark, texts) == ["ask [REMOVED].ask [EMAIL]"]


def test_masks_secrets_in_documents_without_other_pii(spark):
    cases = {
        'the token = "0123abcd4567ef89" is for Quillon': 'the token = "[SECRET]" is for [REMOVED]',
        "the api key is API_KEY=made-up-4-tests": "the api key is API_KEY=[SECRET]",
        "a password 😀 {'password': 'madeupword'}": "a password 😀 {'password': '[SECRET]'}",
        "the secret : patience": "the secret : patience",
        "a token = 42": "a token = 42",
    }
    assert sanitise_in_corpus(spark, list(cases)) == list(cases.values())


def test_audit_lists_secrets_separately_from_base_spans(spark, tmp_path):
    docs = documents(spark, ['a@b.c token = "0123abcd"'])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = collect_sorted(queries.personal_data_spans(spark, str(tmp_path)))
    assert (row["spans"], row["n_secret"]) == ("email:0:5,secret:15:23", 1)
    assert row["base_sha256"] == hashlib.sha256(b"email:0:5").hexdigest()


def test_masks_every_name_in_long_contact_list(spark):
    contact_list = " ".join(f"Q{n} at u{n}@example.org" for n in range(2000))
    expected = " ".join(["[REMOVED] at [EMAIL]"] * 2000)
    assert sanitise_in_corpus(spark, [contact_list]) == [expected]


def test_preserves_edge_case_rows_and_duplicates_do_not_inflate_disclosure(cramped):
    cases = [
        (text, text)
        for text in [*EDGE_CASE_TEXTS, "a" * 200_000 + " @", "1 " * 100_000]
    ]
    cases += [("😀 ask Ada Quill at 10.0.0.1", "😀 ask [PERSON] at [IP]")] * 30
    cases += [("4111111111111111@example.org, +4111111111111111", "[EMAIL], +[CARD]")]
    cases += [("é x@y.zz" * 5000, "é [EMAIL]" * 5000)]
    texts, expected = zip(*cases)
    docs = documents(cramped, texts, [None, *(n // 2 for n in range(len(texts) - 1))])
    sanitiser = Sanitiser(
        [*DETECTORS, build_name_detector("person", ["ada", "ada quill"])]
    )
    rows = collect_sorted(sanitiser.sanitise(with_conflicting_columns(docs, "spans")))
    assert sorted((row["text"] for row in rows), key=repr) == sorted(expected, key=repr)
    assert_conflicting_columns_preserved(rows)


def test_non_disclosing_terms_are_not_shuffled(spark):
    session = isolated_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"})
    common = " ".join(f"c{n}" for n in range(300))
    pii_texts = [f"{common} Q{n} u{n}@example.org" for n in range(200)]
    background_texts = [" ".join(f"w{n}x{i}" for i in range(300)) for n in range(200)]
    docs = documents(session, pii_texts + background_texts)
    rows, shuffle_records = collect_stage_metrics(
        session,
        lambda: collect_sorted(Sanitiser().sanitise(docs)),
        "shuffleWriteRecords",
    )
    assert all(
        re.fullmatch(rf"{common} q\d*\* \[EMAIL]", row["text"]) for row in rows[:200]
    )
    assert [row["text"] for row in rows[200:]] == background_texts
    # The PII texts contain 60,000 common words; the background adds 60,000 found in no PII text.
    assert shuffle_records < 20_000


@pytest.mark.parametrize("limit", ["1m", "64"])
def test_scores_name_by_most_frequent_entity_with_nulls_and_duplicates(spark, limit):
    session = isolated_session(spark, {"spark.sql.autoBroadcastJoinThreshold": limit})
    verbs = ("ask", "tell", "thank", "call", "meet")
    cases = [
        (f"{verb} Quillon at q@example.org", f"{verb} [REMOVED] at [EMAIL]")
        for verb in verbs
    ]
    cases += [("ask Quillon at 10.0.0.1", "ask [REMOVED] at [IP]")]
    cases += [(f"ask Zeddo at 10.0.1.{n}", "ask Zeddo at [IP]") for n in range(5)]
    cases += [(None, None), ("", ""), ("bare@example.org", "[EMAIL]")]
    cases += [(f"{' '.join(verbs)} at {n}",) * 2 for n in range(200)]
    texts, expected = zip(*cases * 2)
    docs = documents(session, texts, [None, *(n // 2 for n in range(len(texts) - 1))])
    rows = collect_sorted(Sanitiser().sanitise(docs))
    assert sorted((row["text"] for row in rows), key=repr) == sorted(expected, key=repr)


def test_masks_mentions_without_surrounding_terms(spark):
    rows = collect_sorted(
        Sanitiser().sanitise(documents(spark, ["q@example.org", None]))
    )
    assert [row["text"] for row in rows] == ["[EMAIL]", None]


def test_empty_input_returns_no_rows(spark):
    assert Sanitiser().sanitise(documents(spark, [])).collect() == []
