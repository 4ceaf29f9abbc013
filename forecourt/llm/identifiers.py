"""Regex-based PII detection: email and IP addresses, card numbers, phone numbers and secrets.

The patterns use possessive quantifiers and restrict where a match can start, which avoids stack
overflows and quadratic runtime on long runs of letters or digits. A match that fails validation is
discarded without retrying a shorter match.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from forecourt.llm import spans
from forecourt.llm.columns import lower_ascii

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_SECRET_NAME = "(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_card(value: Column) -> Column:
    digits = _extract_digits(value)
    return length(digits).between(14, 19) & _passes_luhn(digits)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class Detector:
    """Detection rule for one type of sensitive entity.

    Matches of `pattern` are kept if they pass `valid`. Matches that `identity` normalises to the
    same value refer to the same entity. `marker` is a substring of every match, used as a prefilter
    so that most documents skip the regex search.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower_ascii
    marker: str = ""


def _build_secret_detector(separator: str) -> Detector:
    """Build a detector for values assigned with `separator` to a key such as token or password.

    To avoid false positives in prose, a value must have at least eight characters and either be
    quoted or contain a digit.
    """
    assignment = rf"""{_SECRET_NAME}["']?[ \t]{{0,8}}{separator}[ \t]{{0,8}}"""
    quoted = rf"""(?<={assignment}["'])[^\s"']++(?=["'])"""
    unquoted = rf"""(?<={assignment})[^\s"'0-9{separator}]*+[0-9][^\s"']*+"""
    pattern = rf"""(?<=[{separator} \t"'])(?=[^\s"']{{8}})(?:{quoted}|{unquoted})"""
    return Detector("secret", pattern, identity=lambda value: value, marker=separator)


EMAIL = Detector(
    "email",
    rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    marker="@",
)
IP = Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address)
CARD = Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits)
PHONE = Detector(
    "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits, marker="+"
)
IDENTIFIERS = (EMAIL, IP, CARD, PHONE)
SECRETS = (_build_secret_detector("="), _build_secret_detector(":"))
DETECTORS = (*IDENTIFIERS, *SECRETS)


def build_name_detector(kind: str, names: Sequence[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for `names`, such as people or diagnoses."""
    alternatives = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
    pattern = (
        rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternatives or '(?!)'})(?![\p{{L}}\p{{N}}])"
    )
    return Detector(kind, pattern, identity=lower)


def find_mentions(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return detected spans with `kind` and `entity`, sorted by start, then by detector order."""

    def apply_detector(rank: int, detector: Detector) -> Column:
        search_text = when(text.contains(detector.marker), text).otherwise("")
        matches = spans.find_matches(search_text, detector.pattern)
        return transform(
            F.filter(matches, lambda match: detector.valid(match["value"])),
            lambda match: struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
                lit(detector.kind).alias("kind"),
                xxhash64(lit(detector.kind), detector.identity(match["value"])).alias(
                    "entity"
                ),
            ),
        )

    return sort_array(
        concat(*(apply_detector(*ranked) for ranked in enumerate(detectors)))
    )
