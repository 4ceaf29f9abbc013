"""Business rules for deduplicating car ads and grading deals."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from forecourt.functions.values import null_if_zero
from forecourt.operators.baseline import Metric
from forecourt.operators.dedup import keep_latest
from forecourt.operators.scoring import ScoringRule, Scorecard
from forecourt.schemas import AD_COLUMNS

MODEL = ("make", "model")
CAR_IDENTITY_COLUMNS = ("make", "model", "year", "mileage", "city")
SEARCH_FILTERS = ("make", "model", "region")

# Version ordering: the latest date takes precedence, with ties broken by the highest id.
RECORD_VERSION = ("date", "record_id")
MESSAGE_VERSION = ("date", "message_id")

MILEAGE = Metric("mileage")
PRICE = Metric("price", fractional=True)
YEAR = Metric("year")
METRICS = (MILEAGE, PRICE, YEAR)
GRADED_VALUES = (*MODEL, *(metric.name for metric in METRICS))

# Grade labels for scores 0 to 3, the threshold for each point, and defaults for missing values.
GRADES = ("Bad", "Average", "Interesting", "Good")
DEAL_SCORECARD = Scorecard(
    group=MODEL,
    rules=(
        ScoringRule(MILEAGE, gap=50000, unknown_value=800000, missing_mean=0),
        ScoringRule(PRICE, gap=4000, unknown_value=100000, missing_mean=0),
        ScoringRule(YEAR, gap=3, lower_is_better=False, missing_mean=3000),
    ),
    labels=GRADES,
)

# The ML jobs treat values outside these ranges as data entry errors.
PLAUSIBLE_YEARS = (1950, 2030)
PLAUSIBLE_MILEAGES = (1, 3_000_000)


def get_latest_ads(
    raw_ads: DataFrame, columns: Sequence[str] = AD_COLUMNS
) -> DataFrame:
    """Return the latest loaded version of each ad."""
    return keep_latest(raw_ads, ["unique_id"], RECORD_VERSION).select(*columns)


def latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each ad, dropping messages with a null `unique_id`."""
    return keep_latest(
        messages.dropna(subset="unique_id"), ["unique_id"], MESSAGE_VERSION
    )


def has_car_identity() -> Column:
    """Check that all `CAR_IDENTITY_COLUMNS` are known, so the car can be matched across ads."""
    columns = [
        null_if_zero(name) if name in ("year", "mileage") else col(name)
        for name in CAR_IDENTITY_COLUMNS
    ]
    return reduce(operator.and_, (column.isNotNull() for column in columns))


def deal_score() -> Column:
    """Return the numeric score of the grade in `deal`, used to order grades."""
    return array_position(lit(list(GRADES)), col("deal")) - 1


def is_highly_graded() -> Column:
    return col("deal").isin("Good", "Interesting")


def is_recommendable() -> Column:
    """Check whether an ad can be recommended to users: highly graded with a positive price."""
    return is_highly_graded() & (col("price") > 0)
