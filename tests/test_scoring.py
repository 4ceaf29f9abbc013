"""Tests for means, points and grades against hand-calculated or brute-force results."""

import math
import random
from statistics import fmean, pstdev

import pytest
from pyspark.sql.functions import col

from forecourt.cars import DEAL_SCORECARD, GRADES, PRICE
from forecourt.operators.baseline import Metric, baseline, group_totals, merge_totals
from forecourt.operators.robust import sigma_clipped_means
from forecourt.operators.scoring import (
    ScoringRule,
    Scorecard,
    MissingValuePolicy,
    grade,
    label,
)

MEANS = {
    "usual": (120000.0, 7200.0, 2010.0),
    "extreme": (900000.0, 150000.0, 2010.0),
    "undated": (120000.0, 7200.0, None),
}

# Each case is (model, mileage, price, year, expected points for each `MissingValuePolicy`).
SCORING_CASES = {
    "beats every mean": ("usual", 69999, 3199.99, 2014, (3, 3, 3)),
    "lies on every threshold": ("usual", 70000, 3200.0, 2013, (0, 0, 0)),
    "all zero": ("usual", 0, 0.0, 0, (0, 0, 2)),
    "all null": ("usual", None, None, None, (0, 0, 0)),
    "all zero below the stand-ins": ("extreme", 0, 0.0, 0, (2, 0, 2)),
    "all null below the stand-ins": ("extreme", None, None, None, (2, 0, 0)),
    "one mean is missing": ("undated", 1000, 1000.0, 2020, (2, 2, 0)),
    "absurd and without means": ("unseen", -60000, -5000.0, 4000, (3, 0, 0)),
    "names no model": (None, 1000, 1000.0, 2020, (0, 0, 0)),
}


@pytest.mark.parametrize(("position", "unknowns"), list(enumerate(MissingValuePolicy)))
def test_grade_applies_missing_value_policy(spark, position, unknowns):
    means_df = spark.createDataFrame(
        [
            ("Avor", model, *values)
            for model, values in (MEANS | {None: MEANS["usual"]}).items()
        ],
        "make string, model string, avg_mileage double, avg_price double, avg_year double",
    )
    ads_df = spark.createDataFrame(
        [(name, "Avor", *case[:-1]) for name, case in SCORING_CASES.items()],
        "name string, make string, model string, mileage int, price double, year int",
    )
    grades_df = grade(ads_df, DEAL_SCORECARD.treating(unknowns), means_df).select(
        "name", "deal"
    )
    expected = {
        name: GRADES[case[-1][position]] for name, case in SCORING_CASES.items()
    }
    assert dict(grades_df.collect()) == expected


def test_label_returns_default_for_out_of_range_points(spark):
    points = col("id").cast("int")
    labels_df = spark.range(3, 5).select(
        label(points, GRADES), label(points, GRADES, "Unknown")
    )
    assert list(map(tuple, labels_df.collect())) == [
        ("Good", "Good"),
        (None, "Unknown"),
    ]


def test_scorecard_supports_non_car_data(spark):
    scorecard = Scorecard(
        group=("town",),
        rules=(
            ScoringRule(Metric("rent"), gap=100),
            ScoringRule(Metric("area"), gap=5, lower_is_better=False),
        ),
        labels=("poor", "fair", "great"),
        unknowns=MissingValuePolicy.GUARDED,
        grade_column="verdict",
    )
    flats_df = spark.createDataFrame(
        [("Ulm", 500, 80), ("Ulm", 1000, 40), ("Ulm", 0, 90)],
        "town string, rent int, area int",
    )
    grades_df = grade(flats_df, scorecard).select("rent", "verdict")
    assert dict(grades_df.collect()) == {500: "great", 1000: "poor", 0: "fair"}


def test_mean_is_bitwise_identical_regardless_of_row_order(spark):
    rng = random.Random(0)
    prices = [round(rng.uniform(0.01, 90000), 2) for _ in range(3000)]
    df = spark.createDataFrame([(price,) for price in prices], "price double")
    means = {
        baseline(df.repartition(num_partitions), [], [PRICE]).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert means == {math.fsum(prices) / len(prices)}


def test_retracted_extreme_price_does_not_affect_mean(spark):
    df = spark.createDataFrame(
        [(1, 0.1, 1), (1, 1e30, 1), (2, 1e30, -1)],
        "delivery int, price double, sign int",
    )
    totals_df = group_totals(df, ["delivery"], [PRICE], col("sign"))
    assert merge_totals(totals_df, [], [PRICE]).select(PRICE.mean()).first()[0] == 0.1


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_sigma_clipping_iteratively_removes_masked_outliers(request, session):
    values = [1e9 + offset for offset in (*range(30), -1e3, 1e5, 1e7, 1e12)]
    inliers, iterations = values, 0
    while outliers := [
        x for x in inliers if abs(x - fmean(inliers)) > 3 * pstdev(inliers) + 0.000001
    ]:
        inliers, iterations = [x for x in inliers if x not in outliers], iterations + 1

    weighted_df = request.getfixturevalue(session).createDataFrame(
        [("a", value, 2) for value in values], "key string, value double, weight long"
    )
    (actual,) = sigma_clipped_means(weighted_df, ["key"]).collect()
    assert iterations == 4 and tuple(actual) == (
        "a",
        2 * len(inliers),
        8,
        iterations,
        fmean(inliers),
    )
