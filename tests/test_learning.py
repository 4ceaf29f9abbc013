"""Tests for the models: held-out accuracy against mean baselines, data leakage and edge cases."""

import math
from collections import defaultdict
from statistics import fmean, median

import pytest
from pyspark.sql.functions import length

from forecourt.cars_sql import LATEST_ADS, INSIGHTS
from forecourt.learning import titles as title_rules
from forecourt.learning.completion import completed_deal_insights
from forecourt.learning.prices import (
    PriceModel,
    fair_price_estimates,
    suspicious_bargains,
)
from forecourt.learning.titles import apply_rules, model_from_title
from forecourt.learning.years import YearModel, estimate_unknown_year
from forecourt.operators.dedup import keep_first
from tests import made_up
from tests.helpers import (
    Dataset,
    index_by_id,
    frame,
    run_sql,
    isolated_session,
    table_rows,
    write_tables,
)

NEARLY_NEW_CAR = {"make": "Avor", "model": "Grand One", "year": 2023, "mileage": 13000}


def names(ad):
    return ad["make"], ad["model"]


def guess(row):
    return row["predicted_make"], row["predicted_model"]


def is_held_out(ad):
    return ad["record_id"] % 5 == 0


def pair_held_out_with_training_ads(dataset, predicate):
    """Pair each held-out ad with the training ads of the same make and model.

    Only ads matching the SQL predicate are used. Groups with fewer than 30 training ads are skipped.
    """
    ads = run_sql(
        dataset.dir,
        f"FROM {LATEST_ADS} WHERE make || model IS NOT NULL AND {predicate}",
    )
    training_ads = defaultdict(list)
    for ad in ads:
        if not is_held_out(ad):
            training_ads[names(ad)].append(ad)
    held_out = [(ad, training_ads[names(ad)]) for ad in ads if is_held_out(ad)]
    eval_pairs = [(ad, group) for ad, group in held_out if len(group) >= 30]
    assert len(eval_pairs) >= 200
    return eval_pairs


def override_held_out_values(dataset, output_dir, **overrides):
    ads = [
        ad | overrides if is_held_out(ad) else ad
        for ad in table_rows(dataset.dir, "raw_ads")
    ]
    return Dataset(dataset.spark, write_tables(output_dir, raw_ads=ads))


def create_market_dataset(spark, output_dir, ads):
    """Create a dataset of synthetic market ads plus the given ads, keyed by unique ID."""
    extra_ads = [
        ad | {"unique_id": key, "record_id": -n}
        for n, (key, ad) in enumerate(ads.items(), 1)
    ]
    return Dataset(
        spark,
        write_tables(
            output_dir, raw_ads=made_up.generate_market_ads(seed=1) + extra_ads
        ),
    )


def column(df, column_name):
    return {key: row[column_name] for key, row in index_by_id(df).items()}


def test_price_model_outperforms_mean_baseline(sample, tmp_path):
    fair_prices = column(fair_price_estimates(*sample, str(tmp_path)), "fair_price")
    eval_pairs = pair_held_out_with_training_ads(sample, "price > 0")
    error = median(
        abs(fair_prices[ad["unique_id"]] / ad["price"] - 1) for ad, _ in eval_pairs
    )
    baseline_error = median(
        abs(fmean(other["price"] for other in group) / ad["price"] - 1)
        for ad, group in eval_pairs
    )
    assert error <= 0.75 * baseline_error
    report = sample.spark.read.parquet(f"{tmp_path}/report").first()
    assert tuple(report) == pytest.approx(
        (len(eval_pairs), error, baseline_error), rel=0.05
    )


def test_year_model_outperforms_mean_baseline(sample, tmp_path):
    years = column(estimate_unknown_year(*sample, str(tmp_path)), "estimated_year")
    eval_pairs = pair_held_out_with_training_ads(sample, "year BETWEEN 1950 AND 2030")
    error = fmean(abs(years[ad["unique_id"]] - ad["year"]) for ad, _ in eval_pairs)
    baseline_error = fmean(
        abs(fmean(other["year"] for other in group) - ad["year"])
        for ad, group in eval_pairs
    )
    assert error <= 0.75 * baseline_error
    report = sample.spark.read.parquet(f"{tmp_path}/report").first()
    thresholds = [
        (ad, fmean(other["year"] for other in group) + 3) for ad, group in eval_pairs
    ]
    points = [
        ad["year"] > threshold
        for ad, threshold in thresholds
        if round(years[ad["unique_id"]]) > threshold
    ]
    expected = (len(eval_pairs), error, baseline_error, len(points), sum(points))
    assert tuple(report) == pytest.approx(expected)


def test_title_classifier_meets_accuracy_threshold(sample, tmp_path):
    predictions = index_by_id(model_from_title(*sample, str(tmp_path)))
    eval_pairs = pair_held_out_with_training_ads(sample, "title_chunk IS NOT NULL")
    accuracy = fmean(
        guess(predictions[ad["unique_id"]]) == names(ad) for ad, _ in eval_pairs
    )
    assert accuracy >= 0.8
    report = sample.spark.read.parquet(f"{tmp_path}/report").first()
    assert tuple(report) == pytest.approx((len(eval_pairs), accuracy))


@pytest.mark.parametrize(
    ("job", "model", "name", "spoiled", "limits"),
    [
        (
            fair_price_estimates,
            PriceModel,
            "fair_price",
            {"price": 77.0},
            (1e-300, 1e300),
        ),
        (
            estimate_unknown_year,
            YearModel,
            "estimated_year",
            {"year": 1977},
            (1950, 2030),
        ),
    ],
    ids=["price", "year"],
)
def test_edge_case_estimates_are_bounded_reproducible_and_leakage_free(
    awkward, cramped, tmp_path, job, model, name, spoiled, limits
):
    ads = run_sql(awkward.dir, f"FROM {LATEST_ADS}")
    estimates = column(job(*awkward, f"{tmp_path}/out"), name)
    assert estimates.keys() == index_by_id(ads).keys()
    assert all(limits[0] <= estimate <= limits[1] for estimate in estimates.values())

    loaded_model = model.load(awkward.spark, f"{tmp_path}/out/model")
    assert (
        column(loaded_model.predict(frame(awkward.spark, "raw_ads", ads)), name)
        == estimates
    )
    modified_dataset = override_held_out_values(
        awkward, tmp_path / "changed", **spoiled
    )
    assert column(job(cramped, modified_dataset.dir), name) == pytest.approx(
        estimates, rel=1e-12
    )


def test_title_classifier_predicts_training_labels_without_leakage(awkward, tmp_path):
    titled_ads = run_sql(
        awkward.dir, f"FROM {LATEST_ADS} WHERE title_chunk IS NOT NULL"
    )
    training_labels = {
        names(ad) for ad in titled_ads if not is_held_out(ad) and None not in names(ad)
    }
    predictions = index_by_id(model_from_title(*awkward))
    assert predictions.keys() == index_by_id(titled_ads).keys()
    assert set(map(guess, predictions.values())) <= training_labels
    modified_dataset = override_held_out_values(
        awkward, tmp_path, make="Secret", model="Secret"
    )
    assert index_by_id(model_from_title(*modified_dataset)) == predictions


def test_title_classifier_is_case_insensitive(spark, tmp_path):
    titles = {"loud": "GRAND ONE!", "quiet": "grand one!", "plain": "Nice one"}
    dataset = create_market_dataset(
        spark, tmp_path, {key: {"title_chunk": titles[key]} for key in titles}
    )
    models = column(model_from_title(*dataset), "predicted_model")
    assert [models[key] for key in titles] == ["Grand One", "Grand One", "One"]


@pytest.mark.parametrize("limit", ["1m", "4k", "-1"])
def test_apply_rules_selects_best_rule_without_sorting_all_matches(
    spark, monkeypatch, limit
):
    def checked_keep_first(df, *args):
        assert df.count() <= len(titles)
        return keep_first(df, *args)

    monkeypatch.setattr(title_rules, "keep_first", checked_keep_first)
    session = isolated_session(spark, {"spark.sql.autoBroadcastJoinThreshold": limit})
    rules = [("one", "A", 0.5), ("grand", "B", 0.5), ("grand one", "C", 0.9)]
    rules += [(f"w{n}", "D", n / 1000) for n in range(300)]
    rules_df = session.createDataFrame(
        rules, "cue string, predicted string, reliability double"
    )
    titles = [
        (1, "Grand One " * 20),
        (2, "one grand"),
        (3, "w7 w250 w8"),
        (4, "other"),
        (5, None),
    ]
    titles += [(None, "w1"), (None, "one")]
    titles_df = session.createDataFrame(titles, "id int, title string").withColumn(
        "n", length("title")
    )
    assert list(
        map(
            tuple,
            apply_rules(titles_df, "id", "title", rules_df).orderBy("id").collect(),
        )
    ) == [
        (None, 3, "one", "A", 0.5),
        (1, 200, "grand one", "C", 0.9),
        (2, 9, "grand", "B", 0.5),
        (3, 10, "w250", "D", 0.25),
        (4, 5, "", None, None),
        (5, None, "", None, None),
    ]


def test_only_implausible_bargains_are_quarantined(spark, tmp_path):
    suspicious_ads = {
        "token_price": NEARLY_NEW_CAR | {"price": 1.0},
        "instalment": NEARLY_NEW_CAR | {"price": 499.0},
        "far_below_fair_price": NEARLY_NEW_CAR | {"price": 9000.0},
        "impossible_mileage": NEARLY_NEW_CAR | {"mileage": -5},
        "impossible_year": NEARLY_NEW_CAR | {"year": 4000},
    }
    valid_ads = {
        "fair": NEARLY_NEW_CAR | {"price": 34000.0},
        "unpriced": NEARLY_NEW_CAR | {"price": 0.0},
    }
    dataset = create_market_dataset(spark, tmp_path, suspicious_ads | valid_ads)
    reasons = column(suspicious_bargains(*dataset, f"{tmp_path}/out"), "reason")

    assert {key: reason for key, reason in reasons.items() if reason} == {
        key: key for key in suspicious_ads
    }
    released = index_by_id(spark.read.parquet(f"{tmp_path}/out/released"))
    assert released.keys() == reasons.keys() - suspicious_ads.keys() >= valid_ads.keys()


def test_missing_price_scored_as_low_is_quarantined(spark, tmp_path):
    luxury_car = NEARLY_NEW_CAR | {"model": "Royal"}
    ads = {
        "dear": luxury_car | {"price": 150000.0, "mileage": 200000},
        "mute": luxury_car | {"price": 0.0},
    }
    reasons = column(
        suspicious_bargains(*create_market_dataset(spark, tmp_path, ads)), "reason"
    )
    assert reasons["mute"] == "point_without_price"


def test_missing_values_are_imputed_from_available_fields(spark, tmp_path):
    ads = {
        "terse": {
            "title_chunk": "Nice Grand One",
            "mileage": 26000,
            "price": 35000.0,
            "year": 0,
        },
        "contradicted": {"title_chunk": "Nice Grand One", "make": "Belt"},
        "silent": {},
    }
    actual = index_by_id(
        completed_deal_insights(*create_market_dataset(spark, tmp_path, ads))
    )
    imputed_ad = actual["terse"]
    assert names(imputed_ad) == ("Avor", "Grand One") and imputed_ad["names_guessed"]
    assert (
        math.isclose(imputed_ad["year"], 2022, abs_tol=1) and imputed_ad["year_guessed"]
    )
    assert imputed_ad["deal"] == "Interesting"
    assert names(actual["contradicted"]) == ("Belt", None)
    assert names(actual["silent"]) == (None, None) and actual["silent"]["year"] is None


def test_imputation_preserves_all_ads_and_existing_values(awkward):
    original_ads = index_by_id(run_sql(awkward.dir, f"FROM {INSIGHTS}"))
    imputed_ads = index_by_id(completed_deal_insights(*awkward))
    assert imputed_ads.keys() == original_ads.keys()
    for key, ad in original_ads.items():
        known_columns = [
            name for name in ("make", "model", "year") if ad[name] not in (None, 0)
        ]
        unchanged_columns = (
            [*known_columns, "deal"] if len(known_columns) == 3 else known_columns
        )
        assert all(imputed_ads[key][name] == ad[name] for name in unchanged_columns)


@pytest.mark.parametrize(
    "job",
    [
        fair_price_estimates,
        estimate_unknown_year,
        model_from_title,
        suspicious_bargains,
        completed_deal_insights,
    ],
)
def test_empty_input_returns_no_estimates(empty, job):
    assert job(*empty).isEmpty()
