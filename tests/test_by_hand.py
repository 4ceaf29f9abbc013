"""Boundary tests with hand-calculated expected results. All ads are synthetic."""

import json
from datetime import date, timedelta

import pytest

from forecourt.plans import delivery, exports, feed, history, markets, reports, updates
from tests.helpers import write_tables
from tests.made_up import START, format_export_line

DAY = date(2023, 6, 1)
CAR = {"make": "Avor", "model": "One", "date": DAY}


def day(offset):
    return DAY + timedelta(offset)


def make_ad(unique_id, **overrides):
    return CAR | {"unique_id": unique_id} | overrides


def with_row_numbers(column, rows):
    return [row | {column: row_number} for row_number, row in enumerate(rows)]


def make_export_lines(*exports_by_week):
    lines = [
        {
            "exported_on": day(7 * week),
            "line": format_export_line(record) if record else "cut off",
        }
        for week, records in enumerate(exports_by_week)
        for record in records
    ]
    return with_row_numbers("line_id", lines)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *columns, raw_ads=(), **tables):
        data_dir = write_tables(
            tmp_path, raw_ads=with_row_numbers("record_id", raw_ads), **tables
        )
        rows = job(spark, data_dir).select(*columns or "*").collect()
        assert len(set(rows)) == len(rows)
        return set(map(tuple, rows))

    return run_job


def test_price_drop_of_exactly_five_percent_triggers_notice(run):
    price_drops = {
        "a": (1001, 950.95),
        "b": (4999, 4749.05),
        "c": (10000, 9500),
        "d": (10000, 9500.01),
    }
    existing_ads = [
        make_ad(ad_id, price=old) for ad_id, (old, _) in price_drops.items()
    ]
    ad_updates = with_row_numbers(
        "message_id",
        [make_ad(ad_id, price=new) for ad_id, (_, new) in price_drops.items()],
    )
    notices = run(
        updates.price_drop_notices,
        "unique_id",
        raw_ads=existing_ads,
        ad_updates=ad_updates,
    )
    assert notices == {("a",), ("b",), ("c",)}


def test_trailing_window_looks_back_89_days(run):
    ads = [make_ad("old", price=30000), make_ad("89", date=day(89), price=10000)]
    ads += [make_ad("90", date=day(90), price=6000)]
    assert run(
        markets.trailing_baseline_deals, "unique_id", "avg_price", "deal", raw_ads=ads
    ) == {
        ("old", 30000, "Bad"),
        ("89", 20000, "Average"),
        ("90", 8000, "Bad"),
    }


def test_baseline_falls_back_below_ten_ads(run):
    ads = [make_ad(f"ten-{n}") for n in range(10)] + [
        make_ad(f"nine-{n}", model="Two") for n in range(9)
    ]
    ads += [make_ad(f"rare-{n}", make="Belt") for n in range(9)]
    columns = ("unique_id", "baseline_level", "baseline_ads")
    expected = {("ten-0", "model", 10), ("nine-0", "make", 19), ("rare-0", "all", 28)}
    assert run(markets.fallback_baseline_deals, *columns, raw_ads=ads) >= expected


def test_comparable_ads_are_within_20000_km_and_one_year(run):
    cars = {
        "a": (10000, 2010, 1000),
        "b": (30000, 2011, 5001),
        "c": (30001, 2010, 9000),
    }
    cars["d"] = (10000, 2013, 1000)
    ads = [
        make_ad(ad_id, mileage=km, year=year, price=price)
        for ad_id, (km, year, price) in cars.items()
    ]
    expected = {
        ("a", 1, 5001, 1),
        ("b", 2, 5000, 0),
        ("c", 1, 5001, 0),
        ("d", 0, None, 0),
    }
    assert run(markets.comparable_ads_price, raw_ads=ads) == expected


def test_reverting_to_earlier_price_starts_new_period(run):
    ads = [
        make_ad("a", date=day(n), price=price)
        for n, price in enumerate([900, 0, 900, 800, 900])
    ]
    assert run(history.ad_price_history, raw_ads=ads) == {
        ("a", day(0), day(3), 900, None),
        ("a", day(3), day(4), 800, -100),
        ("a", day(4), None, 900, 100),
    }


def test_leave_one_out_mean_excludes_own_price(run):
    ads = [
        make_ad("cheap", price=5000),
        make_ad("dear", price=10000),
        make_ad("alone", model="Two", price=1),
    ]
    columns = ("unique_id", "avg_price", "deal", "usual_deal")
    assert run(markets.leave_one_out_deals, *columns, raw_ads=ads) == {
        ("cheap", 10000, "Average", "Bad"),
        ("dear", 5000, "Bad", "Bad"),
        ("alone", None, "Bad", "Bad"),
    }


def test_saved_search_matches_good_deals_up_to_max_price(run):
    ads = [
        make_ad("good", price=1000, mileage=1, region="North"),
        make_ad("bad", price=9999, mileage=200000),
    ]
    search_filters = [
        {},
        {"max_price": 1000},
        {"max_price": 999.99},
        {"region": "South"},
        {"model": "One"},
    ]
    searches = with_row_numbers(
        "search_id", [filters | {"user_id": 1} for filters in search_filters]
    )
    reach = run(delivery.saved_search_reach, raw_ads=ads, saved_searches=searches)
    assert reach == {(0, 1, 1), (1, 1, 1), (2, 1, 0), (3, 1, 0), (4, 1, 1)}


def test_feed_reconciliation_accounts_for_every_line(run):
    def make_feed_line(unique_id, day_offset):
        return json.dumps({"uniqueId": unique_id, "date": str(day(day_offset))})

    files = [
        [make_feed_line("a", 5), make_feed_line("b", 1), "{"],
        [make_feed_line("a", 4), make_feed_line("b", 1), make_feed_line("b", 1)],
    ]
    lines = [
        {"file_name": f"{n}.gz", "delivered_at": START + timedelta(n), "line": line}
        for n, file in enumerate(files)
        for line in file
    ]
    reconciliation = run(
        feed.feed_reconciliation, ad_feed=with_row_numbers("line_id", lines)
    )
    assert reconciliation == {("0.gz", 3, 1, 1, 1), ("1.gz", 3, 0, 2, 1)}


def test_export_changes_use_last_line_per_ad(run):
    unchanged_ad = make_ad("same", deal="Bad", price=1)
    updated_ad = make_ad("b", deal="Good", price=0)
    lines = make_export_lines(
        [unchanged_ad, make_ad("b")],
        [make_ad("same", price=2), unchanged_ad, updated_ad],
        [None],
        [unchanged_ad],
    )
    assert run(exports.export_changes, export_lines=lines) == {
        (day(0), "same", "added", None, "Bad", None, 1),
        (day(0), "b", "added", None, None, None, None),
        (day(7), "b", "changed", None, "Good", None, 0),
        (day(14), "same", "removed", "Bad", None, 1, None),
        (day(14), "b", "removed", "Good", None, 0, None),
        (day(21), "same", "added", None, "Bad", None, 1),
    }


def test_days_on_market_right_censors_active_ads(run):
    a, b, c, d = (make_ad(ad_id, deal="Good") for ad_id in "abcd")
    lines = make_export_lines(
        [a, b, c], [b, d], [c | {"deal": "Bad"}, d, make_ad("new")]
    )
    assert run(exports.days_on_market, export_lines=lines) == {
        ("Good", 7, 4, 1, 1, 0.75),
        ("Good", 14, 2, 1, 1, 0.375),
        (None, 0, 1, 0, 1, 1.0),
    }


def test_mileage_rollback_can_inflate_score(run):
    ads = [
        make_ad("turned", mileage=20000),
        make_ad("rounded", mileage=180000),
        make_ad("rising", mileage=100000),
    ]
    observations = [
        ("turned", -4, 150000),
        ("turned", -3, 0),
        ("turned", -2, 9),
        ("turned", -2, 140000),
    ]
    observations += [
        ("rounded", -1, 180001),
        ("rising", -1, 5),
        ("other", -2, 9),
        ("other", -1, 1),
    ]
    readings = [
        {"unique_id": ad_id, "date": day(n), "mileage": km}
        for ad_id, n, km in observations
    ]
    assert run(history.mileage_rollbacks, raw_ads=ads, mileage_readings=readings) == {
        ("turned", 20000, "Average", 2, 120000, DAY, 150000, True),
        ("rounded", 180000, "Bad", 1, 1, DAY, 180001, False),
    }


def test_grade_is_fragile_if_it_varies_within_confidence_interval(run):
    # The mean is 10000 with a standard error of 2887, so its confidence interval is 4342 to 15658.
    small_sample_ads = [
        make_ad("cheap", price=5000),
        make_ad("middle", price=10000),
        make_ad("dear", price=15000),
    ]
    control_ads = [make_ad(f"usual-{n}", model="Two", price=10000) for n in range(40)]
    control_ads += [
        make_ad("bargain", model="Two", price=5000),
        make_ad("alone", model="Three", price=9000),
    ]
    columns = "unique_id", "deal", "worst_deal", "best_deal"
    assert run(
        reports.fragile_grades, *columns, raw_ads=small_sample_ads + control_ads
    ) == {
        ("cheap", "Average", "Bad", "Average"),
        ("middle", "Bad", "Bad", "Average"),
    }


def test_price_index_matches_cars_across_consecutive_months(run):
    observations = [
        ("a", 0, 7),
        ("a", 29, 1000),
        ("a", 30, 640),
        ("a", 61, 320),
        ("b", 0, 50),
    ]
    observations += [
        ("b", 30, 50),
        ("typo", 0, 100),
        ("typo", 30, 201),
        ("gap", 0, 9),
        ("gap", 61, 8),
    ]
    ads = [make_ad(ad_id, date=day(n), price=price) for ad_id, n, price in observations]
    ads += [make_ad("b", model="Two", date=day(61), price=60)]
    assert sorted(run(reports.make_price_index, raw_ads=ads)) == [
        ("Avor", day(30), 2, 1, 0, pytest.approx(0.8), pytest.approx(0.8)),
        ("Avor", day(61), 1, 1, 0, pytest.approx(0.5), pytest.approx(0.4)),
    ]


def test_regional_price_levels_control_for_model_mix(run):
    offers = [("North", "One", 1000), ("South", "One", 2000), ("South", "One", 1)]
    offers += [
        ("North", "Two", 40000),
        ("North", "Two", 10000),
        ("South", "Two", 40000),
    ]
    offers += [("North", "Rare", 900000), (None, "One", 5000)]
    ads = [
        make_ad(str(n), region=r, model=m, price=p)
        for n, (r, m, p) in enumerate(offers)
    ]
    columns = "region", "ads", "models", "price_level"
    assert sorted(run(reports.regional_price_levels, *columns, raw_ads=ads)) == [
        ("North", 3, 2, pytest.approx(0.5)),
        ("South", 2, 2, pytest.approx(2)),
    ]
