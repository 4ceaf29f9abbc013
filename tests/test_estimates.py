"""Check the error bounds of approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from forecourt.cars_sql import KNOWN_VALUES
from forecourt.plans.estimates import (
    approx_duplicate_audit,
    approx_model_quantiles,
    frequent_ad_ids,
)
from tests.helpers import Dataset, run_sql, isolated_session, table_rows, write_tables


def assert_audit_is_close(data):
    ids_by_period = defaultdict(list, all=[])
    for row in table_rows(data.dir, "raw_ads"):
        for period in ("all", f"{row['date']:%Y-%m}" if row["date"] else "undated"):
            ids_by_period[period].append(row["unique_id"])

    audit = approx_duplicate_audit(*data).collect()
    assert sorted(row.period for row in audit) == sorted(ids_by_period)
    for period, total_ids, distinct_ids in audit:
        exact_distinct = len(set(ids_by_period[period]))
        assert total_ids == len(ids_by_period[period])
        assert abs(distinct_ids - exact_distinct) <= max(2, 0.05 * exact_distinct)


def assert_quantiles_are_close(data):
    groups = defaultdict(list)
    for row in run_sql(data.dir, f"FROM {KNOWN_VALUES} ORDER BY value"):
        if row["make"] is not None and row["model"] is not None:
            groups[row["make"], row["model"], row["metric"]].append(row["value"])

    estimates = approx_model_quantiles(*data).collect()
    assert sorted(row[:3] for row in estimates) == sorted(groups)
    for row in estimates:
        values = groups[row[:3]]
        tolerance = 1 + len(values) / 100
        assert row.known_values == len(values)
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def assert_frequent_id_estimates(data):
    counts = Counter(row["unique_id"] for row in table_rows(data.dir, "raw_ads"))
    num_rows = counts.total()
    estimates = dict(frequent_ad_ids(*data).collect())
    assert estimates.keys() >= {
        key for key, count in counts.items() if count >= num_rows / 500
    }
    for key, estimate in estimates.items():
        assert (
            counts[key] >= num_rows / 1000
            and abs(estimate - counts[key]) <= num_rows / 1000
        )


def test_distinct_ads_per_month(data):
    assert_audit_is_close(data)


def test_quantiles_per_model(data):
    assert_quantiles_are_close(data)


def test_frequent_ids(data):
    assert_frequent_id_estimates(data)


def test_frequent_ids_with_empty_partitions(awkward):
    session = isolated_session(awkward.spark, {"spark.sql.adaptive.enabled": "false"})
    assert_frequent_id_estimates(awkward._replace(spark=session))


def test_error_bounds_hold_when_sketches_reach_capacity(spark, tmp_path):
    """Ids near the upper and lower frequency thresholds are spread evenly across 80000 rows."""
    ids = [
        "often" if n % 500 == 0 else "seldom" if n % 1100 == 1 else str(n)
        for n in range(80000)
    ]
    ads = [
        {
            "record_id": n,
            "unique_id": key,
            "make": "Avor",
            "model": "One",
            "mileage": n * n % 99991,
        }
        for n, key in enumerate(ids)
    ]
    data = Dataset(spark, write_tables(tmp_path, raw_ads=ads))
    assert_audit_is_close(data)
    assert_quantiles_are_close(data)
    assert_frequent_id_estimates(data)
