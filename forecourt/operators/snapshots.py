"""Build point-in-time snapshots from versioned records, and detect changes between snapshots."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    explode,
    get,
    inline,
    lag,
    lead,
    lit,
    product,
    size,
    struct,
    when,
)

from forecourt.operators.dedup import keep_latest
from forecourt.scratch import materialize


def distinct_days(df: DataFrame, date_expr: Column) -> list[date]:
    """Collect the distinct non-null dates. The result is bounded by date range, not row count."""
    return [
        day for (day,) in df.select(date_expr).distinct().collect() if day is not None
    ]


def _date_array(dates: Iterable[date]) -> Column:
    return array(*(lit(day.isoformat()) for day in sorted(set(dates)))).cast(
        "array<date>"
    )


def snapshots_as_of(
    df: DataFrame, key: str, version: Sequence[str], snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return the latest version of each key on or before each snapshot date (`as_of`).

    The first `version` column is the date. Each version is materialized once, with the index of
    its first snapshot and the number of snapshots until it is superseded. The result explodes
    these rows without a shuffle, so it is cheap to read again.
    """
    dates = _date_array(snapshot_dates)
    version_date = col(version[0])
    start = col("_first")
    indexed = df.filter(version_date <= array_max(dates)).withColumn(
        "_first", size(F.filter(dates, lambda day: day < version_date))
    )
    end = coalesce(
        lead(start).over(Window.partitionBy(key).orderBy(start)), size(dates)
    )
    spans = keep_latest(indexed, [key, "_first"], version).withColumn(
        "_days", end - start
    )
    as_of = explode(F.slice(dates, start + 1, "_days")).alias("as_of")
    return materialize(spans, "spans").select(as_of, *df.columns)


def diff_snapshots(
    df: DataFrame, key: str, date_col: str, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return the changes between each full snapshot and the previous one.

    `snapshot_dates` must list every snapshot, including empty ones. `df` must have one row per
    date and key, which bounds the window size. `change` is 'added', 'changed' or 'removed', and
    the other columns are returned in the `old` and `new` structs.
    """
    dates = _date_array(snapshot_dates)
    value_cols = [name for name in df.columns if name not in (date_col, key)]
    position = col("_number")
    record = col("_record")
    previous = col("_previous")
    key_window = Window.partitionBy(key).orderBy(position)
    history = df.withColumns(
        {
            "_number": array_position(dates, col(date_col)),
            "_record": struct(*value_cols),
        }
    ).withColumns(
        {
            "_previous": when(
                lag(position).over(key_window) == position - 1,
                lag(record).over(key_window),
            ),
            "_stays": lead(position).over(key_window).eqNullSafe(position + 1),
        }
    )
    upsert_event = struct(
        date_col,
        when(previous.isNull(), "added")
        .when(previous != record, "changed")
        .alias("change"),
        previous.alias("old"),
        record.alias("new"),
    )
    delete_event = struct(
        get(dates, position.cast("int")).alias(date_col),
        when(~col("_stays"), "removed").alias("change"),
        record.alias("old"),
        lit(None).alias("new"),
    )
    changes = history.select(key, inline(array(upsert_event, delete_event)))
    return changes.dropna(subset=[date_col, "change"])


def compute_lifetimes(
    df: DataFrame,
    key: str,
    date_col: str,
    snapshot_dates: Sequence[date],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each key's lifetime in `days`, from its first snapshot to the one after its last.

    A key in the latest snapshot is right-censored at that date, and its `ended` flag is false.
    `snapshot_dates` must list every snapshot. `extra_aggs` are additional per-key aggregates.
    """
    dates = _date_array(snapshot_dates)
    removal_date = get(dates, array_position(dates, F.max(date_col)).cast("int"))
    return df.groupBy(key).agg(
        datediff(coalesce(removal_date, F.max(date_col)), F.min(date_col)).alias(
            "days"
        ),
        removal_date.isNotNull().alias("ended"),
        *extra_aggs,
    )


def estimate_survival(lifetimes: DataFrame, group_col: str) -> DataFrame:
    """Compute the Kaplan-Meier table for each group. Windows hold one row per distinct duration."""
    asc_window = Window.partitionBy(group_col).orderBy("days")
    desc_window = Window.partitionBy(group_col).orderBy(desc("days"))
    num_events = col("gone")
    num_censored = col("still_listed")
    return (
        lifetimes.groupBy(group_col, "days")
        .agg(
            count_if("ended").alias("gone"),
            count_if(~col("ended")).alias("still_listed"),
        )
        .withColumn("at_risk", F.sum(num_events + num_censored).over(desc_window))
        .select(group_col, "days", "at_risk", num_events, num_censored)
        .withColumn(
            "staying", product(1 - num_events / col("at_risk")).over(asc_window)
        )
    )
