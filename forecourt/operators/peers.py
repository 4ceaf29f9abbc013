"""Compute means over neighbouring rows in two integer columns, without a pairwise self-join."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, lit, sequence

from forecourt.operators.baseline import Metric, group_totals
from forecourt.operators.skew import join_lookup

_BAND_WIDTH_FACTOR = 4


class PeerTolerance(NamedTuple):
    """The maximum difference (`reach`) allowed between peers in `column`."""

    column: str
    reach: int


def with_peer_mean(
    df: DataFrame,
    keys: Sequence[str],
    metric: Metric,
    narrow: PeerTolerance,
    wide: PeerTolerance,
) -> DataFrame:
    """Add each row's peer count (`peers`) and the mean of `metric` over its peers (`peer_mean`).

    Peers are the other rows with the same keys that are within both tolerances; none of these
    values may be missing. Rows are pre-aggregated by the keys and both tolerance columns. The
    totals are exploded across the `narrow` range, and the `wide` range is computed as the
    difference of two running sums. These run within fixed-width bands that overlap their
    neighbours, so the tolerances bound the window partition size regardless of group size.
    """
    point_cols = [*keys, narrow.column, wide.column]
    wide_value = col(wide.column).cast("long")
    width = _BAND_WIDTH_FACTOR * wide.reach + 1
    bands = sequence(
        floor((wide_value - wide.reach) / width),
        floor((wide_value + wide.reach) / width),
    )
    narrow_value = col(narrow.column).cast("long")
    exploded = (
        group_totals(df, point_cols, [metric])
        .withColumn(
            "_lane",
            explode(sequence(narrow_value - narrow.reach, narrow_value + narrow.reach)),
        )
        .withColumn("_band", explode(bands))
        .withColumn("_position", wide_value)
    )

    band_window = Window.partitionBy(*keys, "_lane", "_band").orderBy("_position")
    through_end = band_window.rangeBetween(Window.unboundedPreceding, wide.reach)
    before_start = band_window.rangeBetween(Window.unboundedPreceding, -wide.reach - 1)
    range_sums = {
        name: F.sum(name).over(through_end)
        - coalesce(F.sum(name).over(before_start), lit(0))
        for name in [metric.count_column, *metric.sum_columns]
    }
    is_original = (col("_lane") == narrow_value) & (
        col("_band") == floor(wide_value / width)
    )
    peer_totals = (
        exploded.withColumns(range_sums)
        .filter(is_original)
        .select(*point_cols, *range_sums)
    )
    return join_lookup(df, peer_totals, point_cols, "inner").select(
        *df.columns,
        (col(metric.count_column) - 1).alias("peers"),
        metric.mean_of_others().alias("peer_mean"),
    )
