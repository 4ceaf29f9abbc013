"""Feature expressions shared by multiple models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, sqrt, when

from forecourt.cars import PLAUSIBLE_MILEAGES, PLAUSIBLE_YEARS


def plausible_year() -> Column:
    return when(col("year").between(*PLAUSIBLE_YEARS), col("year"))


def plausible_mileage() -> Column:
    return when(col("mileage").between(*PLAUSIBLE_MILEAGES), col("mileage"))


def positive_price() -> Column:
    return when(col("price") > 0, col("price"))


def mileage_band() -> Column:
    """Bucket mileage into widening bands: about 6000 km wide at 10000, and 19000 km at 100000."""
    return floor(sqrt(plausible_mileage()) / 30)
