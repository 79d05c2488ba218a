"""Numeric helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sort position of an age band label without any number.
NO_BAND_ORDER = 999


def percentage(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100 as a double, or 0.0 when the denominator is 0."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.coalesce(ratio * F.lit(100.0), F.lit(0.0))


def percentage_or_null(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


def band_order(label: Column) -> Column:
    """First run of digits in an age band label, NO_BAND_ORDER when there is none."""
    digits = F.regexp_extract(label, r"(\d+)", 1)
    return F.coalesce(
        F.when(digits != F.lit(""), digits.try_cast("int")),
        F.lit(NO_BAND_ORDER),
    ).cast("int")
