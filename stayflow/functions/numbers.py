"""Helpers for doubles that may be NaN, infinite or affected by floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Also false for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero.

    Floating-point error is rounded off first, so summation order cannot change which way a tie rounds.
    """
    return F.round(F.round(amount, 8), 2)


def clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
