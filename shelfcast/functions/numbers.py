"""Numeric rules: casts with defaults and the three rounding conventions.

The server rounds a forecast half to even, the browser rounds event-adjusted
demand half up, and till subtotals are rounded to cents half away from zero on
the shortest decimal text of the double.  Each is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def demand_units(prediction: Column) -> Column:
    """Round half to even to a whole number of units, never below 0 (2.5 -> 2, 3.5 -> 4)."""
    return F.greatest(F.lit(0).cast("long"), F.bround(prediction, 0).cast("long"))


def round_half_up(x: Column) -> Column:
    """floor(x + 0.5) as BIGINT, in double arithmetic."""
    return F.floor(x + F.lit(0.5)).cast("long")


def round_cents(x: Column) -> Column:
    """Two decimals, halves away from zero on the shortest decimal text (1.005 -> 1.01).

    Spark's ``round`` on a DOUBLE goes through the double's shortest decimal
    representation, which is exactly this rule.
    """
    return F.round(x, 2)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(numerator, denominator)
