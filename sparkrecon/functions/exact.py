"""Exact decimal arithmetic for percentages and thresholds.

Money and prices stay in decimal end to end. Thresholds are turned into decimal
literals from their text, so a comparison never passes through binary floating
point. Division uses ``try_divide`` so a zero divisor gives NULL rather than an
error, the behaviour the grading rules expect.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HUNDRED = Decimal("100")


def dec(value) -> Column:
    """A decimal literal from an int, str or Decimal (never through a float)."""
    if isinstance(value, float):
        raise TypeError("pass thresholds as str, int or Decimal, not float")
    return F.lit(Decimal(str(value)))


def percent_change(new: Column, base: Column) -> Column:
    """(new - base) / base * 100, exact; NULL when either is NULL or base is 0.

    With DECIMAL(12,4) or DECIMAL(14,2) inputs the quotient carries 17 decimal
    places, far below the gap between any such quotient and a rounding or
    threshold boundary, so later rounding and comparisons are exact.
    """
    return F.try_divide((new - base) * dec(HUNDRED), base)


def percent_exceeds(diff: Column, base: Column, threshold) -> Column:
    """diff / base * 100 > threshold, exact, by cross-multiplication.

    Mirrors a plain SQL ratio test: a NULL input, a zero base or a negative
    base (which makes the ratio negative for a non-negative diff) never
    exceeds a positive threshold. Returns a non-NULL boolean.
    """
    test = (base > 0) & (diff * dec(HUNDRED) > dec(threshold) * base)
    return F.coalesce(test, F.lit(False))


def rounded_ratio_pct(num: Column, den: Column, places: int) -> Column:
    """num * 100 / den for counts, rounded half away from zero; NULL if den is 0."""
    n = num.cast(T.DecimalType(18, 0))
    d = den.cast(T.DecimalType(18, 0))
    return F.round(F.try_divide(n * dec(HUNDRED), d), places)


def grade(value: Column, tiers, default: str | None) -> Column:
    """Label by the first tier whose threshold ``value`` exceeds.

    ``tiers`` is a sequence of (threshold, label) pairs from the highest
    threshold down; a NULL value falls through to ``default``.
    """
    expr = None
    for threshold, label in tiers:
        cond = value > dec(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
