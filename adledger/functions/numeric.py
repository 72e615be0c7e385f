"""Exact decimal arithmetic as Column expressions.

Money is never a double. Ratios are rounded half away from zero from the exact
quotient, using integer remainders, so no intermediate rounding can move a
value across a half-cent boundary however large the sums grow.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE = DecimalType(38, 0)


def dec(value: str | int | Decimal) -> Column:
    """An exact decimal literal (``lit(1.05)`` would be a double)."""
    return F.lit(Decimal(str(value)))


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to a whole number.

    Both inputs must hold whole numbers. NULL when either is NULL or the
    denominator is 0. The result is ``decimal(38,0)``.
    """
    n = numerator.cast(WHOLE)
    d = denominator.cast(WHOLE)
    a = F.abs(n)
    b = F.abs(d)
    two_b = b * F.lit(2)
    top = a * F.lit(2) + b
    # top - (top mod 2b) is an exact multiple of 2b, so the division is exact.
    magnitude = ((top - top % two_b) / two_b).cast(WHOLE)
    negative = (n < 0) != (d < 0)
    signed = F.when((n != 0) & negative, -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed)


def percent_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero to ``places``.

    Inputs are whole numbers; the result is ``decimal(38, places)``.
    """
    scale = 10**places
    units = rounded_quotient(numerator.cast(WHOLE) * F.lit(100 * scale), denominator)
    return (units.cast(DecimalType(38, places)) / F.lit(scale)).cast(DecimalType(38, places))


def mean_to_cents(total: Column, count: Column) -> Column:
    """``total / count`` for a money total, rounded once to the cent.

    ``total`` is a decimal with two places; the result is ``decimal(22,2)``.
    """
    cents = rounded_quotient(total * F.lit(100), count)
    return (cents.cast(DecimalType(38, 2)) / F.lit(100)).cast(DecimalType(22, 2))


def scale_money(amount: Column, fraction: Decimal | str | float, target: DecimalType) -> Column:
    """``amount * (1 + fraction)`` rounded half away from zero to cents.

    The product is exact in decimal; the cast to ``target`` raises on overflow
    under ANSI mode, so an out-of-range result fails the whole job.
    """
    factor = Decimal(1) + Decimal(str(fraction))
    return F.round(amount * F.lit(factor), 2).cast(target)
