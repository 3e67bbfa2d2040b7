"""Exact decimal arithmetic for money, rounded half-up to cents once at output.

Amounts are carried unrounded in :data:`EXACT` (eight decimals, enough for an
amount times a six-decimal rate) and rounded with :func:`cents` only when a
result column is written.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(12,6)"
EXACT = "decimal(24,8)"


def _hundredth() -> Column:
    """One hundredth as an exact decimal literal."""
    return F.lit(Decimal("0.01")).cast("decimal(3,2)")


def exact(c: Column) -> Column:
    return c.cast(EXACT)


def times(amount: Column, factor: Column) -> Column:
    """amount × factor with no rounding below eight decimals."""
    return (amount.cast(EXACT) * factor.cast(RATE)).cast(EXACT)


def percent_of(amount: Column, rate_pct: Column) -> Column:
    """amount × rate / 100, exact; the division is a multiply by 0.01."""
    return (amount.cast(EXACT) * rate_pct.cast(RATE) * _hundredth()).cast("decimal(38,16)")


def cents(c: Column) -> Column:
    """Round half-up to two places and type as money."""
    return F.round(c, 2).cast(MONEY)


def zero_money() -> Column:
    return F.lit(Decimal("0")).cast(MONEY)


def zero_rate() -> Column:
    return F.lit(Decimal("0")).cast(RATE)


def decimal_text(c: Column | str) -> Column:
    """A number written with a decimal comma or point; other text gives NULL."""
    return F.replace(F.trim(c), F.lit(","), F.lit(".")).try_cast(RATE)


def currency_amount(c: Column | str) -> Column:
    """An amount written as ``R$ 1.234,56``, also a negative one; other text gives NULL."""
    number = F.regexp_extract(c, r"^\s*R\$\s*(-?[0-9][0-9.]*(?:,[0-9]+)?)\s*$", 1)
    return F.replace(F.replace(number, F.lit("."), F.lit("")), F.lit(","), F.lit(".")).try_cast(MONEY)
