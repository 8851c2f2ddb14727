"""Exact money arithmetic as Spark column expressions.

Money is ``decimal(15,2)`` and every sum stays decimal, so results are exact
and independent of the order Spark adds partial sums in. Only ratios and
means become doubles, and always as ``double(exact sum) / double(exact sum)``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def one() -> Column:
    return F.lit(Decimal("1"))


def dec(value) -> Column:
    """A decimal literal; never a double, so `0.06 + 0.01` stays `0.07`."""
    return F.lit(Decimal(str(value)))


def day(value) -> Column:
    """A date literal from ``yyyy-MM-dd`` text or a ``datetime.date``."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def revenue(price: str = "l_extendedprice", discount: str = "l_discount") -> Column:
    """Discounted price, ``price * (1 - discount)``, exact at four decimals."""
    return F.col(price) * (one() - F.col(discount))


def charge() -> Column:
    """Discounted price with tax, ``price * (1 - discount) * (1 + tax)``."""
    return revenue() * (one() + F.col("l_tax"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null for an empty or zero
    denominator instead of an error."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(total: Column, count: Column) -> Column:
    """Mean from an exact sum and a count, as a double."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def cents(amount: Column) -> Column:
    """A ``decimal(15,2)`` amount as a whole number of cents."""
    return (amount * 100).cast("bigint")


def hundredths(rate: Column) -> Column:
    """A two-place rate such as a discount, as whole hundredths."""
    return (rate * 100).cast("bigint")


def money_text(amount: Column) -> Column:
    """Amount as plain text with exactly two decimals, such as ``-0.05``."""
    return amount.cast("decimal(38,2)").cast("string")


def add_days(col: Column, days: int) -> Column:
    return F.date_add(col, days)


def shift_months(value, months: int) -> dt.date:
    """Calendar date ``months`` later, clamped to the month's last day.

    Period bounds are computed here, in Python, so that they reach the
    Parquet scan as plain date literals and prune row groups."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    index = value.month - 1 + months
    year, month = value.year + index // 12, index % 12 + 1
    for last in (31, 30, 29, 28):
        try:
            return dt.date(year, month, min(value.day, last))
        except ValueError:
            continue
    raise ValueError(value)


def as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value
