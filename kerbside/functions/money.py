"""Exact money arithmetic.

Money stays decimal end to end. Where a mean or a fraction of an hour is
kept to six decimals it is truncated toward zero, by integer division on the
unscaled value rather than a rounding division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(8,2)"
MEAN = "decimal(18,6)"
DEFAULT_RATE = "100.00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def default_rate() -> Column:
    return F.lit(DEFAULT_RATE).cast(RATE)


def micro_units(c: Column | str) -> Column:
    """An integer count of millionths, back to a six-decimal value."""
    return (_col(c).cast("decimal(24,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast(MEAN)


def truncated_ratio(total: Column | str, n: Column | str) -> Column:
    """``total / n`` truncated toward zero to six decimals; null when n is 0."""
    num = _col(total).cast("decimal(38,2)") * F.lit(1_000_000).cast("decimal(7,0)")
    micros = F.when(_col(n) != 0, int_div(num, _col(n).cast("decimal(20,0)")))
    return micro_units(micros)


def int_div(a: Column, b: Column) -> Column:
    """Integer quotient truncated toward zero, as a long."""
    return F.call_function("div", a, b)


def hour_fraction_micros(minutes: Column | str) -> Column:
    """Minutes over 60 in millionths of an hour, truncated toward zero."""
    return F.call_function("div", _col(minutes) * F.lit(1_000_000), F.lit(60))


def prorated_fee(minutes: Column | str, rate: Column | str) -> Column:
    """(minutes / 60 truncated to 6 decimals) * rate, rounded half up to cents."""
    frac = hour_fraction_micros(minutes).cast("decimal(20,0)")
    exact = frac * _col(rate).cast(RATE) / F.lit(1_000_000).cast("decimal(7,0)")
    return F.round(exact, 2).cast(MONEY)
