"""Null-safe arithmetic and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(num: Column, den: Column) -> Column:
    """100 * num / den, unrounded; NULL for a zero divisor."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def money(price: Column) -> Column:
    """A price as an exact DECIMAL(18,2)."""
    return price.cast("decimal(18,2)")


def round_ratio_half_up(num: Column, den: Column, decimals: int) -> Column:
    """Non-negative integral num/den rounded half up to `decimals` places.

    Integer arithmetic, (2·num·10^d + den) div (2·den), keeps the half-unit
    cases exact: 201 cents over 2 purchases is 1.01, never 1.00 through
    binary error. NULL when den is 0 or NULL.
    """
    unit = 10 ** decimals
    n = num.cast("long")
    d = den.cast("long")
    a = n * F.lit(2 * unit) + d
    b = d * F.lit(2)
    q = F.when(d > 0, ((a - F.pmod(a, b)) / b).cast("long"))
    return (q.cast("decimal(38,0)") / F.lit(unit)).cast("double")


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a DOUBLE half up through its decimal text."""
    return F.round(value.cast("decimal(38,12)"), decimals).cast("double")
