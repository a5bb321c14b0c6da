"""Exact money arithmetic.

Double sums depend on row order and double rounding is off on exact halves, so
every sum, mean, product and ratio is computed in decimals and rounded half away
from zero; values are cast back to double only at the end.  Prices carry
noise down to 1e-9, hence nine decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-row money type: nine decimals keep noise of 1e-9 exact, and a 32-bit quantity times it still fits.
MONEY = "decimal(27,9)"
# Money already rounded to cents (stored line revenues, mart revenues).
CENTS = "decimal(23,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A double as an exact decimal (NaN and infinities become NULL).

    A finite amount of 1e18 or more stops the job: it would not fit, and leaving it out would be silent.
    """
    return _finite(_col(c), MONEY)


def _finite(value: Column, kind: str) -> Column:
    exact = value.try_cast(kind)
    too_large = F.concat(F.lit("amount too large for exact sums: "), value.cast("string"))
    broken = value.isNotNull() & (F.abs(value) < float("inf")) & exact.isNull()
    return F.when(broken, F.raise_error(too_large).cast(kind)).otherwise(exact)


def round2(c: Column) -> Column:
    """Round a decimal half away from zero to 2 places and return a double."""
    return F.round(c, 2).cast("double")


def mean2(c: Column | str) -> Column:
    """Mean of the non-NULL values, exact, rounded to 2 places; NULL if none."""
    return round2(F.avg(money(c)))


def sum2(c: Column | str) -> Column:
    """Sum of values already at cent precision, exact, as a double; NULL if all NULL."""
    return round2(F.sum(_finite(_col(c), CENTS)))


def exact_sum(c: Column | str) -> Column:
    """Unrounded exact sum of doubles (NULL if all NULL)."""
    return F.sum(money(c)).cast("double")


def times2(quantity: Column | str, price: Column | str) -> Column:
    """quantity * price rounded to 2 places; NULL when either is NULL."""
    return round2(_col(quantity).cast("decimal(10,0)") * money(price))


def ratio2(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded to 2 places; NULL when the denominator is 0 or NULL."""
    num = numerator.try_cast(CENTS)
    den = denominator.cast("decimal(20,0)")
    return F.when(den != 0, round2(num / den))


def pct_change2(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100 rounded to 2 places; NULL for a 0 or NULL base."""
    cur = current.try_cast(CENTS)
    prev = previous.try_cast(CENTS)
    return F.when(prev != 0, round2((cur - prev) * F.lit(100) / prev))


def diff2(a: Column, b: Column) -> Column:
    """a - b at cent precision; NULL when either is NULL."""
    return round2(a.try_cast(CENTS) - b.try_cast(CENTS))
