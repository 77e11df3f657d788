"""Exact rounding and rates.

Report rounding is done on exact decimals, not doubles, so a true half (say
2.675) rounds the way the report promises: ``HALF_UP`` (away from zero, the
SQL reports) or ``HALF_EVEN`` (ties to even, the document pipelines).
Integer operands are cast to ``decimal(20,0)``; their quotient then carries
18 fractional digits, far beyond any tie a count or sum can produce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_UP = "half_up"
HALF_EVEN = "half_even"

_EXACT = "decimal(20,0)"


def _round(col: Column, scale: int, mode: str) -> Column:
    if mode == HALF_UP:
        return F.round(col, scale)
    if mode == HALF_EVEN:
        return F.bround(col, scale)
    raise ValueError(f"unknown rounding mode {mode!r}")


def exact_ratio(num: Column, den: Column, scale: int, mode: str = HALF_UP) -> Column:
    """``num / den`` of integer columns, rounded exactly; null when ``den`` is 0 or null."""
    den_dec = den.cast(_EXACT)
    q = F.try_divide(num.cast(_EXACT), F.when(den_dec != 0, den_dec))
    return _round(q, scale, mode).cast("double")


def percent(num: Column, den: Column, scale: int, mode: str = HALF_UP) -> Column:
    """``100 * num / den`` of integer columns, rounded exactly; null when ``den`` is 0."""
    return exact_ratio(num.cast(_EXACT) * F.lit(100), den, scale, mode)


def exact_mean(total: Column, count: Column, scale: int, mode: str = HALF_UP) -> Column:
    """Rounded mean from an integer sum and a count."""
    return exact_ratio(total, count, scale, mode)


def round_double(col: Column, scale: int, mode: str = HALF_UP) -> Column:
    """Round a double through its shortest decimal text, so 2.675 is a tie."""
    return _round(col.cast("string").cast("decimal(38,18)"), scale, mode).cast("double")
