"""Profit rounding and exact cent arithmetic.

Profits are doubles with at most a few decimals. The enriched layer rounds each line to
cents with halves away from zero, judged on the value's shortest decimal form (Spark's
``round`` on doubles works on that form, so 10.075 gives 10.08). Reports sum cents as
64-bit integers, which is exact, and divide by 100 once, which yields the double nearest
to the two-decimal total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(value: Column | str) -> Column:
    """Round a double to two decimals, halves away from zero; NULL and NaN pass through."""
    c = F.col(value) if isinstance(value, str) else value
    return F.round(c, 2)


def to_cents(value: Column | str) -> Column:
    """Whole cents of a double that already sits on a cent, as a long."""
    c = F.col(value) if isinstance(value, str) else value
    return F.round(c * F.lit(100.0), 0).cast("long")


def from_cents(cents: Column | str) -> Column:
    """Double nearest to cents / 100 (one correctly rounded division)."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return c.cast("double") / F.lit(100.0)
