"""Key length predicates, counted in characters (code points), not bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_length(key: Column | str, n: int) -> Column:
    """True when the key is non-NULL and exactly ``n`` characters long; never NULL."""
    c = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.length(c) == F.lit(n), F.lit(False))


def lacks_length(key: Column | str, n: int) -> Column:
    """True when the key is NULL or not ``n`` characters long; never NULL."""
    return ~has_length(key, n)
