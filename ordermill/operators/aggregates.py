"""Grouped measures. All run as partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import from_cents, to_cents


def group_max(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Largest ``measure`` per key combination, keeping the measure's name."""
    return df.groupBy(*keys).agg(F.max(measure).alias(measure))


def group_sum_cents(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Exact sum of a cent-valued double per key, as the double nearest the total.

    Values are summed as whole cents in 64-bit integers, so the result does not depend on
    partitioning or row order.
    """
    summed = df.groupBy(*keys).agg(F.sum(to_cents(measure)).alias("_cents"))
    return summed.select(*keys, from_cents("_cents").alias(measure))


def group_count_having(df: DataFrame, keys: Sequence[str], keep: str = "cc != 1") -> DataFrame:
    """Rows per key as ``cc``, keeping the groups that satisfy ``keep``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cc")).where(keep)


def count_rows(df: DataFrame) -> int:
    """Number of rows (one aggregate action)."""
    return df.agg(F.count(F.lit(1))).first()[0]


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending global sort; strings order by Unicode code point (binary UTF-8)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
