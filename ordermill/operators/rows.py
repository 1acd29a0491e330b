"""Row-level filters and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def complete_row(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when no listed column is NULL and no floating column among them is NaN.

    Written as per-column tests rather than ``dropna`` so the NULL tests reach the scan
    as pushed filters. Empty strings count as values.
    """
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in columns:
        cond = cond & df[c].isNotNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(df[c])
    return cond


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL (or NaN, in floating columns) in any listed column."""
    return df.where(complete_row(df, columns))


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL; an empty or blank string is not NULL."""
    return df.where(df[column].isNull())


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeats; NULL equals NULL and NaN equals NaN."""
    return df.distinct()


def distinct_projection(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of the chosen columns."""
    return df.select(*[df[c] for c in columns]).distinct()
