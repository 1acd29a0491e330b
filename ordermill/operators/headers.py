"""Column-name operations of the raw layer."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermill.layout import normalized_name


class HeaderCollisionError(ValueError):
    """Two source fields would get the same raw-layer name."""


def collisions(names: Sequence[str]) -> set[str]:
    """Normalized names shared by two or more of ``names``."""
    counts = Counter(normalized_name(n) for n in names)
    return {n for n, c in counts.items() if c > 1}


def normalize_headers(df: DataFrame) -> DataFrame:
    """Delete every U+0020 space from the column names, in one projection.

    Case, hyphens, tabs and other whitespace stay. Raises when two names collide, such
    as ``a b`` and ``ab``, instead of producing an ambiguous table.
    """
    clash = collisions(df.columns)
    if clash:
        raise HeaderCollisionError(f"renamed columns collide: {sorted(clash)}")
    return df.toDF(*[normalized_name(c) for c in df.columns])


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns, in the listed order."""
    return df.select(*[df[c] for c in columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by a mapping; others keep their names."""
    return df.withColumnsRenamed(mapping)
