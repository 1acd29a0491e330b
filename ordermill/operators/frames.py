"""Small frames of known rows, built on the JVM.

Reports of header checks and row counts are a handful of rows computed on the driver from
metadata; building them from literals keeps Python workers out of the plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType) -> DataFrame:
    """A DataFrame holding ``rows`` (tuples in ``schema`` order) with exactly ``schema``."""
    rows = list(rows)

    def struct(values) -> F.Column:
        return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, schema.fields)])

    if not rows:
        return spark.range(1).select(F.inline(F.array(struct([None] * len(schema.fields))))).where(F.lit(False))
    return spark.range(1).select(F.inline(F.array(*[struct(r) for r in rows])))
