"""Source profiling: NULLs, key lengths, repeats, per-file checks and header renames.

Every profile is an aggregate over the whole source. Repeats are found by grouping on
all fields (NULL equals NULL, NaN equals NaN), which spreads a hot key over many tasks;
per-key and per-file figures are then rolled up with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.keys import lacks_length
from ordermill.layout import ORDER_ID_LENGTH, SourceLayout, normalized_name
from ordermill.operators.frames import literal_rows
from ordermill.operators.headers import collisions
from ordermill.operators.rows import complete_row


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_profile(sources: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per source column: rows, NULLs, and NaNs (doubles only), one aggregate per source."""
    frames = []
    for label, df in sources:
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        structs = []
        for i, f in enumerate(fields):
            aggs.append(F.count_if(df[f.name].isNull()).alias(f"_n{i}"))
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                aggs.append(F.count_if(F.isnan(df[f.name])).alias(f"_x{i}"))
                nans = F.col(f"_x{i}")
            else:
                nans = F.lit(0).cast("long")
            structs.append(
                F.struct(
                    F.lit(label).alias("table_name"),
                    F.lit(f.name).alias("column_name"),
                    F.col("_rows").cast("long").alias("row_count"),
                    F.col(f"_n{i}").cast("long").alias("nulls"),
                    nans.cast("long").alias("nans"),
                )
            )
        frames.append(df.agg(*aggs).select(F.inline(F.array(*structs))))
    return _union_all(frames)


def key_length_profile(keyed: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows per (table, key column, length in characters); NULL length for NULL keys."""
    frames = []
    for label, df, columns in keyed:
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.length(df[c]).alias("key_length")) for c in columns]
        )
        exploded = df.select(F.inline(pairs))
        frames.append(
            exploded.groupBy("column_name", "key_length")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(label).alias("table_name"),
                "column_name",
                F.col("key_length").cast("int").alias("key_length"),
                "row_count",
            )
        )
    return _union_all(frames)


def repeat_summary(label: str, df: DataFrame, key: str) -> DataFrame:
    """One row: rows, distinct rows, repeated rows, and keys found on 2+ distinct rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("_distinct") >= 2)).cast("long").alias("repeated_keys"),
    )
    return totals.select(
        F.lit(label).alias("table_name"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        F.lit(key).alias("key_column"),
        "repeated_keys",
    )


def source_repeat_summary(sources: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    return _union_all([repeat_summary(label, df, key) for label, df, key in sources])


def order_file_checks(feed: DataFrame, fields: Sequence[str], order_id: str = "order_id") -> DataFrame:
    """Per landed file: earliest landing, lines, distinct lines, complete lines, bad IDs.

    A complete line has no NULL field and no NaN measure; a bad ID is a complete line
    whose order ID is not 14 characters. A file passes with lines and no bad ID.
    """
    fields = list(fields)
    per_record = feed.groupBy("source_file", *fields).agg(
        F.count(F.lit(1)).alias("_n"), F.min("landed_at").alias("_landed")
    )
    complete = complete_row(per_record, fields)
    per_file = per_record.groupBy("source_file").agg(
        F.min("_landed").alias("landed_at"),
        F.sum("_n").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("distinct_lines"),
        F.coalesce(F.sum(F.when(complete, F.col("_n"))), F.lit(0)).cast("long").alias("complete_lines"),
        F.coalesce(
            F.sum(F.when(complete & lacks_length(order_id, ORDER_ID_LENGTH), F.col("_n"))), F.lit(0)
        ).cast("long").alias("bad_order_id"),
    )
    return per_file.withColumn("passed", (F.col("lines") > 0) & (F.col("bad_order_id") == 0))


NORMALIZED_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("normalized", T.StringType()),
        T.StructField("collides", T.BooleanType()),
    ]
)


def header_renames(spark: SparkSession, sources: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Per source column: 1-based position, source name, raw-layer name, collision flag."""
    rows = []
    for label, names in sources:
        clash = collisions(names)
        for i, name in enumerate(names, start=1):
            norm = normalized_name(name)
            rows.append((label, i, name, norm, norm in clash))
    return literal_rows(spark, rows, NORMALIZED_SCHEMA)


def source_field_names(landed: DataFrame, layout: SourceLayout) -> list[str]:
    """Source field names of a landed table's field columns, in landed order.

    A column that the layout does not know keeps its own name.
    """
    names = [c for c in landed.columns if c not in layout.metadata_columns]
    return [layout.field_for(c) if c in layout.columns else c for c in names]


def order_file_novelty(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per landed file: its distinct records, how many no earlier file landed, and the rest.

    Files are ordered by their earliest ``landed_at``, ties broken by path, so every
    distinct record is new in exactly one file and the ``new_records`` of all files add
    up to the number of raw order records. Records compare over ``fields`` with NULL
    equal to NULL and NaN equal to NaN. A record whose first and last path agree stands in one file
    and is new there; only records in several files are looked up again to see which file had them first.
    """
    fields = list(fields)
    file_time = feed.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    per_record = feed.groupBy(*fields).agg(
        F.min("source_file").alias("source_file"), F.max("source_file").alias("_last"), F.count(F.lit(1)).alias("lines")
    )
    one = F.lit(1).cast("long")
    in_one = per_record.where("source_file = _last").select("source_file", "lines", one.alias("distinct"), one.alias("new"))

    repeated = per_record.where("source_file != _last").select(*[F.col(f).alias(f"_r{i}") for i, f in enumerate(fields)])
    same = [F.col(f).eqNullSafe(F.col(f"_r{i}")) for i, f in enumerate(fields)]
    copies = feed.join(repeated, same, "left_semi").groupBy("source_file", *fields).agg(F.count(F.lit(1)).alias("lines"))
    first = copies.join(file_time, "source_file").groupBy(*fields).agg(
        F.min(F.struct("landed_at", "source_file"))["source_file"].alias("source_file")
    )
    nothing = F.lit(0).cast("long")
    in_several = copies.select("source_file", "lines", one.alias("distinct"), nothing.alias("new")).unionByName(
        first.select("source_file", nothing.alias("lines"), nothing.alias("distinct"), one.alias("new"))
    )
    per_file = in_one.unionByName(in_several).groupBy("source_file").agg(
        F.sum("lines").alias("lines"), F.sum("distinct").alias("distinct_records"), F.sum("new").alias("new_records")
    )
    return per_file.join(file_time, "source_file").select(
        "source_file",
        "landed_at",
        "lines",
        "distinct_records",
        "new_records",
        (F.col("distinct_records") - F.col("new_records")).alias("repeated_records"),
    )
