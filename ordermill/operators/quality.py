"""Data-quality checks, reported as rows and enforced by raising.

Every check yields rows of ``(table_name, rule, column_name, violations, passed)``.
Header checks look only at column names. Row checks of one table are computed together
in a single aggregate, so a table costs one scan however many rules it has, and only
counts, never rows, reach the driver. ``enforce`` turns a failed row into an error that
names the stage and the check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.keys import lacks_length
from ordermill.operators.aggregates import group_count_having
from ordermill.operators.frames import literal_rows
from ordermill.layout import normalized_name

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

NOT_EMPTY, HEADER_CONTRACT, NO_SPACES = "not_empty", "header_contract", "no_spaces"
NOT_NULL, KEY_LENGTH, UNIQUE_KEY = "not_null", "key_length", "unique_key"


class QualityGateError(Exception):
    """A check failed; the message names the stage and every failed check."""


@dataclass(frozen=True)
class RowRule:
    """A row-level rule: ``violation`` is a never-NULL boolean that marks a bad row."""

    rule: str
    column_name: str | None
    violation: Column

    def metric_name(self, index: int) -> str:
        return f"v{index}"


def not_null_rules(columns: Sequence[str]) -> list[RowRule]:
    return [RowRule(NOT_NULL, c, F.col(c).isNull()) for c in columns]


def key_length_rule(column: str, length: int, label: str | None = None) -> RowRule:
    return RowRule(KEY_LENGTH, label or column, lacks_length(F.col(column), length))


# Header checks -------------------------------------------------------------------
def header_contract_violations(actual: Sequence[str], expected: Sequence[str]) -> int:
    """Positions, up to the longer list, where names differ; missing or extra differ."""
    n = max(len(actual), len(expected))
    return sum(
        1
        for i in range(n)
        if i >= len(actual) or i >= len(expected) or actual[i] != expected[i]
    )


def spaced_names(names: Sequence[str]) -> int:
    """Column names that hold a U+0020 space, as a frame about to be written must not."""
    return sum(1 for n in names if " " in n)


def header_space_violations(names: Sequence[str]) -> int:
    """Source names that would still hold a U+0020 space after the raw-layer rename."""
    return spaced_names([normalized_name(n) for n in names])


def report_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """A report from (table_name, rule, column_name, violations) tuples."""
    data = [(t, r, c, int(v), int(v) == 0) for t, r, c, v in rows]
    return literal_rows(spark, data, REPORT_SCHEMA)


def check_header_contract(spark: SparkSession, sources: Sequence[tuple[str, Sequence[str], Sequence[str]]]) -> DataFrame:
    """One row per (label, actual names, expected names)."""
    return report_rows(
        spark,
        [(label, HEADER_CONTRACT, None, header_contract_violations(a, e)) for label, a, e in sources],
    )


def check_header_spaces(spark: SparkSession, sources: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """One row per (label, source names): names still spaced after the rename."""
    return report_rows(
        spark, [(label, NO_SPACES, None, header_space_violations(names)) for label, names in sources]
    )


# Row checks ----------------------------------------------------------------------
def check_not_empty(df: DataFrame, table_name: str) -> DataFrame:
    """violations is 1 when ``df`` has no rows; reads at most one row."""
    probe = df.select(F.lit(1).alias("_one")).limit(1).agg(F.count(F.lit(1)).alias("_n"))
    return probe.select(
        F.lit(table_name).alias("table_name"),
        F.lit(NOT_EMPTY).alias("rule"),
        F.lit(None).cast("string").alias("column_name"),
        F.when(F.col("_n") == 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("violations"),
    ).withColumn("passed", F.col("violations") == 0)


def rule_metrics(rules: Sequence[RowRule]) -> list[Column]:
    """Aggregate expressions counting each rule's violating rows."""
    return [F.count_if(r.violation).cast("long").alias(r.metric_name(i)) for i, r in enumerate(rules)]


def check_rules(df: DataFrame, table_name: str, rules: Sequence[RowRule]) -> DataFrame:
    """All rules of one table in one aggregate, one report row per rule."""
    counts = df.agg(*rule_metrics(rules))
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(r.rule).alias("rule"),
                F.lit(r.column_name).cast("string").alias("column_name"),
                F.col(r.metric_name(i)).alias("violations"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows)).withColumn("passed", F.col("violations") == 0)


def rules_from_metrics(table_name: str, rules: Sequence[RowRule], metrics: dict) -> list[tuple]:
    """Report tuples from metrics observed during a write (see ``rule_metrics``)."""
    return [(table_name, r.rule, r.column_name, int(metrics[r.metric_name(i)])) for i, r in enumerate(rules)]


def check_not_null(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    return check_rules(df, table_name, not_null_rules(columns))


def check_key_length(df: DataFrame, table_name: str, column: str, length: int) -> DataFrame:
    return check_rules(df, table_name, [key_length_rule(column, length)])


def check_unique_key(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Key combinations found on more than one row (NULLs compare equal)."""
    repeats = group_count_having(df, keys, "cc > 1").agg(F.count(F.lit(1)).cast("long").alias("violations"))
    return repeats.select(
        F.lit(table_name).alias("table_name"),
        F.lit(UNIQUE_KEY).alias("rule"),
        F.lit(",".join(keys)).alias("column_name"),
        "violations",
    ).withColumn("passed", F.col("violations") == 0)


# Enforcement ---------------------------------------------------------------------
def failures(rows: Iterable[tuple]) -> list[tuple]:
    return [r for r in rows if int(r[3]) != 0]


def enforce(stage: str, rows: Iterable[tuple]) -> None:
    """Raise ``QualityGateError`` naming ``stage`` and each failed check."""
    failed = failures(rows)
    if failed:
        detail = "; ".join(
            f"{t}.{r}({c}) violations={v}" if c else f"{t}.{r} violations={v}" for t, r, c, v, *_ in failed
        )
        raise QualityGateError(f"stage {stage} failed check: {detail}")


def enforce_report(stage: str, report: DataFrame) -> None:
    """Enforce a small report frame (one row per check) by collecting its rows."""
    enforce(stage, [tuple(r) for r in report.collect()])
