"""The generic operators on small made-up frames, odd rows included."""

from __future__ import annotations

from ordermill.operators.aggregates import (
    count_rows,
    group_count_having,
    group_max,
    group_sum_cents,
    sort_by_keys,
)
from ordermill.operators.headers import project_columns, rename_columns
from ordermill.operators.rows import distinct_projection, distinct_rows, drop_incomplete_rows, find_null_rows


def test_drop_incomplete_rows_drops_null_and_nan_keeps_empty(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("", 2.0), (None, 3.0), ("b", float("nan")), ("c", None)], "s string, d double"
    )
    assert sorted(tuple(r) for r in drop_incomplete_rows(df).collect()) == [("", 2.0), ("a", 1.0)]
    assert [tuple(r) for r in find_null_rows(df, "s").collect()] == [(None, 3.0)]


def test_distinct_treats_null_and_nan_as_equal(spark):
    df = spark.createDataFrame(
        [(None, float("nan")), (None, float("nan")), ("x", 1.0), ("x", 1.0), ("x", 2.0)], "s string, d double"
    )
    assert count_rows(distinct_rows(df)) == 3
    assert count_rows(distinct_projection(df, ["s"])) == 2


def test_group_max_and_exact_cent_sums(spark):
    # Values chosen so that a plain double sum would not land on the cent.
    df = spark.createDataFrame([("k", 0.1), ("k", 0.2), ("k", 0.7), ("j", -1.01), ("j", 1e-2)], "k string, p double")
    maxima = dict(tuple(r) for r in group_max(df, ["k"], "p").collect())
    assert maxima == {"k": 0.7, "j": 0.01}
    sums = dict(tuple(r) for r in group_sum_cents(df, ["k"], "p").collect())
    assert sums == {"k": 1.0, "j": -1.0}


def test_group_count_having_and_sort(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("B",), ("",)], "k string")
    assert [tuple(r) for r in group_count_having(df, ["k"]).collect()] == [("b", 2)]
    ordered = [r.k for r in sort_by_keys(df.distinct(), ["k"]).collect()]
    assert ordered == ["", "B", "a", "b"]


def test_project_and_rename(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Category` int, `Sub-Category` int, x int")
    out = rename_columns(project_columns(df, ["Sub-Category", "Category"]), {"Category": "Product_Category"})
    assert out.columns == ["Sub-Category", "Product_Category"]


def test_command_line_lists_every_job():
    from ordermill import jobs
    from ordermill.__main__ import job_names

    names = job_names()
    assert "profit_by_year" in names and "full_refresh" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_literal_rows_keep_schema_and_nulls(spark):
    from pyspark.sql import types as T

    from ordermill.operators.frames import literal_rows

    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("ok", T.BooleanType())])
    df = literal_rows(spark, [("x", 1, True), (None, None, None)], schema)
    assert df.schema.simpleString() == schema.simpleString()
    assert [tuple(r) for r in df.collect()] == [("x", 1, True), (None, None, None)]
    assert literal_rows(spark, [], schema).count() == 0
