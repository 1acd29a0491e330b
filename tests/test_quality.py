"""Quality checks: each has a passing and a failing case."""

from __future__ import annotations

import pytest

from ordermill.operators import quality as Q
from ordermill.operators.headers import HeaderCollisionError, normalize_headers


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_header_contract_counts_positions():
    expected = ["a", "b", "c"]
    assert Q.header_contract_violations(["a", "b", "c"], expected) == 0
    assert Q.header_contract_violations(["a", "c", "b"], expected) == 2
    assert Q.header_contract_violations(["a", "b"], expected) == 1
    assert Q.header_contract_violations(["a", "b", "c", "d"], expected) == 1
    assert Q.header_contract_violations(["A", "b", "c"], expected) == 1


def test_header_spaces_and_collisions(spark):
    assert Q.header_space_violations(["Customer ID", "Sub-Category", "a\tb"]) == 0
    # A frame before the rename still carries spaced names and fails the write gate.
    assert Q.spaced_names(["Customer ID", "Sub-Category", "Order ID"]) == 2
    assert Q.spaced_names(["CustomerID", "Sub-Category", "a\tb"]) == 0
    df = spark.createDataFrame([(1, 2)], "`a b` int, `ab` int")
    with pytest.raises(HeaderCollisionError):
        normalize_headers(df)
    ok = spark.createDataFrame([(1, 2)], "`Order ID` int, `Sub-Category` int")
    assert normalize_headers(ok).columns == ["OrderID", "Sub-Category"]


def test_not_empty(spark):
    full = spark.createDataFrame([(1,)], "x int")
    assert rows(Q.check_not_empty(full, "t")) == [("t", "not_empty", None, 0, True)]
    assert rows(Q.check_not_empty(full.where("x > 1"), "t")) == [("t", "not_empty", None, 1, False)]


def test_not_null_and_key_length(spark):
    df = spark.createDataFrame(
        [("AB-00001", "x"), ("AB-0001", None), (None, ""), ("AB-00002 ", " ")], "CustomerID string, Name string"
    )
    assert rows(Q.check_not_null(df, "customer", ["CustomerID", "Name"])) == [
        ("customer", "not_null", "CustomerID", 1, False),
        ("customer", "not_null", "Name", 1, False),
    ]
    assert rows(Q.check_key_length(df, "customer", "CustomerID", 8)) == [
        ("customer", "key_length", "CustomerID", 3, False)
    ]
    good = df.where("CustomerID = 'AB-00001'")
    assert rows(Q.check_key_length(good, "customer", "CustomerID", 8))[0][3:] == (0, True)


def test_unique_key_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "Year int, Name string")
    assert rows(Q.check_unique_key(df, "m", ["Year", "Name"])) == [("m", "unique_key", "Year,Name", 1, False)]
    assert rows(Q.check_unique_key(df.distinct(), "m", ["Year", "Name"]))[0][3:] == (0, True)


def test_enforce_names_stage_and_check():
    Q.enforce("raw.order", [("order", "not_empty", None, 0)])
    with pytest.raises(Q.QualityGateError, match=r"stage product_en failed check: product.key_length\(ProductID\)"):
        Q.enforce("product_en", [("product", "key_length", "ProductID", 2)])


def test_suites_check_every_listed_column(spark):
    from ordermill.plans.refresh import customer_rules, product_rules

    customers = spark.createDataFrame([("AnnLee", None, "AA-00001")], "CustomerName string, Country string, CustomerID string")
    report = {(r.rule, r.column_name): r.violations for r in Q.check_rules(customers, "customer", customer_rules()).collect()}
    assert report[("not_null", "Country")] == 1 and report[("not_null", "CustomerName")] == 0
    products = spark.createDataFrame([("Office", None, "OFF-AR-00000004")], "Category string, `Sub-Category` string, ProductID string")
    report = {(r.rule, r.column_name): r.violations for r in Q.check_rules(products, "product", product_rules()).collect()}
    assert report[("not_null", "Sub-Category")] == 1 and report[("key_length", "ProductID")] == 0
