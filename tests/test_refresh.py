"""Refresh behaviour: gates stop the run and leave tables untouched; reruns replace."""

from __future__ import annotations

import pytest

from ordermill.layout import ORDER, PRODUCT
from ordermill.operators.quality import QualityGateError
from ordermill.plans.refresh import RefreshInterrupted, full_refresh
from ordermill.sources.files import read_binary_files, read_order_json, read_product_csv
from ordermill.sources.tables import LayerStore
from test_golden import ORDERS, PRODUCTS, run, write_sources


def table_rows(store, name):
    return sorted(tuple(r) for r in store.read(name).collect())


def test_failed_gate_stops_and_keeps_previous_tables(spark, scratch):
    store = LayerStore(spark, f"{scratch}/gate-store")
    run(spark, store, write_sources(f"{scratch}/gate-good"))
    before = {t: table_rows(store, t) for t in ("product_en", "order_en", "order_master")}
    # A 14-character product ID with a category fails the product key length check.
    bad_products = PRODUCTS + [("OFF-AR-0000004", "Office", "Art", "Ohio")]
    paths = write_sources(f"{scratch}/gate-bad", products=bad_products)
    with pytest.raises(QualityGateError, match=r"stage product_en failed check: product.key_length"):
        run(spark, store.new_run(), paths)
    for t, rows in before.items():
        assert table_rows(store, t) == rows


def test_bad_order_id_fails_even_on_an_unmatched_line(spark, scratch):
    store = LayerStore(spark, f"{scratch}/orderid-store")
    orders = ORDERS + [(12, "ZZ-00009", "TEC-PH-00000002", "1/1/2021", 1.0, "Air")]
    paths = write_sources(f"{scratch}/orderid", orders=orders)
    import json
    import os

    path = f"{paths['orders']}/order-1.json"
    records = json.load(open(path, encoding="utf-8"))
    records[-1]["Order ID"] = "OR-2020-00001"
    json.dump(records, open(path, "w", encoding="utf-8"))
    with pytest.raises(QualityGateError, match=r"stage order_en failed check: order.key_length\(OrderID\)"):
        run(spark, store, paths)
    assert not os.path.exists(f"{store.root}/enriched_master_aggregate/order_master")


def test_header_drift_fails_before_any_write(spark, scratch):
    store = LayerStore(spark, f"{scratch}/drift-store")
    paths = write_sources(f"{scratch}/drift")
    with pytest.raises(QualityGateError, match=r"stage raw.product failed check: product.header_contract"):
        full_refresh(
            store,
            read_order_json(spark, paths["orders"]),
            read_product_csv(spark, paths["products"]).withColumnRenamed("State", "state"),
            read_binary_files(spark, paths["customers"]),
            order_header=ORDER.fields,
            product_header=PRODUCT.fields,
        )


def test_stopped_run_then_rerun_equals_one_clean_run(spark, scratch):
    paths = write_sources(f"{scratch}/rerun")
    clean = LayerStore(spark, f"{scratch}/rerun-clean")
    clean_result = run(spark, clean, paths)
    expected = {t: table_rows(clean, t) for t in clean_result.counts}

    store = LayerStore(spark, f"{scratch}/rerun-store")
    with pytest.raises(RefreshInterrupted):
        full_refresh(
            store,
            read_order_json(spark, paths["orders"]),
            read_product_csv(spark, paths["products"]),
            read_binary_files(spark, paths["customers"]),
            order_header=ORDER.fields,
            product_header=PRODUCT.fields,
            stop_after="customer_en",
        )
    first = run(spark, store.new_run(), paths)
    second = run(spark, store.new_run(), paths)
    assert first.counts == second.counts == clean_result.counts
    for t, rows in expected.items():
        assert table_rows(store, t) == rows


def test_refresh_checks_equal_the_quality_report(spark, sf001, scratch):
    from ordermill import jobs
    from ordermill.sources import landed

    store = LayerStore(spark, f"{scratch}/checks-store")
    result = full_refresh(
        store,
        landed.order_feed(spark, sf001),
        landed.product_catalog(spark, sf001),
        landed.customer_workbooks(spark, sf001),
    )
    observed = {(t, r, c): v for t, r, c, v in result.checks if r in ("not_null", "key_length")}
    report = {(r.table_name, r.rule, r.column_name): r.violations for r in jobs.quality_report(spark, sf001).collect()}
    assert observed == report
    assert {r for _, r, _, _ in result.checks} >= {"not_empty", "header_contract", "no_spaces", "unique_key"}


def test_publish_follows_a_changed_schema(spark, scratch):
    store = LayerStore(spark, f"{scratch}/schema-store")
    store.create_namespaces()
    first = store.stage("product_en", spark.createDataFrame([("a", 1)], "ProductID string, n int"))
    store.publish(first)
    second = store.new_run().stage("product_en", spark.createDataFrame([("b", "x")], "ProductID string, n string"))
    store.publish(second)
    assert [tuple(r) for r in store.read("product_en").collect()] == [("b", "x")]
    assert dict(store.read("product_en").dtypes)["n"] == "string"
    # Re-registering an external table never removes the earlier folder.
    assert [tuple(r) for r in store.read(first).collect()] == [("a", 1)]


def test_a_dimension_without_complete_rows_gives_empty_tables(spark, scratch):
    products = [(pid, None, sub, state) for pid, _, sub, state in PRODUCTS]
    result = run(spark, LayerStore(spark, f"{scratch}/empty-store"), write_sources(f"{scratch}/empty", products=products))
    assert [result.counts[t] for t in ("product_en", "order_en", "order_master")] == [0, 0, 0]


def test_reports_are_written_as_tables(spark, scratch):
    store = LayerStore(spark, f"{scratch}/report-store")
    run(spark, store, write_sources(f"{scratch}/report-src"))
    assert table_rows(store, "profit_by_year") == [(2020, 12.58), (2021, 4.99)]
    assert len(table_rows(store, "profit_by_year_category")) == 3
    assert len(table_rows(store, "profit_by_customer")) == 3
    assert len(table_rows(store, "profit_by_year_customer")) == 4


def test_a_failed_check_leaves_no_data_files(spark, scratch):
    import glob

    from test_golden import CUSTOMERS

    store = LayerStore(spark, f"{scratch}/discard-store")
    paths = write_sources(f"{scratch}/discard", customers=CUSTOMERS + [("SHORT", "Ann", "US")])
    with pytest.raises(QualityGateError, match="stage customer_en failed check: customer.key_length"):
        run(spark, store, paths)
    assert glob.glob(f"{store.root}/*/customer/*/*.parquet")
    assert not glob.glob(f"{store.root}/*/customer_en/**/*.parquet", recursive=True)


def test_bad_workbooks_name_stage_check_and_file(spark, scratch):
    from ordermill.layout import CUSTOMER
    from xlsx import workbook

    header, row = list(CUSTOMER.fields), ["x"] * len(CUSTOMER.fields)
    for name, rows, message in (
        ("header", [header[::-1], row], r"stage raw.customer failed check: customer.header_contract \(workbook .*bad.xlsx"),
        ("wide", [header, row, [*row, "lost"]], r"stage raw.customer failed check: customer.readable \(workbook .*bad.xlsx row 3"),
    ):
        paths = write_sources(f"{scratch}/book-{name}")
        with open(f"{paths['customers']}/bad.xlsx", "wb") as file:
            file.write(workbook(rows))
        with pytest.raises(QualityGateError, match=message):
            run(spark, LayerStore(spark, f"{scratch}/book-store-{name}"), paths)


def test_reject_reasons_in_order(spark):
    from ordermill.plans.rejects import order_line_rejects

    line = {"CustomerID": "AA", "Discount": 0.1, "OrderDate": "1/2/2021", "OrderID": "o", "Price": 1.0, "ProductID": "P",
            "Profit": 1.0, "Quantity": 1, "RowID": 0, "ShipDate": "s", "ShipMode": "m"}
    changes = [{}, {"ShipMode": None, "Profit": float("nan")}, {"Price": float("nan"), "OrderDate": "x"},
               {"OrderDate": "31/2/2021", "CustomerID": "ZZ"}, {"CustomerID": "ZZ", "ProductID": "Q"}, {"ProductID": "Q"}]
    schema = ("CustomerID string, Discount double, OrderDate string, OrderID string, Price double, ProductID string, "
              "Profit double, Quantity long, RowID long, ShipDate string, ShipMode string")
    orders = spark.createDataFrame([tuple((line | c | {"RowID": i}).values()) for i, c in enumerate(changes)], schema)
    customers = spark.createDataFrame([("AA",), ("AA",)], "CustomerID string")
    products = spark.createDataFrame([("P",), ("P",)], "ProductID string")
    rows = order_line_rejects(orders, customers, products).collect()
    assert sorted((r.RowID, r.reason) for r in rows) == [
        (1, "null_field"), (2, "nan_value"), (3, "bad_date"), (4, "unknown_customer"), (5, "unknown_product")
    ]
