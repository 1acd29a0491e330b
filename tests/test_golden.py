"""A hand-worked case from real JSON, CSV and workbook files through to the reports.

All rows are made up for the test. They cover exact repeats, repeated dimension keys,
names that clean to the same or to the empty string, rounding ties, padded, leap and
impossible dates, dropped dimension rows, a short foreign key and a NULL in an unused
column.
"""

from __future__ import annotations

import json
import os

import pytest

from ordermill.layout import CUSTOMER, ORDER, PRODUCT
from ordermill.plans.refresh import full_refresh
from ordermill.sources.files import read_binary_files, read_order_json, read_product_csv
from ordermill.sources.tables import LayerStore
from xlsx import workbook

CUSTOMERS = [
    ("AA-00001", "Ann Lee", "US"),
    ("AA-00001", "Ann Lee", "US"),
    ("AA-00002", "Ann_ Lee9", "CA"),
    ("BB-00003", "Zoë O'Neil", "US"),
    ("BB-00003", "Zoë O'Neil!", "US"),
    ("CC-00004", "1234", "US"),
    ("DD-00005", None, "US"),
    ("EE-00006", "Eve Ray", None),
]
PRODUCTS = [
    ("FUR-CH-00000001", "Furniture", "Chairs", "Ohio"),
    ("FUR-CH-00000001", "Furniture", "Chairs", "Ohio"),
    ("FUR-CH-00000001", "Furniture", "Chairs", "Utah"),
    ("TEC-PH-00000002", "Technology", "Phones", "Ohio"),
    ("OFF-PA-00000003", None, "Paper", "Ohio"),
    ("OFF-AR-00000004", "Office", "Art", "Ohio"),
    ("OFF-AR-00000004", "Office", "Labels", "Ohio"),
]
ORDERS = [
    (1, "AA-00001", "FUR-CH-00000001", "3/4/2020", 10.075, "Air"),
    (1, "AA-00001", "FUR-CH-00000001", "3/4/2020", 10.075, "Air"),
    (2, "AA-00002", "FUR-CH-00000001", "15/12/2020", 4.0, "Air"),
    (3, "AA-00001", "TEC-PH-00000002", "01/02/2021", -1.005, "Air"),
    (4, "AA-00001", "TEC-PH-00000002", "2/2/2021", -7.5, "Air"),
    (5, "BB-00003", "FUR-CH-00000001", "29/2/2020", 2.5, "Air"),
    (6, "CC-00004", "OFF-AR-00000004", "31/12/2021", 3.0, "Air"),
    (7, "DD-00005", "TEC-PH-00000002", "1/1/2021", 99.0, "Air"),
    (8, "AA-00001", "OFF-PA-00000003", "1/1/2021", 99.0, "Air"),
    (9, "ZZ-9", "TEC-PH-00000002", "1/1/2021", 99.0, "Air"),
    (10, "AA-00001", "TEC-PH-00000002", "31/2/2021", 99.0, "Air"),
    (11, "AA-00001", "TEC-PH-00000002", "1/1/2021", 99.0, None),
]


def write_sources(folder: str, orders=ORDERS, products=PRODUCTS, customers=CUSTOMERS) -> dict[str, str]:
    os.makedirs(f"{folder}/orders", exist_ok=True)
    os.makedirs(f"{folder}/products", exist_ok=True)
    os.makedirs(f"{folder}/customers", exist_ok=True)
    records = [
        {
            "Row ID": rid, "Customer ID": cid, "Product ID": pid, "Order Date": date, "Profit": profit,
            "Ship Mode": mode, "Discount": 0.1, "Order ID": "OR-2020-000001", "Price": 12.5,
            "Quantity": 2, "Ship Date": "5/5/2020",
        }
        for rid, cid, pid, date, profit, mode in orders
    ]
    half = len(records) // 2
    for i, part in enumerate((records[:half], records[half:])):
        with open(f"{folder}/orders/order-{i}.json", "w", encoding="utf-8") as f:
            json.dump(part, f, indent=1, ensure_ascii=False)
    with open(f"{folder}/products/products.csv", "w", encoding="utf-8") as f:
        f.write(",".join(PRODUCT.fields) + "\n")
        for pid, cat, sub, state in products:
            f.write(f"{pid},{cat or ''},{sub},Name,{state},9.5\n")
    rows = [list(CUSTOMER.fields)] + [
        [cid, name, "e@example.com", "555", "1 Main St", "Consumer", country, "City", "Ohio", "01234", "East"]
        for cid, name, country in customers
    ]
    with open(f"{folder}/customers/customers.xlsx", "wb") as f:
        f.write(workbook(rows))
    return {k: f"{folder}/{k}" for k in ("orders", "products", "customers")}


def run(spark, store, paths):
    return full_refresh(
        store,
        read_order_json(spark, paths["orders"]),
        read_product_csv(spark, paths["products"]),
        read_binary_files(spark, paths["customers"]),
        order_header=ORDER.fields,
        product_header=PRODUCT.fields,
    )


@pytest.fixture(scope="module")
def golden(spark, scratch):
    paths = write_sources(f"{scratch}/golden-src")
    store = LayerStore(spark, f"{scratch}/golden-store")
    return store, run(spark, store, paths)


def test_row_counts(golden):
    _, result = golden
    assert result.counts == {
        "raw.order": 11, "raw.product": 6, "raw.customer": 8, "customer_en": 5,
        "product_en": 5, "order_en": 12, "order_master": 5,
    }


def test_master(golden):
    store, _ = golden
    got = sorted(tuple(r) for r in store.read("order_master").collect())
    assert got == [
        (2020, "Furniture", "Chairs", "AnnLee", 10.08),
        (2020, "Furniture", "Chairs", "ZoO'Neil", 2.5),
        (2021, "Office", "Art", "", 3.0),
        (2021, "Office", "Labels", "", 3.0),
        (2021, "Technology", "Phones", "AnnLee", -1.01),
    ]


def test_reports_in_order(golden):
    _, result = golden
    got = {name: [tuple(r) for r in df.collect()] for name, df in result.reports.items()}
    assert got["profit_by_year"] == [(2020, 12.58), (2021, 4.99)]
    assert got["profit_by_year_category"] == [(2020, "Furniture", 12.58), (2021, "Office", 6.0), (2021, "Technology", -1.01)]
    assert got["profit_by_customer"] == [("", 6.0), ("AnnLee", 9.07), ("ZoO'Neil", 2.5)]
    assert got["profit_by_year_customer"] == [
        (2020, "AnnLee", 10.08), (2020, "ZoO'Neil", 2.5), (2021, "", 6.0), (2021, "AnnLee", -1.01)
    ]


def test_raw_tables_keep_source_names_without_spaces(golden):
    store, _ = golden
    assert store.read("raw.order").columns == list(ORDER.raw_names)
    assert store.read("raw.product").columns == list(PRODUCT.raw_names)
    assert store.read("raw.customer").columns == list(CUSTOMER.raw_names)
    assert store.read("order_en").columns[:2] == ["ProductID", "CustomerID"]
