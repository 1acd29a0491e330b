"""Source files at the edges: empty sources, header drift, key order and CSV quoting."""

from __future__ import annotations

import json
import os

import pytest

from ordermill.layout import CUSTOMER, ORDER, PRODUCT
from ordermill.operators.quality import QualityGateError
from ordermill.plans.refresh import full_refresh
from ordermill.sources.files import read_binary_files, read_order_json, read_product_csv
from ordermill.sources.tables import LayerStore
from test_golden import write_sources
from xlsx import workbook


def refresh(spark, store, paths):
    return full_refresh(
        store,
        read_order_json(spark, paths["orders"]),
        read_product_csv(spark, paths["products"]),
        read_binary_files(spark, paths["customers"]),
        order_header=ORDER.fields,
        product_header=PRODUCT.fields,
    )


def test_empty_json_array_fails_not_empty(spark, scratch):
    paths = write_sources(f"{scratch}/empty-json")
    for name in os.listdir(paths["orders"]):
        with open(os.path.join(paths["orders"], name), "w") as f:
            f.write("[]")
    with pytest.raises(QualityGateError, match=r"stage raw.order failed check: order.not_empty"):
        refresh(spark, LayerStore(spark, f"{scratch}/empty-json-store"), paths)


def test_header_only_csv_fails_not_empty(spark, scratch):
    paths = write_sources(f"{scratch}/empty-csv")
    with open(f"{paths['products']}/products.csv", "w") as f:
        f.write(",".join(PRODUCT.fields) + "\n")
    with pytest.raises(QualityGateError, match=r"stage raw.product failed check: product.not_empty"):
        refresh(spark, LayerStore(spark, f"{scratch}/empty-csv-store"), paths)


def test_header_only_workbook_fails_not_empty(spark, scratch):
    paths = write_sources(f"{scratch}/empty-xlsx")
    with open(f"{paths['customers']}/customers.xlsx", "wb") as f:
        f.write(workbook([list(CUSTOMER.fields)]))
    with pytest.raises(QualityGateError, match=r"stage raw.customer failed check: customer.not_empty"):
        refresh(spark, LayerStore(spark, f"{scratch}/empty-xlsx-store"), paths)


def test_swapped_csv_columns_fail_the_header_contract(spark, scratch):
    paths = write_sources(f"{scratch}/swapped")
    path = f"{paths['products']}/products.csv"
    lines = open(path).read().splitlines()
    swapped = []
    for line in lines:
        cells = line.split(",")
        cells[1], cells[2] = cells[2], cells[1]
        swapped.append(",".join(cells))
    with open(path, "w") as f:
        f.write("\n".join(swapped) + "\n")
    with pytest.raises(QualityGateError, match=r"product.header_contract violations=2"):
        refresh(spark, LayerStore(spark, f"{scratch}/swapped-store"), paths)


def test_json_key_order_does_not_matter(spark, scratch):
    paths = write_sources(f"{scratch}/key-order")
    for name in os.listdir(paths["orders"]):
        path = os.path.join(paths["orders"], name)
        records = json.load(open(path, encoding="utf-8"))
        with open(path, "w", encoding="utf-8") as f:
            json.dump([dict(reversed(list(r.items()))) for r in records], f)
    store = LayerStore(spark, f"{scratch}/key-order-store")
    result = refresh(spark, store, paths)
    assert result.counts["raw.order"] == 11
    assert store.read("raw.order").columns == list(ORDER.raw_names)


def test_csv_doubled_quotes_need_the_quote_escape(spark, scratch):
    folder = f"{scratch}/quotes"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/p.csv", "w") as f:
        f.write(",".join(PRODUCT.fields) + "\n")
        f.write('FUR-CH-00000001,Furniture,Chairs,"a 5"" b, c",Ohio,9.5\n')
    intact = read_product_csv(spark, folder, escape='"').collect()[0]
    assert intact["Product Name"] == 'a 5" b, c' and intact["State"] == "Ohio"
    shifted = read_product_csv(spark, folder).collect()[0]
    assert shifted["State"] != "Ohio"


def test_json_lines_files_are_read_whole(spark, scratch):
    folder = f"{scratch}/json-lines"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/o.json", "w") as f:
        for i in range(3):
            f.write(json.dumps({"Row ID": i, "Profit": 1.5}) + "\n")
    assert read_order_json(spark, folder, json_lines=True).count() == 3
    assert read_order_json(spark, folder).count() == 1


def test_text_profit_makes_a_line_incomplete(spark):
    from ordermill.plans.layers import prepared_order_lines

    names = list(ORDER.raw_names)
    # Order lines made up for the test; the second carries a profit that is not a number.
    rows = [
        ("AB-00001", 0.1, "3/4/2020", "OR-2020-000001", 1.0, "FUR-CH-00000001", "10.075", 1, 1, "5/5/2020", "Air"),
        ("AB-00001", 0.1, "3/4/2020", "OR-2020-000001", 1.0, "FUR-CH-00000001", "n/a", 1, 2, "5/5/2020", "Air"),
    ]
    schema = ", ".join(f"`{n}` {t}" for n, t in zip(names, [
        "string", "double", "string", "string", "double", "string", "string", "bigint", "bigint", "string", "string"]))
    got = prepared_order_lines(spark.createDataFrame(rows, schema)).collect()
    assert [(r.RowID, r.Profit) for r in got] == [(1, 10.08)]


def test_every_csv_file_header_is_checked(spark, scratch):
    folder = f"{scratch}/csv-drift"
    os.makedirs(folder, exist_ok=True)
    good = ",".join(PRODUCT.fields)
    drifted = ",".join(["Product ID", "Sub-Category", "Category", "Product Name", "State", "Price per product"])
    with open(f"{folder}/a.csv", "w") as f:
        f.write(good + "\nFUR-CH-00000001,Furniture,Chairs,Desk,Ohio,9.5\n")
    with open(f"{folder}/b.csv", "w") as f:
        f.write(drifted + "\nOFF-PA-00000002,Paper,Office Supplies,Pad,Utah,1.5\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_product_csv(spark, folder).collect()
