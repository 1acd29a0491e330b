"""Landing order JSON files: every record arrives, and a wrong field name in any file stops the landing.

All records are made up for the test.
"""

from __future__ import annotations

import json
import os
import uuid

import pytest

from ordermill.layout import RAW_ORDER
from ordermill.operators.quality import QualityGateError
from ordermill.plans.order_files import land_order_files
from ordermill.sources.tables import LayerStore

RECORD = {
    "Customer ID": "00012345", "Discount": 0.1, "Order Date": "2021", "Order ID": "OR-2020-000001", "Price": 12,
    "Product ID": "TEC-PH-00000002", "Profit": 1.5, "Quantity": 2, "Row ID": 1, "Ship Date": "5/5/2020", "Ship Mode": None,
}


@pytest.fixture()
def land(spark, scratch):
    run = uuid.uuid4().hex[:8]
    store = LayerStore(spark, f"{scratch}/files-{run}", raw_namespace=f"raw_{run}", enriched_namespace=f"en_{run}")

    def landed(*files):
        folder = f"{scratch}/order-files-{uuid.uuid4().hex}"
        os.makedirs(folder)
        for i, content in enumerate(files):
            with open(f"{folder}/{i}.json", "w", encoding="utf-8") as f:
                f.write(content if isinstance(content, str) else json.dumps(content, indent=2))
        land_order_files(store, folder)
        return store.read(RAW_ORDER).collect()

    landed.store = store
    return landed


def test_all_records_of_all_files_land_once_with_fixed_types(land):
    shuffled = dict(reversed(RECORD.items()))
    rows = land([RECORD, {**RECORD, "Row ID": 2, "Profit": float("nan")}], [shuffled], {**RECORD, "Row ID": 3}, [])
    assert sorted(r.RowID for r in rows) == [1, 2, 3]
    assert {(r.CustomerID, r.OrderDate, r.Price, r.ShipMode) for r in rows} == {("00012345", "2021", 12.0, None)}


@pytest.mark.parametrize(
    "bad",
    [
        [{**RECORD, "Margin": None}],
        [{("Order Id" if k == "Order ID" else k): v for k, v in RECORD.items()}],
        [{("OrderID" if k == "Order ID" else k): v for k, v in RECORD.items()}],
        '[{"Customer ID": "cut off',
    ],
    ids=["extra", "other case", "no space", "not JSON"],
)
def test_one_bad_file_leaves_the_table_as_it_was(land, bad):
    before = land([RECORD])
    with pytest.raises(QualityGateError, match="stage raw.order failed check: order.header_contract"):
        land([{**RECORD, "Row ID": 7}], bad)
    assert land.store.read(RAW_ORDER).collect() == before


def test_a_field_missing_everywhere_and_folders_without_records_fail(land):
    with pytest.raises(QualityGateError, match="header_contract"):
        land([{k: v for k, v in RECORD.items() if k != "Ship Mode"}])
    with pytest.raises(QualityGateError, match="not_empty"):
        land([], [])


def test_a_value_of_another_type_fails(land):
    before = land([RECORD])
    with pytest.raises(Exception, match="(?i)malformed"):
        land([{**RECORD, "Quantity": "two"}])
    assert land.store.read(RAW_ORDER).collect() == before
