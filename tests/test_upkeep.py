"""Upkeep of stored layers: old runs, erased customers, changed figures and years kept apart."""

from __future__ import annotations

import os
import uuid

import pytest

from ordermill.layout import CUSTOMER_EN, LAYER_TABLES, ORDER_EN, ORDER_MASTER, RAW_CUSTOMER, RAW_ORDER
from ordermill.plans import layers, reports, yearly
from ordermill.plans.erasure import erase_customers
from ordermill.sources.tables import LayerStore
from test_golden import CUSTOMERS, ORDERS, run, write_sources


@pytest.fixture()
def store(spark, scratch):
    name = uuid.uuid4().hex[:8]
    return LayerStore(spark, f"{scratch}/upkeep-{name}", raw_namespace=f"raw_{name}", enriched_namespace=f"en_{name}")


def rows(store, tables=LAYER_TABLES):
    return {t: sorted(map(repr, store.read(t).collect())) for t in tables}


def files(store):
    return {os.path.join(d, f) for d, _, names in os.walk(store.root) for f in names if not f.startswith((".", "_"))}


def test_expiring_keeps_published_rows_and_foreign_folders(spark, scratch, store):
    paths = write_sources(f"{scratch}/expire")
    run(spark, store, paths)
    foreign = LayerStore(spark, store.root, raw_namespace=store.raw_namespace, enriched_namespace=store.enriched_namespace)
    unpublished = foreign.stage(ORDER_EN, store.read(ORDER_EN))
    run(spark, store.new_run(), paths)
    store.new_run().stage(ORDER_MASTER, store.read(ORDER_MASTER))
    before = rows(store)
    assert store.unused_files(ORDER_MASTER)
    assert len(store.expire_old_runs()) == 12  # eleven replaced tables and one write never published
    assert rows(store) == before
    assert store.expire_old_runs() == []
    assert {t for t in LAYER_TABLES if store.unused_files(t)} == {ORDER_EN}
    assert foreign.read(unpublished).count() == len(before[ORDER_EN])
    run(spark, store.new_run(), paths)
    assert rows(store) == before


def test_erased_customers_leave_no_row_in_any_file(spark, scratch, store):
    run(spark, store, write_sources(f"{scratch}/erase"))
    gone = ["AA-00001", "DD-00005", "never seen", None]
    requests = spark.createDataFrame([(g,) for g in gone], "CustomerID string")
    assert set(erase_customers(store, requests)) == {RAW_CUSTOMER, RAW_ORDER, CUSTOMER_EN, ORDER_EN}

    clean = LayerStore(spark, f"{store.root}-clean", raw_namespace=f"{store.raw_namespace}_c", enriched_namespace=f"{store.enriched_namespace}_c")
    kept = [o for o in ORDERS if o[1] not in gone], [c for c in CUSTOMERS if c[0] not in gone]
    run(spark, clean, write_sources(f"{scratch}/erase-clean", orders=kept[0], customers=kept[1]))
    tables = [*LAYER_TABLES, *reports.REPORT_KEYS]
    assert rows(store, tables) == rows(clean, tables)
    for table in (RAW_CUSTOMER, RAW_ORDER, CUSTOMER_EN, ORDER_EN):
        assert store.unused_files(table) == []

    before = files(store)
    assert erase_customers(store, requests) == []
    assert files(store) == before


def test_master_changes_turn_one_master_into_the_other(spark):
    schema = "Year int, Product_Category string, Product_Sub_Category string, CustomerName string, Profit double"
    old = {(2020, "F", "C", "a"): 1.0, (2020, "F", "C", "b"): 2.0, (2020, "F", "C", ""): -3.0, (2021, "T", "P", "a"): 4.0}
    new = {(2020, "F", "C", "a"): 1.0, (2020, "F", "C", "b"): 2.5, (2020, "F", "C", ""): -4.0, (2022, "T", "P", "a"): 0.0}
    frames = [spark.createDataFrame([(*k, v) for k, v in master.items()], schema) for master in (old, new)]
    changes = {tuple(r)[:4]: tuple(r)[4:] for r in reports.master_changes(*frames).collect()}
    assert changes == {
        (2020, "F", "C", "b"): ("raised", 2.0, 2.5),
        (2020, "F", "C", ""): ("lowered", -3.0, -4.0),
        (2021, "T", "P", "a"): ("removed", 4.0, None),
        (2022, "T", "P", "a"): ("added", None, 0.0),
    }


def test_late_lines_rewrite_only_their_own_years(spark, scratch, store):
    run(spark, store, write_sources(f"{scratch}/years"))
    lines, customers, products = (store.read(t) for t in (RAW_ORDER, CUSTOMER_EN, "product_en"))
    yearly.publish_years(store, layers.master_from_lines(lines, customers, products))
    before = store.published_files(yearly.MASTER_BY_YEAR)

    # one late line of 2020, one that landed before, one of an unknown customer in 2021
    late = lines.where("RowID IN (2, 9)").selectExpr("* EXCEPT (RowID, Profit)", "RowID + 100L AS RowID", "50.005D AS Profit")
    arrived = late.select(*lines.columns).union(lines.where("RowID = 3"))
    found = {r.Year: (r.new_lines, r.rewritten) for r in yearly.refresh_touched_years(store, arrived, customers, products).collect()}
    assert found == {2020: (1, True), 2021: (0, False)}
    after = store.published_files(yearly.MASTER_BY_YEAR)
    assert {f for f in after if "Year=2021" in f} == {f for f in before if "Year=2021" in f}
    assert not {f for f in after if "Year=2020" in f} & before

    whole = layers.master_from_lines(store.read(RAW_ORDER), customers, products)
    assert sorted(map(repr, store.read(yearly.MASTER_BY_YEAR).select(*whole.columns).collect())) == sorted(map(repr, whole.collect()))
    again = yearly.refresh_touched_years(store, store.read(RAW_ORDER).where("RowID > 100"), customers, products)
    assert not any(r.rewritten for r in again.collect())
    assert store.published_files(yearly.MASTER_BY_YEAR) == after
    store.expire_old_runs()
    assert store.published_files(yearly.MASTER_BY_YEAR) == after and after <= {os.path.realpath(f) for f in files(store)}
