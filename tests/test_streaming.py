"""Stream jobs over landing folders filled by the tests with made-up order files.

Each test stops its query after the files present, adds files and restarts on the same
checkpoint, then compares with the batch layers over all files.
"""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ordermill.layout import CUSTOMER, ORDER
from ordermill.plans import layers
from ordermill.sources.tables import LayerStore
from ordermill.streaming import customers as customer_streams
from ordermill.streaming import orders as order_streams
from xlsx import workbook


def record(row_id, customer="AA-00001", product="FUR-CH-00000001", date="3/4/2020", profit=1.0, mode="Air"):
    return {
        "Customer ID": customer, "Discount": 0.1, "Order Date": date, "Order ID": "OR-2020-000001",
        "Price": 10.0, "Product ID": product, "Profit": profit, "Quantity": 1, "Row ID": row_id,
        "Ship Date": "5/5/2020", "Ship Mode": mode,
    }


def write_lines(folder, name, records, drop_field=None):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        for r in records:
            r = {k: v for k, v in r.items() if k != drop_field}
            f.write(json.dumps(r, allow_nan=True) + "\n")


@pytest.fixture()
def base(scratch):
    return f"{scratch}/stream-{uuid.uuid4().hex[:8]}"


FIRST = [record(1, profit=10.075), record(1, profit=10.075), record(2, mode=None), record(3, profit=float("nan"))]
SECOND = [record(1, profit=10.075), record(4, date="15/12/2021", profit=4.0)]
THIRD = [record(5, date="3/4/2020", profit=12.5), record(4, date="15/12/2021", profit=4.0)]


def batch_raw(spark, folder):
    frames = spark.read.json(folder).select(*[F.col(f"`{f}`").alias(n) for f, n in zip(ORDER.fields, ORDER.raw_names)])
    return frames.distinct()


def test_raw_landing_appends_each_distinct_record_once(spark, base):
    landing = f"{base}/landing"
    write_lines(landing, "a.json", FIRST)
    write_lines(landing, "b.json", SECOND)
    records = order_streams.order_records_stream(spark, landing, max_files_per_trigger=1)
    order_streams.start_raw_order_landing(records, f"{base}/raw", f"{base}/cp").awaitTermination()
    assert spark.read.parquet(f"{base}/raw").count() == 4
    write_lines(landing, "c.json", THIRD)
    records = order_streams.order_records_stream(spark, landing, max_files_per_trigger=1)
    order_streams.start_raw_order_landing(records, f"{base}/raw", f"{base}/cp").awaitTermination()
    got = spark.read.parquet(f"{base}/raw")
    expected = batch_raw(spark, landing)
    assert got.count() == expected.count() == 5
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_a_negative_zero_lands_as_in_the_batch_table(spark):
    rows = spark.createDataFrame([tuple(record(1, profit=-0.0).values())], order_streams.RAW_ORDER_SCHEMA)
    landed = order_streams.distinct_new_records(rows)
    assert landed.columns == rows.columns
    assert str(landed.collect()) == str(rows.distinct().collect())


def test_record_with_wrong_fields_fails_naming_its_file(spark, base):
    landing = f"{base}/landing"
    write_lines(landing, "good.json", FIRST)
    write_lines(landing, "broken.json", SECOND, drop_field="Ship Mode")
    records = order_streams.order_records_stream(spark, landing)
    query = order_streams.start_raw_order_landing(records, f"{base}/raw", f"{base}/cp")
    with pytest.raises(Exception, match="broken.json"):
        query.awaitTermination()


def test_master_maintenance_applies_late_lines_to_their_year(spark, base):
    store = LayerStore(spark, f"{base}/tables")
    customers = spark.createDataFrame([("AnnLee", "US", "AA-00001")], "CustomerName string, Country string, CustomerID string")
    products = spark.createDataFrame([("Furniture", "Chairs", "FUR-CH-00000001")], "Category string, `Sub-Category` string, ProductID string")
    landing = f"{base}/landing"
    write_lines(landing, "a.json", FIRST + SECOND)
    records = order_streams.order_records_stream(spark, landing, max_files_per_trigger=1)
    order_streams.start_master_maintenance(records, customers, products, store, f"{base}/cp").awaitTermination()
    first = {(r.Year, r.Profit) for r in store.read("order_master").collect()}
    assert first == {(2020, 10.08), (2021, 4.0)}
    write_lines(landing, "late.json", THIRD)
    records = order_streams.order_records_stream(spark, landing, max_files_per_trigger=1)
    order_streams.start_master_maintenance(records, customers, products, store, f"{base}/cp").awaitTermination()
    master = store.read("order_master")
    assert {(r.Year, r.Profit) for r in master.collect()} == {(2020, 12.5), (2021, 4.0)}
    expected = layers.master_from_lines(batch_raw(spark, landing), customers, products)
    assert sorted(map(tuple, master.collect())) == sorted(map(tuple, expected.collect()))
    report = [tuple(r) for r in store.read("profit_by_year").orderBy("Year").collect()]
    assert report == [(2020, 12.5), (2021, 4.0)]


HEADER = list(CUSTOMER.fields)
# Customer rows made up for the test.
ROWS = [["AB-0000" + str(i), f"Name {i}", None, "555", "1 Main St", "Consumer", "United States", "Town", "Ohio", "00012", "East"] for i in range(1, 6)]


def test_customer_landing_takes_each_workbook_once(spark, base):
    landing = f"{base}/landing"
    os.makedirs(landing)
    with open(f"{landing}/one.xlsx", "wb") as f:
        f.write(workbook([HEADER] + ROWS[:3]))
    books = customer_streams.workbook_stream(spark, landing, 1)
    customer_streams.start_customer_landing(books, f"{base}/raw", f"{base}/cp").awaitTermination()
    with open(f"{landing}/two.xlsx", "wb") as f:
        f.write(workbook([HEADER] + ROWS[2:], inline=True))
    books = customer_streams.workbook_stream(spark, landing, 1)
    customer_streams.start_customer_landing(books, f"{base}/raw", f"{base}/cp").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{base}/raw").collect())
    assert got == sorted(tuple(r) for r in ROWS[:3] + ROWS[2:])
    assert spark.read.parquet(f"{base}/raw").columns == list(CUSTOMER.raw_names)


def test_customer_landing_fails_on_a_wrong_header(spark, base):
    landing = f"{base}/landing"
    os.makedirs(landing)
    with open(f"{landing}/renamed.xlsx", "wb") as f:
        f.write(workbook([HEADER[:10] + ["Area"]] + ROWS))
    books = customer_streams.workbook_stream(spark, landing)
    query = customer_streams.start_customer_landing(books, f"{base}/raw", f"{base}/cp")
    with pytest.raises(Exception, match="renamed.xlsx"):
        query.awaitTermination()


def test_state_partitions_apply_to_the_stream_only(spark, base):
    landing = f"{base}/landing"
    write_lines(landing, "a.json", FIRST)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    records = order_streams.order_records_stream(spark, landing)
    query = order_streams.start_raw_order_landing(records, f"{base}/raw", f"{base}/cp", state_partitions=3)
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert sorted(os.listdir(f"{base}/cp/state/0")) == ["0", "1", "2", "_metadata"]


def test_two_hop_landing_collapses_hot_copies_first(spark, base):
    landing = f"{base}/landing"
    # One made-up record copied many times in one file, plus the usual odd rows.
    write_lines(landing, "hot.json", [record(77, profit=5.0)] * 500 + FIRST)
    write_lines(landing, "b.json", SECOND + [record(77, profit=5.0)] * 50)
    records = order_streams.order_records_stream(spark, landing, max_files_per_trigger=1)
    order_streams.start_batch_distinct(records, f"{base}/staged", f"{base}/cp1").awaitTermination()
    staged = spark.read.parquet(f"{base}/staged")
    per_batch = staged.groupBy("batch", *ORDER.raw_names).count().agg(F.max("count")).first()[0]
    assert per_batch == 1
    # Replaying a staged batch (as after a restart) only repeats rows the state drops.
    staged.where("batch = 0").drop("batch").write.mode("append").parquet(f"{base}/staged/batch=0")
    order_streams.start_raw_order_landing(
        order_streams.staged_records_stream(spark, f"{base}/staged"), f"{base}/raw", f"{base}/cp2"
    ).awaitTermination()
    got = spark.read.parquet(f"{base}/raw")
    expected = batch_raw(spark, landing)
    assert got.count() == expected.count() == 5
    assert got.exceptAll(expected).isEmpty()


def test_two_hop_master_equals_the_batch_master(spark, base):
    store = LayerStore(spark, f"{base}/tables")
    customers = spark.createDataFrame([("AnnLee", "US", "AA-00001")], "CustomerName string, Country string, CustomerID string")
    products = spark.createDataFrame([("Furniture", "Chairs", "FUR-CH-00000001")], "Category string, `Sub-Category` string, ProductID string")
    landing = f"{base}/landing"
    write_lines(landing, "a.json", FIRST + SECOND)
    for late in (False, True):
        if late:
            write_lines(landing, "late.json", THIRD)
        records = order_streams.order_records_stream(spark, landing, max_files_per_trigger=1)
        order_streams.start_batch_master_maxima(records, customers, products, f"{base}/maxima", f"{base}/cp1").awaitTermination()
        maxima = order_streams.staged_master_stream(spark, f"{base}/maxima")
        order_streams.start_master_maintenance(maxima, None, None, store, f"{base}/cp2").awaitTermination()
    master = store.read("order_master")
    expected = layers.master_from_lines(batch_raw(spark, landing), customers, products)
    assert sorted(map(tuple, master.collect())) == sorted(map(tuple, expected.collect()))
    assert [tuple(r) for r in store.read("profit_by_year").orderBy("Year").collect()] == [(2020, 12.5), (2021, 4.0)]


def _stop_after_progress(query, batches: int, timeout: float = 90.0) -> None:
    import time

    deadline = time.time() + timeout
    while time.time() < deadline and len(query.recentProgress) < batches and query.isActive:
        time.sleep(0.2)
    query.stop()


def test_landing_stopped_mid_run_then_finished_is_exact(spark, base):
    landing = f"{base}/landing"
    # Made-up order files, with repeats inside and across files.
    for i in range(6):
        write_lines(landing, f"f{i}.json", [record(100 + i), record(100 + i), record(200 + i % 2)] + FIRST)
    records = order_streams.order_records_stream(spark, landing, max_files_per_trigger=1)
    first = order_streams.start_batch_distinct(records, f"{base}/staged", f"{base}/cp1", available_now=False)
    _stop_after_progress(first, 2)
    records = order_streams.order_records_stream(spark, landing, max_files_per_trigger=1)
    order_streams.start_batch_distinct(records, f"{base}/staged", f"{base}/cp1").awaitTermination()
    staged = order_streams.staged_records_stream(spark, f"{base}/staged", max_files_per_trigger=1)
    second = order_streams.start_raw_order_landing(staged, f"{base}/raw", f"{base}/cp2", available_now=False)
    _stop_after_progress(second, 2)
    staged = order_streams.staged_records_stream(spark, f"{base}/staged", max_files_per_trigger=1)
    order_streams.start_raw_order_landing(staged, f"{base}/raw", f"{base}/cp2").awaitTermination()
    got = spark.read.parquet(f"{base}/raw")
    expected = batch_raw(spark, landing)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_master_stopped_mid_run_then_finished_is_exact(spark, base):
    store = LayerStore(spark, f"{base}/tables")
    customers = spark.createDataFrame([("AnnLee", "US", "AA-00001"), ("Bo", "US", "BB-00002")],
                                      "CustomerName string, Country string, CustomerID string")
    products = spark.createDataFrame([("Furniture", "Chairs", "FUR-CH-00000001")],
                                     "Category string, `Sub-Category` string, ProductID string")
    landing = f"{base}/landing"
    # Made-up order files; later files raise earlier years' maxima.
    for i in range(6):
        write_lines(landing, f"f{i}.json", [
            record(10 + i, profit=1.0 + i, date=f"{1 + i}/3/2020"),
            record(20 + i, customer="BB-00002", profit=5.0 - i, date="2/2/2021"),
        ] + FIRST)
    records = order_streams.order_records_stream(spark, landing, max_files_per_trigger=1)
    first = order_streams.start_batch_master_maxima(records, customers, products, f"{base}/maxima", f"{base}/cp1",
                                                    available_now=False)
    _stop_after_progress(first, 2)
    records = order_streams.order_records_stream(spark, landing, max_files_per_trigger=1)
    order_streams.start_batch_master_maxima(records, customers, products, f"{base}/maxima", f"{base}/cp1").awaitTermination()
    maxima = order_streams.staged_master_stream(spark, f"{base}/maxima", max_files_per_trigger=1)
    second = order_streams.start_master_maintenance(maxima, None, None, store, f"{base}/cp2", available_now=False)
    _stop_after_progress(second, 2)
    maxima = order_streams.staged_master_stream(spark, f"{base}/maxima", max_files_per_trigger=1)
    order_streams.start_master_maintenance(maxima, None, None, store, f"{base}/cp2").awaitTermination()
    expected = layers.master_from_lines(batch_raw(spark, landing), customers, products)
    assert sorted(map(tuple, store.read("order_master").collect())) == sorted(map(tuple, expected.collect()))
