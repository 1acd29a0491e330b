"""Customer versions over workbooks made up for the test."""

from datetime import datetime

from ordermill.layout import CUSTOMER
from ordermill.plans.history import CUSTOMER_HISTORY, customer_versions, store_customer_history
from ordermill.sources.tables import LayerStore
from xlsx import workbook

DAYS = [datetime(2024, 1, d) for d in range(1, 6)]


def book(*rows):
    """A workbook whose rows hold an ID, a name and a city."""
    city = CUSTOMER.fields.index("City")
    cells = [[r[0], r[1], *[None] * (city - 2), r[2], *[None] * (len(CUSTOMER.fields) - city - 1)] for r in rows]
    return bytearray(workbook([list(CUSTOMER.fields), *cells]))


def versions(spark, books):
    frame = spark.createDataFrame(books, "path string, modificationTime timestamp, content binary")
    rows = customer_versions(frame).collect()
    return sorted((r.CustomerID, r.valid_from.day, r.valid_to and r.valid_to.day, r.CustomerName, r.City) for r in rows)


def test_versions_start_where_details_change(spark):
    books = [
        ("c", DAYS[2], book(("A", "Ann", "Rome"), ("B", "Bob", None))),
        ("a", DAYS[0], book(("A", "Ann", "Oslo"), (None, "Nobody", "Oslo"), ("B", "Bob", None))),
        ("b", DAYS[1], book(("A", "Ann", "Oslo"))),
        ("d", DAYS[3], book(("A", "Ann", "Oslo"), ("C", "Old", "Bonn"), ("C", "New", "Bonn"))),
        ("b2", DAYS[3], book(("C", "Lesser path", "Bonn"), ("D", None, None))),
    ]
    before = [
        ("A", 1, 3, "Ann", "Oslo"),
        ("A", 3, 4, "Ann", "Rome"),
        ("A", 4, None, "Ann", "Oslo"),
        ("B", 1, None, "Bob", None),
        ("C", 4, None, "New", "Bonn"),
        ("D", 4, None, None, None),
    ]
    assert versions(spark, books) == before
    later = versions(spark, [*books, ("0", DAYS[4], book(("B", "Bob", "Lima")))])
    assert later == [*before[:3], ("B", 1, 5, "Bob", None), ("B", 5, None, "Bob", "Lima"), *before[4:]]


def test_history_is_stored(spark, scratch):
    store = LayerStore(spark, f"{scratch}/history", raw_namespace="history_raw", enriched_namespace="history")
    store.create_namespaces()
    frame = spark.createDataFrame([("a", DAYS[0], book(("A", "Ann", "Oslo")))], "path string, modificationTime timestamp, content binary")
    store_customer_history(store, frame)
    assert store.read(CUSTOMER_HISTORY).count() == 1
