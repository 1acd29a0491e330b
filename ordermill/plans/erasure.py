"""Erasing customers from every layer table, and from the master figures they gave."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermill.layout import CUSTOMER_EN, MASTER_COLUMNS, ORDER_EN, ORDER_MASTER, RAW_CUSTOMER, RAW_ORDER
from ordermill.operators.aggregates import group_max
from ordermill.plans import layers, reports
from ordermill.sources.tables import LayerStore

CUSTOMER_TABLES = (RAW_CUSTOMER, RAW_ORDER, CUSTOMER_EN, ORDER_EN)
GROUP = [c for c in MASTER_COLUMNS if c != "Profit"]


def corrected_master(master: DataFrame, orders: DataFrame, requests: DataFrame) -> DataFrame:
    """The master without the requested customers' lines; only groups they had lines in are worked out anew."""
    named = orders.withColumnsRenamed(layers.MASTER_RENAME)
    touched = named.join(requests, "CustomerID", "left_semi").select(*GROUP).distinct()
    remaining = named.join(requests, "CustomerID", "left_anti").join(touched, GROUP, "left_semi")
    again = group_max(remaining, GROUP, "Profit")
    return master.join(touched, GROUP, "left_anti").select(*MASTER_COLUMNS).unionByName(again)


def erase_customers(store: LayerStore, requests: DataFrame) -> list[str]:
    """Erase the customers in ``requests`` (column ``CustomerID``) from all layer tables and reports.

    Rows that carry a requested ID leave the customer and order tables; rows with a NULL or another
    ID stay. Tables without such rows are not written again. The master is published before the
    tables it is corrected from, so a stopped erasure can simply be run again. At the end, older
    copies are deleted as far as ``LayerStore.expire_old_runs`` may. Returns the tables changed.
    """
    requests = requests.select("CustomerID").distinct()
    run = store.new_run()
    changed = [t for t in CUSTOMER_TABLES if not store.read(t).join(requests, "CustomerID", "left_semi").isEmpty()]
    if ORDER_EN in changed:
        master = run.stage(ORDER_MASTER, corrected_master(store.read(ORDER_MASTER), store.read(ORDER_EN), requests))
        for name, report in reports.all_reports(run.read(master)).items():
            run.publish(run.stage(name, report))
        run.publish(master)
    for table in reversed(changed):
        rows = store.read(table)
        run.publish(run.stage(table, rows.join(requests, "CustomerID", "left_anti").select(*rows.columns)))
    run.expire_old_runs()
    return changed
