"""The full refresh: sources -> raw -> enriched -> master -> reports, gated at each write.

Order of work: create both namespaces; land raw orders, products and customers; build
enriched customers, products and orders; build the master; derive the four reports.
Each table is written to a fresh folder while its row checks are observed, then
published only when they pass. The first failed check stops the run with an error
naming the stage and the check; no later table is written and the failed table keeps
its previous rows. A rerun writes every table again in full, so a stopped run followed
by a complete one leaves exactly what one clean refresh leaves.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from ordermill.layout import (
    CUSTOMER,
    CUSTOMER_EN,
    CUSTOMER_ID_LENGTH,
    MASTER_COLUMNS,
    MASTER_KEY,
    ORDER,
    ORDER_EN,
    ORDER_ID_LENGTH,
    ORDER_MASTER,
    PRODUCT,
    PRODUCT_EN,
    PRODUCT_ID_LENGTH,
    RAW_CUSTOMER,
    RAW_ORDER,
    RAW_PRODUCT,
    SourceLayout,
)
from ordermill.operators import quality as Q
from ordermill.operators.headers import HeaderCollisionError, normalize_headers
from ordermill.operators.frames import literal_rows
from ordermill.operators.rows import distinct_rows
from ordermill.plans import layers
from ordermill.plans.reports import all_reports
from ordermill.sources.tables import LayerStore, StagedTable
from ordermill.sources.workbooks import decode_rows

TABLE_COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


class RefreshInterrupted(Exception):
    """Raised on purpose after a named stage, to stop a refresh part way."""


@dataclass
class RefreshResult:
    """Row counts of the written tables, the four profit reports and every check run."""

    tables: DataFrame
    reports: dict[str, DataFrame]
    counts: dict[str, int] = field(default_factory=dict)
    checks: list[tuple] = field(default_factory=list)


class Gate:
    """Enforces checks and remembers every check row it saw, passed or not."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []

    def __call__(self, stage: str, rows) -> None:
        rows = [tuple(r)[:4] for r in rows]
        self.rows.extend(rows)
        Q.enforce(stage, rows)


# Stage helpers -------------------------------------------------------------------
def check_landing_header(stage: str, source: DataFrame, layout: SourceLayout, expected: tuple[str, ...],
                         fields: tuple[str, ...], gate=Q.enforce) -> DataFrame:
    """Header checks of a landing: contract, then rename to raw names, then spaces.

    ``expected`` is the header the source must show; ``fields`` the source field names
    its columns stand for. Returns the source renamed to raw-layer names.
    """
    actual = tuple(source.columns)
    gate(stage, [(layout.name, Q.HEADER_CONTRACT, None, Q.header_contract_violations(actual, expected))])
    try:
        renamed = normalize_headers(source.toDF(*fields))
    except HeaderCollisionError as exc:
        raise Q.QualityGateError(f"stage {stage} failed check: {layout.name}.{Q.NO_SPACES} ({exc})") from exc
    gate(stage, [(layout.name, Q.NO_SPACES, None, Q.spaced_names(renamed.columns))])
    return renamed


def land(store: LayerStore, table: str, source: DataFrame, layout: SourceLayout, expected: tuple[str, ...],
         dedupe: bool, gate=Q.enforce, metrics=None) -> StagedTable:
    """Land one source: not-empty, header contract, rename, no spaces, (distinct), write.

    ``metrics`` gives, for the renamed source, further aggregates to take while it is written.
    """
    gate(table, [(layout.name, Q.NOT_EMPTY, None, 1 if source.isEmpty() else 0)])
    renamed = check_landing_header(table, source, layout, expected, layout.fields, gate)
    staged = store.stage(table, distinct_rows(renamed) if dedupe else renamed, metrics and metrics(renamed))
    store.publish(staged)
    return staged


def publish_checked(store: LayerStore, staged: StagedTable, rows, gate=Q.enforce) -> None:
    """Publish a written table if its checks pass; otherwise delete what was written."""
    try:
        gate(staged.name, rows)
    except Q.QualityGateError:
        store.discard(staged)
        raise
    store.publish(staged)


def stage_workbooks(store: LayerStore, workbooks: DataFrame) -> StagedTable:
    """Write the rows of all customer workbooks; a bad workbook fails the stage's header or read check."""
    decoded = decode_rows(workbooks, CUSTOMER.fields).select(*CUSTOMER.fields)
    try:
        return store.stage(RAW_CUSTOMER, normalize_headers(decoded))
    except PythonException as exc:
        found = re.search(r"Workbook(Header|Read)Error: (workbook .*)", str(exc))
        if not found:
            raise
        check = Q.HEADER_CONTRACT if found[1] == "Header" else "readable"
        raise Q.QualityGateError(f"stage {RAW_CUSTOMER} failed check: {CUSTOMER.name}.{check} ({found[2]})") from exc


def write_checked(store: LayerStore, table: str, frame: DataFrame, suite: str,
                  rules: list[Q.RowRule], gate=Q.enforce) -> StagedTable:
    """Write a table while counting rule violations; publish only if there are none."""
    staged = store.stage(table, frame, Q.rule_metrics(rules))
    publish_checked(store, staged, Q.rules_from_metrics(suite, rules, staged.metrics), gate)
    return staged


def key_violations(staged: StagedTable, rules: list[Q.RowRule]) -> int:
    """The key-length count a dimension's suite observed when it was written."""
    return next(
        int(staged.metrics[r.metric_name(i)]) for i, r in enumerate(rules) if r.rule == Q.KEY_LENGTH
    )


def customer_rules() -> list[Q.RowRule]:
    return Q.not_null_rules(["CustomerName", "Country", "CustomerID"]) + [
        Q.key_length_rule("CustomerID", CUSTOMER_ID_LENGTH)
    ]


def product_rules() -> list[Q.RowRule]:
    return Q.not_null_rules(["ProductID", "Category", "Sub-Category"]) + [
        Q.key_length_rule("ProductID", PRODUCT_ID_LENGTH)
    ]


def order_line_rules() -> list[Q.RowRule]:
    return Q.not_null_rules(["OrderID", "CustomerID", "ProductID"]) + [
        Q.key_length_rule("OrderID", ORDER_ID_LENGTH)
    ]


def complete_line_metrics(raw_orders: DataFrame) -> list[Column]:
    """The order suite's counts over complete lines, taken while the raw lines are written.

    The violation comes first: few lines have one, and only those are looked at further.
    """
    complete = layers.complete_line(raw_orders)
    return Q.rule_metrics([replace(r, violation=r.violation & complete) for r in order_line_rules()])


# The refresh ---------------------------------------------------------------------
def full_refresh(
    store: LayerStore,
    orders: DataFrame,
    products: DataFrame,
    workbooks: DataFrame | None,
    order_header: tuple[str, ...] = ORDER.columns,
    product_header: tuple[str, ...] = PRODUCT.columns,
    stop_after: str | None = None,
    customers: DataFrame | None = None,
) -> RefreshResult:
    """Rebuild the seven layer tables and the four report tables.

    ``orders`` and ``products`` are landed source frames whose columns must equal
    ``order_header`` and ``product_header`` (the landed column names by default; pass
    the source field names when reading JSON or CSV files directly). ``workbooks`` is a
    binary-file frame of customer workbooks; rows decoded before, under raw-layer names, may be
    given as ``customers`` instead. ``stop_after`` names a table after which the
    run stops with ``RefreshInterrupted``. Reports are written beside the master, under their names.
    """
    spark = store.spark
    counts: dict[str, int] = {}
    gate = Gate()

    def done(staged: StagedTable) -> None:
        counts[staged.name] = int(staged.metrics["rows"])
        if stop_after == staged.name:
            raise RefreshInterrupted(f"stopped after {staged.name}")

    store.create_namespaces()

    # Each stage reads the folders this run wrote, never the catalog name, so a job
    # publishing the same tables meanwhile cannot mix its rows into this run.
    order_fields = orders.select(*[c for c in orders.columns if c not in ORDER.metadata_columns])
    raw_orders = land(store, RAW_ORDER, order_fields, ORDER, order_header, dedupe=True, gate=gate,
                      metrics=complete_line_metrics)
    done(raw_orders)
    raw_products = land(store, RAW_PRODUCT, products, PRODUCT, product_header, dedupe=True, gate=gate)
    done(raw_products)

    raw_customers = stage_workbooks(store, workbooks) if customers is None else store.stage(RAW_CUSTOMER, customers)
    empty = (CUSTOMER.name, Q.NOT_EMPTY, None, 0 if raw_customers.metrics["rows"] else 1)
    publish_checked(store, raw_customers, [empty], gate)
    done(raw_customers)

    customers_staged = write_checked(
        store, CUSTOMER_EN, layers.enriched_customers(store.read(raw_customers)), "customer", customer_rules(), gate
    )
    done(customers_staged)
    products_staged = write_checked(
        store, PRODUCT_EN, layers.enriched_products(store.read(raw_products)), "product", product_rules(), gate
    )
    done(products_staged)

    # The order suite checks complete lines, counted while the raw orders were written, and the
    # dimensions' key lengths, which their own suites counted.
    gate(
        ORDER_EN,
        Q.rules_from_metrics("order", order_line_rules(), raw_orders.metrics)
        + [
            ("order", Q.KEY_LENGTH, "customer_en.CustomerID", key_violations(customers_staged, customer_rules())),
            ("order", Q.KEY_LENGTH, "product_en.ProductID", key_violations(products_staged, product_rules())),
        ],
    )
    prepared = layers.prepared_order_lines(store.read(raw_orders))
    enriched = layers.enriched_orders(prepared, store.read(customers_staged), store.read(products_staged))
    order_en = store.stage(ORDER_EN, enriched)
    store.publish(order_en)
    done(order_en)

    master = layers.master_from_enriched(store.read(order_en)).select(*MASTER_COLUMNS)
    order_master = store.stage(ORDER_MASTER, master)
    repeated = Q.check_unique_key(store.read(order_master), ORDER_MASTER, MASTER_KEY).collect()
    publish_checked(store, order_master, repeated, gate)
    done(order_master)

    reports = all_reports(store.read(order_master))
    for name, report in reports.items():
        store.publish(store.stage(name, report))
    tables = literal_rows(spark, [(t, counts[t]) for t in counts], TABLE_COUNTS_SCHEMA)
    return RefreshResult(tables=tables, reports=reports, counts=counts, checks=gate.rows)
