"""Runnable jobs: each takes a SparkSession and the folder holding the landed tables.

The folder holds ``order_feed``, ``product_catalog``, ``customer_roster`` and
``customer_workbooks`` as Parquet. Jobs that write layer tables use a store under the
session's warehouse directory, with a fresh folder per run, and return what they wrote.
All other jobs are lazy DataFrames over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import clean_name, parse_day_first_date, round_cents
from ordermill.layout import (
    CUSTOMER,
    CUSTOMER_EN,
    CUSTOMER_ID_LENGTH,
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
    SOURCES,
)
from ordermill.operators import joins
from ordermill.operators import quality as Q
from ordermill.plans import history, layers, profiles, refresh, rejects, reports
from ordermill.sources import landed
from ordermill.sources.tables import LayerStore
from ordermill.sources.workbooks import header_summary


def _store(spark: SparkSession) -> LayerStore:
    return LayerStore.in_warehouse(spark)


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.enriched_customers(landed.raw_customers_frame(spark, data_dir))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.enriched_products(landed.raw_products_frame(spark, data_dir))


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.prepared_order_lines(landed.raw_orders_frame(spark, data_dir))


def _master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master table from all order records; repeats cannot change a maximum."""
    return layers.master_from_lines(
        landed.order_lines_frame(spark, data_dir),
        layers.customer_names(landed.raw_customers_frame(spark, data_dir)),
        layers.product_groups(landed.as_raw_names(landed.product_catalog(spark, data_dir), PRODUCT)),
    )


def _labelled_sources(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    frames = {
        "order": landed.order_feed(spark, data_dir),
        "product": landed.product_catalog(spark, data_dir),
        "customer": landed.customer_roster(spark, data_dir),
    }
    return [(layout.name, landed.field_columns(frames[layout.name], layout)) for layout in SOURCES]


def _raw_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "order": landed.raw_orders_frame(spark, data_dir),
        "product": landed.raw_products_frame(spark, data_dir),
        "customer": landed.raw_customers_frame(spark, data_dir),
    }


# Scalar cleaning rules, shown over the distinct source values -------------------
def clean_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw customer name with its cleaned form."""
    names = landed.customer_roster(spark, data_dir).select(F.col("customer_name").alias("raw_name"))
    distinct = names.where(F.col("raw_name").isNotNull()).distinct()
    return distinct.select("raw_name", clean_name("raw_name").alias("clean_name"))


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order date text with its strict day-first date and year."""
    texts = landed.order_feed(spark, data_dir).select(F.col("order_date").alias("order_date_text"))
    distinct = texts.where(F.col("order_date_text").isNotNull()).distinct()
    parsed = distinct.select("order_date_text", parse_day_first_date("order_date_text").alias("order_date"))
    return parsed.withColumn("year", F.year("order_date"))


def round_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line profit (not NULL or NaN) with its value rounded to cents."""
    profits = landed.order_feed(spark, data_dir).select("profit")
    distinct = profits.where(F.col("profit").isNotNull() & ~F.isnan("profit")).distinct()
    return distinct.select("profit", round_cents("profit").alias("rounded"))


# Layers -----------------------------------------------------------------------------
def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land order records as raw.order: checks, distinct, rename, overwrite."""
    store = _store(spark)
    store.create_namespaces()
    feed = landed.field_columns(landed.order_feed(spark, data_dir), ORDER)
    staged = refresh.land(store, RAW_ORDER, feed, ORDER, ORDER.columns, dedupe=True)
    return store.read(staged)


def raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land product records as raw.product: checks, distinct, rename, overwrite."""
    store = _store(spark)
    store.create_namespaces()
    staged = refresh.land(
        store, RAW_PRODUCT, landed.product_catalog(spark, data_dir), PRODUCT, PRODUCT.columns, dedupe=True
    )
    return store.read(staged)


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every customer workbook and land the rows as raw.customer, repeats kept."""
    store = _store(spark)
    store.create_namespaces()
    staged = refresh.stage_workbooks(store, landed.customer_workbooks(spark, data_dir))
    refresh.publish_checked(store, staged, [(CUSTOMER.name, Q.NOT_EMPTY, None, 0 if staged.metrics["rows"] else 1)])
    return store.read(staged)


def enriched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer_en from the raw customers; fails on a NULL or a bad-length ID."""
    store = _store(spark)
    store.create_namespaces()
    staged = refresh.write_checked(
        store, CUSTOMER_EN, _customers(spark, data_dir), "customer", refresh.customer_rules()
    )
    return store.read(staged)


def enriched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product_en from the raw products; fails on a NULL or a bad-length ID."""
    store = _store(spark)
    store.create_namespaces()
    staged = refresh.write_checked(
        store, PRODUCT_EN, _products(spark, data_dir), "product", refresh.product_rules()
    )
    return store.read(staged)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each customer's details, as the workbooks tell them one after another."""
    store = _store(spark)
    store.create_namespaces()
    return store.read(history.store_customer_history(store, landed.customer_workbooks(spark, data_dir)))


def prepared_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete raw order lines, Profit rounded to cents, Year from the order date."""
    return _prepared(spark, data_dir)


def _order_checks(customers: DataFrame, products: DataFrame, prepared: DataFrame) -> DataFrame:
    """The order suite: keys of the prepared lines, and key lengths of both dimensions."""
    customer_key = Q.key_length_rule("CustomerID", CUSTOMER_ID_LENGTH, "customer_en.CustomerID")
    product_key = Q.key_length_rule("ProductID", PRODUCT_ID_LENGTH, "product_en.ProductID")
    return (
        Q.check_rules(prepared, "order", refresh.order_line_rules())
        .unionByName(Q.check_rules(customers, "order", [customer_key]))
        .unionByName(Q.check_rules(products, "order", [product_key]))
    )


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order_en, usable lines joined to every matching customer and product; fails on a bad key."""
    store = _store(spark)
    store.create_namespaces()
    customers, products, prepared = _customers(spark, data_dir), _products(spark, data_dir), _prepared(spark, data_dir)
    Q.enforce_report(ORDER_EN, _order_checks(customers, products, prepared))
    staged = store.stage(ORDER_EN, layers.enriched_orders(prepared, customers, products))
    store.publish(staged)
    return store.read(staged)


def join_customer_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared lines with customer name and country; lines without a customer kept."""
    return joins.join_customer_left(_prepared(spark, data_dir), _customers(spark, data_dir))


def join_product_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared lines with product category and sub-category; lines without a known product kept."""
    return joins.join_product_left(_prepared(spark, data_dir), _products(spark, data_dir))


def order_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order_master (highest line profit per group), check its key, overwrite it."""
    store = _store(spark)
    store.create_namespaces()
    staged = store.stage(ORDER_MASTER, _master(spark, data_dir))
    Q.enforce_report(ORDER_MASTER, Q.check_unique_key(store.read(staged), ORDER_MASTER, MASTER_KEY))
    store.publish(staged)
    return store.read(staged)


# Reports ----------------------------------------------------------------------------
def profit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the master's per-group maximum profit per order year, in year order."""
    return reports.profit_by_year(_master(spark, data_dir))


def profit_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the master profit per order year and product category, in key order."""
    return reports.profit_by_year_category(_master(spark, data_dir))


def profit_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the master profit per cleaned customer name, in name order."""
    return reports.profit_by_customer(_master(spark, data_dir))


def profit_by_year_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the master profit per order year and cleaned customer name, in key order."""
    return reports.profit_by_year_customer(_master(spark, data_dir))


def report_totals_agree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of the master and the four reports; all five should be equal."""
    return reports.report_totals(_master(spark, data_dir))


def profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the profit of all landed order lines to the profit the reports show, step by step."""
    return reports.profit_bridge(
        landed.order_lines_frame(spark, data_dir), _customers(spark, data_dir), _products(spark, data_dir)
    )


def late_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order year: lines landed 30+ days late and the profit figure without them."""
    return reports.late_line_impact(
        landed.first_landed_records(spark, data_dir),
        layers.customer_names(landed.raw_customers_frame(spark, data_dir)),
        layers.product_groups(landed.as_raw_names(landed.product_catalog(spark, data_dir), PRODUCT)),
    )


def master_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per master group: joined rows and their highest, lowest and total profit."""
    return reports.master_line_stats(
        _prepared(spark, data_dir), _customers(spark, data_dir), _products(spark, data_dir)
    )


# Quality checks -----------------------------------------------------------------------
def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each source holds at least one row (reads at most one row each)."""
    frames = [Q.check_not_empty(df, label) for label, df in _labelled_sources(spark, data_dir)]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def check_header_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each source's columns equal its expected header, position by position."""
    return Q.check_header_contract(
        spark,
        [(label, df.columns, layout.columns) for (label, df), layout in zip(_labelled_sources(spark, data_dir), SOURCES)],
    )


def check_header_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source field names that would still hold a space after the raw-layer rename."""
    return Q.check_header_spaces(
        spark,
        [
            (label, profiles.source_field_names(df, layout))
            for (label, df), layout in zip(_labelled_sources(spark, data_dir), SOURCES)
        ],
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source field name is renamed for the raw layer, with collisions."""
    return profiles.header_renames(
        spark,
        [
            (label, profiles.source_field_names(df, layout))
            for (label, df), layout in zip(_labelled_sources(spark, data_dir), SOURCES)
        ],
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the required columns of the raw customer, product and order tables."""
    raw = _raw_sources(spark, data_dir)
    return (
        Q.check_not_null(raw["customer"], "customer", ["CustomerName", "Country", "CustomerID"])
        .unionByName(Q.check_not_null(raw["product"], "product", ["ProductID", "Category", "Sub-Category"]))
        .unionByName(Q.check_not_null(raw["order"], "order", ["OrderID", "CustomerID", "ProductID"]))
    )


def check_key_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose key is NULL or not 8 (customer), 15 (product) or 14 (order) characters."""
    raw = _raw_sources(spark, data_dir)
    return (
        Q.check_key_length(raw["customer"], "customer", "CustomerID", CUSTOMER_ID_LENGTH)
        .unionByName(Q.check_key_length(raw["product"], "product", "ProductID", PRODUCT_ID_LENGTH))
        .unionByName(Q.check_key_length(raw["order"], "order", "OrderID", ORDER_ID_LENGTH))
    )


def check_unique_master_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the master table's four-column key is unique."""
    return Q.check_unique_key(_master(spark, data_dir), ORDER_MASTER, MASTER_KEY)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh's customer, product and order suites over the frames it would write."""
    customers = _customers(spark, data_dir)
    products = _products(spark, data_dir)
    prepared = _prepared(spark, data_dir)
    return (
        Q.check_rules(customers, "customer", refresh.customer_rules())
        .unionByName(Q.check_rules(products, "product", refresh.product_rules()))
        .unionByName(_order_checks(customers, products, prepared))
    )


# Profiles -----------------------------------------------------------------------------
def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts of every source column."""
    return profiles.null_profile(_labelled_sources(spark, data_dir))


def key_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per key length of the raw tables' identifiers, to find malformed keys."""
    raw = _raw_sources(spark, data_dir)
    return profiles.key_length_profile(
        [
            ("customer", raw["customer"], ["CustomerID"]),
            ("product", raw["product"], ["ProductID"]),
            ("order", raw["order"], ["OrderID", "CustomerID", "ProductID"]),
        ]
    )


def source_repeat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and repeated keys in each source."""
    return profiles.source_repeat_summary(
        [(label, df, layout.key_column) for (label, df), layout in zip(_labelled_sources(spark, data_dir), SOURCES)]
    )


def order_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed order file: lines, distinct and complete lines, malformed order IDs, pass flag."""
    return profiles.order_file_checks(landed.order_feed(spark, data_dir), ORDER.columns)


def order_file_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed order file: records it adds to the raw table and records landed before."""
    return profiles.order_file_novelty(landed.order_feed(spark, data_dir), ORDER.columns)


def workbook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer workbook: its header row, data row count and whether the header matches."""
    return header_summary(landed.customer_workbooks(spark, data_dir), CUSTOMER.fields)


# Rejects and key diagnostics ----------------------------------------------------------------
def customers_missing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer rows without a Customer ID, repeats kept, for review."""
    return rejects.customers_missing_id(landed.raw_customers_frame(spark, data_dir))


def products_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product rows (distinct records) without a Category, for review."""
    return rejects.products_missing_category(landed.raw_products_frame(spark, data_dir))


def customer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw customer rows the enriched layer drops, with their reason."""
    store = _store(spark)
    store.create_namespaces()
    staged = store.stage("customer_rejects", rejects.customer_rejects(landed.raw_customers_frame(spark, data_dir)))
    store.publish(staged)
    return store.read(staged)


def order_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw order lines that reach no enriched order row, with their reason."""
    store = _store(spark)
    store.create_namespaces()
    frame = rejects.order_line_rejects(
        landed.raw_orders_frame(spark, data_dir), _customers(spark, data_dir), _products(spark, data_dir)
    )
    staged = store.stage("order_line_rejects", frame)
    store.publish(staged)
    return store.read(staged)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and product IDs of usable lines that match no dimension row, with lines lost."""
    return rejects.orphan_keys(_prepared(spark, data_dir), _customers(spark, data_dir), _products(spark, data_dir))


def dimension_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension IDs on several enriched rows, which multiply order lines in the join."""
    return rejects.dimension_key_fanout(
        _prepared(spark, data_dir), _customers(spark, data_dir), _products(spark, data_dir)
    )


def cleaned_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customer names shared by several customer IDs, which the reports merge."""
    return rejects.cleaned_name_collisions(_customers(spark, data_dir))


# Refresh ------------------------------------------------------------------------------
def _refresh(store: LayerStore, spark: SparkSession, data_dir: str, stop_after: str | None = None):
    return refresh.full_refresh(
        store,
        landed.order_feed(spark, data_dir),
        landed.product_catalog(spark, data_dir),
        landed.customer_workbooks(spark, data_dir),
        stop_after=stop_after,
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all seven layer tables and the report tables; returns each layer table's row count."""
    return _refresh(_store(spark), spark, data_dir).tables


def refresh_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the enriched customers, then run it again to the end."""
    store = _store(spark)
    try:
        _refresh(store, spark, data_dir, stop_after=CUSTOMER_EN)
    except refresh.RefreshInterrupted:
        pass
    return _refresh(store.new_run(), spark, data_dir).tables


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the rows of the four report tables it stored."""
    store = _store(spark)
    _refresh(store, spark, data_dir)
    return reports.stacked_reports({name: store.read(name) for name in reports.REPORT_KEYS})
