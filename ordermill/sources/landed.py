"""Landed source tables: what the landing readers produced, one table per source.

``order_feed``, ``product_catalog`` and ``customer_roster`` hold the records of the order
JSON files, the product CSV files and the customer workbooks, with lower-case column
names and, for orders, the file each record came from. These helpers read them and give
them the source file header as column names, which is where the raw layer starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.layout import CUSTOMER, ORDER, PRODUCT, SourceLayout

ORDER_FEED = "order_feed"
PRODUCT_CATALOG = "product_catalog"
CUSTOMER_ROSTER = "customer_roster"
CUSTOMER_WORKBOOKS = "customer_workbooks"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def field_columns(landed: DataFrame, layout: SourceLayout) -> DataFrame:
    """The landed table without its file metadata columns, in landed order."""
    return landed.select(*[c for c in landed.columns if c not in layout.metadata_columns])


def as_source_fields(landed: DataFrame, layout: SourceLayout) -> DataFrame:
    """Rename the landed columns to the source header field names, in source order."""
    return landed.select(*[F.col(c).alias(f) for c, f in zip(layout.columns, layout.fields)])


def as_raw_names(landed: DataFrame, layout: SourceLayout) -> DataFrame:
    """Rename the landed columns straight to raw-layer names (source fields, spaces deleted)."""
    return landed.select(*[F.col(c).alias(n) for c, n in zip(layout.columns, layout.raw_names)])


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_FEED)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_CATALOG)


def customer_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMER_ROSTER)


def customer_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMER_WORKBOOKS)


def raw_orders_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines: distinct records over the 11 JSON fields, raw-layer names."""
    return as_raw_names(order_feed(spark, data_dir), ORDER).distinct()


def raw_products_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw products: distinct CSV records, raw-layer names."""
    return as_raw_names(product_catalog(spark, data_dir), PRODUCT).distinct()


def raw_customers_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customers: every workbook row as landed, repeats kept, raw-layer names."""
    return as_raw_names(customer_roster(spark, data_dir), CUSTOMER)


def order_lines_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records as landed, repeats kept, raw-layer names.

    Only valid where repeats cannot change the answer, such as a per-group maximum.
    """
    return as_raw_names(order_feed(spark, data_dir), ORDER)


def first_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order records, raw-layer names, with ``first_landed``: their earliest landing."""
    feed = order_feed(spark, data_dir)
    records = feed.groupBy(*ORDER.columns).agg(F.min("landed_at").alias("first_landed"))
    return records.select(
        *[F.col(c).alias(n) for c, n in zip(ORDER.columns, ORDER.raw_names)], "first_landed"
    )
