"""Rows the layers lose, and the keys behind the losses.

The enriched layer drops incomplete and unmatched rows without a trace; these plans give
each lost row its reason, so it can be quarantined and reviewed, and explain the joins'
silent behaviour: orphan foreign keys, repeated dimension keys and merged names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import order_year
from ordermill.layout import ORDER, ORDER_MEASURES
from ordermill.operators.rows import find_null_rows
from ordermill.plans.layers import usable_lines


def customers_missing_id(raw_customers: DataFrame) -> DataFrame:
    """Raw customer rows without a CustomerID, repeats kept."""
    return find_null_rows(raw_customers, "CustomerID")


def products_missing_category(raw_products: DataFrame) -> DataFrame:
    """Raw product rows without a Category, which the enriched products drop."""
    return find_null_rows(raw_products, "Category")


def customer_rejects(raw_customers: DataFrame) -> DataFrame:
    """Raw customer rows the enriched customers drop, with the first reason that applies."""
    reason = (
        F.when(F.col("CustomerID").isNull(), F.lit("missing_id"))
        .when(F.col("CustomerName").isNull(), F.lit("missing_name"))
        .when(F.col("Country").isNull(), F.lit("missing_country"))
    )
    return raw_customers.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())


def order_line_rejects(raw_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Raw order lines that reach no enriched order row, with the first reason lost.

    Reasons in order: null_field, nan_value, bad_date, unknown_customer, unknown_product.
    Lines that are bad in themselves need no join. Semi and anti joins never multiply lines, so the
    dimensions keep their repeated keys and a hot customer's lines can be split over tasks.
    Profit is returned unrounded.
    """
    fields = list(ORDER.raw_names)
    has_null = F.lit(False)
    for c in fields:
        has_null = has_null | F.col(c).isNull()
    has_nan = F.lit(False)
    for c in ORDER_MEASURES:
        has_nan = has_nan | F.coalesce(F.isnan(F.col(c)), F.lit(False))
    reason = (
        F.when(has_null, F.lit("null_field"))
        .when(has_nan, F.lit("nan_value"))
        .when(order_year("OrderDate").isNull(), F.lit("bad_date"))
    )
    lines = raw_orders.select(*fields, reason.alias("reason"))
    usable = lines.where(F.col("reason").isNull()).drop("reason")
    customer_keys, product_keys = customers.select("CustomerID"), products.select("ProductID")
    no_customer = usable.join(customer_keys, "CustomerID", "left_anti")
    no_product = usable.join(customer_keys, "CustomerID", "left_semi").join(product_keys, "ProductID", "left_anti")
    return (
        lines.where(F.col("reason").isNotNull())
        .unionByName(no_customer.withColumn("reason", F.lit("unknown_customer")))
        .unionByName(no_product.withColumn("reason", F.lit("unknown_product")))
    )


def _lines_per_key(prepared: DataFrame) -> DataFrame:
    """Usable lines per (kind, id): one pass over the lines for both foreign keys."""
    pairs = F.array(
        F.struct(F.lit("customer").alias("kind"), F.col("CustomerID").alias("id")),
        F.struct(F.lit("product").alias("kind"), F.col("ProductID").alias("id")),
    )
    keys = usable_lines(prepared).select(F.inline(pairs))
    return keys.groupBy("kind", "id").agg(F.count(F.lit(1)).cast("long").alias("lines"))


def _dimension_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every enriched dimension row as (kind, id), repeats kept."""
    return customers.select(F.lit("customer").alias("kind"), F.col("CustomerID").alias("id")).unionByName(
        products.select(F.lit("product").alias("kind"), F.col("ProductID").alias("id"))
    )


def orphan_keys(prepared: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Foreign keys of usable lines that no enriched dimension row carries, with line counts."""
    known = _dimension_keys(customers, products).distinct()
    return _lines_per_key(prepared).join(known, ["kind", "id"], "left_anti")


def dimension_key_fanout(prepared: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Dimension IDs on two or more enriched rows, with the usable lines they multiply."""
    def labelled(dim: DataFrame, kind: str, key: str, others: tuple[str, str]) -> DataFrame:
        row = F.struct(F.col(others[0]).alias("first"), F.col(others[1]).alias("second"))
        return dim.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), row.alias("_row"))

    rows = labelled(customers, "customer", "CustomerID", ("CustomerName", "Country")).unionByName(
        labelled(products, "product", "ProductID", ("Category", "Sub-Category"))
    )
    per_row = rows.groupBy("kind", "id", "_row").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy("kind", "id").agg(
        F.sum("_n").cast("long").alias("dim_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).where(F.col("dim_rows") >= 2)
    joined = per_key.join(_lines_per_key(prepared), ["kind", "id"], "left")
    return joined.select(
        "kind", "id", "dim_rows", "distinct_rows",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("order_lines"),
    )


def cleaned_name_collisions(customers: DataFrame) -> DataFrame:
    """Cleaned names carried by two or more distinct CustomerIDs, with those IDs sorted.

    Pairs are made distinct first, so each name's list holds each ID once. Lists are built only for
    names whose lowest and highest ID differ.
    """
    pairs = customers.select("CustomerName", "CustomerID").distinct()
    shared = pairs.groupBy("CustomerName").agg(F.min("CustomerID").alias("low"), F.max("CustomerID").alias("high"))
    grouped = pairs.join(shared.where("low != high"), "CustomerName", "left_semi").groupBy("CustomerName").agg(
        F.sort_array(F.collect_list("CustomerID")).alias("customer_ids"),
        F.count(F.lit(1)).cast("long").alias("id_count"),
    )
    return grouped
