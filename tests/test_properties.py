"""Laws of the layers over the landed tables and over small made-up inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill import jobs
from ordermill.operators.joins import join_complete_matches, join_customer_left, join_product_left
from ordermill.operators.rows import drop_incomplete_rows
from ordermill.plans import layers, reports
from ordermill.sources import landed


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_report_totals_agree(spark, sf001):
    row = jobs.report_totals_agree(spark, sf001).first()
    assert len(set(row)) == 1


def test_inner_joins_equal_left_joins_then_dropna(spark, sf0001):
    prepared = layers.usable_lines(jobs.prepared_order_lines(spark, sf0001))
    customers = layers.enriched_customers(landed.raw_customers_frame(spark, sf0001))
    products = layers.enriched_products(landed.raw_products_frame(spark, sf0001))
    left = drop_incomplete_rows(join_product_left(join_customer_left(prepared, customers), products))
    inner = join_complete_matches(
        prepared,
        [(customers.select("CustomerID", "CustomerName", "Country"), "CustomerID"),
         (products.select("ProductID", "Category", "Sub-Category"), "ProductID")],
    )
    assert multiset(left.select(sorted(left.columns))) == multiset(inner.select(sorted(inner.columns)))


def test_master_from_lines_equals_master_of_enriched_rows(spark, sf001):
    prepared = jobs.prepared_order_lines(spark, sf001)
    customers = layers.enriched_customers(landed.raw_customers_frame(spark, sf001))
    products = layers.enriched_products(landed.raw_products_frame(spark, sf001))
    direct = layers.master_from_enriched(layers.enriched_orders(prepared, customers, products))
    reduced = layers.master_from_lines(landed.order_lines_frame(spark, sf001), customers, products)
    assert multiset(direct.select(*reduced.columns)) == multiset(reduced)


def test_repeating_dimension_rows_leaves_master_unchanged(spark, sf0001):
    lines = landed.order_lines_frame(spark, sf0001)
    customers = layers.enriched_customers(landed.raw_customers_frame(spark, sf0001))
    products = layers.enriched_products(landed.raw_products_frame(spark, sf0001))
    base = layers.master_from_lines(lines, customers, products)
    doubled = layers.master_from_lines(lines, customers.unionByName(customers), products.unionByName(products))
    assert multiset(base) == multiset(doubled)


def test_repartitioning_changes_nothing(spark, sf0001):
    lines = landed.order_lines_frame(spark, sf0001)
    customers = layers.enriched_customers(landed.raw_customers_frame(spark, sf0001))
    products = layers.enriched_products(landed.raw_products_frame(spark, sf0001))
    a = reports.profit_by_customer(layers.master_from_lines(lines, customers, products))
    b = reports.profit_by_customer(layers.master_from_lines(lines.repartition(13, "ShipMode"), customers, products))
    assert [tuple(r) for r in a.collect()] == [tuple(r) for r in b.collect()]


def test_every_raw_line_is_rejected_or_enriched(spark, sf001):
    raw = landed.raw_orders_frame(spark, sf001)
    enriched = jobs.enriched_orders(spark, sf001)
    kept = enriched.select(*[c for c in raw.columns if c != "Profit"]).distinct()
    rejected = jobs.order_line_rejects(spark, sf001)
    key = [c for c in raw.columns if c != "Profit"]
    assert rejected.join(kept, key, "inner").isEmpty()
    assert raw.count() == rejected.count() + kept.count()


def test_customer_rejects_and_enriched_partition_the_raw_rows(spark, sf001):
    raw = landed.raw_customers_frame(spark, sf001)
    rejected = jobs.customer_rejects(spark, sf001)
    assert rejected.where(F.col("CustomerID").isNotNull() & F.col("CustomerName").isNotNull()
                          & F.col("Country").isNotNull()).isEmpty()
    kept = raw.where(F.col("CustomerID").isNotNull() & F.col("CustomerName").isNotNull() & F.col("Country").isNotNull())
    assert raw.count() == rejected.count() + kept.count()


def test_distinct_key_pairs_give_the_same_master(spark, sf001):
    lines = landed.order_lines_frame(spark, sf001)
    raw_customers = landed.raw_customers_frame(spark, sf001)
    raw_products = landed.raw_products_frame(spark, sf001)
    full = layers.master_from_lines(
        lines, layers.enriched_customers(raw_customers), layers.enriched_products(raw_products)
    )
    pairs = layers.master_from_lines(
        lines, layers.customer_names(raw_customers), layers.product_groups(raw_products)
    )
    assert multiset(full) == multiset(pairs)


def test_new_records_over_all_files_equal_the_raw_orders(spark, sf001):
    novelty = jobs.order_file_novelty(spark, sf001)
    total = novelty.agg(F.sum("new_records")).first()[0]
    assert total == landed.raw_orders_frame(spark, sf001).count()
    assert novelty.where(F.col("new_records") + F.col("repeated_records") != F.col("distinct_records")).isEmpty()
