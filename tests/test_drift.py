"""Landing drift against exact figures, and summaries that are made once per file."""

import duckdb
import pytest
from pyspark.sql import functions as F

from ordermill.plans.drift import LANDED_FILES, add_landed_files, landing_drift
from ordermill.sources import landed
from ordermill.sources.tables import LayerStore

LINES = """
SELECT CAST(date_trunc('month', landed_at) AS DATE) AS month, customer_id, product_id,
       CASE WHEN NOT isnan(profit) THEN profit END AS profit
FROM '{0}/order_feed.parquet'
"""
FIGURES = """
SELECT m.month, count(DISTINCT customer_id), count(DISTINCT product_id), list(profit) FILTER (profit IS NOT NULL)
FROM (SELECT DISTINCT month FROM ({0})) m JOIN ({0}) l ON {1} GROUP BY m.month
"""


def close(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def central(median, values):
    below, above = sum(v < median for v in values), sum(v > median for v in values)
    return max(below, above) <= 0.52 * len(values)


@pytest.fixture()
def store(spark, scratch):
    store = LayerStore(spark, f"{scratch}/drift", raw_namespace="drift_raw", enriched_namespace="drift")
    store.create_namespaces()
    return store


def test_figures_from_two_landings_are_near_the_exact_ones(spark, store, sf001):
    feed = landed.order_feed(spark, sf001)
    add_landed_files(store, feed.where("crc32(source_file) % 2 = 0"))
    add_landed_files(store.new_run(), feed)
    got = {r.month: r for r in landing_drift(store.read(LANDED_FILES)).collect()}
    lines = LINES.format(sf001)
    counts = dict(duckdb.sql(f"SELECT month, count(*) FROM ({lines}) GROUP BY month").fetchall())
    assert {m: r.lines for m, r in got.items()} == counts
    for suffix, condition in [("", "l.month = m.month"), ("_to_date", "l.month <= m.month")]:
        for month, customers, products, profits in duckdb.sql(FIGURES.format(lines, condition)).fetchall():
            row = got[month].asDict()
            assert close(row[f"customers{suffix}"], customers) and close(row[f"products{suffix}"], products)
            assert central(row[f"median_profit{suffix}"], profits)


def test_known_files_are_not_summarised_again_and_missing_values_count_for_nothing(spark, scratch):
    store = LayerStore(spark, f"{scratch}/drift-small", raw_namespace="drift_small_raw", enriched_namespace="drift_small")
    store.create_namespaces()
    schema = "source_file string, landed_at string, customer_id string, product_id string, profit double"

    def frame(*rows):
        return spark.createDataFrame(rows, schema).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))

    add_landed_files(store, frame(("a", "2024-01-31 23:59:59", None, "p", float("nan")), ("a", "2024-01-05 00:00:00", None, "p", None)))
    add_landed_files(store.new_run(), frame(("a", "2024-01-05 00:00:00", "again", "again", 9.0), ("b", "2024-02-01 00:00:00", "c", None, 5.0)))
    rows = sorted(tuple(r)[1:] for r in landing_drift(store.read(LANDED_FILES)).collect())
    assert rows == [(1, 1, 0, 5.0, 1, 1, 5.0), (2, 0, 1, None, 0, 1, None)]
