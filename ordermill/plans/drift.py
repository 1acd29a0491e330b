"""Drift of landed order lines: each month compared with everything landed so far.

Distinct counts and medians cannot be added up, but sketches of them can. Each landed file is
summarised once; months and running totals come from the stored summaries alone, so a new landing
never reads old files again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.tables import LayerStore, StagedTable

LANDED_FILES = "landed_file_summaries"
HLL_PRECISION = 14  # standard error 0.8 %
KLL_SIZE = 800  # rank error below 0.5 %


def file_summaries(lines: DataFrame) -> DataFrame:
    """One row per landed file and month of landing: line count and sketches of customers, products and profit."""
    profit = F.when(~F.isnan("profit"), F.col("profit"))
    return lines.groupBy("source_file", F.trunc(F.col("landed_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        F.hll_sketch_agg("product_id", HLL_PRECISION).alias("products"),
        F.kll_sketch_agg_double(profit, KLL_SIZE).alias("profits"),
    )


def add_landed_files(store: LayerStore, lines: DataFrame) -> StagedTable:
    """Add summaries of the files in ``lines`` that have none yet.

    The table is replaced as a whole, so a stopped run leaves it as it was and can be repeated.
    """
    if store.spark.catalog.tableExists(store.qualified(LANDED_FILES)):
        known = store.read(LANDED_FILES)
        new = lines.join(known.select("source_file").distinct(), "source_file", "left_anti")
        summaries = known.unionByName(file_summaries(new))
    else:
        summaries = file_summaries(lines)
    staged = store.stage(LANDED_FILES, summaries)
    store.publish(staged)
    return staged


def landing_drift(summaries: DataFrame) -> DataFrame:
    """Per month its lines, distinct customers and products and median profit, and the same to date.

    Distinct counts are within 5 % of the exact ones, and medians within 2 % of the middle rank. A
    median is NULL where no line has a profit.
    """
    months = summaries.groupBy("month").agg(F.sum("lines").alias("lines"), *_merged())
    # a row per month on both sides, so the pairs stay few however many lines have landed
    earlier = months.select(F.col("month").alias("earlier"), "customers", "products", "profits")
    to_date = months.select("month").join(earlier, F.col("earlier") <= F.col("month")).groupBy("month").agg(*_merged())
    return months.select("month", "lines", *_figures("")).join(to_date.select("month", *_figures("_to_date")), "month")


def _merged() -> list[Column]:
    return [
        F.hll_union_agg("customers").alias("customers"),
        F.hll_union_agg("products").alias("products"),
        F.kll_merge_agg_double("profits", KLL_SIZE).alias("profits"),
    ]


def _figures(suffix: str) -> list[Column]:
    some = F.kll_sketch_get_n_double("profits") > 0
    return [
        F.hll_sketch_estimate("customers").alias(f"customers{suffix}"),
        F.hll_sketch_estimate("products").alias(f"products{suffix}"),
        F.when(some, F.kll_sketch_get_quantile_double("profits", F.lit(0.5))).alias(f"median_profit{suffix}"),
    ]
