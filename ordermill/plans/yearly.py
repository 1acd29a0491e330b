"""A master kept in one partition per order year, where newly landed lines replace only their own years."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.layout import MASTER_COLUMNS, RAW_ORDER
from ordermill.operators.aggregates import group_max
from ordermill.plans import layers, reports
from ordermill.sources.tables import LayerStore

MASTER_BY_YEAR = "order_master_by_year"
NEW_ORDERS = "new_order_lines"


def unseen_records(landed: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct records of ``landed`` that ``known`` does not hold; NULL equals NULL, and NaN equals NaN.

    ``known`` is first reduced to the few records that landed again, so the history need not be
    shuffled while a landing is small enough to broadcast.
    """

    def same(left: str, right: str) -> Column:
        return reduce(and_, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in known.columns])

    records = landed.select(*known.columns).distinct()
    again = known.alias("known").join(records.alias("landed"), same("known", "landed"), "left_semi")
    return records.alias("landed").join(again.alias("again"), same("landed", "again"), "left_anti")


def publish_years(store: LayerStore, master: DataFrame) -> list[int]:
    """Store the years that ``master`` holds, in place of their old rows; returns them."""
    columns = [*[c for c in MASTER_COLUMNS if c != "Year"], "Year"]
    staged = store.stage(MASTER_BY_YEAR, master.select(*columns).hint("rebalance", "Year"), partition_by="Year")
    years = sorted(r.Year for r in store.read(staged).select("Year").distinct().collect())
    store.publish_partitions(staged, "Year", years)
    return years


def refresh_touched_years(store: LayerStore, lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Bring the stored master up to date with landed order ``lines`` (raw-layer names, repeats allowed).

    ``customers`` and ``products`` are the enriched dimensions that the stored master was built with.
    Records already in the raw order table are passed over. New lines can only raise a maximum, so
    each touched year is its old rows and the new lines' master taken together. The new records join
    the raw order table last: a run that stopped before that can be repeated without harm.

    Returns, per year of the master: ``new_lines`` that reach the enriched orders, whether the year
    was ``rewritten``, its ``row_count`` and its ``Profit`` as in the report by year.
    """
    run = store.new_run()
    fresh = run.stage(NEW_ORDERS, unseen_records(lines, store.read(RAW_ORDER)))
    prepared = layers.prepared_order_lines(run.read(fresh))
    reaching = layers.usable_lines(prepared).join(customers, "CustomerID", "left_semi").join(products, "ProductID", "left_semi")
    counts = {r.Year: r["count"] for r in reaching.groupBy("Year").count().collect()}  # one row per year
    if counts:
        added = layers.master_from_lines(reaching, customers, products)
        stored = store.read(MASTER_BY_YEAR).where(F.col("Year").isin([*counts])).select(*MASTER_COLUMNS)
        keys = [c for c in MASTER_COLUMNS if c != "Profit"]
        publish_years(run, group_max(stored.unionByName(added), keys, "Profit"))
    if fresh.metrics["rows"]:
        run.read(fresh).write.insertInto(store.qualified(RAW_ORDER))
    run.discard(fresh)

    master = store.read(MASTER_BY_YEAR)
    new_lines = F.coalesce(F.element_at(F.create_map(*[F.lit(v) for pair in counts.items() for v in pair]), F.col("Year")), F.lit(0)) if counts else F.lit(0)
    sizes = master.groupBy("Year").agg(F.count("*").alias("row_count"))
    rows = sizes.join(reports.profit_by_year(master), "Year").withColumn("new_lines", new_lines.cast("long"))
    return rows.select("Year", "new_lines", (F.col("new_lines") > 0).alias("rewritten"), "row_count", "Profit")
