"""Profit reports over the master table, and the analyses that explain them.

Each report sums the master Profit (the per-group maximum line profit) per key, exactly
in cents, and sorts by its keys with strings in code-point order. The analyses show the
joined rows behind each master group and how much late-landing lines move the figures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import parse_day_first_date
from ordermill.functions.money import from_cents, round_cents, to_cents
from ordermill.layout import MASTER_COLUMNS
from ordermill.operators.aggregates import group_sum_cents, sort_by_keys
from ordermill.operators.joins import join_complete_matches
from ordermill.plans import layers
from ordermill.plans.layers import MASTER_RENAME, usable_lines
from ordermill.plans.rejects import order_line_rejects

REPORT_KEYS = {
    "profit_by_year": ("Year",),
    "profit_by_year_category": ("Year", "Product_Category"),
    "profit_by_customer": ("CustomerName",),
    "profit_by_year_customer": ("Year", "CustomerName"),
}


def profit_report(master: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Sum of master Profit per ``keys``, in key order."""
    return sort_by_keys(group_sum_cents(master, keys, "Profit"), keys)


def profit_by_year(master: DataFrame) -> DataFrame:
    """Master profit summed per order year."""
    return profit_report(master, REPORT_KEYS["profit_by_year"])


def profit_by_year_category(master: DataFrame) -> DataFrame:
    """Master profit summed per order year and product category."""
    return profit_report(master, REPORT_KEYS["profit_by_year_category"])


def profit_by_customer(master: DataFrame) -> DataFrame:
    """Master profit summed per cleaned customer name."""
    return profit_report(master, REPORT_KEYS["profit_by_customer"])


def profit_by_year_customer(master: DataFrame) -> DataFrame:
    """Master profit summed per order year and cleaned customer name."""
    return profit_report(master, REPORT_KEYS["profit_by_year_customer"])


def all_reports(master: DataFrame) -> dict[str, DataFrame]:
    return {name: profit_report(master, keys) for name, keys in REPORT_KEYS.items()}


def stacked_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports as one table: ``report``, every key column (NULL where a report lacks it), ``Profit``."""
    keys = {"Year": "int", "Product_Category": "string", "CustomerName": "string"}
    rows = [
        report.select(F.lit(name).alias("report"), *[(F.col(k) if k in report.columns else F.lit(None).cast(t)).alias(k) for k, t in keys.items()], "Profit")
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def master_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Master groups whose Profit differs between two masters, with ``change``, ``old_profit`` and ``new_profit``.

    ``change`` is ``added``, ``raised``, ``lowered`` or ``removed``; the last two appear only when
    records or dimension rows were withdrawn. Both masters are reduced together, in one shuffle.
    """
    keys = [c for c in MASTER_COLUMNS if c != "Profit"]
    missing = F.lit(None).cast("double")
    sides = before.select(*keys, F.col("Profit").alias("old_profit"), missing.alias("new_profit")).unionByName(
        after.select(*keys, missing.alias("old_profit"), F.col("Profit").alias("new_profit"))
    )
    old, new = F.col("old_profit"), F.col("new_profit")
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").when(new > old, "raised").otherwise("lowered")
    groups = sides.groupBy(*keys).agg(F.max(old).alias("old_profit"), F.max(new).alias("new_profit"))
    return groups.where(~old.eqNullSafe(new)).select(*keys, change.alias("change"), "old_profit", "new_profit")


def report_totals(master: DataFrame) -> DataFrame:
    """Grand totals of the master and of each report, exact in cents; all should agree.

    Each total is one labelled row of cents; the rows are unioned and spread into
    columns by one conditional aggregate.
    """
    labelled = [master.select(F.lit("master_total").alias("total"), to_cents("Profit").alias("cents"))]
    labels = {
        "profit_by_year": "by_year_total",
        "profit_by_year_category": "by_year_category_total",
        "profit_by_customer": "by_customer_total",
        "profit_by_year_customer": "by_year_customer_total",
    }
    for name, keys in REPORT_KEYS.items():
        report = group_sum_cents(master, keys, "Profit")
        labelled.append(report.select(F.lit(labels[name]).alias("total"), to_cents("Profit").alias("cents")))
    rows = labelled[0]
    for part in labelled[1:]:
        rows = rows.unionByName(part)
    names = ["master_total", *labels.values()]
    return rows.agg(
        *[
            from_cents(F.coalesce(F.sum(F.when(F.col("total") == n, F.col("cents"))), F.lit(0))).alias(n)
            for n in names
        ]
    )


def master_line_stats(prepared: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per master group: joined rows, highest, lowest and exact total rounded Profit.

    ``prepared`` must come from distinct raw lines, since counts and sums see repeats.
    Lines are first reduced per (CustomerID, ProductID, Year); the joins then repeat each
    reduced row once per matching dimension row, so summing counts and cents afterwards
    counts every joined row exactly as a line-level join would.
    """
    reduced = (
        usable_lines(prepared)
        .groupBy("CustomerID", "ProductID", "Year")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max("Profit").alias("max_profit"),
            F.min("Profit").alias("min_profit"),
            F.sum(to_cents("Profit")).alias("cents"),
        )
    )
    joined = join_complete_matches(
        reduced,
        [
            (customers.select("CustomerID", "CustomerName"), "CustomerID"),
            (products.select("ProductID", "Category", "Sub-Category"), "ProductID"),
        ],
    )
    stats = joined.groupBy("Year", "Category", "Sub-Category", "CustomerName").agg(
        F.sum("lines").alias("lines"),
        F.max("max_profit").alias("max_profit"),
        F.min("min_profit").alias("min_profit"),
        from_cents(F.sum("cents")).alias("sum_profit"),
    )
    return stats.withColumnsRenamed(MASTER_RENAME).select(
        "Year", "Product_Category", "Product_Sub_Category", "CustomerName",
        "lines", "max_profit", "min_profit", "sum_profit",
    )


def late_line_impact(
    records: DataFrame, customers: DataFrame, products: DataFrame, late_days: int = 30
) -> DataFrame:
    """Per order year: usable lines, lines that landed late, and the report with and without them.

    ``records`` are distinct raw order records with ``first_landed``, the earliest time
    the record landed. A line is late when it landed ``late_days`` or more days after its
    order date. ``profit`` is the profit-by-year figure; ``on_time_profit`` the same
    figure had late lines never arrived, so the difference is what late lines changed.
    Lines are reduced per (customer, product, year, lateness) before any join; the line
    counts use semi joins, so repeated dimension rows never inflate them.
    """
    prepared = layers.usable_lines(layers.prepared_order_lines(records, keep=("first_landed",)))
    delay = F.datediff(F.to_date("first_landed"), parse_day_first_date("OrderDate"))
    reduced = (
        prepared.withColumn("_delay", delay)
        .withColumn("_late", F.col("_delay") >= F.lit(late_days))
        .groupBy("CustomerID", "ProductID", "Year", "_late")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max("Profit").alias("_max"),
            F.max("_delay").alias("_max_delay"),
        )
    )
    matched = reduced.join(customers.select("CustomerID"), "CustomerID", "left_semi").join(
        products.select("ProductID"), "ProductID", "left_semi"
    )
    counts = matched.groupBy("Year").agg(
        F.sum("_n").cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("_n"))), F.lit(0)).cast("long").alias("late_lines"),
        F.max("_max_delay").cast("int").alias("max_delay_days"),
    )
    groups = join_complete_matches(
        reduced,
        [
            (customers.select("CustomerID", "CustomerName"), "CustomerID"),
            (products.select("ProductID", "Category", "Sub-Category"), "ProductID"),
        ],
    ).groupBy("Year", "Category", "Sub-Category", "CustomerName").agg(
        F.max("_max").alias("_all"),
        F.max(F.when(~F.col("_late"), F.col("_max"))).alias("_on_time"),
    )
    figures = groups.groupBy("Year").agg(
        from_cents(F.sum(to_cents("_all"))).alias("profit"),
        from_cents(F.coalesce(F.sum(to_cents("_on_time")), F.lit(0))).alias("on_time_profit"),
    )
    return sort_by_keys(counts.join(figures, "Year"), ("Year",)).select(
        "Year", "lines", "late_lines", "max_delay_days", "profit", "on_time_profit"
    )


BRIDGE_REASONS = ("null_field", "nan_value", "bad_date", "unknown_customer", "unknown_product")


def profit_bridge(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Ten steps from all landed lines to the master: their rows, and their profit in exact cents.

    Repeats, lost lines (by reason) and joined rows below their group's maximum are taken away, so
    they are negative; rows that repeated dimension keys add are positive. The first nine steps add
    up to the last. A Profit that is NULL or NaN counts as 0.
    """
    raw = lines.distinct()
    enriched = layers.enriched_orders(layers.prepared_order_lines(raw), customers, products)
    cents = F.when(F.isnan("Profit"), F.lit(0)).otherwise(F.coalesce(to_cents(round_cents("Profit")), F.lit(0)))

    def total(frame: DataFrame, part: Column) -> DataFrame:
        return frame.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.sum(cents).alias("cents"))

    parts = total(lines, F.lit("landed"))
    for name, frame in (("distinct", raw), ("enriched", enriched), ("reported", layers.master_from_enriched(enriched))):
        parts = parts.unionByName(total(frame, F.lit(name)))
    parts = parts.unionByName(total(order_line_rejects(raw, customers, products), F.col("reason")))

    def change(added: tuple[str, ...], taken: tuple[str, ...]) -> Column:
        sign = F.when(F.col("part").isin(*added), 1).when(F.col("part").isin(*taken), -1).otherwise(0)
        return F.struct(*[F.coalesce(F.sum(sign * F.col(c)), F.lit(0)).cast("long").alias(c) for c in ("n", "cents")])

    steps = {"landed": change(("landed",), ()), "repeats": change(("distinct",), ("landed",))}
    steps |= {reason: change((), (reason,)) for reason in BRIDGE_REASONS}
    # lines that are distinct and not lost would be joined once each without repeated dimension keys
    steps["fanout"] = change(("enriched", *BRIDGE_REASONS), ("distinct",))
    steps["below_maximum"] = change(("reported",), ("enriched",))
    steps["reported"] = change(("reported",), ())
    wide = parts.agg(*[measures.alias(name) for name, measures in steps.items()])
    rows = [
        F.struct(
            F.lit(step).alias("step"), F.lit(name).alias("name"), F.col(name)["n"].alias("rows"),
            from_cents(F.col(name)["cents"]).alias("profit"),
        )
        for step, name in enumerate(steps, start=1)
    ]
    return wide.select(F.inline(F.array(*rows)))
