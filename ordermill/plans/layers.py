"""Layer transformations: raw -> enriched -> master, as pure DataFrame functions.

Raw tables use the source field names with spaces deleted. Enriched customers are the
distinct (name, country, id) triples with cleaned names; enriched products the product
rows narrowed to category, sub-category and id, repeats kept; enriched orders the
complete order lines joined to every matching customer and product row; the master
holds, per year, category, sub-category and cleaned customer name, the HIGHEST rounded
line profit (a maximum, not a sum; reports then sum these maxima).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ordermill.functions import clean_name, order_year, round_cents
from ordermill.layout import ORDER
from ordermill.operators.aggregates import group_max
from ordermill.operators.headers import project_columns, rename_columns
from ordermill.operators.joins import join_complete_matches
from ordermill.operators.rows import complete_row, distinct_projection, drop_incomplete_rows

CUSTOMER_DIM = ("CustomerName", "Country", "CustomerID")
PRODUCT_DIM = ("Category", "Sub-Category", "ProductID")
MASTER_GROUP = ("Year", "Category", "Sub-Category", "CustomerName")
MASTER_RENAME = {"Category": "Product_Category", "Sub-Category": "Product_Sub_Category"}


def enriched_customers(raw_customers: DataFrame) -> DataFrame:
    """Distinct raw (CustomerName, Country, CustomerID) triples, names cleaned, no NULLs.

    Deduplication happens before cleaning, so triples that become equal only after
    cleaning stay as separate identical rows. The NULL filter is applied first, which
    gives the same rows (cleaning never makes or removes a NULL) and reaches the scan.
    """
    complete = drop_incomplete_rows(raw_customers, CUSTOMER_DIM)
    return distinct_projection(complete, CUSTOMER_DIM).withColumn("CustomerName", clean_name("CustomerName"))


def enriched_products(raw_products: DataFrame) -> DataFrame:
    """Raw product rows narrowed to (Category, Sub-Category, ProductID), NULLs dropped.

    Not deduplicated: a product in two sub-categories, or listed in two states, stays on
    several rows and multiplies its order lines in the join.
    """
    return drop_incomplete_rows(project_columns(raw_products, PRODUCT_DIM))


def complete_line(raw_orders: DataFrame) -> Column:
    """Whether a raw order line has all fields, with a number as its Profit."""
    if isinstance(raw_orders.schema["Profit"].dataType, NumericType):
        return complete_row(raw_orders, ORDER.raw_names)
    number = F.expr("try_cast(Profit AS DOUBLE)")
    return complete_row(raw_orders, ORDER.raw_names) & number.isNotNull() & ~F.isnan(number)


def prepared_order_lines(raw_orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete order lines with Profit rounded to cents and the order Year appended.

    A line is dropped when any of its 11 fields is NULL or a measure is NaN (an empty
    string is a value). Year is NULL for text that is not a strict d/M/yyyy date; such
    lines stay here and are dropped by the join step. Columns named in ``keep`` are
    carried along after Year.
    """
    fields = list(ORDER.raw_names)
    profit_type = dict((f.name, f.dataType) for f in raw_orders.schema.fields)["Profit"]
    if not isinstance(profit_type, NumericType):
        # Inferred from text: a value that is not a number makes the line incomplete.
        raw_orders = raw_orders.withColumn("Profit", F.expr("try_cast(Profit AS DOUBLE)"))
    complete = raw_orders.where(complete_row(raw_orders, fields))
    return complete.select(
        *[round_cents(c).alias(c) if c == "Profit" else F.col(c) for c in fields],
        order_year("OrderDate").alias("Year"),
        *keep,
    )


def usable_lines(prepared: DataFrame) -> DataFrame:
    """Prepared lines that have a Year, the ones the join can keep."""
    return prepared.where(F.col("Year").isNotNull())


def enriched_orders(prepared: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Usable lines joined to every matching customer row, then product row.

    Columns: ProductID, CustomerID, the other order fields, Year, CustomerName, Country,
    Category, Sub-Category. Lines whose customer or product is unknown are dropped.
    """
    return join_complete_matches(
        usable_lines(prepared),
        [
            (customers.select("CustomerID", "CustomerName", "Country"), "CustomerID"),
            (products.select("ProductID", "Category", "Sub-Category"), "ProductID"),
        ],
    )


def master_from_enriched(enriched: DataFrame) -> DataFrame:
    """Highest Profit per (Year, Category, Sub-Category, CustomerName), columns renamed."""
    return rename_columns(group_max(enriched, MASTER_GROUP, "Profit"), MASTER_RENAME)


def line_maxima(prepared: DataFrame) -> DataFrame:
    """Highest rounded Profit per (CustomerID, ProductID, Year) of usable lines.

    Used before the joins: a maximum over joined rows equals the maximum over these
    pre-aggregates, and a hot customer's lines shrink to one row per product and year
    (partially on the map side) before anything is shuffled by customer.
    """
    return group_max(usable_lines(prepared), ("CustomerID", "ProductID", "Year"), "Profit")


def customer_names(raw_customers: DataFrame) -> DataFrame:
    """Distinct (CustomerID, cleaned CustomerName) pairs of the enriched customers.

    The same pairs as projecting the enriched customers, without deduplicating the full
    triples first: for a maximum only which names an ID carries matters, not how often.
    """
    complete = raw_customers.where(complete_row(raw_customers, CUSTOMER_DIM))
    return complete.select("CustomerID", clean_name("CustomerName").alias("CustomerName")).distinct()


def product_groups(raw_products: DataFrame) -> DataFrame:
    """Distinct (ProductID, Category, Sub-Category) rows of the enriched products.

    Raw products need no deduplication first: repeats collapse here anyway.
    """
    narrowed = raw_products.select("ProductID", "Category", "Sub-Category")
    return narrowed.where(complete_row(narrowed)).distinct()


def master_from_lines(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The master table straight from order lines (raw or prepared, repeats allowed).

    Repeated records cannot change a maximum, so the raw deduplication is skipped; lines
    are reduced per customer, product and year before the joins. ``customers`` and
    ``products`` may be the enriched tables or their distinct key pairs
    (``customer_names``, ``product_groups``), which give the same master with fewer
    joined rows.
    """
    prepared = lines if "Year" in lines.columns else prepared_order_lines(lines)
    joined = join_complete_matches(
        line_maxima(prepared),
        [
            (customers.select("CustomerID", "CustomerName"), "CustomerID"),
            (products.select("ProductID", "Category", "Sub-Category"), "ProductID"),
        ],
    )
    return master_from_enriched(joined).select(
        "Year", "Product_Category", "Product_Sub_Category", "CustomerName", "Profit"
    )
