"""Joins of the order fact with its customer and product dimensions.

Dimension keys may repeat, and a repeated key multiplies the joined lines on purpose.
No strategy is forced: with adaptive execution a dimension is broadcast only when its
shuffled size is proven below the broadcast threshold at run time; otherwise both sides
are sort-merge joined and a hot key on the fact side is split over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_customer_left(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Every line with each customer row of an equal CustomerID; unmatched lines once.

    Adds CustomerName and Country after the line's own columns.
    """
    dim = customers.select("CustomerID", "CustomerName", "Country")
    joined = lines.join(dim, "CustomerID", "left")
    return joined.select(*lines.columns, "CustomerName", "Country")


def join_product_left(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with each product row of an equal ProductID; unmatched lines once.

    Adds Category and Sub-Category after the line's own columns.
    """
    dim = products.select("ProductID", "Category", "Sub-Category")
    joined = lines.join(dim, "ProductID", "left")
    return joined.select(*lines.columns, "Category", "Sub-Category")


def join_complete_matches(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-join the fact with each (dimension, key) in turn.

    Equal to left joins followed by dropping rows with NULLs when neither side holds
    NULLs, and cheaper: the optimizer needs no outer join and filters stay pushed down.
    Each join puts its key column first, as joins by column name do.
    """
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out
