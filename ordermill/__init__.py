"""ordermill: a Spark batch and streaming ETL for retail orders.

Lands order, product and customer sources as raw tables, cleans and joins them into
enriched tables, builds a master table of the highest line profit per year, product
category, sub-category and cleaned customer name, and reports sums of that measure.
Quality checks on headers, emptiness, NULLs, key lengths and uniqueness guard each
write. See ``ordermill.jobs`` for the runnable jobs.
"""

__version__ = "0.1.0"
