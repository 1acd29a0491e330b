"""Customer history: every version of a customer's details across workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.layout import CUSTOMER
from ordermill.sources.tables import LayerStore, StagedTable
from ordermill.sources.workbooks import decode_rows

CUSTOMER_HISTORY = "customer_history"
ID, *DETAILS = CUSTOMER.raw_names


def customer_versions(workbooks: DataFrame) -> DataFrame:
    """One row per version of a customer, with the time it holds from and to (NULL for the current one).

    Workbooks apply in order of ``modificationTime``. Of several rows for an ID at one time only the
    last counts, by path and then by place in the sheet. A version starts where an ID first appears
    or any other field differs from the version before. Rows without an ID are left out, and
    workbooks without an ID change nothing for it.

    Rows are reduced to one per ID and time before they are sorted, so an ID that one workbook
    repeats very often costs no more than others.
    """
    times = workbooks.select("path", F.col("modificationTime").alias("valid_from"))
    rows = decode_rows(workbooks, CUSTOMER.fields, CUSTOMER.raw_names).where(F.col(ID).isNotNull()).join(times, "path")
    last = F.max_by(F.struct(*DETAILS), F.struct("path", "sheet_row"))
    states = rows.groupBy(ID, "valid_from").agg(last.alias("details"))
    in_time = Window.partitionBy(ID).orderBy("valid_from")
    changed = ~F.col("details").eqNullSafe(F.col("before"))
    versions = states.withColumn("before", F.lag("details").over(in_time)).where(changed)
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(in_time))
    return versions.select(ID, *[F.col("details")[c].alias(c) for c in DETAILS], "valid_from", "valid_to")


def store_customer_history(store: LayerStore, workbooks: DataFrame) -> StagedTable:
    """Replace the stored customer history with the one that all ``workbooks`` tell."""
    staged = store.stage(CUSTOMER_HISTORY, customer_versions(workbooks))
    store.publish(staged)
    return staged
