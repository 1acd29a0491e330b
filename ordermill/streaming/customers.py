"""Customer workbooks landing continuously, appended to the raw customer table once each.

The binary-file stream delivers each new workbook path once (the checkpoint remembers
which paths were taken), workbooks are decoded on the executors, and their rows are
appended with repeats kept. A workbook whose header row differs fails the query with an
error naming it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermill.layout import CUSTOMER
from ordermill.sources.workbooks import decode_rows

# The fixed schema of Spark's binary-file source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def workbook_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New ``.xlsx`` files under ``landing``, oldest first, as binary-file rows."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def customer_rows(workbooks: DataFrame) -> DataFrame:
    """Raw customer rows of every workbook, raw-layer names, repeats kept."""
    return decode_rows(workbooks, CUSTOMER.fields, CUSTOMER.raw_names).select(*CUSTOMER.raw_names)


def start_customer_landing(
    workbooks: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the rows of each newly landed workbook to the raw customer table at ``target``."""
    writer = (
        customer_rows(workbooks)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)
