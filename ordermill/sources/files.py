"""Source file readers: multi-line JSON order files and product CSV files.

Both return the header as found in the files, so the header contract can be checked
before anything is renamed. Directories and globs are accepted; work scales with the
number of files, since neither a whole-file JSON document nor a CSV with quoted
newlines can be split inside one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_order_json(spark: SparkSession, path: str, json_lines: bool = False) -> DataFrame:
    """Read order JSON files, inferring types.

    By default each file is one JSON document (an array of records, or one record).
    Pass ``json_lines=True`` for files with one record per line: read as documents,
    such files would yield only their first record. Inference lists fields
    alphabetically, so key order inside a record does not matter.
    """
    return spark.read.option("multiLine", not json_lines).json(path)


def order_json_fields(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The field names found over all records of all order JSON files, in alphabetical order.

    Every file is looked at, so a name that only one record of one file has is found too. A file
    that is not valid JSON shows as the field ``_corrupt_record``.
    """
    names = spark.read.option("multiLine", True).option("primitivesAsString", True).json(path).columns
    return tuple(sorted(names))


def read_typed_order_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read order JSON files with known types; a value of another type fails the job that reads it."""
    return spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)


def read_product_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    escape: str | None = None,
    infer_schema: bool = True,
) -> DataFrame:
    """Read product CSV files with a header row, one record per line.

    ``enforceSchema`` is off so that every file's header is compared with the first
    one rather than bound by position. ``escape`` defaults to Spark's backslash; pass a
    double quote for files that escape quotes by doubling them.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", infer_schema)
        .option("enforceSchema", False)
    )
    if escape is not None:
        reader = reader.option("escape", escape)
    return reader.csv(path)


def read_binary_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """List files as (path, modificationTime, length, content) rows, one per file."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
