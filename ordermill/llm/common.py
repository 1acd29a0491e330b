"""Helpers the corpus operators share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import checkpoint_root


def keep(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once into the shared checkpoint folder and read it back.

    What follows no longer depends on the executors that computed it, several readers do not
    compute it again, and joins see plain scans, whose hot keys adaptive execution can split.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def single(frame: DataFrame):
    """The only row of an aggregate without groups."""
    return frame.collect()[0]


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
