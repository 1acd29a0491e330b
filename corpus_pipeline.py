"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept and returns a DataFrame. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.common import keep, tokenizer_path
from ordermill.llm.decontamination import without_contaminated
from ordermill.llm.language import train, with_language
from ordermill.llm.line_dedup import without_repeated_lines
from ordermill.llm.packing import pack_documents
from ordermill.llm.simhash import one_per_group
from ordermill.sources.landed import read_table


def told_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or without a letter."""
    return with_language(docs, train(docs))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that stand earlier in the corpus."""
    return without_repeated_lines(docs).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_group(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents' tokens into training sequences.

    Executors still hold memory from the earlier stages, so fewer words are remembered here.
    """
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), remembered=60_000)


STAGES = [
    ("language identification", told_languages),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", uncontaminated),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
