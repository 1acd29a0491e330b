"""The corpus operators applied to whole tables, with results reduced to ids, counts and digests.

Each takes a SparkSession and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import tokenizer_path
from ordermill.llm.decontamination import contamination
from ordermill.llm.filter_audit import audit_filters
from ordermill.llm.language import identify, train
from ordermill.llm.line_dedup import without_repeated_lines
from ordermill.llm.packing import pack_documents
from ordermill.llm.quality import count_of, judge_quality, words_of
from ordermill.llm.sharding import shard_rows
from ordermill.llm.simhash import near_duplicate_groups
from ordermill.llm.token_counts import count_tokens
from ordermill.llm.url_rules import Rule, judge_urls
from ordermill.sources.landed import read_table

SEQUENCE_TOKENS = 2048
MAX_DOCUMENT_TOKENS = 4096
SHARDS = 40
HELD_OUT_FOLD = 2

URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    judged = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the passages that stand earlier in the corpus."""
    return without_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "lines_cut")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides on each page's URL, and its verdict."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it is too long."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_DOCUMENT_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and its place there; shards hold equally many rows, or one more."""
    text = F.coalesce("text", F.lit(""))
    return shard_rows(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, told by filters that never saw the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == HELD_OUT_FOLD
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures, and whether it is kept under its language and source's limits."""
    judged = judge_quality(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove per source, in all orders: short (A), repetitive (B), shouted (C), symbols (D), copies (E)."""
    text = F.coalesce("text", F.lit(""))
    words = words_of(text)
    filters = {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * count_of(text, "A-Z") > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    labels = read_table(spark, data_dir, "labels")
    labels = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return audit_filters(read_table(spark, data_dir, "documents"), filters, "E", F.col("source"), labels)
