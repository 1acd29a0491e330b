"""Benchmark decontamination: which words of a document also stand in a benchmark item.

Documents and items count as contaminated where they share a span of ``span`` words (an item with
fewer words: all of it). Winnowing finds every such span from a few fingerprints. Both texts are
hashed in k-grams of words, and of each window of neighbouring k-grams the one with the least hash
is kept. A shared span fills at least one window, so both texts keep the same k-gram inside it.
Fingerprints are joined, and each hit is compared word by word to both sides to find the shared span.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.common import keep

FILTER_BITS = 1 << 23

_DELIMITERS = [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
# lower-cases A-Z and turns every byte that belongs to no word into a space
_TO_WORDS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else 0x20 if b in _DELIMITERS else b for b in range(256)
)

PRINT = "span int, print long, at int, before array<binary>, after array<binary>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(_TO_WORDS).split() if text else []


def gram_size(span: int) -> tuple[int, int]:
    """Words per k-gram and k-grams per window, so that one window covers exactly ``span`` words."""
    k = span // 2 + 1
    return k, span - k + 1


def winnow(hashes: np.ndarray, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-grams that are the last least one of some window."""
    mixed = np.zeros(len(hashes) - k + 1, np.uint64)
    for i in range(k):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(mixed)]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    windows = np.lib.stride_tricks.sliding_window_view(mixed, window)
    last = window - 1 - windows[:, ::-1].argmin(axis=1)
    at = np.unique(np.arange(len(windows)) + last)
    return at, mixed[at]


def fingerprints(words: list[bytes], spans: list[int], bits: np.ndarray | None = None) -> list[dict]:
    """The winnowed k-grams for each span length, with the words that a shared span could reach."""
    found = []
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    for span in spans:
        if len(words) >= span:
            k, window = gram_size(span)
            at, prints = winnow(hashes, k, window)
            if bits is not None:
                slot = (prints & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                hit = (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                at, prints = at[hit], prints[hit]
            for p, value in zip(at.tolist(), prints.view(np.int64).tolist()):
                before = words[max(0, p + k - span) : p][::-1]
                found.append({"span": span, "print": value, "at": p, "before": before, "after": words[p : p + span]})
    return found


def _shared(a: list[bytes], b: list[bytes]) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def benchmark_fingerprints(items: DataFrame, span: int) -> DataFrame:
    """Fingerprints of all items; an item of fewer than ``span`` words is one span of its own length."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if words := words_of(text):
                    rows += [{"item_id": item, **f} for f in fingerprints(words, [min(span, len(words))])]
            yield pa.RecordBatch.from_pylist(rows, schema=_schema([("item_id", pa.string())]))

    source = items.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary"))
    return source.mapInArrow(scan, f"item_id string, {PRINT}")


def _schema(first: list[tuple]) -> pa.Schema:
    return pa.schema([*first, *_PRINT_FIELDS])


_WORDS = pa.list_(pa.binary())
_PRINT_FIELDS = [("span", pa.int32()), ("print", pa.int64()), ("at", pa.int32()), ("before", _WORDS), ("after", _WORDS)]


def _filter_bits(prints: DataFrame) -> np.ndarray:
    """One bit per hash value modulo a fixed number: at most FILTER_BITS / 32 rows reach the driver."""
    rows = (
        prints.select(F.col("print").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot"))
        .groupBy(F.shiftright("slot", 5).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits"))
        .collect()
    )
    words = np.zeros(FILTER_BITS // 32, "<u4")
    for row in rows:
        words[row.word] = row.bits
    return words.view(np.uint8)


def shared_spans(docs: DataFrame, items: DataFrame, span: int = 13) -> tuple[DataFrame, DataFrame]:
    """All documents with their number of words, and every span they share with an item.

    The first frame has one line per row of ``docs``: line (a number for the row), doc_id, n_words.
    The second has line, item_id, at (a word inside the span), first and past (the span's first word
    and the word behind it).
    """
    prints = keep(benchmark_fingerprints(items, span), "benchmark-fingerprints")
    spans = sorted(r.span for r in prints.select("span").distinct().collect())
    bits = _filter_bits(prints)
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("prints", pa.list_(pa.struct(_PRINT_FIELDS)))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                counts.append(len(words))
                found.append(fingerprints(words, spans, bits))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, schema.field("prints").type)], schema=schema)

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    scanned = source.mapInArrow(scan, f"doc_id long, n_words long, prints array<struct<{PRINT.replace(' ', ':').replace(',:', ',')}>>")
    scanned = keep(scanned.withColumn("line", F.monotonically_increasing_id()), "document-fingerprints")

    @F.pandas_udf("struct<left:int,right:int>")
    def reach(before: pd.Series, after: pd.Series, item_before: pd.Series, item_after: pd.Series) -> pd.DataFrame:
        left = [_shared(a, b) for a, b in zip(before, item_before)]
        right = [_shared(a, b) for a, b in zip(after, item_after)]
        return pd.DataFrame({"left": left, "right": right}, dtype="int32")

    hits = scanned.select("line", F.inline("prints"))
    known = prints.select("item_id", "span", "print", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    spans_found = (
        hits.join(known, ["span", "print"])
        .withColumn("reach", reach("before", "after", "item_before", "item_after"))
        .where(F.col("reach.left") + F.col("reach.right") >= F.col("span"))
        .select("line", "item_id", "at", (F.col("at") - F.col("reach.left")).alias("first"), (F.col("at") + F.col("reach.right")).alias("past"))
    )
    return scanned.select("line", "doc_id", "n_words"), spans_found


def contamination(docs: DataFrame, items: DataFrame, span: int = 13, one_in: int = 20) -> DataFrame:
    """How much of each document stands in benchmark items.

    One row per row of ``docs`` (columns ``doc_id`` and ``text``; others are ignored): doc_id,
    n_words, n_hit (words inside a shared span), item_ids (sorted as text) and contaminated (a hit,
    and hits are at least one in ``one_in`` words). A null or empty text has no words and is clean.
    Items without words match nothing, and an item without an id counts under the empty id.
    Repeated rows are judged one by one.
    """
    lines, spans = shared_spans(docs, items, span)
    spans = keep(spans, "shared-spans")
    # the spans around one word join up, so their union runs from the least first to the greatest past
    around = spans.groupBy("line", "at").agg(F.min("first").alias("first"), F.max("past").alias("past"))
    before = Window.partitionBy("line").orderBy("first", "past").rowsBetween(Window.unboundedPreceding, -1)
    new_words = F.greatest(F.lit(0), F.col("past") - F.greatest("first", F.coalesce(F.max("past").over(before), F.lit(0))))
    words = around.withColumn("new", new_words).groupBy("line").agg(F.sum("new").alias("n_hit"))
    named = spans.select("line", F.coalesce("item_id", F.lit("")).alias("item_id")).distinct()
    named = named.groupBy("line").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        lines.join(words.join(named, "line"), "line", "left")
        .select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
    )


def without_contaminated(docs: DataFrame, items: DataFrame, span: int = 13, one_in: int = 20) -> DataFrame:
    """The documents that are not contaminated, with all their columns; documents without an id stay."""
    judged = contamination(docs, items, span, one_in).where("contaminated").select("doc_id").distinct()
    return docs.join(judged, "doc_id", "left_anti").select(*docs.columns)
