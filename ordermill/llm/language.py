"""Language identification by n-gram filters that answer for all languages at once.

A bit-sliced Bloom filter keeps one word per slot, with one bit per language. An n-gram is looked up
in two slots, and the bits set in both name every language that has it. A text's language is the one
that has most of its n-grams, after taking off the hits that a filter as full as that language's
gives by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import single

SLOTS = 1 << 20
GRAM_BYTES = 5
TRAINING_ROWS = 20_000
LEAST_SHARE = 2e-5
UNDETERMINED = "und"
MAX_LANGUAGES = 63
CHUNK = 1 << 20

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# ASCII characters that are no letters become spaces, A-Z become lower case
_TO_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageFilters:
    """``slots`` holds a bit per language; ``chance`` is each language's rate of false hits."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def grams(text: bytes) -> np.ndarray:
    """Every run of GRAM_BYTES bytes of the lower-cased words, white space in one piece, as a number."""
    data = np.frombuffer(b" " + b" ".join(text.translate(_TO_LETTERS).split()) + b" ", np.uint8).astype(np.uint64)
    out = np.zeros(max(0, len(data) - GRAM_BYTES + 1), np.uint64)
    for i in range(GRAM_BYTES):
        out = (out << np.uint64(8)) | data[i : i + len(out)]
    return out


def slots_of(values: np.ndarray) -> list[np.ndarray]:
    return [((values * np.uint64(m)) >> np.uint64(44)).astype(np.int64) for m in _MULTIPLIERS]


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageFilters:
    """Filters from texts with a language (columns ``text`` and ``lang``).

    About ``rows`` rows are used, chosen by a hash of their text; rows with a null in either column
    are passed over. An n-gram belongs to a language when it makes up at least LEAST_SHARE of its
    n-grams. At most SLOTS rows reach the driver, however large the corpus.
    """
    known = labelled.where("text is not null and lang is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    share = min(1.0, rows / max(single(known.agg(F.count("*")))[0], 1))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            texts = np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs):
                values, n = np.unique(np.concatenate([grams(t) for t in texts[langs == lang]]), return_counts=True)
                columns = [pa.array([lang] * len(values)), pa.array(values.view(np.int64)), pa.array(n.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    counted = sample.select("lang", F.col("text").cast("binary")).mapInArrow(count, "lang string, gram long, n long")
    counted = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist()
    totals = {r.lang: r.total for r in counted.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; the filters hold at most {MAX_LANGUAGES}")
    slots = np.zeros(SLOTS, np.uint64)
    if languages:
        table = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
        least = F.create_map(*[F.lit(x) for lang in languages for x in (lang, totals[lang] * LEAST_SHARE)])
        frequent = counted.where(F.col("n") >= F.greatest(F.lit(2.0), least[F.col("lang")]))
        own = frequent.select("gram", F.call_function("shiftleft", F.lit(1).cast("long"), table[F.col("lang")]).alias("bit"))
        bits = own.groupBy("gram").agg(F.bit_or("bit").alias("bits")).mapInArrow(_to_slots, "slot long, bits long")
        for row in bits.groupBy("slot").agg(F.bit_or("bits").alias("bits")).collect():
            slots[row.slot] = row.bits
    counted.unpersist()
    full = np.array([np.count_nonzero(slots >> np.uint64(i) & np.uint64(1)) for i in range(len(languages))]) / SLOTS
    return LanguageFilters(languages, slots, full ** len(_MULTIPLIERS))


def _to_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for slots in slots_of(values):
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch.column(1)], names=["slot", "bits"])


def decide(text: str | None, filters: LanguageFilters) -> tuple[str, float]:
    """A text's language and the share of its n-grams that language has beyond chance."""
    if not filters.languages or not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    values = grams(text.encode())
    hits = np.zeros(len(filters.languages), np.int64)
    for at in range(0, len(values), CHUNK):
        a, b = slots_of(values[at : at + CHUNK])
        found = filters.slots[a] & filters.slots[b]
        hits += [np.count_nonzero(found >> np.uint64(i) & np.uint64(1)) for i in range(len(hits))]
    share = (hits / max(len(values), 1) - filters.chance) / (1 - filters.chance).clip(1e-9)
    best = int(share.argmax())
    return filters.languages[best], float(share[best].clip(0, 1))


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``lang_pred`` is a language of the
    filters, or ``und`` where the text is null or has no letter, or no language was learned. Ties go
    to the language with more training text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [decide(t.as_py(), filters) for t in batch.column(1)]
            columns = [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, lang_pred string, score double")


def with_language(docs: DataFrame, filters: LanguageFilters, least_score: float = 0.0) -> DataFrame:
    """The documents whose language can be told, with all their columns; documents without an id stay."""
    rejected = identify(docs, filters).where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < least_score))
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
