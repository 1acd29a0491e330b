"""Spelling variants: words one edit apart, found by sorting the rotations of every word.

A word ends with a mark and is turned so that each of its characters comes last once: ``cat|`` gives
``at|c``, ``t|ca`` and ``|cat``. What stands before the last character is the same for all words that
differ in that character alone, and it is a whole rotation of the word that lacks it. So replacements,
insertions and deletions all meet under one prefix, and one scan of the sorted rotations finds them.

Words that share a prefix differ in one character, so a group has no more words than there are
characters, and each word sends one row out of it, however many neighbours it has there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.common import keep, single

LETTERS = "A-Za-zÀ-ÿ"
END = "\0"  # ends every word, and stands in none
LONG_WORD = 64
TEXTS_PER_STEP = 500


def word_counts(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """``word`` and ``n``, how often it stands in the column ``text`` of all ``docs``.

    Words are the longest runs of ``letters``, with only A-Z lower-cased. Other columns are ignored,
    and null texts have no words. Each batch of texts is counted before anything is shuffled.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = regex.compile(f"[{letters}]+")
        for batch in batches:
            found: Counter[str] = Counter()
            for at in range(0, batch.num_rows, TEXTS_PER_STEP):
                texts = batch.column(0).slice(at, TEXTS_PER_STEP).to_pylist()
                text = "\n".join(t for t in texts if t)
                found.update(runs.findall(text.encode().lower().decode()))  # bytes lower-case A-Z alone
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], schema=schema)

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """``prefix``, ``word``, ``n``, and the roles of the word there.

    ``whole``: the prefix is all of the word. ``edited``: the word has one more character, which may
    have been replaced. ``longer``: that character may also have been inserted; of several equal ones
    in a row only the first counts, since taking out any of them gives the same word. The prefixes of
    very long words are kept as digests.
    """
    at = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at"))

    def prefix(skipped: int) -> Column:
        found = F.concat(F.expr(f"substr(word, at + 1 + {skipped})"), F.lit(END), F.expr("substr(word, 1, at)"))
        return F.when(F.char_length(found) > LONG_WORD, F.md5(found)).otherwise(found).alias("prefix")

    first = (F.col("at") == 0) | (F.expr("substr(word, at + 1, 1)") != F.expr("substr(word, at, 1)"))
    whole = at.select(prefix(0), "word", "n", F.lit(True).alias("whole"), F.lit(False).alias("longer"))
    edited = at.where(F.col("at") < F.char_length("word"))
    return whole.union(edited.select(prefix(1), "word", "n", F.lit(False).alias("whole"), first.alias("longer")))


def neighbours(words: DataFrame) -> DataFrame:
    """For each word with a neighbour one edit away: ``n_near`` and ``best``, the most frequent of them.

    ``best`` is a struct of ``falling`` (minus its count) and ``word``; ties go to the least word.
    """
    group = Window.partitionBy("prefix")
    rows = rotations(words)
    named = F.struct((-F.col("n")).alias("falling"), F.col("word").alias("word"))
    edited, longer, whole = F.when(~F.col("whole"), named), F.when(F.col("longer"), named), F.when(F.col("whole"), named)
    order = group.orderBy("whole", "word")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    others = F.least(F.min(edited).over(before), F.min(edited).over(after))
    shorter = F.when(F.col("longer"), F.min(whole).over(group))
    found = rows.withColumns(
        {
            "best": F.when(F.col("whole"), F.min(longer).over(group)).otherwise(F.least(others, shorter)),
            "near": F.when(F.col("whole"), F.count(longer).over(group)).otherwise(
                F.count(edited).over(group) - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)
            ),
        }
    )
    return found.where("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that lead on from it, for rows of ``word`` and ``form``.

    Each turn doubles the steps taken. Forms must not lead in a circle.
    """
    reached = keep(forms.select("word", F.col("form").alias("root")).where("root is not null"), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = keep(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if not single(reached.agg(F.count_if("moved")))[0]:
            return reached.select("word", "root")


def spelling_groups(counts: DataFrame, least_chars: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Words with the form they are probably a variant of.

    ``counts`` has one row per ``word`` with its count ``n`` (see ``word_counts``); other columns are
    ignored. Only words of ``least_chars`` characters and ``least_count`` occurrences take part. Two
    words are near if one character is inserted, deleted or replaced. A word's ``form`` is its most
    frequent near word (of several the least), if that is at least ``times`` as frequent; else null.
    ``root`` is where forms lead in the end, the word itself without a form. Also ``n_near`` (near
    words) and ``form_n`` (the form's count). An empty table gives an empty result, and null words
    and counts are passed over.
    """
    if times <= 1:
        raise ValueError("forms must be more frequent than their variants")
    words = counts.where((F.char_length("word") >= least_chars) & (F.col("n") >= least_count)).select("word", F.col("n").cast("long").alias("n"))
    words = keep(words, "spelling-words")
    joined = words.join(neighbours(words), "word", "left")
    has_form = -F.col("best.falling") >= times * F.col("n")
    joined = joined.select(
        "word",
        F.when(has_form, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, -F.col("best.falling")).alias("form_n"),
    )
    joined = keep(joined, "spelling-forms")
    found = joined.join(roots(joined), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
