"""Passage deduplication: runs of words that stand earlier in the corpus are cut.

A passage counts from ``min_words`` words on, wherever it begins and ends: inside one line or over
many. It is repeated where each of its windows of ``min_words`` words is, so windows are compared by
a hash of their words, and those found again add up to the full length of the passage.

Most windows stand nowhere else, and a few anchors per text tell which. An anchor is a short run of
words that begins with a marked word (one in MARKED, by hash), or a whole window that holds no such
run. So every window holds an anchor, and equal windows hold equal ones: a window with an anchor that
is unique in the corpus is unique too, and only the others are compared. Texts that are equal as a
whole are compared once.

Built from DataFrame functions only. Hot anchors are counted before they are shuffled, and their join
reads written tables, so adaptive execution can split one that very many documents share. Windows come
from one copy of each text and are dealt by hash only once: the earliest of equal ones is found by
passing over them in order, not by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.common import keep

MARKED = 10


def texts(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and text of the documents that have a text."""
    text = F.col("text").cast("string")
    return docs.where(text.isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def between(places: Column, end: Column, first: int, last: int) -> Column:
    """All numbers from p + ``first`` to q + ``last`` for neighbours p and q of -1, ``places`` and ``end``."""
    none = F.array().cast("array<int>")
    gaps = F.zip_with(
        F.concat(F.array(F.lit(-1)), places),
        F.concat(places, F.array(end)),
        lambda p, q: F.when(p + first <= q + last, F.sequence(p + first, q + last)).otherwise(none),
    )
    return F.flatten(gaps)


def with_anchors(rows: DataFrame, min_words: int) -> DataFrame:
    """Adds the hash of each word, and where anchors begin: short ones (``marked``) and whole windows (``unmarked``).

    ``end`` is the number of places where a short one could begin; texts without a window have none.
    """
    size = anchor_size(min_words)
    placed = rows.withColumn("words", word_hashes(F.col("text")))
    placed = placed.withColumn("end", F.when(F.size("words") >= min_words, F.size("words") - (size - 1)).otherwise(0))
    marked = F.transform(F.slice("words", F.lit(1), F.col("end")), lambda w, i: F.when(is_marked(w), i).otherwise(-1))
    placed = placed.withColumn("marked", F.array_remove(marked, -1))
    return placed.withColumn("unmarked", between(F.col("marked"), F.col("end"), 1, size - 1 - min_words))


def blanks_for(spaces: str, text: Column) -> Column:
    """``text`` with a blank for each of ``spaces``. Splitting at one plain character needs no regular expression."""
    for space in spaces:
        text = F.array_join(F.split(text, space), " ")
    return text


def word_hashes(text: Column) -> Column:
    """The hash of each word."""
    words = F.split(blanks_for("\t\n\x0b\f\r", text), " ")
    return F.array_remove(F.transform(words, lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def each(places: Column) -> Column:
    """A row for each place, and one with null where there is none.

    Without the latter, Spark would look for empty arrays first and so hash all words twice.
    """
    return F.explode_outer(places).alias("at")


def is_marked(word: Column) -> Column:
    return F.pmod(word, F.lit(MARKED)) == 0


def anchor_size(min_words: int) -> int:
    return max(1, min_words // 4)


def run_hash(size: Column) -> Column:
    return F.xxhash64(F.slice("words", F.col("at") + 1, size))


def owners(docs: DataFrame) -> DataFrame:
    """The first and the last document that has each text; in structs, since an id may be null."""
    ids = texts(docs).select("text_hash", F.struct("doc_id").alias("id"))
    return ids.groupBy("text_hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))


def shared_anchors(docs: DataFrame, min_words: int) -> DataFrame:
    """Per text its anchors that stand elsewhere too (``shared``)."""
    placed = with_anchors(texts(docs), min_words).select("text_hash", "words", each(F.concat("marked", "unmarked"))).where("at is not null")
    size = F.when(is_marked(F.get("words", F.col("at"))), anchor_size(min_words)).otherwise(min_words)
    found = keep(placed.select("text_hash", "at", run_hash(size).alias("print")), "anchors")
    # a place is a text and a position; plain numbers are aggregated without sorting, structs are not
    place = F.xxhash64("text_hash", "at")
    prints = found.groupBy("print").agg(F.min(place).alias("least"), F.max(place).alias("most"))
    prints = keep(prints.where("least != most").select("print"), "shared-anchors")
    return found.join(prints.hint("shuffle_hash"), "print").groupBy("text_hash").agg(F.collect_set("at").alias("shared"))


def repeated_windows(docs: DataFrame, firsts: DataFrame, min_words: int) -> DataFrame:
    """Per text the windows (``starts``) that stand earlier in the corpus: the place of each (``at``).

    Where the earlier one overlaps it in the same text, its place is given too (``near``); the two
    then count as repeated only if they begin on different lines. ``firsts`` are the ``owners``.
    """
    shared = shared_anchors(docs, min_words).join(firsts.select("text_hash", F.col("first.doc_id").alias("first_id")), "text_hash")
    shared = keep(shared, "texts-with-shared-anchors")
    rows = texts(docs).join(shared, "text_hash").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    rows = with_anchors(rows, min_words).withColumn("unique", F.array_except("marked", "shared"))
    # from behind the start of one unique anchor to before the end of the next
    starts = between(F.col("unique"), F.col("end"), 1, anchor_size(min_words) - 1 - min_words)
    starts = F.array_except(starts, F.array_except("unmarked", "shared"))
    rows = rows.select("doc_id", "text_hash", "words", each(starts)).where("at is not null")
    found = rows.select("doc_id", "text_hash", "at", run_hash(F.lit(min_words)).alias("content"))
    alike = Window.partitionBy("content").orderBy("doc_id", "text_hash", "at")
    found = found.withColumn("first_text", F.first("text_hash").over(alike)).withColumn("first_at", F.first("at").over(alike))
    same = F.col("text_hash") == F.col("first_text")
    near = F.when(same & (F.col("first_at") + min_words > F.col("at")), F.col("first_at"))
    again = found.where(~same | (F.col("first_at") < F.col("at")))
    return again.groupBy("text_hash").agg(F.array_sort(F.collect_set(F.struct("at", near.alias("near")))).alias("starts"))


def line_of_words(text: Column) -> Column:
    """The number of the line that each word stands in."""
    lines = F.split(blanks_for("\t\x0b\f\r", text), "\n")
    return F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i, F.size(F.array_remove(F.split(line, " "), "")))))


def without_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with every passage of at least ``min_words`` words cut where it stands earlier in the corpus.

    Adds ``lines_cut``, the number of lines that lost words or stood inside a passage; all other
    columns stay, and a column of that name is replaced. Words are what white space separates, and
    passages are equal when their words are. Each word cut takes the white space before it along,
    and white space left at the cut start or end of a text goes too. The earliest passage stays, in
    order of doc_id (null first). Within a text, an earlier passage is one that ends before the later
    begins, or begins on an earlier line. A document that only repeats others keeps its row, with an
    empty text. Null texts stay null, and rows that repeat both doc_id and text are treated alike and
    not compared with each other.
    """
    text = F.col("text").cast("string")
    firsts = keep(owners(docs), "first-documents")
    starts = repeated_windows(docs, firsts, min_words)
    plan = firsts.join(starts, "text_hash", "left").where("first != last or starts is not null")
    plan = keep(plan.select(F.col("text_hash").alias("_hash"), F.col("first.doc_id").alias("_first"), F.col("starts").alias("_starts")), "texts-to-cut")

    joined = docs.join(plan, F.xxhash64(text) == F.col("_hash"), "left")
    copy = F.col("_hash").isNotNull() & ~F.col("doc_id").cast("long").eqNullSafe(F.col("_first"))
    line_of = F.when(copy | F.col("_starts").isNotNull(), line_of_words(text))
    joined = joined.withColumn("_copy", copy).withColumn("_line_of", line_of)
    n = F.size("_line_of")
    line = lambda place: F.get("_line_of", place)
    repeated = F.filter("_starts", lambda s: s.near.isNull() | (line(s.near) < line(s.at)))
    joined = joined.withColumn("_cut", F.when(F.col("_copy"), F.when(n >= min_words, F.array(F.lit(0)))).when(F.size(repeated) > 0, repeated.at))
    # windows that overlap or touch make one passage
    s = F.col("_cut")
    begins = F.filter(F.zip_with(s, F.concat(F.array(F.lit(-1 - min_words)), s), lambda x, y: F.when(x > y + min_words, x)), lambda x: x.isNotNull())
    ends = F.filter(F.zip_with(s, F.slice(s, 2, F.greatest(F.size(s), F.lit(1))), lambda x, y: F.when(y.isNull() | (y > x + min_words), x + min_words)), lambda x: x.isNotNull())
    ends = F.when(F.col("_copy"), F.array(n)).otherwise(ends)  # a copy is cut as a whole
    joined = joined.withColumn("_begins", begins).withColumn("_ends", ends)
    pieces = F.when(s.isNotNull() & ~F.col("_copy"), F.regexp_extract_all(text, F.lit(r"\s+\S*|\S+"), F.lit(0)))  # each word with the white space before it
    joined = joined.withColumn("_pieces", pieces)
    return joined.select(*[kept_text(text).alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "lines_cut"], lines_cut().alias("lines_cut"))


def kept_text(text: Column) -> Column:
    n = F.size("_line_of")
    runs = F.zip_with(
        F.concat(F.array(F.lit(0)), "_ends"),
        F.concat("_begins", F.array(F.size("_pieces"))),
        lambda p, q: F.array_join(F.slice("_pieces", p + 1, q - p), ""),
    )
    left = F.array_join(runs, "")
    left = F.when(F.get("_begins", F.lit(0)) == 0, F.regexp_replace(left, r"^\s+", "")).otherwise(left)
    left = F.when(F.element_at("_ends", -1) == n, F.regexp_replace(left, r"\s+$", "")).otherwise(left)
    return F.when(F.col("_cut").isNull(), text).when(F.col("_copy"), "").otherwise(left)


def lines_cut() -> Column:
    lines = F.zip_with("_begins", "_ends", lambda p, q: F.sequence(F.get("_line_of", p), F.get("_line_of", q - 1)))
    return F.when(F.col("_cut").isNull(), 0).otherwise(F.size(F.array_distinct(F.flatten(lines))))
