"""Quality rules whose limits follow the corpus instead of fixed numbers.

Every document is measured once. Per language and source, quantile sketches hold how the measures are
spread; they merge, so a group with few documents is judged by all of its language, and a language
with few by the whole corpus. A document fails where a measure lies far outside what is usual in its
group. Built from DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import keep

WHITE_SPACE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
REACH = 3
LEAST_DOCUMENTS = 200
SKETCH_SIZE = 800

# each measure with limits, as SQL, and the least distance between its quartiles that counts
MEASURES = {
    "word_length": ("word_chars / greatest(n_words, 1)", 0.6),
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.1),
    "repeated_lines": ("n_dup_lines / greatest(n_words, 1)", 0.1),
}
# fewer than 20 words, or over 30 % of them in repeated runs
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


def count_of(text: Column, characters: str) -> Column:
    """How many of the ``characters`` a text holds."""
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def words_of(text: Column) -> Column:
    """What stands between white space."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def measured(docs: DataFrame) -> DataFrame:
    """``row`` with all columns of ``docs``, and the measures of its ``text``.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_dup_lines``, lines with a
    word that equal an earlier one; ``n_repeat_words``, words in runs of WINDOW words that the text
    holds more than once. A null text has no words.
    """
    # each step is a column of its own, so that Spark works it out once and not for every element
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("words", words_of(F.col("text"))).withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")))
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    starts = F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))
    rows = rows.withColumn("windows", F.transform(starts, lambda h, i: F.xxhash64(F.slice("hashes", i + 1, F.lit(WINDOW)))))
    in_order = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("in_order", F.when(repeats, in_order))

    def neighbour(i: Column) -> Column:
        return F.get("in_order", i)["hash"]

    repeated = F.filter("in_order", lambda x, i: x["hash"].eqNullSafe(neighbour(i - 1)) | x["hash"].eqNullSafe(neighbour(i + 1)))
    rows = rows.withColumn("repeated", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    # windows may overlap: each adds the words up to the next one
    added = F.transform("repeated", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("repeated", i + 1) - at, F.lit(WINDOW))))
    return rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(added, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def limits(rows: DataFrame) -> DataFrame:
    """``lang``, ``source`` and, per measure of MEASURES, the ``low`` and ``high`` that are still usual.

    The limits lie REACH times the distance between the quartiles beyond them. Where nearly all
    documents agree, that distance would be next to nothing, so it counts as at least the measure's
    own tolerance.
    """
    sketches = [F.kll_sketch_agg_double(F.expr(rate), F.lit(SKETCH_SIZE)).alias(name) for name, (rate, _) in MEASURES.items()]
    own = keep(rows.where("n_words > 0").groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches), "quality-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in MEASURES]]
    of_language, of_all = own.groupBy("lang").agg(*merged), own.agg(*merged)

    def found(name: str) -> Column:
        enough = [F.when(F.col(f"{level}.n") >= LEAST_DOCUMENTS, F.col(f"{level}.{name}")) for level in ("own", "of_language")]
        return F.coalesce(*enough, F.col(f"of_all.{name}")).alias(name)

    same_language = F.col("own.lang").eqNullSafe(F.col("of_language.lang"))
    joined = own.alias("own").join(of_language.alias("of_language"), same_language).join(F.broadcast(of_all).alias("of_all"))
    joined = joined.select("own.lang", "own.source", *[found(name) for name in MEASURES])

    def between(name: str, tolerance: float) -> Column:
        lower, upper = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.25, 0.75))
        reach = F.greatest(upper - lower, F.lit(tolerance)) * REACH
        return F.struct((lower - reach).alias("low"), (upper + reach).alias("high")).alias(name)

    return joined.select("lang", "source", *[between(name, tolerance) for name, (_, tolerance) in MEASURES.items()])


def judge_quality(docs: DataFrame, base: str = BASE_FAILED) -> DataFrame:
    """``docs`` with the measures of each text, ``base_failed`` and ``kept``.

    ``base`` is an SQL condition on the measures (see ``measured``) that fails a document whatever its
    group. All others are kept unless one of MEASURES lies beyond the limits of the document's
    ``lang`` and ``source``. All columns stay; those with a new name are replaced. Null languages and
    sources are groups like any other. Documents without words never count for limits, and pass them.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    rows = keep(measured(docs), "quality-measures")
    groups = rows.withColumns({"lang": F.col("row.lang").cast("string"), "source": F.col("row.source").cast("string")})
    usual = keep(limits(groups), "quality-limits").alias("usual")
    same_group = F.col("groups.lang").eqNullSafe(F.col("usual.lang")) & F.col("groups.source").eqNullSafe(F.col("usual.source"))
    judged = groups.withColumn("base_failed", F.expr(base)).alias("groups").join(usual, same_group, "left")
    within = F.lit(True)
    for name, (rate, _) in MEASURES.items():
        within = within & F.coalesce(F.expr(rate).between(F.col(f"usual.{name}.low"), F.col(f"usual.{name}.high")), F.lit(True))
    kept = (~F.col("base_failed") & within).alias("kept")
    return judged.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], *new[:-1], kept)
