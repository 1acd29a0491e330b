"""Document fingerprints from the terms that tell texts apart (I-Match).

Terms that nearly all or hardly any documents have say little about a text, so only those within a
band of document frequency count: the lexicon. It has at most as many terms as a mean document over
the least share, however large the corpus. A text's distinct lexicon terms
are sorted, and those in each of several random subsets of the lexicon are hashed together. An edit
changes some of the hashes and leaves others.

Subsets must be small for long texts, or any edit would change them all, and larger for short texts.
So the lexicon is cut into 2, 4, 8 ... random parts, and a text uses the two cuts that leave about one
of its terms in a part. Texts of similar length have a cut in common and are compared there.

Built from DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import single

SUBSETS = 16
LEAST_SHARE = 0.002
MOST_SHARE = 0.2
LEXICON_BITS = 1 << 20


def terms(text: Column) -> Column:
    """Hashes of the distinct runs of letters in a text, in lower case."""
    words = F.split(F.lower(text), r"[^\p{L}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def probes(term: Column) -> list[Column]:
    """The bits of the lexicon that stand for a term."""
    return [term.bitwiseAND(F.lit(LEXICON_BITS - 1)), F.shiftright(term, 32).bitwiseAND(F.lit(LEXICON_BITS - 1))]


def lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> Column:
    """A constant bitmap over hashes of the terms that ``least`` to ``most`` of all documents have.

    Every document is counted. At most LEXICON_BITS / 64 rows reach the driver. A term outside the
    band whose bits all happen to be set counts as a lexicon term, in every text alike.
    """
    total = single(docs.agg(F.count("*")))[0]
    counts = docs.select(F.explode(terms(F.col("text").cast("string"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    band = counts.where(F.col("n").between(total * least, total * most))
    bits = band.select(F.explode(F.array(*probes(F.col("term")))).alias("bit"))
    word = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(F.lit(63)).cast("int"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(word).alias("word")).collect()
    by_place = {r["at"]: r["word"] for r in words}
    listed = ",".join(str(by_place.get(at, 0)) for at in range(LEXICON_BITS // 64))
    return F.split(F.lit(listed), ",").cast("array<bigint>")


def in_lexicon(found: Column, bitmap: Column) -> Column:
    """Those of the terms that belong to the lexicon."""

    def has(term: Column) -> Column:
        a, b = (
            F.call_function("getbit", F.get(bitmap, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63)).cast("int"))
            for bit in probes(term)
        )
        return (a == 1) & (b == 1)

    return F.filter(found, has)


def with_subset_hashes(frame: DataFrame, cut: Column, name: str) -> DataFrame:
    """Adds ``cut.part.hash`` for each of the first SUBSETS parts of the lexicon that hold one of ``_own``.

    Steps are columns of their own, so that none is worked out again for every part.
    """
    parts = F.call_function("shiftleft", F.lit(1).cast("long"), cut)
    dealt = F.transform("_own", lambda t: F.struct(F.pmod(F.xxhash64(t, cut), parts).alias("part"), t.alias("term")))
    frame = frame.withColumn("_dealt", F.array_sort(F.filter(dealt, lambda x: x.part < SUBSETS)))

    def hashed(part: Column) -> Column:
        value = F.xxhash64(F.transform(F.filter("_dealt", lambda x: x.part == part), lambda x: x.term))
        return F.concat_ws(".", cut.cast("string"), F.lower(F.hex(part)), F.lower(F.right(F.hex(value), F.lit(6))))

    return frame.withColumn(name, F.transform(F.array_distinct(F.transform("_dealt", lambda x: x.part)), hashed)).drop("_dealt")


def fingerprints(docs: DataFrame, columns: dict[str, str], bitmap: Column) -> DataFrame:
    """``docs`` with a fingerprint of each text column: ``columns`` maps text columns to new names.

    All columns stay; those with a new name are replaced. Equal texts have equal fingerprints. A
    text without lexicon terms is known by all its terms, and a null, empty or letterless text has
    an empty fingerprint.
    """
    out = docs
    for column, name in columns.items():
        out = out.withColumn("_all", terms(F.coalesce(F.col(column).cast("string"), F.lit(""))))
        out = out.withColumn("_lexicon", in_lexicon(F.col("_all"), bitmap))
        out = out.withColumn("_own", F.when(F.size("_lexicon") > 0, F.col("_lexicon")).otherwise(F.col("_all")))
        out = out.withColumn("_cut", F.floor(F.log2(F.greatest(F.size("_own"), F.lit(1)))).cast("int"))
        out = with_subset_hashes(out, F.col("_cut"), "_wide")
        out = with_subset_hashes(out, F.col("_cut") + 1, "_fine")
        out = out.withColumn(name, F.array_join(F.concat("_wide", "_fine"), " "))
        out = out.drop("_all", "_lexicon", "_own", "_cut", "_wide", "_fine")
    return out


def likeness(a: Column, b: Column) -> Column:
    """The share of subsets with equal hashes, among those of common cuts that either text has (0 to 1)."""

    def first_cut(fingerprint: Column) -> Column:
        return F.substring_index(fingerprint, ".", 1).try_cast("int")

    def parts(fingerprint: Column) -> Column:
        return F.transform(F.split(fingerprint, " "), lambda h: F.substring_index(h, ".", 2))

    # each text has two neighbouring cuts: both are common, or the coarser text's finer one
    common = F.greatest(first_cut(a), first_cut(b))
    either = F.array_union(parts(a), parts(b))
    compared = F.when(first_cut(a) == first_cut(b), F.size(either)).otherwise(
        F.size(F.filter(either, lambda p: p.startswith(F.concat(common.cast("string"), F.lit(".")))))
    )
    equal = F.size(F.array_intersect(F.split(a, " "), F.split(b, " ")))
    apart = F.abs(first_cut(a) - first_cut(b)) > 1
    return F.when(a == b, 1.0).when((a == "") | (b == "") | apart, 0.0).otherwise(equal / compared)
