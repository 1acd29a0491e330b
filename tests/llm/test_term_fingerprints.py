"""Fingerprints that survive edits, tell other texts apart, and are equal for equal texts."""

from pyspark.sql import functions as F

from ordermill.llm.term_fingerprints import fingerprints, lexicon, likeness
from ordermill.sources.landed import read_table


def test_edited_texts_are_nearer_than_other_texts(spark, sf001):
    docs = read_table(spark, sf001, "documents").where("length(text) > 600")
    half = F.expr("substring(text, 1, cast(length(text) * 0.8 as int))")
    marked = fingerprints(docs.withColumn("edited", half), {"text": "own", "edited": "cut"}, lexicon(docs)).cache()
    edits = [r[0] for r in marked.select(likeness(F.col("own"), F.col("cut"))).collect()]
    others = marked.select((F.col("doc_id") + 1).alias("doc_id"), F.col("own").alias("other"), F.col("text").alias("other_text"))
    pairs = marked.join(others, "doc_id").where("text != other_text").select(likeness(F.col("own"), F.col("other"))).collect()
    assert sum(x > 0.15 for x in edits) > 0.9 * len(edits)
    assert sum(x[0] < 0.15 for x in pairs) > 0.95 * len(pairs)
    assert marked.groupBy("text").agg(F.countDistinct("own").alias("n")).where("n > 1").count() == 0


def test_odd_texts(spark):
    docs = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (2, "12 ..", "x"), (3, "One", "x"), (3, "one", "x"), (4, "other words", "x")], "doc_id long, text string, own string")
    rows = fingerprints(docs, {"text": "own"}, lexicon(docs)).select("text", "own", likeness(F.col("own"), F.col("own"))).collect()
    found = {r.text: r.own for r in rows}
    assert found[None] == found[""] == found["12 .."] == ""
    assert found["One"] == found["one"] != found["other words"]
    assert all(r[2] == 1 for r in rows)
    assert fingerprints(docs.limit(0), {"text": "own"}, lexicon(docs.limit(0))).count() == 0
