"""Languages of documents that the filters never saw."""

from pyspark.sql import functions as F

from ordermill.llm.language import identify, train, with_language
from ordermill.sources.landed import read_table


def test_held_out_accuracy(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = identify(docs.where(held_out), train(docs.where(~held_out))).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) > 200
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_and_empty_tables(spark):
    known = spark.createDataFrame([("the cat and the hat", "en"), ("le chat et la souris", "fr"), (None, "de"), ("der", None)], "text string, lang string")
    filters = train(known.union(known))
    docs = spark.createDataFrame([(1, None, "en"), (2, "12 !?", "en"), (3, "the cat", "x"), (None, "le chat", "x"), (5, "中", "x")], "doc_id long, text string, lang_pred string")
    rows = {r.doc_id: r.lang_pred for r in identify(docs, filters).collect()}
    assert rows[1] == rows[2] == "und" and rows[3] == "en" and rows[None] == "fr" and rows[5] in ("en", "fr")
    assert {r.doc_id for r in with_language(docs, filters).collect()} == {None, 3, 5}
    assert identify(docs.limit(0), filters).count() == 0
    assert {r.lang_pred for r in identify(docs, train(known.limit(0))).collect()} == {"und"}
