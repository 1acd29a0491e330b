"""Winnowed contamination against a search for every window of every item."""

import random
import re

from ordermill.llm.decontamination import contamination, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, span=13):
    own, hit, found = words(text), set(), set()
    for item, body in items:
        other = words(body)
        n = min(span, len(other))
        grams = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in grams:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(11)
    vocabulary = ["the", "of", "É1", "x", "Cat", "sat", "ßa", "9"]
    text = lambda n, words=vocabulary: " ".join(rng.choices(words, k=n)).replace("the", "The, ")
    wide = [f"w{i}" for i in range(3000)]
    items = [("a", text(40)), ("b", text(13)), ("c", "one of those"), ("d", "..."), ("e", None), ("f", text(60, wide)), ("f2", text(12, wide)), ("g", text(200, ["x"]))]
    docs = [None, "", "!", "One OF those", "one of, them", text(300), text(20)]
    for _ in range(60):
        body = rng.choice([i for i in items if i[1]])[1].split()
        cut = rng.randint(0, len(body))
        docs.append(" ".join([text(rng.randint(0, 250), wide), *body[cut : cut + rng.randint(1, 40)], text(rng.randint(0, 30), wide)]))
    docs += docs[-3:]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame(items, "item_id string, text string")
    rows = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(frame, bench).collect()}
    assert rows == {i: expected(t, items) for i, t in enumerate(docs)}
    kept = without_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if not r[3]}


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "some text here"), (4, "some text here")], "doc_id long, text string")
    bench = spark.createDataFrame([(None, "text here")], "item_id string, text string")
    assert contamination(docs, bench.limit(0)).where("contaminated or n_hit > 0").count() == 0
    assert contamination(docs.limit(0), bench).count() == 0
    assert [r.item_ids for r in contamination(docs, bench).collect()] == [[""], [""]]
    assert [r.doc_id for r in without_contaminated(docs, bench).collect()] == [None]
