"""Filter audits against running every order of the filters over the rows."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ordermill.llm.filter_audit import audit_filters


def expected(docs, labels):
    """``docs``: (doc_id, text, part). Filters: S short, X holds an x, C copies."""
    fails = {}
    for doc_id, text, _ in docs:
        text = text or ""
        copy = any((t or "") == text and i < doc_id for i, t, _ in docs)
        fails[doc_id] = {f for f, hit in {"S": len(text) < 3, "X": "x" in text, "C": copy}.items() if hit}
    rows, removed_ever = {}, {}
    for part in {p or "" for *_, p in docs}:
        own = [i for i, _, p in docs if (p or "") == part]
        for order in permutations("SXC"):
            left = set(own)
            for step, name in enumerate(order, 1):
                removed = {i for i in left if name in fails[i]}
                left -= removed
                redundant = sum(name in fails[i] for i in own) - len(removed)
                alone = sum(fails[i] == {name} for i in own)
                lost = sum(bool(labels.get(i)) for i in removed)
                rows[part, "".join(order), step] = [len(left), len(removed), redundant, alone, lost]
                removed_ever[part, name] = removed_ever.get((part, name), 0) + len(removed)
    return {k: (*v, removed_ever[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def audit(docs, labels):
    text = F.coalesce("text", F.lit(""))
    found = audit_filters(docs, {"S": F.char_length(text) < 3, "X": text.contains("x")}, "C", F.col("source"), labels)
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}


def test_audit_equals_running_every_order(spark):
    chance = random.Random(2)
    docs = [(i, chance.choice([None, "".join(chance.choices("abx", k=chance.randint(0, 5)))]), chance.choice(["web", "", None, "books"])) for i in range(250)]
    labels = {i: chance.choice([True, False, None]) for i in range(0, 250, 2)}
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, failed int")
    assert audit(frame, spark.createDataFrame([*labels.items()], "doc_id long, good boolean")) == expected(docs, labels)


def test_no_documents_and_too_many_filters(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    assert audit(docs, labels) == {}
    with pytest.raises(ValueError, match="at most"):
        audit_filters(docs, {str(i): F.lit(True) for i in range(9)}, "C", F.col("source"), labels)
