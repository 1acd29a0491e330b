"""Spelling variants against a comparison of all pairs."""

import random
import re
from collections import Counter

from ordermill.llm.spelling import spelling_groups, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    words = {w: n for w, n in counts.items() if w and n and len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    rows = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return rows


def test_variants_equal_all_pairs(spark):
    chance = random.Random(4)
    counts = {"".join(chance.choices("abé", k=chance.randint(4, 7))): chance.randint(1, 60) for _ in range(700)}
    long = "ab" * 32
    counts |= {long: 40, long + "c": 9, long[:-1]: 4, long[:-1] + "x": 3, "aaaaa": 8, "aaaaaa": 16, "z𝒳yyyy": 5, "zyyyy": 10}
    rows = spark.createDataFrame([*counts.items(), (None, 9), ("nothing", None)], "word string, n long")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_groups(rows).collect()}
    assert found == expected(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Über ÜBER über-all x1y", None, "", "word " * 50_000, "×÷ naïve\nNaïve"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in "\n".join(t or "" for t in texts))
    assert {r.word: r.n for r in word_counts(docs).collect()} == Counter(re.findall("[A-Za-zÀ-ÿ]+", lower))


def test_no_words(spark):
    assert spelling_groups(word_counts(spark.createDataFrame([], "text string"))).collect() == []
