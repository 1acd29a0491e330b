"""Quality measures against plain Python, and limits that follow each group."""

import random
import re
from collections import Counter

from ordermill.llm.quality import judge_quality

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_python(spark):
    chance = random.Random(1)
    texts = [" ".join(chance.choices(["a", "bé", "𝒳#", "d\n", "\t"], k=chance.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " \n ", "a " * 8, "a " * 9, "one two\none two\n\n\none two", "x" * 300_000, "   ", "many words " * 30_000]
    docs = spark.createDataFrame([(i, t, None, "s", "kept before") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, kept string")
    rows = judge_quality(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = tuple(r[m] for m in MEASURES)
        assert found == measures(texts[r.doc_id])
        assert r.base_failed == (found[0] < 20 or 100 * found[4] > 30 * found[0])
        assert r.kept in (True, False) and not (r.base_failed and r.kept)


def test_limits_follow_the_group(spark):
    """Symbols that are usual in one source are far too many in another."""
    prose = [f"plain{i} words" + "".join(f" w{i}x{j}" for j in range(40)) for i in range(300)]
    tables = [text.replace(" ", " | ") for text in prose]
    rows = [(i, t, "en", "prose") for i, t in enumerate(prose)] + [(1000 + i, t, "en", "tables") for i, t in enumerate(tables)]
    rows.append((5000, tables[0], "en", "prose"))
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, k in kept.items() if not k] == [5000]


def test_no_documents(spark):
    assert judge_quality(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
