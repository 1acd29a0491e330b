"""Repeated passages against a plain search for every run of words in all earlier text."""

import random
import re

from ordermill.llm import line_dedup
from ordermill.llm.line_dedup import without_repeated_lines


def expected(texts, min_words):
    """Texts without the words in a window that stands in an earlier text, line or passage."""
    seen, out = {}, []
    for doc, text in enumerate(texts):
        words = [(m.group(), m.start(1), m.end(), text.count("\n", 0, m.start(1))) for m in re.finditer(r"\s*(\S+)", text)]
        cut = set()
        for i in range(len(words) - min_words + 1):
            window = tuple(text[w[1] : w[2]] for w in words[i : i + min_words])
            first = seen.setdefault(window, (doc, i, words[i][3]))
            if first[0] < doc or first[1] + min_words <= i or first[2] < words[i][3]:
                cut |= set(range(i, i + min_words))
        left = "".join(w[0] for i, w in enumerate(words) if i not in cut) + text[words[-1][2] if words else 0 :]
        left = left.lstrip() if 0 in cut else left
        out.append(left.rstrip() if len(words) - 1 in cut else left)
    return out


def cuts(spark, texts, min_words):
    frame = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, lines_cut int")
    return {r.doc_id: r.text for r in without_repeated_lines(frame, min_words).collect()}


def test_cuts_equal_a_plain_search(spark):
    rng = random.Random(8)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.choice([1, 2, 3, 9]))) for _ in range(14)] + ["", "  "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(60)]
    texts += [texts[0], "a b c d e f g h i j\n" * 3, "only\n\nnew  lines here"]
    assert cuts(spark, texts, 8) == dict(enumerate(expected(texts, 8)))


def test_passages_of_any_place_and_length_are_found(spark):
    rng = random.Random(3)
    source = [f"w{rng.randrange(500)}" for _ in range(3000)]
    texts = [" ".join(source)]
    for n in range(150):
        at, size = rng.randrange(2800), rng.randint(44, 120)
        own = [f"n{n}x{i}" for i in range(60)]
        words = own[: rng.randrange(60)] + source[at : at + size] + own[rng.randrange(60) :]
        texts.append("".join(w + rng.choice(["  ", " ", " ", " ", "\n"]) for w in words))
    assert cuts(spark, texts, 50) == dict(enumerate(expected(texts, 50)))


def test_a_passage_inside_other_lines_is_cut(spark):
    passage = " ".join(f"p{i}" for i in range(53))
    docs = spark.createDataFrame([(1, f"one {passage} two"), (2, f"three\nfour {passage} five\nsix")], "doc_id long, text string")
    rows = sorted((r.doc_id, r.text, r.lines_cut) for r in without_repeated_lines(docs).collect())
    assert rows == [(1, f"one {passage} two", 0), (2, "three\nfour five\nsix", 1)]


def test_missing_texts_and_ids_repeated_rows_and_empty_tables(spark):
    passage = "word " * 60
    docs = spark.createDataFrame([(None, passage), (1, None), (2, f"own\n{passage}"), (3, passage), (3, passage)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.text, r.lines_cut) for r in without_repeated_lines(docs).collect())
    assert rows == [(0, passage, 0), (1, None, 0), (2, "own", 1), (3, "", 1), (3, "", 1)]
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_any_white_space_separates_words_and_marks_off_their_lines(spark):
    passage = [f"p{i}" for i in range(10)]
    mixed = "".join(w + s for w, s in zip(passage, "\t\n\x0b\f\r \n\n\t "))
    docs = spark.createDataFrame([(1, " ".join(passage)), (2, f"own\r\n{mixed}\tend \n")], "doc_id long, text string")
    rows = sorted((r.doc_id, r.text, r.lines_cut) for r in without_repeated_lines(docs, 10).collect())
    assert rows == [(1, " ".join(passage), 0), (2, "own \tend \n", 4)]


def test_windows_are_compared_without_writing_a_row_for_each(spark, monkeypatch):
    written, keep = {}, line_dedup.keep
    monkeypatch.setattr(line_dedup, "keep", lambda frame, name: written.setdefault(name, keep(frame, name)))
    passage = [f"p{i}" for i in range(400)]
    texts = [" ".join([f"own{n}", *passage[n:]]) for n in range(5)]
    assert cuts(spark, texts, 50) == dict(enumerate(expected(texts, 50)))
    assert max(table.count() for table in written.values()) < 350  # each text has about that many windows
