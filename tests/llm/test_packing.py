"""Packing against the tokenizer library, and best fit against a plain search."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ordermill.llm.common import tokenizer_path
from ordermill.llm.packing import pack_documents, place

VOCABULARY = tokenizer_path("word_bpe_49k.json")
DOCS = "doc_id long, text string, piece string, length double"


def test_best_fit_takes_the_tightest_open_sequence():
    rng = random.Random(3)
    for size in (1, 7, 64, 100):
        lengths = sorted((rng.randint(1, size) for _ in range(400)), reverse=True)
        sequences, offsets, count = place(lengths, size)
        room = []
        for length, sequence, offset in zip(lengths, sequences, offsets):
            fitting = [r for r in room if r >= length]
            if sequence == len(room):
                assert not fitting
                room.append(size)
            else:
                assert room[sequence] == min(fitting)
            assert offset == size - room[sequence]
            room[sequence] -= length
        assert count == len(room)


def test_pieces_restore_every_text_and_fill_sequences_without_gaps(spark):
    texts = [None, "", "One word.", "One word.", "It's 3 o'clock,\tISN'T it? é É ʼn <|endoftext|>", "the cat sat " * 90, "a\n\nb  c", "!!! ... ,,"]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in enumerate(texts)], DOCS)
    rows = pack_documents(docs, VOCABULARY, size=50).collect()
    library = Tokenizer.from_file(VOCABULARY)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [50 * p for p in range(len(own))]
        assert all(r.length == 50 for r in own[:-1])
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 50


def test_an_empty_table_and_repeated_or_missing_ids(spark):
    assert pack_documents(spark.createDataFrame([], DOCS), VOCABULARY).count() == 0
    docs = spark.createDataFrame([(None, "a b", None, None), (1, "a b", None, None), (1, "a b", None, None)], DOCS)
    assert pack_documents(docs, VOCABULARY).count() == 3
