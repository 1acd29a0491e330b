"""The encoders' shortcuts against the libraries over whole texts."""

import os
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.common import tokenizer_path
from ordermill.llm.encoders import IdCounter, IdEncoder, PieceCounter, read_vocabulary
from ordermill.llm.token_counts import count_tokens

ODD = list("ab Ab.,'s  \n\t▁é É ñ İΣσ😀%%1 2中 ́ \x85\x1cﬁ½|<|") + ["'s", "<|endoftext|>", "<s>", "  ", "\r\n", "ing", "the "]


@pytest.fixture(scope="module")
def texts(sf0001):
    rng = random.Random(5)
    found = duckdb.sql(f"select text from read_parquet('{os.path.join(sf0001, 'documents.parquet')}')").fetchall()
    return ["", " ", "  ", "a ", " a", *(t for t, in found if t), *("".join(rng.choices(ODD, k=rng.randint(0, 25))) for _ in range(5000))]


def test_ids_equal_the_library(texts):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = IdEncoder(read_vocabulary(tokenizer_path(name)))
        ids, counts = encoder.encode(pa.array(texts))
        split = np.split(ids, np.cumsum(counts)[:-1])
        assert [x.tobytes() for x in split] == encoder.whole(texts)


def test_piece_counts_equal_the_library(texts):
    counter = PieceCounter(read_vocabulary(tokenizer_path("piece_bpe_32k.model")))
    assert counter.memory is not None
    assert counter.count(pa.array(texts)).tolist() == counter.whole(texts)


def test_a_full_memory_keeps_counts_right(texts):
    counter = IdCounter(read_vocabulary(tokenizer_path("word_bpe_49k.json")))
    expected = counter.count(pa.array(texts)).tolist()
    counter.encoder.memory.bound = 40
    for _ in range(2):
        assert [counter.count(pa.array([t]))[0] for t in texts[:300]] == expected[:300]


def test_memory_stays_within_its_bound(texts):
    encoder = IdEncoder(read_vocabulary(tokenizer_path("word_bpe_49k.json")), remembered=200)
    for at in range(0, len(texts), 100):
        encoder.encode(pa.array(texts[at : at + 100]))
        assert len(encoder.memory) <= 200


def test_every_row_is_counted(spark):
    docs = spark.createDataFrame([(1, "two words", 9), (1, "two words", 9), (None, None, None), (2, "", 1), (3, "long " * 9000, 1)], "doc_id long, text string, n_tokens long")
    rows = count_tokens(docs, tokenizer_path("piece_bpe_32k.model")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in rows) == [(0, 0, 0), (1, 9, 2), (1, 9, 2), (2, 0, 0), (3, 45000, 9001)]
    assert count_tokens(docs.limit(0), tokenizer_path("word_bpe_49k.json")).count() == 0
