"""Token counts of whole texts, for budgets and length limits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.encoders import IdCounter, PieceCounter, read_vocabulary

BATCH_BYTES = 16_000_000

COUNTED = "doc_id long, n_bytes long, n_tokens long"


def batches_of_bytes(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer text is a range of its own."""
    first, held = 0, 0
    for row, size in enumerate(sizes.to_pylist()):
        if held and held + size > limit:
            yield first, row - first
            first, held = row, 0
        held += size
    if first < batch.num_rows:
        yield first, batch.num_rows - first


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Bytes and tokens of every document's text, as the vocabulary's own library counts them.

    ``vocabulary_path`` names a ``tokenizers`` file (.json) or a ``sentencepiece`` model. No begin,
    end or other special token is added and nothing is truncated. Reads ``doc_id`` and ``text`` and
    ignores other columns; a null text counts as empty, and every input row gives one row.

    Only lengths leave the Python workers. Texts are encoded in batches of about equal bytes, and
    a text is cut only where no token can reach across.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    counter_type = IdCounter if vocabulary_path.endswith(".json") else PieceCounter

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_type(vocabulary)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            sizes = pc.binary_length(texts).cast(pa.int64())
            for at, rows in batches_of_bytes(batch, sizes, BATCH_BYTES):
                tokens = pa.array(counter.count(texts.slice(at, rows)), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, rows), sizes.slice(at, rows), tokens], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, COUNTED)
