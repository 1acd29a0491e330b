"""Best-fit packing: documents as pieces of token ids, laid into training sequences of one length.

Every document becomes its token ids and an end mark. Documents longer than a sequence are cut,
all others stay whole. Pieces are then laid longest first, each into the open sequence with the
least room that still holds it. A segment tree over the room left finds that sequence in
logarithmic time.

Pieces are dealt over partitions by their own key, so copies and long documents spread evenly.
A task packs its partition in windows of bounded size; each window leaves at most a few sequences
partly filled, out of thousands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.encoders import REMEMBERED_WORDS, read_vocabulary, shared_id_encoder

TEXTS_PER_STEP = 500
BYTES_PER_STEP = 8_000_000
WINDOW_TOKENS = 16_000_000
WINDOW_PIECES = 500_000

PIECES = "doc_id long, piece int, start long, length long, token_ids binary"
PLACED = f"{PIECES}, sequence_id long, offset long"


class OpenSequences:
    """Open sequences by the room they have left, under a segment tree that knows which rooms occur."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.tree = [False] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        node = self.leaves + room
        while node and not self.tree[node]:
            self.tree[node] = True
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``length``, and that room."""
        tree, node = self.tree, self.leaves + length
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            tree[node] = False
            node >>= 1
            while node and not (tree[2 * node] or tree[2 * node + 1]):
                tree[node] = False
                node >>= 1
        return sequence, room


def place(lengths: list[int], size: int) -> tuple[list[int], list[int], int]:
    """Best fit for lengths in falling order: each one's sequence and offset, and the number of sequences."""
    opened = OpenSequences(size)
    sequences, offsets, count = [], [], 0
    for length in lengths:
        sequence, room = opened.take(length) or (count, size)
        count += sequence == count
        sequences.append(sequence)
        offsets.append(size - room)
        if room > length:
            opened.put(sequence, room - length)
    return sequences, offsets, count


def token_pieces(docs: DataFrame, vocabulary_path: str, size: int, end_id: int, remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Every document's ids and end mark, cut into pieces of at most ``size``; a null text is empty.

    ``token_ids`` holds little-endian unsigned 32-bit integers. ``start`` counts the document's ids
    before the piece.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_id_encoder(vocabulary, remembered)
        for batch in batches:
            # the more texts a step has, the fewer words are looked up twice
            step = max(1, BYTES_PER_STEP * batch.num_rows // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, step):
                rows = batch.slice(at, step)
                ids, counts = encoder.encode(pc.fill_null(rows.column(1), ""))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                pieces = -(-counts // size)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(size, counts[row] - piece * size)
                offsets = np.concatenate(([0], np.cumsum(length) * 4)).astype(np.int32)
                content = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
                columns = [rows.column(0).take(pa.array(row)), piece.astype(np.int32), piece * size, length, content]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Lay pieces into sequences of ``size`` tokens; adds ``sequence_id`` and ``offset``."""

    def laid(tables: list[pa.RecordBatch], first: int) -> tuple[Iterator[pa.RecordBatch], int]:
        table = pa.Table.from_batches(tables).combine_chunks()
        order = pc.sort_indices(table, [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequences, offsets, count = place(table["length"].take(order).to_pylist(), size)
        by_row = np.empty((2, len(order)), np.int64)
        by_row[:, order.to_numpy()] = np.array([sequences, offsets], np.int64).reshape(2, -1)
        table = table.append_column("sequence_id", pa.array(by_row[0] + first)).append_column("offset", pa.array(by_row[1]))
        return table.to_batches(max_chunksize=TEXTS_PER_STEP), first + count

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, tokens = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            held.append(batch)
            tokens += pc.sum(batch.column("length")).as_py() or 0
            if tokens >= WINDOW_TOKENS or sum(b.num_rows for b in held) >= WINDOW_PIECES:
                out, first = laid(held, first)
                yield from out
                held, tokens = [], 0
        if held:
            yield from laid(held, first)[0]

    return pieces.repartition("doc_id", "piece").mapInArrow(pack, PLACED)


def pack_documents(
    docs: DataFrame, vocabulary_path: str, size: int = 2048, end_id: int = 0, remembered: int = REMEMBERED_WORDS
) -> DataFrame:
    """All documents as pieces of token ids with their place in a training sequence.

    Reads the columns ``doc_id`` and ``text`` of ``docs`` and ignores others. One row per piece:
    doc_id, piece (from 0), start, length, token_ids, sequence_id (any numbers, one per sequence)
    and offset, gapless from 0 within a sequence. A null or empty text is one piece that holds the
    end mark alone. Rows with a repeated or null doc_id are packed like any other. An empty table
    gives an empty result. ``remembered`` bounds the encoded words that each Python worker keeps:
    fewer take less memory and more time, and give the same ids.
    """
    return pack_pieces(token_pieces(docs, vocabulary_path, size, end_id, remembered), size)
