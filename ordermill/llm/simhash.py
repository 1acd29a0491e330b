"""SimHash near-duplicates: documents whose fingerprints differ in a few bits, found by vantage-point trees.

A fingerprint holds, bit by bit, what most word shingles of a text agree on, so texts that share
most shingles get fingerprints a few bits apart.

Near pairs are found by distance alone. A vantage point splits fingerprints into those within a
radius and those beyond. By the triangle inequality, two fingerprints ``reach`` bits apart differ by
at most ``reach`` in their distance to it, so only those just beyond the radius must be shown to the
inner side as well. A tree of such splits, fitted to a bounded sample, deals all fingerprints over
shards. Each shard goes on splitting its own part, and compares what is left pair by pair. Only as
many links leave a shard as connect its fingerprints, so a dense group does not turn into all its pairs.

Every split shows some fingerprints to both sides, so shards are made as large as memory and running
time allow, and only as many as keep a cluster busy where the corpus is small.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import keep, single
from ordermill.llm.components import components

SAMPLE = 50_000
SHARD_POINTS = 500_000
LEAST_SHARDS = 16
LEAF_POINTS = 512
SHINGLES_PER_STEP = 100_000
VANTAGE_TRIALS = 6


def simhash(text: bytes | None, width: int, seed: int) -> int:
    """The 64-bit fingerprint of a text's shingles of ``width`` words; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes).tolist()
    ends = ends.tolist()
    last = max(1, len(words) - width + 1)
    spans = zip(starts[:last], ends[width - 1 :] or ends[-1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, SHINGLES_PER_STEP):
        part = hashes[at : at + SHINGLES_PER_STEP].astype(">u8")
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def document_fingerprints(docs: DataFrame, width: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), width, seed) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return source.mapInArrow(scan, "doc_id long, fingerprint long")


def distances(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def split_point(points: np.ndarray, reach: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """The trial vantage and radius whose larger side is least; None where no split helps."""
    best, found = 0.95 * len(points), None
    for vantage in rng.choice(points, VANTAGE_TRIALS):
        within = np.cumsum(np.bincount(distances(points, vantage), minlength=65 + reach))
        within[65:] = len(points)
        larger = np.maximum(within[reach : 65 + reach], len(points) - within[:65])
        radius = int(larger.argmin())
        if larger[radius] < best:
            best, found = larger[radius], (vantage, radius)
    return found


def grow(points: np.ndarray, leaf: float, reach: int, rng: np.random.Generator, leaves: list[int]) -> tuple:
    """A tree of (vantage, radius, inner, outer), with numbered leaves."""
    split = split_point(points, reach, rng) if len(points) > leaf else None
    if split is None:
        leaves.append(len(points))
        return (len(leaves) - 1,)
    away = distances(points, split[0])
    return (*split, grow(points[away <= split[1] + reach], leaf, reach, rng, leaves), grow(points[away > split[1]], leaf, reach, rng, leaves))


def route(tree: tuple, points: np.ndarray, rows: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the rows it must see."""
    if len(tree) == 1:
        yield tree[0], rows
    elif len(rows):
        vantage, radius, inner, outer = tree
        away = distances(points[rows], vantage)
        yield from route(inner, points, rows[away <= radius + reach], reach)
        yield from route(outer, points, rows[away > radius], reach)


def spanning_links(points: np.ndarray, rows: np.ndarray, reach: int) -> np.ndarray:
    """Near pairs among ``rows`` that connect all that near pairs connect: fewer than one per row."""
    found, reached = [np.empty((0, 2), np.int64)], []
    while len(rows):
        if not reached:
            reached, rows = [rows[0]], rows[1:]
        row = reached.pop()
        near = distances(points[rows], points[row]) <= reach
        if near.any():
            found.append(np.column_stack((rows[near], np.full(np.count_nonzero(near), row))))
            reached += rows[near].tolist()
            rows = rows[~near]
    return np.concatenate(found)


def near_links(points: np.ndarray, reach: int) -> np.ndarray:
    """Pairs of rows that connect all distinct ``points`` within ``reach`` bits, without listing every pair."""
    rng, found, stack = np.random.default_rng(0), [np.empty((0, 2), np.int64)], [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        split = split_point(points[rows], reach, rng) if len(rows) > LEAF_POINTS else None
        if split:
            away = distances(points[rows], split[0])
            stack += [rows[away <= split[1] + reach], rows[away > split[1]]]
            continue
        if len(rows) <= LEAF_POINTS:
            own = points[rows]
            rows = rows[(np.bitwise_count(own[:, None] ^ own[None, :]) <= reach).sum(axis=1) > 1]
        found.append(spanning_links(points, rows, reach))
    return np.concatenate(found)


def link_near(points: DataFrame, reach: int) -> DataFrame:
    """Links (``node``, ``other``) that connect all distinct fingerprints at most ``reach`` bits apart.

    ``points`` has one row per fingerprint: ``node`` and ``fingerprint``. The tree is fitted to at
    most about SAMPLE fingerprints, and every fingerprint is dealt by it.
    """
    count = points.count()
    in_sample = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(1_000_000 * min(1, SAMPLE / max(count, 1)))
    sample = np.array([r.fingerprint for r in points.where(in_sample).select("fingerprint").collect()], np.int64).view(np.uint64)
    leaves: list[int] = []
    shard_points = min(SHARD_POINTS, max(LEAF_POINTS, count / LEAST_SHARDS))
    tree = grow(sample, max(1, shard_points * len(sample) / max(count, 1)), reach, np.random.default_rng(0), leaves)

    @F.pandas_udf("array<int>")
    def shards(prints: pd.Series) -> pd.Series:
        values = prints.to_numpy(np.int64).view(np.uint64)
        seen: list[list[int]] = [[] for _ in range(len(values))]
        for leaf, rows in route(tree, values, np.arange(len(values)), reach):
            for row in rows:
                seen[row].append(leaf)
        return pd.Series(seen)

    def links(shard: pd.DataFrame) -> pd.DataFrame:
        pairs = near_links(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), reach)
        nodes = shard["node"].to_numpy(np.int64)
        return pd.DataFrame({"node": nodes[pairs[:, 0]], "other": nodes[pairs[:, 1]]})

    dealt = points.select("node", "fingerprint", F.explode(shards("fingerprint")).alias("shard"))
    return dealt.groupBy("shard").applyInPandas(links, "node long, other long")


def near_duplicate_groups(docs: DataFrame, width: int = 3, reach: int = 3, seed: int = 42) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates.

    One row per row of ``docs`` (columns ``doc_id`` and ``text``; others are ignored): doc_id,
    fingerprint (signed 64 bits) and component_id, the least doc_id that links of at most ``reach``
    differing bits lead to, the document's own included. Texts are lower-cased (A-Z) and split at
    ASCII white space; a text with fewer than ``width`` words is one shingle. Null and empty texts
    have fingerprint 0 and link like any other. Documents with equal fingerprints enter the search
    once. A fingerprint that only rows without an id have keeps a null component.
    """
    prints = keep(document_fingerprints(docs, width, seed), "simhash")
    points = keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-simhash")
    links = keep(link_near(points.where("node is not null"), reach).distinct(), "simhash-links")
    linked = components(links)
    groups = points.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(keep(groups, "simhash-groups"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, width: int = 3, reach: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` without the documents whose group has one with a lesser doc_id; all columns stay.

    Documents without an id are kept.
    """
    copies = near_duplicate_groups(docs, width, reach, seed).where("doc_id != component_id")
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
