"""How document filters work together: what each removes first, again, or alone, in every order.

Documents are counted by the set of filters they fail, which gives at most 2^n cells per part of the
corpus, however large it is. A walk in Gray-code order then switches one filter on or off at a time.
Each cell knows how many of its failed filters are on, so a step only touches the cells that start or
cease to be removed, and the documents left are known for every set of filters. What a filter removes
at its place in an order is the difference between two such sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import keep

MOST_FILTERS = 7


def survivors(cells: np.ndarray) -> np.ndarray:
    """Documents left for every set of filters. The last axis of ``cells`` is the set of failed filters."""
    sets = cells.shape[-1]
    left = np.empty_like(cells)
    failing = np.zeros(sets, int)  # per cell, how many of its failed filters are on
    running, on = cells.sum(axis=-1), 0
    left[..., 0] = running
    for step in range(1, sets):
        toggled = step & -step
        on ^= toggled
        own = np.flatnonzero(np.arange(sets) & toggled)
        if on & toggled:
            running = running - cells[..., own[failing[own] == 0]].sum(axis=-1)
            failing[own] += 1
        else:
            failing[own] -= 1
            running = running + cells[..., own[failing[own] == 0]].sum(axis=-1)
        left[..., on] = running
    return left


def steps(filters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each order of filters and each place in it: the filter, and the sets before and after it."""
    orders = np.array(list(permutations(range(filters))))
    after = np.cumsum(1 << orders, axis=1)
    return orders.ravel(), (after - (1 << orders)).ravel(), after.ravel()


def failure_cells(marked: DataFrame, filters: int, measures: list[str]) -> DataFrame:
    """Per ``part``, the non-empty ``cells``: the set of failed filters, documents, and each measure's count.

    The last filter fails every document whose text (``digest``) an earlier one has. Copies fail the
    same other filters, so all documents are counted as copies and the first of each text is counted
    back; no text's copies have to meet.
    """
    copy = 1 << (filters - 1)
    counts = [F.lit(1).cast("long").alias("documents"), *[F.col(m).cast("long").alias(m) for m in measures]]
    every = marked.select("part", (F.col("failed") + copy).alias("failed"), *counts)
    first = marked.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed", *measures)).alias("first")).select("first.*")
    back = first.select("part", (F.col("failed") + copy).alias("failed"), *[(-c).alias(n) for c, n in zip(counts, ["documents", *measures])])
    cells = every.union(back).union(first.select("part", "failed", *counts))
    cells = cells.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ["documents", *measures]])
    return cells.groupBy("part").agg(F.collect_list(F.struct("failed", F.array("documents", *measures).alias("counts"))).alias("cells"))


def audit_filters(docs: DataFrame, filters: dict[str, Column], copies: str, part: Column, labels: DataFrame) -> DataFrame:
    """What each filter removes at each place of every order in which the filters can run.

    ``docs`` has ``doc_id`` and ``text``, and whatever columns ``filters`` (name to failure condition)
    and ``part`` use. ``copies`` names one more filter: it fails a text that a document with a lesser
    doc_id has too, anywhere in ``docs`` and whether or not that one was removed. ``labels`` has
    ``doc_id`` and boolean columns for kinds of documents to be watched.

    One row per part, order and step, also where nothing is removed: ``part``, ``filter_order`` (the
    names joined), ``step`` (from 1), ``kept`` after the step, ``removed`` by it, ``redundant`` (fails
    the filter, removed earlier), ``unique_fails`` (fails this filter only), ``<kind>_lost`` per label
    column, and ``shapley``: what the filter removes, summed over all orders. A null text counts as
    empty, a null condition as passed, a null part as the empty string, and a document without labels
    as none of the kinds. Of rows that repeat doc_id and text, all but one are copies. An empty table
    gives an empty result.
    """
    names = [*filters, copies]
    if len(names) > MOST_FILTERS:
        raise ValueError(f"{len(names)} filters run in {factorial(len(names))} orders; at most {MOST_FILTERS} are audited")
    kinds = [c for c in labels.columns if c != "doc_id"]
    failed = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(filters.values())), F.lit(0))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        failed.alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    known = labels.groupBy("doc_id").agg(*[F.coalesce(F.bool_or(k), F.lit(False)).alias(k) for k in kinds])
    marked = marked.join(known, "doc_id", "left").withColumns({k: F.coalesce(k, F.lit(False)) for k in kinds})
    cells = failure_cells(keep(marked, "failed-filters"), len(names), kinds)

    which, before, after = steps(len(names))
    orders = ["".join(names[f] for f in order) for order in permutations(range(len(names)))]
    measures = ["kept", "removed", "redundant", "unique_fails", *[f"{k}_lost" for k in kinds], "shapley"]
    columns = ["part", "filter_order", "step", *measures]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_on = (1 << len(names)) - 1
        for batch in batches:
            for part_name, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counted = np.zeros((1 + len(kinds), all_on + 1), np.int64)
                for cell in found:
                    counted[:, cell["failed"]] = cell["counts"]
                left = survivors(counted)
                lost = left[:, before] - left[:, after]
                alone = np.array([left[0, all_on ^ (1 << f)] - left[0, all_on] for f in range(len(names))])
                failing = np.array([left[0, 0] - left[0, 1 << f] for f in range(len(names))])
                share = np.bincount(which, lost[0], len(names)).astype(np.int64)
                values = [left[0, after], lost[0], failing[which] - lost[0], alone[which], *lost[1:], share[which]]
                heads = [[part_name] * len(which), np.repeat(orders, len(names)), np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders))]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in [*heads, *values]], names=columns)

    return cells.mapInArrow(walk, f"part string, filter_order string, step int, {', '.join(f'{m} long' for m in measures)}")
