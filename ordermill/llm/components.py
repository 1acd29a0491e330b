"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import keep, single


def _nearer(links: DataFrame) -> DataFrame:
    """Each link with the least node that its ``node`` reaches in one step, itself included."""
    least = keep(links.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
    return links.join(least.select("node", F.least("node", "least").alias("least")), "node")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected to, for every node of ``links``.

    ``links`` has the columns ``node`` and ``other`` in either direction; repeats, loops and nulls
    are ignored. Two steps alternate until nothing changes: all greater neighbours of a node link to
    the least one, then all lesser neighbours do. Both keep components whole while paths shorten, so
    the number of turns grows with the logarithm of the longest path.
    """
    both = links.where("node != other")
    forest = keep(both.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    seen = None
    while True:
        mark = single(forest.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))))
        if mark == seen:
            break
        seen = mark
        two_way = forest.union(forest.select("other", "node"))
        stars = _nearer(two_way).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        stars = _nearer(keep(stars, "links"))
        inward = stars.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        forest = keep(inward.union(stars.select("node", "least")).distinct(), "links")
    roots = forest.select("other").distinct()
    return forest.select("node", F.col("other").alias("component")).union(roots.select("other", "other"))
