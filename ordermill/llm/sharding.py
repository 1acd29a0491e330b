"""Sharding on a consistent-hash ring whose shards never take more than their part.

Every shard stands at many places of a ring, and a key belongs to the next place clockwise. A shard
takes rows only up to its capacity; rows beyond it go on clockwise to the next shard with room. So
sizes are balanced whatever the keys, and most rows stay where they are when shards are added.

Only counts decide who overflows: rows per stretch of the ring, a table whose size follows the number
of shards, reach the driver. Each row then finds its shard and slot from its rank in its stretch.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.common import single

PLACES_PER_SHARD = 64
ROWS_PER_CELL = 50_000


def ring(shards: int, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in clockwise order, and the shard at each."""
    at = np.array([xxhash.xxh64_intdigest(f"{s}/{p}") for s in range(shards) for p in range(places)], np.uint64)
    order = np.argsort(at, kind="stable")
    return at[order], np.repeat(np.arange(shards), places)[order]


def fill(counts: list[int], owners: list[int], capacity: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Which ranks of each stretch go to which shard: stretch, first rank, past rank, shard, first slot.

    Every stretch first fills its own shard, in ring order. What is left goes on clockwise.
    """
    taken = [0] * len(capacity)
    done = [0] * len(counts)
    following = list(range(1, len(owners))) + [0]

    def take(stretch: int, shard: int) -> tuple[int, int, int, int, int] | None:
        n = min(counts[stretch] - done[stretch], capacity[shard] - taken[shard])
        if n:
            done[stretch] += n
            taken[shard] += n
            return stretch, done[stretch] - n, done[stretch], shard, taken[shard] - n

    def with_room(place: int) -> int:
        path = []
        while taken[owners[place]] >= capacity[owners[place]]:
            path.append(place)
            place = following[place]
        for p in path:
            following[p] = place
        return place

    yield from filter(None, (take(stretch, owners[stretch]) for stretch in range(len(counts))))
    for stretch in range(len(counts)):
        while done[stretch] < counts[stretch]:
            yield take(stretch, owners[with_room(stretch)])


def shard_rows(docs: DataFrame, shards: int, key: str = "doc_id", places: int = PLACES_PER_SHARD) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Shards hold equally many rows, or one more. All columns stay; columns named ``shard`` or ``slot``
    are replaced. Rows with a null key share one place on the ring, as do rows that repeat a key;
    they spread over shards like any overflow. The same rows always give the same result, up to
    the order of rows that are equal in ``key``.
    """
    at, owners = ring(shards, places)

    @F.pandas_udf("int")
    def stretch_of(positions: pd.Series) -> pd.Series:
        found = np.searchsorted(at, positions.to_numpy(np.int64).view(np.uint64))
        return pd.Series((found % len(at)).astype(np.int32))

    rows = single(docs.agg(F.count("*")))[0]
    cells = 1 + rows // (len(at) * ROWS_PER_CELL)
    placed = docs.drop("shard", "slot").withColumns(
        {"_stretch": stretch_of(F.xxhash64(key)), "_cell": F.pmod(F.xxhash64(key, F.lit(1)), F.lit(cells)).cast("int")}
    )
    counts = np.zeros((len(at), cells), np.int64)
    for row in placed.groupBy("_stretch", "_cell").count().collect():
        counts[row._stretch, row._cell] = row["count"]
    capacity = [rows // shards + (s < rows % shards) for s in range(shards)]
    before = np.cumsum(counts, axis=1) - counts
    parts: dict[int, list[tuple[int, int, int]]] = {}
    for stretch, first, _, shard, slot in fill(counts.sum(axis=1).tolist(), owners.tolist(), capacity):
        parts.setdefault(stretch, []).append((first, shard, slot))

    @F.pandas_udf("struct<shard:int,slot:long>")
    def locate(stretch: pd.Series, cell: pd.Series, rank: pd.Series) -> pd.DataFrame:
        s = stretch.to_numpy()
        ranks = rank.to_numpy() - 1 + before[s, cell.to_numpy()]
        shard, slot = np.zeros(len(s), np.int32), np.zeros(len(s), np.int64)
        for one in np.unique(s):
            own = np.flatnonzero(s == one)
            first, to, start = np.array(parts[one]).T
            i = np.searchsorted(first, ranks[own], side="right") - 1
            shard[own], slot[own] = to[i], start[i] + ranks[own] - first[i]
        return pd.DataFrame({"shard": shard, "slot": slot})

    order = Window.partitionBy("_stretch", "_cell").orderBy(F.xxhash64(key), key)
    ranked = placed.withColumn("_rank", F.row_number().over(order))
    found = ranked.withColumn("_place", locate("_stretch", "_cell", "_rank"))
    return found.select(*[c for c in docs.columns if c not in ("shard", "slot")], "_place.shard", "_place.slot")
