"""Near-duplicate groups against fingerprints made bit by bit and all pairs compared."""

import random

import numpy as np
import xxhash

from ordermill.llm import simhash as s


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points, reach):
    group = list(range(len(points)))
    for i, a in enumerate(points):
        for j in range(i):
            if (a ^ points[j]).bit_count() <= reach and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "one two", "ONE two", "É a b", "\x1c a"]
    for _ in range(40):
        words = [f"w{rng.randint(0, 500)}" for _ in range(rng.randint(3, 200))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "changed"
            texts.append("\t".join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = [plain_fingerprint(t) for t in texts]
    rows = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in s.near_duplicate_groups(docs).collect()}
    groups = plain_groups(prints, 3)
    assert len(set(groups)) < len(set(prints))
    assert rows == {i: (p, g) for i, (p, g) in enumerate(zip(prints, groups))}
    kept = s.one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(groups)


def near_points(count):
    rng = np.random.default_rng(1)
    points = rng.integers(0, 2**63, count, np.uint64)
    for _ in range(3):
        points = np.concatenate((points, points[: count // 4] ^ (np.uint64(1) << rng.integers(0, 64, count // 4, np.uint64))))
    return np.unique(points)


def groups_of(count, links):
    group = np.arange(count)
    for _ in range(count):
        least = group.copy()
        for a, b in (links.T, links.T[::-1]):
            np.minimum.at(least, a, group[b])
        if (least == group).all():
            return group.tolist()
        group = least


def check_links(points, found):
    """Every link is a near pair, and the links join exactly what all near pairs join."""
    near = np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 3)
    assert (np.bitwise_count(points[found[:, 0]] ^ points[found[:, 1]]) <= 3).all()
    groups = groups_of(len(points), near)
    assert len(set(groups)) < len(points)
    assert groups_of(len(points), found) == groups


def test_tree_search_connects_what_all_near_pairs_connect():
    points = near_points(3000)
    check_links(points, s.near_links(points, 3))


def test_a_dense_group_gives_fewer_links_than_fingerprints():
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    points = np.unique(bits[:, None] ^ bits[None, :])
    assert len(points) > s.LEAF_POINTS
    found = s.near_links(points, 3)
    check_links(points, found)
    assert len(found) < 10 * len(points) < len(points) ** 2 / 20


def test_shards_of_the_tree_meet_every_near_pair(spark, monkeypatch):
    monkeypatch.setattr(s, "SHARD_POINTS", 300)
    monkeypatch.setattr(s, "SAMPLE", 1000)
    points = near_points(1500)
    frame = spark.createDataFrame(list(enumerate(points.view(np.int64).tolist())), "node long, fingerprint long")
    check_links(points, np.array([tuple(r) for r in s.link_near(frame, 3).collect()]))


def test_empty_tables_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (5, "a"), (5, "a"), (6, "b c d e")], "doc_id long, text string")
    assert s.near_duplicate_groups(docs.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.component_id) for r in s.near_duplicate_groups(docs).collect()) == [(0, 5), (5, 5), (5, 5), (6, 6)]
    assert s.one_per_group(docs).count() == 4
