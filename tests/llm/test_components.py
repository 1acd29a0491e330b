"""Connected components against a plain walk over the graph."""

import random

from ordermill.llm.components import components


def test_components_of_paths_stars_and_random_links(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)]
    group = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    loops = {a for a, b in links if a == b} - {n for a, b in links if a != b for n in (a, b)}
    rows = components(spark.createDataFrame([*links, (None, 3), (7, 7)], "node long, other long")).collect()
    assert {r.node: r.component for r in rows} == {n: g for n, g in group.items() if n not in loops}
    assert len(rows) == len({r.node for r in rows})
    assert components(spark.createDataFrame([], "node long, other long")).count() == 0
