"""Connected components against a plain union-find, long chains and hubs included."""

from __future__ import annotations

import random

from clinlake.operators.components import component_roots


def roots(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            x, y = find(a), find(b)
            parent[max(x, y)] = min(x, y)
    return {x: find(x) for x in parent}


def test_roots_equal_union_find(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1400)]
    hub = [(5000 + i, 4999 + 300) for i in range(300)]
    loose = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    links = chain + hub + loose + [(7, 7), (None, 3), (1001, 1000)]
    rng.shuffle(links)
    got = component_roots(spark.createDataFrame(links, "x long, y long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == roots(links)
    assert component_roots(spark.createDataFrame([], "x long, y long")).count() == 0
