"""Collision-counting vector search against all inner products. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from clinlake.llm import vector_search as vs

SCHEMA = "vec_id long, embedding array<double>, block int"


def exact(rows, queries, k=20):
    found = {}
    for query_id, query in queries:
        scored = sorted((-float(np.dot(query, v)), i) for i, v in rows if i != query_id)
        found[query_id] = [(i, -s) for s, i in scored[:k]]
    return found


def search(spark, rows, queries, k=20):
    table, asked = (spark.createDataFrame([(i, [float(x) for x in v], 1) for i, v in t], SCHEMA) for t in (rows, queries))
    result = {}
    for r in sorted(vs.nearest_vectors(table, asked, k).collect(), key=lambda r: (r.query_id, r["rank"])):
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(result[r.query_id])
    return result


@pytest.mark.parametrize("kind", ["unrelated", "clustered", "lengths", "few coordinates", "many coordinates"])
def test_recall_against_all_products(spark, kind, monkeypatch):
    random = np.random.default_rng(5)
    size = {"few coordinates": 2, "many coordinates": 200}.get(kind, 48)
    vectors = random.standard_normal((3000, size))
    if kind == "clustered":
        vectors = random.standard_normal((30, size))[random.integers(0, 30, 3000)] + vectors * 0.1
    if kind == "lengths":
        vectors *= random.lognormal(0, 1, (3000, 1))
    monkeypatch.setattr(vs, "BLOCK_VALUES", 1000 * size)
    monkeypatch.setattr(vs, "QUERY_ROWS", 40)
    rows = list(enumerate(vectors))
    found, true = search(spark, rows, rows[::50]), exact(rows, rows[::50])
    assert found.keys() == true.keys() and all(len(v) == 20 for v in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true)
    assert hits >= 0.98 * 20 * len(true)
    assert all(s == pytest.approx(vectors[q] @ vectors[i], rel=1e-12, abs=1e-12) for q in found for i, s in found[q])


def test_equal_vectors_and_few_candidates(spark):
    rows = [(i, [1.0, 2.0]) for i in range(70, 0, -1)] + [(100, [-1.0, 0.0])]
    assert [i for i, _ in search(spark, rows, rows[-2:-1], 5)[1]] == [2, 3, 4, 5, 6]
    assert search(spark, rows[:3], rows[:1])[70] == [(68, 5.0), (69, 5.0)]
    assert search(spark, rows[:1], rows[:1]) == {}


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [nan, 1.0]), (7, [inf, 1.0]), (None, [1.0, 1.0]), (8, []), (9, [1.0]), (10, [1e200, 0.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA)
    found = {(r.query_id, r.vec_id, r.score) for r in vs.nearest_vectors(table, table).collect()}
    assert found == {(1, 2, 0.5), (2, 1, 0.5), (1, 10, 1e200), (2, 10, 5e199), (10, 1, 1e200), (10, 2, 5e199)}
    assert vs.nearest_vectors(table.limit(0), table.limit(0)).collect() == []
