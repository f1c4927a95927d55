"""Removal of repeated passages against a plain version. All texts are made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from clinlake.llm import substring_dedup as sd
from clinlake.llm import text as tx


def expected(rows, size):
    last = float("inf")
    first = {}
    split = [(last if i is None else i, (t or "").encode().split()) for i, t in rows]
    for i, w in split:
        for k in range(len(w) - size + 1):
            gram = tuple(w[k : k + size])
            first[gram] = min(first.get(gram, last), i)
    out = []
    for (i, w), (doc_id, _) in zip(split, rows):
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < i for j in range(size)}
        out.append((doc_id, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice("abcdefgh") + str(rng.randrange(90)) for _ in range(n))
    shared = [text(13), text(12), text(60), "Été x " * 20]
    out = [(i, f"{text(rng.randrange(40))}\n{rng.choice(shared)}\t{text(rng.randrange(40))}") for i in range(150, 0, -1)]
    out += [(200 + i, out[i % 5][1]) for i in range(40)] + [(300, "short text"), (301, "short text"), (302, None), (303, ""), (304, None)]
    out += [(7, shared[2]), (7, shared[2]), (None, shared[2]), (None, shared[2] + " more"), (400, "spam " * 30000), (401, "spam " * 14)]
    return out


@pytest.mark.parametrize("sizes", [(1 << 23, 1 << 26), (3000, 2000)])
def test_equals_plain_version(spark, rows, sizes):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, chunk string").repartition(3)
    got = sorted((tuple(r) for r in sd.remove_repeated_passages(docs, 13, *sizes).collect()), key=repr)
    assert got == expected(rows, 13)


def test_empty_table(spark, rows):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string").limit(0)
    assert sd.remove_repeated_passages(docs).count() == 0


def test_values_of_windows_return_to_their_places():
    texts = ["a b c a b c a b", "x", None, "c a b c"]
    chunk = sd._Chunk(pa.table({"id": [5, 6, 7, 2], "text": texts}), 3)
    expected = [tx.window_hashes(tx.hashes_of(tx.spaced_words(t)), 3) for t in texts]
    assert chunk.in_place(chunk.windows).tolist() == [int(h) for hashes in expected for h in hashes]
    assert chunk.in_place(chunk.first).tolist() == [2, 5, 2, 2, 5, 2, 2, 2]
