"""Near-duplicate groups against all-pairs comparison. All texts are made up for the test."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from clinlake.llm import near_duplicates as nd


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width):
    sets = [shingles(t, width) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and Fraction(len(a & sets[j]), len(a | sets[j])) >= Fraction(4, 5):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = [[r[0] for r, y in zip(rows, label) if y == x and r[0] is not None] for x in label]
    return [(r[0], len(s), min(m) if m else None) for r, s, m in zip(rows, sets, ids)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    text = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(60)) for _ in range(n)]
    out, i = [], 0
    for size in (120, 40, 12):
        base = text(size)
        for _ in range(60):
            words = list(base)
            for _ in range(rng.randrange(0, size // 8 + 1)):
                words[rng.randrange(size)] = "edit" + str(rng.randrange(9999))
            out.append((i := i + 1, " ".join(words)))
    out += [(1000 + k, " ".join(text(rng.randrange(1, 80)))) for k in range(60)]
    out += [(2000, None), (2001, ""), (2002, " \n"), (2003, "One"), (2004, "one"), (2005, "one two"), (2006, out[0][1].upper())]
    out += [(5, out[70][1]), (2007, "long text " * 20000), (2008, "long text " * 100), (1, out[0][1]), (None, "no id at all"), (None, "no id at all")]
    return out


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_all_pairs(spark, rows, width):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, key int")
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in nd.near_duplicate_groups(docs, width).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows, width), key=repr)


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, rows string")
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = sorted((repr(r.doc_id), repr(r.text)) for r in kept.collect())
    assert len(set(got)) == len(got) and set(got) <= {(repr(i), repr(t)) for i, t in rows}
    empty = [r for r in rows if not shingles(r[1], 5)]
    groups = nd.near_duplicate_groups(docs).where("`group` IS NOT NULL").select("group").distinct().count()
    assert len(got) == groups + len(empty)
    assert nd.drop_near_duplicates(docs.limit(0)).count() == 0


def test_links_to_few_members_of_a_large_group(spark):
    """Each of ten texts is similar enough to just one of 400 near copies that share nearly all keys."""
    rng = random.Random(3)
    core = [f"word{i}" for i in range(100)]
    changed = lambda words, places, name: [f"{name}{i}" if i in places else w for i, w in enumerate(words)]
    copies = [changed(core, {k % 100}, f"copy{k}x") for k in range(400)]
    few = [changed(copies[k], rng.sample([i for i in range(100) if i != k], 11), f"far{k}x") for k in range(10)]
    rows = [(i, " ".join(words)) for i, words in enumerate(copies + few)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in nd.near_duplicate_groups(docs, 1).collect()]
    assert sorted(got) == expected(rows, 1) == [(i, 100, 0) for i in range(410)]


def test_columns_may_have_any_names(spark, rows):
    names = ["_id", "_text_key", "odd", "key", "row", "stays"]
    docs = spark.createDataFrame([(i, t, *[i] * len(names)) for i, t in rows], "doc_id long, text string, " + ", ".join(f"{n} long" for n in names))
    kept = nd.drop_near_duplicates(docs).collect()
    assert len(kept) == nd.drop_near_duplicates(docs.select("doc_id", "text")).count()
    assert all(r[n] == r.doc_id for r in kept for n in names)
