"""Benchmark decontamination against a plain Python version. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from clinlake.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def expected(docs, items, size=10):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            t = words(item)
            n = min(size, len(t))
            grams = {tuple(t[i : i + n]) for i in range(len(t) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if n and tuple(w[i : i + n]) in grams:
                    hit.update(range(i, i + n))
                    found.add(item_id)
        out.append((doc_id, len(w), len(hit), sorted(map(str, found))))
    return out


@pytest.fixture(scope="module")
def case():
    rng = random.Random(5)
    vocabulary = ["alpha", "beta", "Été", "gamma9", "x", "DELTA", "zwölf", "theta"]
    item = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, item(30)), (2, item(10)), (10, item(11)), (3, "Only four words here"), (4, ""), (5, None), (6, "rare-token")]
    docs = [(i, item(rng.randrange(0, 60))) for i in range(40)]
    docs += [(100 + i, f"{item(i)} -- {text.upper() if text and i % 2 else text}!!! {item(7)}") for i, (_, text) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "..."), (203, "RARE TOKEN"), (204, items[0][1][:60]), (None, items[1][1])]
    docs += [(300, items[0][1] + " word" * 30000), (300, items[0][1]), (300, items[0][1])]
    return docs, items


def tables(spark, docs, items):
    d = spark.createDataFrame([(i, t, "kept", -1) for i, t in docs], "doc_id long, text string, text_key string, length int")
    return d, spark.createDataFrame(items, "item_id long, text string")


def test_report_equals_plain_version(spark, case):
    docs, items = case
    d, b = tables(spark, docs, items)
    got = [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in dc.contamination_report(d, b).collect()]
    assert sorted(got, key=repr) == sorted(expected(docs, items), key=repr)
    shuffled = dc.find_passages(d, b, max_broadcast_rows=0).count()
    assert shuffled == dc.find_passages(d, b).count() > 5


def test_removal_keeps_clean_documents_and_columns(spark, case):
    docs, items = case
    d, b = tables(spark, docs, items)
    hits = {(i, t): n for (i, t), (_, _, n, _) in zip(docs, expected(docs, items))}
    kept = dc.drop_contaminated(d, b)
    assert kept.columns == d.columns
    assert sorted((repr((r.doc_id, r.text)) for r in kept.collect())) == sorted(repr(x) for x in docs if not hits[x])
    cut = {r.doc_id: r.text for r in dc.remove_passages(d, b).collect()}
    assert cut[203] == " " and cut[200] is None and cut[202] == "..."
    assert cut[300].split() == ["word"] * 30000 or cut[300].split() == []


def test_empty_tables(spark, case):
    docs, items = case
    d, b = tables(spark, docs, items)
    assert dc.contamination_report(d.limit(0), b).count() == 0
    assert dc.contamination_report(d, b.limit(0)).where("n_hit > 0").count() == 0


def test_query_digests(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, f"x {item}"), (2, "clean")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, item), (12, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in dc.benchmark_contamination(spark, str(tmp_path)).collect()}
    assert rows[1].items_sha256 == hashlib.sha256(b"12,7").hexdigest() and rows[1].n_items == 2 and rows[1].contaminated
    assert rows[2].items_sha256 == hashlib.sha256(b"").hexdigest() and not rows[2].contaminated


def test_columns_may_have_any_names(spark, case):
    docs, items = case
    d, b = tables(spark, docs, items)
    names = ["positions", "row", "text_key", "item_ids"]
    named = d.select("*", *[d["doc_id"].alias(n) for n in names if n not in d.columns])
    cut, plain = dc.remove_passages(named, b), dc.remove_passages(d, b)
    assert cut.columns == named.columns
    assert sorted(map(repr, cut.select(*d.columns).collect())) == sorted(map(repr, plain.collect()))
    assert dc.drop_contaminated(named, b).count() == dc.drop_contaminated(d, b).count()
