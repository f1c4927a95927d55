"""Importance resampling against a plain count of every feature. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from clinlake.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank string, row string"


def features(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target):
    corpus, wanted = (Counter(b for text in texts for b in features(text)[1]) for texts in ([t for _, t in docs], target))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000))))
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    long_enough = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long_enough[: 5 * len(long_enough) // 100], 1):
        row[4] = rank
    return {tuple(r[:5]) for r in rows}


def texts(seed, n):
    r = random.Random(seed)
    words = ["the", "The", "of", "a", "Ärger", "naïve", "x" * 62, "y" * 63, "z" * 64, "q" * 5000, "été"] + [f"w{i}" for i in range(300)]
    return [r.choice(" .\n").join(r.choice(words[: r.choice((5, 11, 300))]) for _ in range(r.choice((0, 1, 2, 3, 19, 20, 150)))) for _ in range(n)]


def test_matches_plain_count(spark, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK_WORDS", 500)
    docs = list(enumerate(texts(1, 600))) + [(600, None), (601, ""), (602, "!!")]
    target = texts(2, 15) + [None]
    table = spark.createDataFrame([(i, t, "r", "x") for i, t in docs], SCHEMA).repartition(3)
    wanted = spark.createDataFrame([(0, t, "", "") for t in target], SCHEMA)
    found = importance.draw(importance.importance_scores(table, wanted)).select("doc_id", "n_features", "weight", "score", "rank")
    rows = expected(docs, target)
    assert {tuple(r) for r in found.collect()} == rows
    sample = importance.resample(table, wanted)
    assert sample.columns == table.columns and {r["rank"] for r in sample.collect()} == {"r"}
    assert sorted(r.doc_id for r in sample.collect()) == sorted(r[0] for r in rows if r[4])


def test_odd_rows(spark):
    rows = [(None, "a b c " * 10, "", "")] * 30 + [(1, "a b " * 12, "", "")] * 30
    table = spark.createDataFrame(rows, SCHEMA)
    found = importance.draw(importance.importance_scores(table, table.limit(0))).collect()
    assert len(found) == 60 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert importance.resample(table, table).count() == 30
    assert importance.draw(importance.importance_scores(table.limit(0), table)).collect() == []
