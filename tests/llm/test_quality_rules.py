"""Quality rules: counts against a plain version, constraints, and held-out accuracy."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np

from clinlake.llm import boosting
from clinlake.llm import quality_rules as qr


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(zip(words, words[1:], words[2:]))
    inside = {i + j for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for j in range(3)}
    lines, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in lines
            lines.add(line)
    counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside))
    return counts, len(words) < 50 or 100 * len(inside) > 50 * len(words)


def test_counts_on_odd_texts(spark):
    # Made-up texts with repeats, symbols and unusual white space.
    texts = [None, "", " \n\t", "a b c a b c", "one word here", "x | y\nx | y\n\nx | y\r\nz", "Été " * 40 + "à b", "w " * 70000]
    texts += [" ".join(f"w{i}" for i in range(60)) + "\x0bend\x1cpart ###", "<a>&amp;</a> a b a b a"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x", 1)], "doc_id long, text string, n_words int")
    model = boosting.fit(np.empty((0, len(qr.FEATURES))), np.empty(0), np.zeros(len(qr.FEATURES)))
    for r in qr.quality_report(docs, model).collect():
        counts, failed = expected(texts[r.doc_id] if r.doc_id is not None else "x")
        assert (tuple(r[c] for c in qr.COUNTS), r.base_failed, r.kept) == (counts, failed, not failed), r
    kept = qr.keep_good(docs, model)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [8]
    assert qr.keep_good(docs.limit(0), model).count() == 0


def test_scores_follow_constraints():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(3000, 3))
    labels = (np.sin(3 * rows[:, 0]) + rows[:, 1] + 0.3 * rng.normal(size=3000) > 0).astype(int)
    free = boosting.fit(rows, labels, np.array([0, 0, 0]))
    bound = boosting.fit(rows, labels, np.array([1, 1, 0]))
    assert ((free.score(rows) > 0.5) == labels).mean() > 0.9
    line = np.linspace(-3, 3, 200)
    for other in rng.normal(size=(20, 3)):
        for feature in (0, 1):
            probe = np.tile(other, (200, 1))
            probe[:, feature] = line
            assert (np.diff(bound.score(probe)) >= -1e-12).all()


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = qr.tx.documents(spark, root), qr.stored_labels(spark, root)
    model = qr.fit_quality(docs, labels.where("doc_id % 3 != 0"))
    held = qr.quality_report(docs, model).where("NOT base_failed").join(labels.where("doc_id % 3 = 0"), "doc_id").select("kept", "quality").collect()
    good = [r.kept for r in held if r.quality == 1]
    bad = [not r.kept for r in held if r.quality == 0]
    assert sum(good) / len(good) > 0.97 and sum(bad) / len(bad) > 0.9, (len(good), sum(good), len(bad), sum(bad))
