"""Phrase mining against a plain count of every phrase. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clinlake.llm import collocations as co

SCHEMA = "text string, lang string, n long, phrase string"


def expected(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = tuple(re.findall("[^ \t]+", piece))
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(words[i : i + n] for n in range(1, 5) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        kept, longer = [], Counter()
        for phrase, a in f.items():
            if a >= least:
                for n in range(2, len(phrase)):
                    for i in range(len(phrase) - n + 1):
                        longer[phrase[i : i + n]] = max(longer[phrase[i : i + n]], a)
        for phrase, a in f.items():
            if a >= least and len(phrase) > 1 and 100 * longer[phrase] < 80 * a:
                score, k = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


def made_up(seed, n):
    r = random.Random(seed)
    passages = [" ".join(r.choice("abcdefgh") for _ in range(r.randint(5, 80))) for _ in range(8)]
    words = ["New", "york", "city", "né", "\x1c", " x", "a", "b", "of", "the"] + [f"w{i}" for i in range(60)]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "!?"]
    for _ in range(n):
        text = "".join(r.choice(words[: r.choice((4, 10, 70))]) + r.choice(marks) for _ in range(r.choice((0, 1, 2, 3, 30, 200))))
        yield text + r.choice(passages + [""] * 8), r.choice(["en", "en", "de", None, "und"])


@pytest.mark.parametrize("bits, block", [(1 << 26, 6_000_000), (64, 3000)])
def test_matches_plain_count(spark, monkeypatch, bits, block):
    monkeypatch.setattr(co, "BLOCK_BYTES", block)
    rows = list(made_up(3, 900)) + [("same words here. " * 400, "fr")] * 3 + [("x " * 3000, "fr"), (None, "de"), ("", None), (".,", "xx"), ("once", "zz")]
    table = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], SCHEMA).repartition(3)
    found = co.collocations(table, least_count=12, phrases=150, filter_bits=bits).collect()
    assert sorted(tuple(r) for r in found) == expected(rows, 12, 150)


def test_counts_past_64_bits(spark):
    n = 9_000_000_000_000_000_000
    rows = [("en", "a b", 2, n - 1), ("en", "a", 1, n), ("en", "b", 1, n)]
    found = co.scored_phrases(spark.createDataFrame(rows, "lang string, phrase string, length long, n long")).first()
    assert found.score == 2_000_000 * (n - 1) // (2 * n)


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("most", [3, 2**30])
def test_counts_of_hashes_are_summed_whatever_their_size(most):
    keys, counts = np.array([7, 2**40 - 1, 7, 0], np.uint64), np.array([most, 2, most, 1])
    found, total = co._summed_hashes(keys, counts)
    assert dict(zip(found.tolist(), total.tolist())) == {0: 1, 7: 2 * most, 2**40 - 1: 2}
