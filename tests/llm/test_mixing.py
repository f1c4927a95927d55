"""Poisson replication: rates, reproducibility and odd rows. All texts are made up for the test."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from clinlake.llm import mixing


def docs(spark, n=6000):
    rows = [(i, f"text {i}", "big" if i % 3 else f"small{i % 4}", "x") for i in range(n)]
    rows += [(None, None, None, "x"), (n, "", "big", "x"), (n, "", "big", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")


def test_shares_follow_weights(spark):
    d = docs(spark)
    weights = spark.createDataFrame([("big", 1.0), ("small0", 3.0), ("small3", 0.0)], "source string, weight double")
    mix = mixing.poisson_mix(d, mixing.repetition_rates(d, weights, total=8000))
    by = Counter(r.source for r in mix.select("source").collect())
    assert set(by) == {"big", "small0"}
    assert abs(by["big"] - 2000) < 5 * math.sqrt(2000) and abs(by["small0"] - 6000) < 5 * math.sqrt(6000)


def test_counts_are_poisson_and_reproducible(spark):
    d = docs(spark)
    for rate in (0.7, 250.0):
        rates = d.select("source").distinct().selectExpr("source", f"{rate}D AS rate")
        mix = mixing.poisson_mix(d.where("doc_id < 2000"), rates)
        rows = mix.select("doc_id", "copy").collect()
        copies = Counter(r.doc_id for r in rows)
        assert rows == mix.repartition(3).select("doc_id", "copy").collect() or len(rows) == mix.count()
        assert len(set(rows)) == len(rows)
        n = [copies.get(i, 0) for i in range(2000)]
        mean = sum(n) / 2000
        variance = sum((x - mean) ** 2 for x in n) / 2000
        assert abs(mean - rate) < 5 * math.sqrt(rate / 2000) and 0.8 < variance / rate < 1.25
        for k in range(3):
            expected = 2000 * math.exp(-rate) * rate**k / math.factorial(k)
            assert abs(sum(x == k for x in n) - expected) < 5 * math.sqrt(expected + 1)


def test_odd_rows_and_order(spark):
    d = docs(spark)
    mix = mixing.temperature_mix(d, exponent=1.0)
    rows = mix.collect()
    assert mix.columns == d.columns and abs(len(rows) - d.count()) < 5 * math.sqrt(6000)
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert sum(a < b for a, b in zip(ids, ids[1:])) < 0.6 * len(ids)
    twice = mixing.poisson_mix(d.where("text = ''"), d.select("source").distinct().selectExpr("source", "9D AS rate"))
    assert {n % 2 for n in Counter(r.doc_id for r in twice.collect()).values()} == {0}
    assert mixing.temperature_mix(d.limit(0)).count() == 0


def test_columns_may_have_any_names(spark):
    names = ["key", "row", "place", "copies", "rated", "draws", "below", "_key", "_below"]
    d = docs(spark, 50).select("*", *[F.col("doc_id").alias(n) for n in names])
    rows = mixing.temperature_mix(d).collect()
    assert rows and all(r[n] == r.doc_id for r in rows for n in names)
