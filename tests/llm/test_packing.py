"""Packing: exact round trip, capacity search against a linear scan, and odd rows. Texts are made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinlake.llm import packing


@given(st.lists(st.integers(1, 37), max_size=80))
@settings(max_examples=200, deadline=None)
def test_best_fit_equals_linear_scan(lengths):
    rows, room = [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in range(len(rows)) if room[r] >= lengths[i]]
        if fits:
            r = min(fits, key=lambda r: room[r])
        else:
            r = len(rows)
            rows.append([])
            room.append(37)
        rows[r].append(i)
        room[r] -= lengths[i]
    got = packing.best_fit_decreasing(np.array(lengths, int), 37)
    assert sorted(i for r in got for i in r) == list(range(len(lengths)))
    assert sorted(sum(lengths[i] for i in r) for r in got) == sorted(37 - x for x in room)


@pytest.fixture(scope="module")
def texts():
    return [(i, f"Document {i} says hello " * (i % 9)) for i in range(60)] + [
        (100, None), (101, ""), (102, "long words " * 9000), (103, "émoji 🙂 and\x00 control"), (None, "no id"), (104, "<|endoftext|>"),
    ]


def test_round_trip(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, ids string").coalesce(2)
    rows = packing.pack_tokens(docs, row_length=128, pool_tokens=5000).collect()
    pieces = defaultdict(dict)
    for row in rows:
        assert len(row["ids"]) == row["n_rows"] * 128 * row["id_bytes"] and row["cu_seqlens"][-1] == row["n_rows"] * 128
        positions = np.frombuffer(row["positions"], "<u4")
        restarts = np.flatnonzero(positions == 0)
        assert restarts.tolist() == row["cu_seqlens"][:-1]
        for doc, at, ids in packing.unpack(row):
            assert at not in pieces[doc]
            pieces[doc][at] = ids
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE), "rb") as file:
        encoding = packing._encoding(file.read())
    for doc, text in texts:
        ids = np.concatenate([pieces[doc][at] for at in sorted(pieces[doc])]).tolist()
        assert ids.pop() == encoding.max_token_value + 1
        assert encoding.decode(ids) == (text or "")
        assert all(len(x) == 128 for x in [pieces[doc][at] for at in sorted(pieces[doc])][:-1])


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same")], "doc_id long, text string").coalesce(1)
    (row,) = packing.pack_tokens(docs, row_length=8).collect()
    assert row["doc_ids"] == [1, 1, None] and row["n_rows"] == 1
    assert packing.pack_tokens(docs.limit(0)).count() == 0


def test_long_tasks_give_small_matrices(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('some words here ', 40) AS text").coalesce(1)
    rows = packing.pack_tokens(docs).collect()
    assert len(rows) > 1 and max(row["n_rows"] * row["row_length"] for row in rows) <= packing.MATRIX_TOKENS
    assert sorted(doc for row in rows for doc, _, _ in packing.unpack(row)) == list(range(3000))
