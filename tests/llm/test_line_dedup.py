"""Line deduplication against all-pairs edit distances. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from clinlake.llm import line_dedup as ld


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(rows, least):
    order = [(float("inf") if i is None else i, k, t) for k, (i, t) in enumerate(rows)]
    lines = [(i, n, line) for i, _, t in sorted(order, key=lambda r: r[0]) for n, line in enumerate((t or "").split("\n"))]
    gone = {}
    for k, (i, n, line) in enumerate(lines):
        if len(line) >= least and any(one_edit(line, other) for _, _, other in lines[:k]):
            gone.setdefault(i, set()).add(n)
    return {i: [line for n, line in enumerate((t or "").split("\n")) if n not in gone.get(float("inf") if i is None else i, ())] for i, t in rows}


@pytest.mark.parametrize("least", [ld.MIN_CHARS, 0])
def test_equals_all_pairs(spark, least):
    rng = random.Random(6)
    line = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))

    def edit(s):
        i, kind = rng.randrange(len(s) + 1), rng.randrange(3)
        return s[:i] + ("" if kind == 0 else rng.choice("xyz")) + s[i + (kind < 2) :]

    pool = [line(rng.randrange(15, 60)) for _ in range(40)] + ["x" * 30, "ab" * 20, "🙂" * 25, "y" * 19, "y" * 20, "", "}", "a b"]
    make = lambda: rng.choice([lambda s: s, edit, lambda s: edit(edit(s)), lambda s: line(30)])(rng.choice(pool))
    rows = [(i, "\n".join(make() for _ in range(rng.randrange(1, 9)))) for i in range(120, 0, -1)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (None, pool[0] + "\nnew " + line(40)), (203, "long " * 8000), (204, "long " * 8000 + "!")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, line string")
    want = expected(rows, least)
    got = {r.doc_id: r for r in ld.drop_repeated_lines(docs, least).collect()}
    assert len(got) == len(rows) and sum(r.n_dropped for r in got.values()) > 150
    for doc_id, text in rows:
        r = got[doc_id]
        assert (r.kept_text or "").split("\n") == (want[doc_id] or [""]), doc_id
        assert r.n_lines == len((text or "").split("\n"))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "the same line here again\nshort"), (1, "the same line here again\nshort")], "doc_id long, text string")
    assert [r.n_dropped for r in ld.drop_repeated_lines(docs).collect()] == [0, 0]
    assert ld.drop_repeated_lines(docs.limit(0)).count() == 0
