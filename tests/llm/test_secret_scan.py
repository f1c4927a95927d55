"""Secret scan against a plain version. All credentials and texts are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time

from pyspark.sql import functions as F

from clinlake.llm import secret_scan as ss
from clinlake.llm import text as tx

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def strong(text):
    text = text or ""
    out = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(out)


def weak(text):
    text = text or ""
    login = r"""(?i:user(?:_?name|_?id)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)"""
    out = [(m.start(), 3, m.end(), "login", "identifier") for m in re.finditer(login, text) if len(m[1]) >= 3]
    for m in re.finditer(r"[A-Za-z0-9+/_-]{24,}={0,2}", text):
        if re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]):
            out.append((m.start(), 4, m.end(), "random", "secret"))
    out += [(m.start(), 5, m.end(), "endpoint", "endpoint") for m in re.finditer(r"""https?://[^\s"'<>]+""", text) if len(m[0]) >= 12]
    return out


def linked(text):
    roles = {"assign": "secret", "access": "identifier", "hex": "secret"}
    parts = [(*p, roles[p[3]]) for p in strong(text)] + weak(text)
    needs = ss.COMPLETED_BY
    return sorted(p[:4] for p in weak(text) if any(q[4] in needs[p[4]] and abs(q[0] - p[0]) <= ss.SCOPE for q in parts))


def texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randrange(1, 9)))
    key = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    mixed = "abcXYZ0189+/"
    bits = [
        lambda: f'token = "{key(rng.randrange(5, 12), mixed)}"', lambda: "AKIA" + key(rng.randrange(8, 18), "ABC019"),
        lambda: key(rng.randrange(28, 40), "0123abcdef"), lambda: f"user: {word()}bob", lambda: key(30, mixed),
        lambda: f"https://db.{word()}.example.com/x", lambda: "PassWord:secret:abcdefgh1", lambda: "api_key==xx=yyyyyy\x00\x02🙂",
    ]  # each makes one odd or ordinary part
    out = [" ".join(rng.choice(bits)() if rng.random() < 0.08 else word() for _ in range(rng.randrange(400))) for _ in range(150)]
    return out + [None, "", "\x00", "token=", "AKIA" * 9, "0" * 100_000, "a" * 1_000_000, "user=alice " * 3000, out[3], "x " * 299 + "user=bob\n" + "f" * 32]


def test_spans_equal_plain_version(spark, tmp_path):
    cases = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in cases] + [(3, cases[3][1], "x"), (None, cases[4][1], "x")], "doc_id long, text string, parts string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = ss.document_secrets(spark, str(tmp_path)).collect()
    assert len(rows) == len(cases) + 2
    listed = lambda parts: ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in parts)
    n_linked = 0
    for r in rows:
        text = cases[4 if r.doc_id is None else r.doc_id][1]
        base, more = strong(text), linked(text)
        n_linked += len(more)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(p[1] == k for p in base) for k in range(3))
        assert r.base_sha256 == hashlib.sha256(listed(base).encode()).hexdigest()
        assert r.spans == listed(sorted(base + more))
    assert n_linked > 100
    assert ss.secret_report(docs.limit(0)).count() == 0


def test_time_grows_in_step_with_the_number_of_secrets(spark):
    def seconds(count):
        docs = spark.createDataFrame([(1, "token=abcdefgh1 " * count)], "doc_id long, text string")
        began = time.perf_counter()
        (found,) = ss.secret_report(docs).collect()
        assert [p.start for p in found.strong] == list(range(0, 16 * count, 16))
        return time.perf_counter() - began

    seconds(10)
    assert seconds(100_000) < 30


def test_running_starts_over_many_blocks(spark):
    lengths = [n * 7 % 11 for n in range(1203)]
    df = spark.createDataFrame([(lengths,), ([],), ([5],)], "lengths array<int>")
    found = [r.starts for r in df.select(tx.running_starts(F.col("lengths")).alias("starts")).collect()]
    assert found == [[0, *itertools.accumulate(lengths[:-1])], [], [0]]
