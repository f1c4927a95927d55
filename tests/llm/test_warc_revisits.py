"""Revisit resolution against a plain version. All records are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from clinlake.llm import warc_revisits as wr

SCHEMA = f"record_id long, record_type string, url string, captured_at timestamp, status int, headers {wr.HEADERS}, body string, page string"


def record(i, kind, url, minute, etag=None, status=None, body=None, **more):
    headers = ([("ETag", etag)] if etag else []) + [(k.replace("_", "-"), v) for k, v in more.items()]
    at = None if minute is None else dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
    return (i, kind, url, at, status or (200 if kind == "response" else 304), headers, body, "x")


def test_equals_plain_version(spark):
    rng = random.Random(9)
    rows = []
    for i in range(1500):
        url = "http://hot.example.com/" if i % 3 else f"http://site{rng.randrange(30)}.example.com/"
        kind = "response" if rng.random() < 0.2 else "revisit"
        rows.append(record(i, kind, url, rng.randrange(800), f'"{rng.randrange(2)}"', rng.choice([None] * 9 + [404]), f"body {i}" if kind == "response" else None))
    responses = [r for r in rows if r[1] == "response" and r[4] == 200]
    want = {}
    for r in rows:
        if r[1] == "revisit":
            earlier = max(((x[3], x[0], x) for x in responses if x[2] == r[2] and x[3] < r[3]), default=None)
            want[r[0]] = None if earlier is None or earlier[2][5][0] != r[5][0] else earlier[2][0]
    records = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = wr.resolve_revisits(records).collect()
    assert {r.record_id: r.response_id for r in got} == want and len(got) == len(want)
    assert all(r.body == (None if r.response_id is None else f"body {r.response_id}") for r in got)


def test_headers_urls_and_odd_rows(spark):
    old = record(1, "response", "HTTP://www.Example.com:80?b=2&a=1#top", 0, 'W/"v"', body="page", Content_Type="text/html", Date="old", Server="s")
    rows = [old, old, record(2, "revisit", "https://example.com/?a=1&b=2", 5, '"v"', Content_Type="none", date="new", X="1")]
    rows += [record(3, "revisit", None, 5, '"v"'), record(4, "revisit", "https://example.com/?a=1&b=2", None, '"v"'), record(5, "revisit", "https://example.com/?a=1&b=2", 0, '"v"')]
    rows += [record(6, "revisit", "https://example.com/?a=1&b=2", 9), (7, "revisit", "x", None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    records = spark.createDataFrame(rows, SCHEMA)
    got = {r.record_id: r for r in wr.resolve_revisits(records).collect()}
    assert set(got) == {2, 3, 4, 5, 6, 7}
    assert got[2].body == "page" and [tuple(h) for h in got[2].headers] == [("Content-Type", "text/html"), ("Server", "s"), ("ETag", '"v"'), ("date", "new"), ("X", "1")]
    assert [got[i].outcome for i in (3, 4, 5, 6, 7)] == ["no earlier response"] * 3 + ["validators differ", "no earlier response"]
    assert wr.resolve_revisits(records.limit(0)).count() == 0


def test_revisits_without_an_id(spark):
    rows = [record(i, "response", f"http://site{i}.example.com/", 0, '"v"', body=f"body {i}") for i in (1, 2)]
    rows += [record(None, "revisit", f"http://site{i}.example.com/", 5, '"v"') for i in (1, 2, 3)]
    got = wr.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.url, r.outcome, r.body) for r in got) == [
        ("http://site1.example.com/", "resolved", "body 1"),
        ("http://site2.example.com/", "resolved", "body 2"),
        ("http://site3.example.com/", "no earlier response", None),
    ]


def test_responses_without_an_id(spark):
    rows = [record(None, "response", f"http://site{i}.example.com/", 0, '"v"', body=f"body {i}") for i in (1, 2)]
    rows += [record(i, "revisit", f"http://site{i}.example.com/", 5, '"v"') for i in (1, 2)]
    got = wr.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.record_id, r.outcome, r.response_id, r.body) for r in got) == [(1, "resolved", None, "body 1"), (2, "resolved", None, "body 2")]
