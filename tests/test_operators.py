"""Operators on small rows built here, checked against brute force, including odd rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from clinlake.functions import (
    age_band,
    age_years,
    normalize_header,
    parse_iso_date_strict,
    parse_iso_instant,
    parse_partial_date,
    parse_service_date,
    parse_spend,
    period_end,
    repair_facility_id,
)
from clinlake.functions.names import parse_json_names, primary_name
from clinlake.operators.dedup import latest_per_key
from clinlake.operators.quality import run_rule, schema_issues
from clinlake.operators.ranking import exact_percentiles, global_row_number


@pytest.mark.parametrize("rows_per_range", [7, 1_000_000])
def test_global_row_number_is_consecutive_in_key_order(spark, rows_per_range):
    rng = random.Random(1)
    keys = [f"k{rng.randrange(10_000):05d}" for _ in range(300)] + [None]
    keys = list(dict.fromkeys(keys))
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(5)
    got = global_row_number(df, ["k"], "seq", rows_per_range=rows_per_range).collect()
    expected = sorted(keys, key=lambda k: (k is None, k or ""))
    assert [r["seq"] for r in sorted(got, key=lambda r: r["seq"])] == list(range(1, len(keys) + 1))
    assert [r["k"] for r in sorted(got, key=lambda r: r["seq"])] == expected


@pytest.mark.parametrize("rows_per_range", [5, 1_000_000])
def test_exact_percentiles_match_brute_force(spark, rows_per_range):
    rng = random.Random(2)
    rows = []
    for g in ["a", "b", None, "hot"]:
        n = 400 if g == "hot" else rng.randrange(1, 30)
        rows += [(g, float(rng.randrange(50))) for _ in range(n)]
    rows += [("a", None), ("lonely", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["p_0"], r["p_1"]) for r in exact_percentiles(df, ["g"], "v", [0.5, 0.9], rows_per_range=rows_per_range).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        n = len(vals)
        pos = (n - 1) * 0.9
        lo, hi = int(pos), min(int(pos) + 1, n - 1)
        p90 = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
        assert got[g][0] == n
        assert got[g][1] == pytest.approx(statistics.median(vals))
        assert got[g][2] == pytest.approx(p90)


def test_latest_per_key_keeps_one_row_per_key_with_null_group(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "f1", "f2", None]), rng.choice([None, *range(4)]), i) for i in range(200)]
    df = spark.createDataFrame(rows, "facility string, stamp int, line int").repartition(6)
    out = latest_per_key(df, ["facility"], [F.col("stamp").desc_nulls_last(), F.col("line").desc()])
    # The greatest stamp wins, a missing one loses to any other, and the line breaks ties.
    expected = {k: max((-1 if s is None else s, i) for f, s, i in rows if f == k)[1] for k, _, _ in rows}
    assert out.columns == df.columns and {r["facility"]: r["line"] for r in out.collect()} == expected


def test_headers_clean_as_documented():
    raw = ["Percent of Spndg (Hospital)", "PERIOD", "claim-type (code)", "Zip  Code", "état-civil", "already_clean"]
    assert [normalize_header(h) for h in raw] == [
        "percent_of_spndg_hospital", "period", "claim_type_code", "zip__code", "état_civil", "already_clean"]


def test_date_and_spend_parsers(spark):
    d = dt.date
    cases = {
        "02/29/2024": d(2024, 2, 29), "02/29/2023": None, "2/9/2024": d(2024, 2, 9), "2/9/24": None,
        "  2024-12-31 ": d(2024, 12, 31), "2024-12-31 x": None, "13/01/2024": None, "": None, None: None,
    }
    rows = [(text,) for text in cases]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_service_date("s")).collect()]
    assert got == list(cases.values())

    rows = [("2019-03",), ("March 2019",), ("march 2019",), ("Mar 2019",), ("2019",), ("TBD",), ("3/15/2019",),
            (" 2019-3-5 ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_partial_date("s")).collect()]
    assert got == [d(2019, 3, 1), d(2019, 3, 1), d(2019, 3, 1), None, None, None, None, d(2019, 3, 5)]

    rows = [("10.5",), (None,), ("",), ("n/a",), ("1,234",), (" 7 ",), ("NaN",), ("-5",), ("1d",), ("Infinity",), ("1e3",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_spend("s")).collect()]
    assert got[:6] == [10.5, -1.0, -1.0, -1.0, -1.0, 7.0]
    assert got[6] != got[6]
    assert got[7:] == [-5.0, -1.0, -1.0, 1000.0]


def test_period_end_and_strict_parsers(spark):
    rows = [("01/01/2024 - 01/30/2024", "1980-02-29", "2026-03-01T01:20:56+02:00"),
            ("01/01/2024", "1980", "2026-03-01T14:53:59Z"),
            ("a - b - c", "1981-02-29", "2026-03-01"),
            (None, "01/02/2003", None)]
    df = spark.createDataFrame(rows, "p string, b string, t string")
    got = df.select(period_end("p").alias("e"), parse_iso_date_strict("b").alias("d"),
                    parse_iso_instant("t").alias("i")).collect()
    assert [r["e"] for r in got] == ["01/30/2024", None, "b", None]
    assert [r["d"] for r in got] == [dt.date(1980, 2, 29), None, None, None]
    assert got[0]["i"] == dt.datetime(2026, 2, 28, 23, 20, 56)
    assert got[1]["i"] == dt.datetime(2026, 3, 1, 14, 53, 59)
    assert got[2]["i"] is None


def test_ages_and_bands(spark):
    as_of = dt.date(2026, 3, 29)
    births = [dt.date(2008, 12, 31), dt.date(2026 - 35, 1, 1), dt.date(2026 - 65, 1, 1), dt.date(2027, 1, 1), None]
    df = spark.createDataFrame([(b,) for b in births], "b date")
    got = df.select(age_years("b", as_of).alias("a"), age_years("b", as_of, completed=True).alias("c")).collect()
    assert [r["a"] for r in got] == [18, 35, 65, -1, None]
    assert [r["c"] for r in got] == [17, 35, 65, -1, None]
    ages = spark.createDataFrame([(a,) for a in [-1, 17, 18, 35, 36, 65, 66, None]], "a int")
    labels = [r[0] for r in ages.select(age_band("a")).collect()]
    assert labels == ["Pediatric (0-17)", "Pediatric (0-17)", "Young Adult (18-35)", "Young Adult (18-35)",
                      "Adult (35-65)", "Adult (35-65)", "Senior (65+)", "Senior (65+)"]


def test_names_from_json(spark):
    # Made-up names in the shapes landed bundles carry.
    rows = [('[{"use": "official", "family": "Ashby", "given": ["Dax", "Kira"]}]',), ('"Ada Wexsen"',), ("[]",),
            ('[{"family": "Ashling", "given": ["Rhea',), ('[{"family": "Asher", "given": []}]',),
            ('[{"given": ["A"]}]',), ('{"family": "x"}',), ("[1, 2]",), (None,)]
    df = spark.createDataFrame(rows, "n string")
    last, first = primary_name(parse_json_names(F.col("n")))
    got = [(r[0], r[1]) for r in df.select(last, first).collect()]
    assert got == [("Ashby", "Dax Kira"), (None, None), (None, None), (None, None), ("Asher", ""), (None, "A"),
                   (None, None), (None, None), (None, None)]


def test_facility_repair(spark):
    rows = [(" 7",), ("0000007",), ("12345678",), ("",), (None,), ("AB12",)]
    got = [r[0] for r in spark.createDataFrame(rows, "f string").select(repair_facility_id("f")).collect()]
    assert got == ["0000007", "0000007", None, None, None, None]


def test_quality_rules_count_failures(spark):
    df = spark.createDataFrame([(1, "male"), (None, "M"), (1, "F"), (2, None), (3, "M")], "id int, g string")
    results = {
        r: run_rule(df, "m", c, r, ["male", "female"]).collect()[0]["failures"]
        for r, c in [("not_null", "id"), ("unique", "id"), ("accepted_values", "g")]
    }
    assert results == {"not_null": 1, "unique": 1, "accepted_values": 2}


def test_schema_issues(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    contract = spark.createDataFrame([("c", "id", "string"), ("c", "amount", "double")], "contract string, column_name string, data_type string")
    got = {(r["column_name"], r["issue"], r["actual"]) for r in schema_issues(df, contract).collect()}
    assert got == {("id", "type_mismatch", "bigint"), ("amount", "missing", None)}
    ok = spark.createDataFrame([("A1",)], "id string")
    assert schema_issues(ok, spark.createDataFrame([("c", "id", "string")], contract.schema)).count() == 0


@pytest.mark.parametrize("rows_per_range", [4, 1_000_000])
def test_history_and_previous_rows_match_brute_force(spark, rows_per_range):
    from clinlake.operators.history import scd2_versions
    from clinlake.operators.ranking import with_previous

    rng = random.Random(5)
    rows = []
    for i in range(120):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(8)}"
        rows.append((key, i, rng.choice(["a", "b", None]), rng.choice(["x", "x", "y"])))
    df = spark.createDataFrame(rows, "k string, t int, a string, b string")

    got_prev = {r["t"]: r["prev_a"] for r in with_previous(df, ["k"], ["t"], ["a"], rows_per_range=rows_per_range).collect()}
    by_key: dict = {}
    for k, t, a, b in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((t, a, b))
    expected_prev = {}
    expected_versions = []
    for k, seq in by_key.items():
        versions = []
        for i, (t, a, b) in enumerate(seq):
            expected_prev[t] = seq[i - 1][1] if i else None
            if i == 0 or (a, b) != (seq[i - 1][1], seq[i - 1][2]):
                versions.append((t, a, b))
        for n, (t, a, b) in enumerate(versions):
            nxt = versions[n + 1][0] if n + 1 < len(versions) else None
            expected_versions.append((k, n + 1, a, b, t, nxt, nxt is None))
    assert got_prev == expected_prev
    hist = scd2_versions(df, "k", ["t"], ["a", "b"], "t", rows_per_range=rows_per_range)
    got = sorted((tuple(r) for r in hist.collect()), key=repr)
    assert got == sorted(expected_versions, key=repr)
