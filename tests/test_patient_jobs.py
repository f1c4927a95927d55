"""Jobs that follow patients, volumes and runs against plain SQL, plus hot patients and odd dates. All small rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import itertools
import random

import pytest
from pyspark.sql import functions as F

from clinlake.operators.ranking import keyed_row_number
from clinlake.plans import care, cohorts, directory, strict_load, volumes
from tests.compare import assert_same

CASES = [
    (care.care_episodes, care.CARE_EPISODES_SQL),
    (care.patient_timeline, care.PATIENT_TIMELINE_SQL),
    (cohorts.cohort_backfill, cohorts.COHORT_BACKFILL_SQL),
    (volumes.source_volume_check, volumes.SOURCE_VOLUME_CHECK_SQL),
    (directory.record_directory, directory.RECORD_DIRECTORY_SQL),
    (strict_load.strict_load_report, strict_load.STRICT_LOAD_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_plain_sql(spark, small_dir, odd_dir, job, sql, which):
    root = small_dir if which == "small" else odd_dir
    assert_same(job(spark, root), sql, root)


def test_rows_of_a_key_are_numbered_across_ranges(spark):
    keys = ["a"] * 3 + ["b"] * 500 + ["c", None, None] + ["d"] * 40
    rows = [(k, i % 7 if i % 5 else None, i) for i, k in enumerate(keys)]
    random.Random(1).shuffle(rows)
    found = keyed_row_number(spark.createDataFrame(rows, "k string, day int, id int"), ["k"], ["day", "id"], rows_per_range=30)
    expected = set()
    for key in set(keys):
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is None, r[1] or 0, r[2]))
        expected |= {(*r, n) for n, r in enumerate(own, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_periods_merge_like_sets_of_days(spark):
    r = random.Random(2)
    first = dt.date(2025, 1, 1)
    day = lambda n: first + dt.timedelta(n)
    rows = [("hot" if i % 3 else f"p{i % 40}", (s := r.randrange(3000)), s + r.choice((0, 0, 1, 5, 30))) for i in range(1500)]
    table = spark.createDataFrame([(p, day(s), day(e)) for p, s, e in rows], "p string, s date, e date")
    found = {(x.p, x.episode_start, x.episode_end) for x in care.merge_periods(table, "p", "s", "e").collect()}
    expected = set()
    for patient in {p for p, _, _ in rows}:
        days = sorted({d for p, s, e in rows if p == patient for d in range(s, e + 1)})
        for _, run in itertools.groupby(enumerate(days), lambda x: x[1] - x[0]):
            run = list(run)
            expected.add((patient, day(run[0][1]), day(run[-1][1])))
    assert found == expected


def test_cohorts_follow_late_versions_and_birthdays(spark):
    entry = "array<struct<resource:struct<resourceType:string,id:string,meta:struct<versionId:string,lastUpdated:string>,birthDate:string,gender:string,name:string>>>"
    patient = lambda i, updated, born, gender: [(("Patient", i, ("1", updated), born, gender, None),)]
    bundles = [
        ("old", patient("a", "2025-01-02T00:00:00Z", "2008-06-01", "male")),
        ("new", patient("a", "2025-03-02T00:00:00Z", "2008-06-01", "female")),
        ("stale", patient("a", "2024-01-02T00:00:00Z", "1950-06-01", "other")),
        ("nameless", patient(None, None, None, None)),
        ("unlisted", patient("z", None, None, None)),
    ]
    table = spark.createDataFrame([(p, "2025-12-30", e, None) for p, e in bundles], f"source_file string, ds string, entry {entry}, _corrupt_record string")
    listed = [("old", "2025-12-01"), ("new", "2026-01-02"), ("stale", "2026-01-03"), ("nameless", "2026-01-03"), ("x", "2026-02-01")]
    files = spark.createDataFrame([(p, d, "2025-12-30" if p == "old" else "2026-01-04") for p, d in listed], "path string, arrived string, ds string")
    found = cohorts.cohorts_by_run_date(table, files.withColumn("arrived_at", F.to_timestamp("arrived"))).collect()
    young, adult, senior = "Pediatric (0-17)", "Young Adult (18-35)", "Senior (65+)"
    assert sorted((r.run_date.isoformat(), r.age_group, r.gender or "", r.patient_count) for r in found) == sorted([
        ("2025-12-30", young, "male", 1), ("2025-12-31", young, "male", 1), ("2026-01-01", adult, "male", 1), ("2026-01-02", adult, "female", 1),
        ("2026-01-03", senior, "", 0), ("2026-01-03", adult, "female", 1), ("2026-01-04", senior, "", 0), ("2026-01-04", adult, "female", 1),
    ])
    assert cohorts.cohorts_by_run_date(table, files.limit(0).withColumn("arrived_at", F.to_timestamp("arrived"))).collect() == []


def test_baseline_passes_over_empty_days(spark):
    current = [("s", "2026-03-10", 0), ("s", "2026-03-11", 30), ("s", "2026-03-12", 5), ("t", "2026-03-11", 7)]
    history = [("s", 10, "2026-03-01T06:00:00"), ("s", 99, "2026-03-01T05:00:00"), ("s", 20, "2026-03-03T06:00:00"), ("s", 25, "2026-03-03T06:00:00")]
    history += [("s", 0, f"2026-03-0{d}T06:00:00") for d in range(4, 10)] + [("s", 500, None), ("s", 500, "soon"), ("s", 500, "2026-03-12T06:00:00")]
    counts = volumes.logged_counts(spark.createDataFrame(current, "source string, ds string, rows long"), spark.createDataFrame(history, "source string, rows long, timestamp string"))
    found = {(r.source, r.ds[-2:]): (r.rows, r.baseline, r.ratio) for r in volumes.compare_volumes(counts).collect()}
    assert found == {("s", "10"): (0, 17.5, 0.0), ("s", "11"): (30, 17.5, 30 / 17.5), ("s", "12"): (5, 25.0, 0.2), ("t", "11"): (7, None, None)}
    two = {r.ds[-2:]: r.baseline for r in volumes.compare_volumes(counts, days=2).collect() if r.source == "s"}
    assert two == {"10": 17.5, "11": 17.5, "12": 27.5}


def test_pseudonyms_need_the_secret(spark):
    table = spark.createDataFrame([("a",), ("é" * 90,)], "id string")
    for secret in (b"made-up secret", b"made-up long secret " * 9):
        for row in table.select("id", care.keyed_pseudonym(F.col("id"), secret).alias("p")).collect():
            assert row.p == hmac.new(secret, row.id.encode(), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_deidentified_claims_link_but_do_not_tell(spark, small_dir, odd_dir, which):
    from tests.compare import duckdb_rows, normalized

    root = small_dir if which == "small" else odd_dir
    found = care.deidentified_claims(spark, root)
    columns, rows = duckdb_rows(care.DEIDENTIFIED_CLAIMS_SQL, root)
    assert found.columns == columns

    def grouped(table):
        people: dict = {}
        for row in table:
            people.setdefault(row[0], []).append(row[1:])
        return sorted(repr(sorted(claims, key=repr)) for claims in people.values())

    collected = normalized(found.collect())
    assert grouped(collected) == grouped(normalized(rows)) and collected
    assert not {r[0] for r in collected} & {r[0] for r in rows}
    assert {r[0] for r in collected}.isdisjoint(r[0] for r in normalized(care.deidentified_claims(spark, root).collect()))
