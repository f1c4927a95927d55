"""Patient and trial jobs against plain-SQL versions and a brute-force linkage."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clinlake.plans import duckdb_sql as q
from clinlake.plans import patients_analytics as pa
from clinlake.plans import trials_analytics as ta
from tests.compare import assert_same, duckdb_rows

CASES = [
    (pa.patient_entries_flat, pa.PATIENT_ENTRIES_FLAT_SQL),
    (pa.resource_counts_daily, pa.RESOURCE_COUNTS_DAILY_SQL),
    (pa.profile_bundles, pa.PROFILE_BUNDLES_SQL),
    (pa.corrupt_file_report, pa.CORRUPT_FILE_REPORT_SQL),
    (pa.patient_gender_violations, pa.PATIENT_GENDER_VIOLATIONS_SQL),
    (pa.patient_quarantine, pa.PATIENT_QUARANTINE_SQL),
    (pa.orphan_claim_patients, pa.ORPHAN_CLAIM_PATIENTS_SQL),
    (pa.patient_claim_counts, pa.PATIENT_CLAIM_COUNTS_SQL),
    (pa.patient_versions_scd2, pa.PATIENT_VERSIONS_SCD2_SQL),
    (ta.trial_latest_status, ta.TRIAL_LATEST_STATUS_SQL),
    (ta.trial_status_transitions, ta.TRIAL_STATUS_TRANSITIONS_SQL),
    (ta.trial_start_cohorts, ta.TRIAL_START_COHORTS_SQL),
    (ta.profile_studies, ta.PROFILE_STUDIES_SQL),
    (ta.trial_start_date_failures, ta.TRIAL_START_DATE_FAILURES_SQL),
    (pa.patient_duplicate_entries, pa.PATIENT_DUPLICATE_ENTRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_plain_sql(spark, small_dir, odd_dir, job, sql, which):
    root = small_dir if which == "small" else odd_dir
    assert_same(job(spark, root), sql, root)


def _brute_force_clusters(entries):
    parent: dict = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_sig: dict = {}
    for pid, last, first, birth in entries:
        if pid is None:
            continue
        parent.setdefault(pid, pid)
        if last is None or first is None or birth is None:
            continue
        sig = (last.strip(" ").lower(), first.split(" ")[0].strip(" ").lower(), birth)
        by_sig.setdefault(sig, []).append(pid)
    for ids in by_sig.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict = {}
    for pid in parent:
        members.setdefault(find(pid), []).append(pid)
    out = {}
    for ids in members.values():
        for pid in ids:
            out[pid] = (min(ids), len(ids))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_record_linkage_matches_union_find(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    _, rows = duckdb_rows(
        f"WITH {q.PATIENT_ENTRIES} SELECT patient_id, last_name, first_name, birth_date FROM patient_entries", root
    )
    expected = _brute_force_clusters(rows)
    got = {r["patient_id"]: (r["cluster_id"], r["cluster_size"]) for r in pa.patient_record_linkage(spark, root).collect()}
    assert got == expected


def test_components_link_transitively(spark):
    from clinlake.operators.components import connected_components

    # Made-up ids and signatures: a chain a-b-c through two signatures, a pair, a loner.
    edges = [("a", "s1"), ("b", "s1"), ("b", "s2"), ("c", "s2"), ("c", "s2"), ("x", "s3"), ("y", "s3"), ("z", None)]
    nodes = spark.createDataFrame([(n,) for n in "abcxyzw"], "node string")
    got = {
        r["node"]: (r["component"], r["size"])
        for r in connected_components(nodes, spark.createDataFrame(edges, "node string, sig string")).collect()
    }
    assert got == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "x": ("x", 2), "y": ("x", 2), "z": ("z", 1), "w": ("w", 1)
    }


def test_stamp_ties_on_resent_bundles(spark, small_dir, scratch_dir):
    """Resend every bundle with the same stamps but a changed gender (made up for the test)."""
    from clinlake.sources import landing

    bundles = landing.patient_bundles(spark, small_dir)
    resent = (
        bundles.where(F.col("_corrupt_record").isNull())
        .withColumn("source_file", F.concat("source_file", F.lit(".resend")))
        .withColumn("entry", F.transform("entry", lambda e: e.withField("resource.gender", F.lit("changed"))))
    )
    bundles.unionByName(resent).write.parquet(os.path.join(scratch_dir, "patient_bundles.parquet"))
    got = pa.patient_duplicate_entries(spark, scratch_dir)
    assert got.count() > 0
    assert_same(got, pa.PATIENT_DUPLICATE_ENTRIES_SQL, scratch_dir)
