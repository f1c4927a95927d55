"""Master records, shared patients, repaired claims lines and published changes. Small rows are made up for the test."""

from __future__ import annotations

import itertools
import os
import random

import pytest

from clinlake.plans import changes, claims_silver, repairs
from clinlake.plans.claims_analytics import quarantine_claim_lines
from clinlake.plans.patients_silver import silver_patients_frame
from clinlake.session import lake_path
from clinlake.sources import landing
from clinlake.sources.builds import read_latest


def test_only_readable_after_repair_is_released(spark):
    fine = ("0000001", "North", "01/01/2025 - 01/30/2025", "10")
    cases = {
        (None, " north ", "01/01/2025 - 01/30/2025", "10"): ("0000001", "2025-01-30", 10.0, True),
        ("", "Two ids", "01/01/2025 - 01/30/2025", "10"): (None, "2025-01-30", 10.0, False),
        (" ", None, "01/01/2025 - 01/30/2025", "10"): (None, "2025-01-30", 10.0, False),
        ("7", "x", "01/01/2025 – 1/30/25", " 1,234,567.5 "): ("7", "2025-01-30", 1234567.5, True),
        ("7", "x", "2025-01-01 – 2025-01-30", "12,34"): ("7", "2025-01-30", -1.0, False),
        ("7", "x", "02/01/2025 - 02/30/25", "1,234"): ("7", None, 1234.0, False),
        ("7", "x", None, "1234,567"): ("7", None, -1.0, False),
    }
    known = [fine, ("2", "TWO IDS", *fine[2:]), ("3", "two ids", *fine[2:])]
    rows = [("f", n, "2026-03-01", *case) for n, case in enumerate([*cases, *known])]
    schema = "source_file string, line_no bigint, ds string, facility_id string, facility_name string, period string, avg_spndg_per_ep_hospital string"
    repaired = repairs.repair_lines(spark.createDataFrame(rows + rows[:3], schema))
    silver = {x.line_no: x for x in claims_silver.clean_claim_lines(repaired).collect()}
    assert repaired.count() == len(silver) == len(cases)
    for n, expected in enumerate(cases.values()):
        got = silver[n]
        date = got.standardized_date and got.standardized_date.isoformat()
        assert (got.facility_id, date, got.avg_spending_hospital, got.released) == expected


def test_released_lines_leave_the_quarantine(spark, tiny_dir):
    outcome = {(x.source_file, x.line_no): x.released for x in repairs.claims_quarantine_repair(spark, tiny_dir).collect()}
    released = read_latest(spark, lake_path(spark, tiny_dir, "repaired", "claims"))
    kept = read_latest(spark, lake_path(spark, tiny_dir, "quarantine", "claims"))
    ids = lambda df: {(x.source_file, x.line_no) for x in df.select("source_file", "line_no").collect()}
    assert ids(released) == {k for k, free in outcome.items() if free} and any(outcome.values())
    assert ids(kept) == {k for k, free in outcome.items() if not free}
    assert quarantine_claim_lines(released).isEmpty()


def test_changes_follow_silver_patients_day_by_day(spark, tiny_dir, scratch_dir):
    bundles = landing.patient_bundles(spark, tiny_dir)
    days = sorted(x.ds for x in bundles.select("ds").distinct().collect())
    late = bundles.where(f"ds = '{days[1]}'").select("source_file").limit(1).first()[0]
    table = os.path.join(scratch_dir, "patient_bundles.parquet")
    values = lambda rows: {x.patient_id: (x.gender, x.birth_date, x.last_name, x.first_name) for x in rows}
    counts = []
    # Some days, the same again, then the rest together with a file that is late.
    for landed in (f"ds <= '{days[4]}' AND source_file <> '{late}'",) * 2 + ("true",):
        bundles.where(landed).write.mode("overwrite").parquet(table)
        published = changes.silver_patients_changes(spark, scratch_dir)
        rows = sorted(published.collect(), key=lambda x: x.ds)
        assert values(rows) == values(silver_patients_frame(landing.patient_bundles(spark, scratch_dir)).collect())
        assert len({(x.ds, x.patient_id) for x in rows}) == len(rows)
        counts.append(len(rows))
    assert counts[0] == counts[1] < counts[2]
    # A reader from before the last load finishes.
    assert published.count() == counts[2]
