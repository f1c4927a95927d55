"""Readmissions, cohort spend, attributes at landing and the account of landed records. Small rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clinlake.plans import outcomes, reconciliation
from tests.compare import assert_same

CASES = [
    (outcomes.readmission_rates, outcomes.READMISSION_RATES_SQL),
    (outcomes.cohort_spend, outcomes.COHORT_SPEND_SQL),
    (outcomes.claims_patient_as_of, outcomes.CLAIMS_PATIENT_AS_OF_SQL),
    (reconciliation.load_reconciliation, reconciliation.LOAD_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_plain_sql(spark, small_dir, odd_dir, job, sql, which):
    root = small_dir if which == "small" else odd_dir
    assert_same(job(spark, root), sql, root)


def test_stays_are_followed_by_the_next_one_anywhere(spark):
    rows = [
        ("P", "1", "01/01/2025 - 01/05/2025", "Inpatient"),  # one stay with the next line
        ("p", "2", "01/06/2025 - 01/08/2025", " inpatient"),
        ("p", "3", "02/07/2025 - 02/07/2025", "inpatient"),  # 30 days after the last day
        ("p", "3", "03/10/2025 - 03/11/2025", "inpatient"),  # 31 days after it
        ("p", "4", "03/12/2025 - 03/12/2025", "outpatient"),
        ("q", "2", "01/01/2025 - 01/02/2025", "inpatient"),
        ("q", "x", "01/09/2025 - 01/09/2025", "inpatient"),
        (None, "2", "01/01/2025 - 01/02/2025", "inpatient"),
        ("r", "2", None, "inpatient"),
    ]
    lines = spark.createDataFrame(rows, "patient_id string, facility_id string, period string, claim_type string")
    found = {r.facility_id: (r.stays, r.readmitted, r.readmission_rate) for r in outcomes.facility_readmissions(lines).collect()}
    assert found == {"0000002": (2, 2, 1.0), "0000003": (2, 0, 0.0)}


def test_later_versions_change_only_the_outdated_flag(spark):
    r = random.Random(3)
    first = dt.datetime(2026, 1, 1)
    starts = sorted(r.sample(range(24 * 40), 30))
    versions = [("Hot", n, f"g{n}", None, first + dt.timedelta(hours=h), n == 30) for n, h in enumerate(starts, 1)]
    schema = "patient_id string, version_no int, gender string, birth_date_raw string, valid_from timestamp, is_current boolean"
    days = [(first + dt.timedelta(days=r.randrange(-2, 45))).date() for _ in range(200)]
    lines = [("f", n, "hOT" if n % 9 else None, day.isoformat()) for n, day in enumerate(days)]
    table = spark.createDataFrame(lines + lines[:20], "source_file string, line_no bigint, patient_id string, ds string")

    def found(history):
        got = outcomes.attributes_at_landing(table, spark.createDataFrame(history, schema)).collect()
        assert len(got) == len(lines)
        return {x.line_no: (x.version_no, x.gender, x.outdated) for x in got}

    def expected(history):
        out = {}
        for (_, n, patient, _), day in zip(lines, days):
            fits = [v for v in history if patient and v[4].date() <= day]
            out[n] = (fits[-1][1], fits[-1][2], not fits[-1][5]) if fits else (None, None, None)
        return out

    assert found(versions) == expected(versions)
    assert found(versions[:12]) == expected(versions[:12])


def test_every_landed_record_is_accounted_for(spark, odd_dir):
    rows = reconciliation.load_reconciliation(spark, odd_dir).collect()
    assert rows and all(r.landed == r.repeated + r.superseded + r.silver for r in rows)
    assert all(min(r.repeated, r.superseded, r.silver - r.staged) >= 0 for r in rows)
