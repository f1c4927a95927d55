"""Claims analytics jobs against plain-SQL versions, plus accuracy checks for the estimates."""

from __future__ import annotations

import math
import os

import pytest

from clinlake.plans import claims_analytics as ca
from tests.compare import assert_same, duckdb_rows

CASES = [
    (ca.claims_latest_per_facility_type, ca.CLAIMS_LATEST_PER_FACILITY_TYPE_SQL),
    (ca.claims_spend_by_state, ca.CLAIMS_SPEND_BY_STATE_SQL),
    (ca.facility_spend_index, ca.FACILITY_SPEND_INDEX_SQL),
    (ca.claims_monthly_spend_trend, ca.CLAIMS_MONTHLY_SPEND_TREND_SQL),
    (ca.claims_sentinel_rates, ca.CLAIMS_SENTINEL_RATES_SQL),
    (ca.top_facilities_by_rows, ca.TOP_FACILITIES_BY_ROWS_SQL),
    (ca.facility_spend_outliers, ca.FACILITY_SPEND_OUTLIERS_SQL),
    (ca.facility_patient_reach, ca.FACILITY_PATIENT_REACH_SQL),
    (ca.period_parse_failures, ca.PERIOD_PARSE_FAILURES_SQL),
    (ca.facility_id_repairs, ca.FACILITY_ID_REPAIRS_SQL),
    (ca.facility_name_variants, ca.FACILITY_NAME_VARIANTS_SQL),
    (ca.claims_duplicate_lines, ca.CLAIMS_DUPLICATE_LINES_SQL),
    (ca.claims_content_duplicates, ca.CLAIMS_CONTENT_DUPLICATES_SQL),
    (ca.claims_quarantine, ca.CLAIMS_QUARANTINE_SQL),
    (ca.profile_table, ca.PROFILE_TABLE_SQL),
    (ca.claims_state_code_violations, ca.CLAIMS_STATE_CODE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_plain_sql(spark, small_dir, odd_dir, job, sql, which):
    root = small_dir if which == "small" else odd_dir
    assert_same(job(spark, root), sql, root)


def test_approx_quantiles_within_one_percent_of_rank(spark, small_dir):
    got = {r["claim_type"]: r for r in ca.approx_spend_quantiles(spark, small_dir).collect()}
    _, ref = duckdb_rows(ca.VALID_SPENDS_BY_TYPE_SQL, small_dir)
    by_type: dict = {}
    for claim_type, v in ref:
        by_type.setdefault(claim_type, []).append(v)
    assert set(got) == set(by_type)
    for claim_type, values in by_type.items():
        values.sort()
        n = len(values)
        row = got[claim_type]
        assert row["valid_rows"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            target = p * n
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, f"{col} {row[col]} is not a valid spend"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_reach_within_five_percent(spark, small_dir):
    exact = {r["facility_id"]: r["patients"] for r in ca.facility_patient_reach(spark, small_dir).collect()}
    approx = {r["facility_id"]: r["approx_patients"] for r in ca.approx_facility_patient_reach(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for fid, n in exact.items():
        assert abs(approx[fid] - n) <= 0.05 * n


def test_approx_distinct_profile_within_five_percent(spark, small_dir):
    approx = {r["column_name"]: r["approx_distinct"] for r in ca.approx_distinct_profile(spark, small_dir).collect()}
    cols, ref = duckdb_rows(ca.EXACT_DISTINCT_BY_COLUMN_SQL, small_dir)
    exact = dict(zip(cols, ref[0]))
    assert set(approx) == set(exact)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n


def _brute_resend_changes(rows):
    """Per resend day and facility, compare the best line before and after the resend, by plain Python."""

    def rank(r):
        return (r["standardized_date"] is not None, r["standardized_date"], r["ds"], r["source_file"], r["line_no"])

    def content(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in (r[c] for c in ca.CLAIM_CONTENT_COLUMNS))

    by_facility: dict = {}
    for r in rows:
        by_facility.setdefault(r["facility_id"], []).append(r)
    out = {}
    for fid, lines in by_facility.items():
        for day in sorted({r["ds"] for r in lines if r["resend"]}):
            before = [r for r in lines if r["ds"] < day or (r["ds"] == day and not r["resend"])]
            resent = max((r for r in lines if r["ds"] == day and r["resend"]), key=rank)
            best = max(before, key=rank) if before else None
            if best is None or rank(resent) > rank(best):
                out[(day, fid)] = (
                    best and best["source_file"], best and best["line_no"], resent["source_file"], resent["line_no"],
                    best is None or content(best) != content(resent),
                )
    return out


def _resend_rows(spark, root):
    from pyspark.sql import functions as F

    from clinlake.plans.claims_silver import clean_claim_lines
    from clinlake.sources import landing

    lines = clean_claim_lines(landing.claim_rows(spark, root))
    return lines.withColumn("resend", ca.is_resend_file(F.col("source_file"))).collect()


def _got_resend_changes(spark, root):
    return {
        (r["ds"], r["facility_id"]): (r["replaced_source_file"], r["replaced_line_no"], r["resend_source_file"],
                                      r["resend_line_no"], r["content_changed"])
        for r in ca.facility_resend_changes(spark, root).collect()
    }


@pytest.mark.parametrize("which", ["small", "odd"])
def test_resend_changes_match_brute_force(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    got = _got_resend_changes(spark, root)
    assert got == _brute_resend_changes(_resend_rows(spark, root))


def test_resend_with_corrected_values(spark, small_dir, scratch_dir):
    """Second resend files, named to sort last, with a corrected state (made up for the test)."""
    from pyspark.sql import functions as F

    from clinlake.sources import landing

    lines = landing.claim_rows(spark, small_dir)
    corrected = (
        lines.where(ca.is_resend_file(F.col("source_file")))
        .withColumn("source_file", F.regexp_replace("source_file", "_resend", "_z_resend"))
        .withColumn("state", F.lit("ZZ"))
    )
    lines.unionByName(corrected).write.parquet(os.path.join(scratch_dir, "claim_rows.parquet"))
    got = _got_resend_changes(spark, scratch_dir)
    assert any(v[4] for v in got.values())
    assert got == _brute_resend_changes(_resend_rows(spark, scratch_dir))
