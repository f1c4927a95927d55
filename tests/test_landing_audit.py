"""Landing manifest, validation, audit log and arrival reports."""

from __future__ import annotations

import os

import pytest

from clinlake.plans import landing_audit as la
from tests.compare import assert_same, duckdb_rows

CASES = [
    (la.landing_manifest, la.LANDING_MANIFEST_SQL),
    (la.validate_sources, la.VALIDATE_SOURCES_SQL),
    (la.late_file_report, la.LATE_FILE_REPORT_SQL),
    (la.duplicate_deliveries, la.DUPLICATE_DELIVERIES_SQL),
    (la.landing_volume_daily, la.LANDING_VOLUME_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_plain_sql(spark, small_dir, odd_dir, job, sql, which):
    root = small_dir if which == "small" else odd_dir
    assert_same(job(spark, root), sql, root)


def test_template_regex_keeps_wildcards_inside_one_folder():
    rx = la.template_regex("bronze/claims/{{ ds }}/hospital_claims_dataset*.csv", "2026-03-01")
    import re

    assert re.match(rx, "bronze/claims/2026-03-01/hospital_claims_dataset_00.csv")
    assert not re.match(rx, "bronze/claims/2026-03-01/x/hospital_claims_dataset_00.csv")
    assert not re.match(rx, "bronze/claims/2026-03-01/hospital_claims_dataset_00.csv.tmp")
    assert la.static_prefix_depth("bronze/claims/{{ ds }}/a*.csv") == 3


def test_audit_log_is_idempotent(spark, small_dir, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    first = la.run_ingestion_audit(spark, small_dir, log_path=log)
    assert_same(first, la.INGESTION_AUDIT_SQL, small_dir, skip_columns=("timestamp",))
    after_first = spark.read.parquet(log).count()
    la.run_ingestion_audit(spark, small_dir, log_path=log)
    la.run_ingestion_audit(spark, small_dir, days=["2026-03-05"], log_path=log)
    stored = spark.read.schema(la.AUDIT_LOG_SCHEMA).parquet(log)
    assert stored.count() == after_first
    assert_same(stored, la.APPEND_AUDIT_LOG_SQL, small_dir, skip_columns=("timestamp",))
    _, history = duckdb_rows("SELECT count(*) FROM audit_history", small_dir)
    assert stored.where("run_id IS NULL").count() == history[0][0]


def test_failed_sources_raise_after_logging(spark, small_dir, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    with pytest.raises(la.SourceValidationFailed):
        la.run_ingestion_audit(spark, small_dir, days=["2026-03-02"], log_path=log, fail_on_error=True)
    logged = spark.read.schema(la.AUDIT_LOG_SCHEMA).parquet(log).where("run_id = '2026-03-02'").count()
    assert logged == 4


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from clinlake.plans import duckdb_sql as q
    from clinlake.plans.patients_silver import silver_patients_frame
    from clinlake.sources import landing
    from clinlake.streaming import intake

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(la.late_file_report(spark, small_dir), la.LATE_FILE_REPORT_SQL, small_dir)
        assert_same(la.landing_volume_daily(spark, small_dir), la.LANDING_VOLUME_DAILY_SQL, small_dir)
        assert_same(
            silver_patients_frame(landing.patient_bundles(spark, small_dir)),
            f"WITH {q.SILVER_PATIENTS} SELECT * FROM silver_patients",
            small_dir,
        )
        hourly = spark.read.parquet(f"{small_dir}/landed_files.parquet")
        from pyspark.sql import functions as F

        windows = hourly.groupBy(F.window("arrived_at", "1 hour").start.alias("window_start"), "source").agg(
            F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("long").alias("bytes")
        )
        assert_same(windows, intake.ARRIVAL_HOURLY_COUNTS_SQL, small_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
