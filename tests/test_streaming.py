"""Streaming jobs: final tables equal the batch results, and restarts add nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clinlake.plans.claims_silver import silver_claims_frame
from clinlake.plans.patients_silver import silver_patients_frame
from clinlake.plans.trials_analytics import TRIAL_LATEST_STATUS_SQL
from clinlake.session import stream_checkpoint
from clinlake.sources import landing
from clinlake.streaming import intake, upserts
from tests.compare import assert_same, normalized


def _rows(df, drop=("ingestion_timestamp",)):
    cols = [c for c in df.columns if c not in drop]
    return sorted(normalized(df.select(*cols).collect()), key=repr)


def test_claims_stream_equals_batch_and_restarts_cleanly(spark, tiny_dir):
    stored = set(upserts.stream_claims(spark, tiny_dir).read().inputFiles())
    assert set(upserts.stream_claims(spark, tiny_dir).read().inputFiles()) == stored
    expected = silver_claims_frame(landing.claim_rows(spark, tiny_dir))
    assert _rows(upserts.claims_stream_upsert(spark, tiny_dir)) == _rows(expected)


def test_patients_stream_equals_batch(spark, tiny_dir):
    got = upserts.patients_stream_latest(spark, tiny_dir)
    expected = silver_patients_frame(landing.patient_bundles(spark, tiny_dir))
    assert got.columns == expected.columns
    assert _rows(got) == _rows(expected)
    corrupt = landing.patient_bundles(spark, tiny_dir).where("_corrupt_record IS NOT NULL").select("ds", "source_file")
    assert _rows(upserts.corrupt_bundles(spark, tiny_dir)) == _rows(corrupt) != []


def test_trials_stream_equals_registry(spark, tiny_dir):
    assert_same(upserts.trials_stream_latest(spark, tiny_dir), TRIAL_LATEST_STATUS_SQL, tiny_dir)


def test_incremental_ingest_logs_each_file_once(spark, small_dir):
    first = intake.incremental_ingest(spark, small_dir)
    assert_same(first, intake.INCREMENTAL_INGEST_SQL, small_dir)
    again = intake.incremental_ingest(spark, small_dir)
    assert again.count() == first.count()


def test_arrival_hourly_counts(spark, small_dir):
    assert_same(intake.arrival_hourly_counts(spark, small_dir), intake.ARRIVAL_HOURLY_COUNTS_SQL, small_dir)
    assert_same(intake.arrival_hourly_counts(spark, small_dir), intake.ARRIVAL_HOURLY_COUNTS_SQL, small_dir)


def test_older_arrivals_in_a_later_file_are_counted(spark, small_dir, scratch_dir):
    listing = landing.landed_files(spark, small_dir)
    target = f"{scratch_dir}/landed_files.parquet"
    listing.where("ds >= '2026-03-20'").coalesce(1).write.parquet(target)
    intake.count_arrivals(spark, scratch_dir)
    listing.where("ds < '2026-03-20'").coalesce(1).write.mode("append").parquet(target)
    assert_same(intake.arrival_hourly_counts(spark, scratch_dir), intake.ARRIVAL_HOURLY_COUNTS_SQL, small_dir)


def test_new_checkpoint_over_a_stored_table_loses_nothing(spark, tiny_dir, scratch_dir):
    documents = landing.trial_documents(spark, tiny_dir)
    target = f"{scratch_dir}/trial_documents.parquet"
    documents.where("ds < '2026-03-15'").coalesce(1).write.parquet(target)
    upserts.stream_trials(spark, scratch_dir)
    documents.where("ds >= '2026-03-15'").coalesce(1).write.mode("append").parquet(target)
    spark.conf.set("spark.sql.streaming.checkpointLocation", f"{scratch_dir}/new-checkpoints")
    try:
        assert_same(upserts.trials_stream_latest(spark, scratch_dir), TRIAL_LATEST_STATUS_SQL, tiny_dir)
    finally:
        spark.conf.unset("spark.sql.streaming.checkpointLocation")


def _copy_tables(spark, source, target, days):
    """Land the given days of each landing table as new part files of a folder-shaped table."""
    import shutil

    for name in ["source_registry", "schema_contracts", "quality_rules", "audit_history"]:
        dst = f"{target}/{name}.parquet"
        if not os.path.exists(dst):
            shutil.copy(f"{source}/{name}.parquet", dst)
    for name in ["claim_rows", "patient_bundles", "trial_documents", "landed_files"]:
        for day in days:
            df = spark.read.parquet(f"{source}/{name}.parquet").where(F.col("ds") == day)
            df.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


def _part_files(folder):
    return len([f for f in os.listdir(folder) if f.startswith("part-") and f.endswith(".parquet")])


def _batches(spark, root, name):
    """Micro-batches that a stream has finished, from its checkpoint."""
    return len([f for f in os.listdir(f"{stream_checkpoint(spark, root, name)}/commits") if f.isdigit()])


def test_streams_take_new_files_only_and_end_equal_to_batch(spark, tiny_dir, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    os.makedirs(root)
    days = sorted(r["ds"] for r in spark.read.parquet(f"{tiny_dir}/landed_files.parquet").select("ds").distinct().collect())
    half = len(days) // 2
    _copy_tables(spark, tiny_dir, root, days[:half])
    claims = upserts.stream_claims(spark, root, max_files_per_trigger=1)
    patients = upserts.stream_patients(spark, root, max_files_per_trigger=1)
    first_claims = _batches(spark, root, "claims")
    assert first_claims == _part_files(f"{root}/claim_rows.parquet") > 1
    first_intake = intake.incremental_ingest(spark, root).count()
    _copy_tables(spark, tiny_dir, root, days[half:])
    claims = upserts.stream_claims(spark, root, max_files_per_trigger=1)
    patients = upserts.stream_patients(spark, root, max_files_per_trigger=1)
    assert _batches(spark, root, "claims") == _part_files(f"{root}/claim_rows.parquet") > first_claims
    assert_same(intake.incremental_ingest(spark, root), intake.INCREMENTAL_INGEST_SQL, tiny_dir)
    assert intake.incremental_ingest(spark, root).count() > first_intake
    assert _rows(claims.read()) == _rows(silver_claims_frame(landing.claim_rows(spark, tiny_dir)))
    got_patients = patients.read().select(*silver_patients_frame(landing.patient_bundles(spark, tiny_dir)).columns)
    assert _rows(got_patients) == _rows(silver_patients_frame(landing.patient_bundles(spark, tiny_dir)))
    assert_same(upserts.trials_stream_latest(spark, root), TRIAL_LATEST_STATUS_SQL, tiny_dir)
