"""Stored tables are replaced without disturbing their readers, and strict runs write nothing they refuse. All small rows are made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clinlake.functions.numbers import parse_spend
from clinlake.operators.quality import UnreadableValues
from clinlake.plans.claims_silver import write_silver_claims
from clinlake.plans.models import bronze_to_silver_run, patient_cohort_summary
from clinlake.plans.patients_silver import write_silver_patients
from clinlake.sources import landing
from clinlake.sources.builds import latest_build, read_latest, write_build


def test_earlier_readers_outlive_new_builds(spark, tiny_dir):
    report, summary = bronze_to_silver_run(spark, tiny_dir), patient_cohort_summary(spark, tiny_dir)
    write_silver_claims(spark, tiny_dir)
    patient_cohort_summary(spark, tiny_dir)
    bronze_to_silver_run(spark, tiny_dir)
    assert all(r["rows_written"] > 0 for r in report.collect()) and summary.count() > 0


def test_unfinished_builds_are_not_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    assert latest_build(spark, path) is None
    with pytest.raises(FileNotFoundError):
        read_latest(spark, path)
    first = write_build(spark.range(3), path)
    second = write_build(spark.range(8).withColumn("part", F.col("id") % 2), path, ["part"])
    assert first.count() == 3 and second.count() == 8 and read_latest(spark, path).count() == 8
    os.makedirs(os.path.join(path, "build-99999999T000000000000-stopped"))
    assert read_latest(spark, path).count() == 8


def test_strict_runs_leave_the_stored_table_as_it_was(spark, tiny_dir, scratch_dir):
    tables = os.path.join(scratch_dir, "landing")
    for name in ("claim_rows", "patient_bundles", "schema_contracts"):
        landing.read_table(spark, tiny_dir, name).write.parquet(landing.table_path(tables, name))
    for write, name in ((write_silver_claims, "claims"), (write_silver_patients, "patients")):
        path = os.path.join(scratch_dir, name)
        write(spark, tables, path)
        stored = latest_build(spark, path)
        with pytest.raises(UnreadableValues, match="unreadable values, first"):
            write(spark, tables, path, strict=True)
        assert latest_build(spark, path) == stored
    clean = landing.claim_rows(spark, tiny_dir).withColumns({c: F.lit("12.5") for c in landing.CLAIM_CSV_COLUMNS if c.startswith("avg_")})
    clean.write.mode("overwrite").parquet(landing.table_path(tables, "claim_rows"))
    assert write_silver_claims(spark, tables, os.path.join(scratch_dir, "claims"), strict=True).count() > 0


def test_strict_spends_fail_on_text(spark):
    row = lambda text: spark.createDataFrame([(text,)], "t string").select(parse_spend("t", strict=True)).first()[0]
    assert (row(" 1.5 "), row(None)) == (1.5, -1.0)
    with pytest.raises(Exception, match="not a number"):
        row("1,234")
