"""Silver, staging and gold jobs against plain-SQL versions of the same rules."""

from __future__ import annotations

import pytest

from clinlake.plans import duckdb_sql as q
from clinlake.plans import models
from clinlake.plans.claims_silver import silver_claims
from clinlake.plans.patients_silver import silver_patients
from clinlake.plans.trials_silver import silver_trials
from tests.compare import assert_same

SILVER_CLAIMS_SQL = f"WITH {q.SILVER_CLAIMS} SELECT * FROM silver_claims"
SILVER_PATIENTS_SQL = f"WITH {q.SILVER_PATIENTS} SELECT * FROM silver_patients"
SILVER_TRIALS_SQL = (
    f"WITH {q.SILVER_TRIALS} SELECT source_file, ds, study_index, nct_id, title, status, start_date, "
    "ingestion_timestamp FROM silver_trials"
)

CASES = [
    (silver_claims, SILVER_CLAIMS_SQL),
    (silver_patients, SILVER_PATIENTS_SQL),
    (silver_trials, SILVER_TRIALS_SQL),
    (models.stg_claims, models.STG_CLAIMS_SQL),
    (models.stg_patients, models.STG_PATIENTS_SQL),
    (models.stg_trials, models.STG_TRIALS_SQL),
    (models.patient_cohort_summary, models.PATIENT_COHORT_SUMMARY_SQL),
    (models.patient_cohort_summary_completed_age, models.PATIENT_COHORT_SUMMARY_COMPLETED_AGE_SQL),
    (models.trial_completion_rates, models.TRIAL_COMPLETION_RATES_SQL),
    (models.patient_claims_view, models.PATIENT_CLAIMS_VIEW_SQL),
    (models.patient_claims_preview, models.PATIENT_CLAIMS_PREVIEW_SQL),
    (models.patient_sequence_ids, models.PATIENT_SEQUENCE_IDS_SQL),
    (models.bridge_join, models.BRIDGE_JOIN_SQL),
    (models.bronze_to_silver_run, models.BRONZE_TO_SILVER_RUN_SQL),
    (models.silver_partition_counts, models.SILVER_PARTITION_COUNTS_SQL),
    (models.gold_build_and_test, models.GOLD_BUILD_AND_TEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_plain_sql(spark, small_dir, odd_dir, job, sql, which):
    root = small_dir if which == "small" else odd_dir
    assert_same(job(spark, root), sql, root)


def test_schema_check_report_is_empty_for_built_tables(spark, small_dir):
    assert models.schema_check_report(spark, small_dir).count() == 0
