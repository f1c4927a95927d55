"""One directory of everything that has an id: patients, facilities and studies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.dedup import latest_per_key
from clinlake.plans import duckdb_sql as q
from clinlake.plans.claims_silver import silver_claims_frame
from clinlake.plans.patients_silver import silver_patients_frame
from clinlake.plans.trials_analytics import report_winning_order, study_reports
from clinlake.plans.trials_silver import flatten_studies
from clinlake.sources import landing


def stack_by_position(tables: list[DataFrame], columns: list[str]) -> DataFrame:
    """All rows of ``tables``, whose columns match by position only, under the names ``columns``."""
    return reduce(DataFrame.union, tables).toDF(*columns)


def record_directory(spark: SparkSession, root: str) -> DataFrame:
    """(kind, id, label) of every patient, facility and study, to look up an id across the three."""
    patients = silver_patients_frame(landing.patient_bundles(spark, root)).select(F.lit("patient"), "patient_id", "last_name")
    facilities = silver_claims_frame(landing.claim_rows(spark, root)).select(F.lit("facility"), "facility_id", "facility_name")
    reports = study_reports(flatten_studies(landing.trial_documents(spark, root)), "title")
    studies = latest_per_key(reports, ["nct_id"], report_winning_order()).select(F.lit("study"), "nct_id", "title")
    return stack_by_position([patients, facilities, studies], ["kind", "id", "label"]).where(F.col("id").isNotNull())


RECORD_DIRECTORY_SQL = f"""
WITH {q.SILVER_CLAIMS}, {q.SILVER_PATIENTS}, {q.SILVER_TRIALS},
t AS (SELECT upper(trim(nct_id)) AS nct_id, title, row_number() OVER (PARTITION BY upper(trim(nct_id)) ORDER BY
        CASE WHEN regexp_full_match(last_update_raw, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(last_update_raw, '%Y-%m-%d') AS DATE) END
        DESC NULLS LAST, ds DESC, source_file DESC, study_index DESC) AS rn FROM silver_trials WHERE nct_id IS NOT NULL)
SELECT 'patient' AS kind, patient_id AS id, last_name AS label FROM silver_patients WHERE patient_id IS NOT NULL
UNION ALL SELECT 'facility', facility_id, facility_name FROM silver_claims WHERE facility_id IS NOT NULL
UNION ALL SELECT 'study', nct_id, title FROM t WHERE rn = 1
"""
