"""One run of everything for one landing day, as of a date of its own."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.plans import duckdb_sql as q
from clinlake.plans import models
from clinlake.plans.claims_silver import silver_claims_frame
from clinlake.plans.landing_audit import run_ingestion_audit
from clinlake.plans.patients_silver import silver_patients_frame
from clinlake.plans.trials_silver import silver_trials_frame
from clinlake.session import AS_OF_DATE, as_of_date, lake_path
from clinlake.sources import landing
from clinlake.sources.builds import write_build


def run_day(spark: SparkSession, root: str, day: str, run_date: _dt.date | None = None) -> dict[str, DataFrame]:
    """Audit the sources of landing day ``day``, then build silver, staging and gold from its files alone.

    Load stamps and ages follow ``run_date``, by default the day itself. The audit rows are logged before anything is
    built, and a failing source stops nothing. Silver and gold tables are stored per day. A rerun logs no
    second audit row and builds the same tables again. Returns every relation by name.
    """
    run_date = run_date or _dt.date.fromisoformat(day)
    stamp = _dt.datetime.combine(run_date, _dt.time(), _dt.timezone.utc)
    audit = run_ingestion_audit(spark, root, days=[day])
    landed = lambda table: landing.read_table(spark, root, table).where(F.col("ds") == day)
    store = lambda layer, name, df, parts=(): write_build(df, lake_path(spark, root, "days", day, layer, name), parts)

    claims = store("silver", "claims", silver_claims_frame(landed("claim_rows"), stamp), ("year", "month"))
    patients = store("silver", "patients", silver_patients_frame(landed("patient_bundles"), stamp), ("year", "month"))
    trials = store("silver", "trials", silver_trials_frame(landed("trial_documents"), stamp))
    staged = {"stg_claims": models.stg_claims_frame(claims), "stg_patients": models.stg_patients_frame(patients), "stg_trials": models.stg_trials_frame(trials)}
    gold = {
        "patient_cohort_summary": models.cohort_summary_frame(staged["stg_patients"], run_date),
        "trial_completion_rates": models.trial_counts_frame(staged["stg_trials"]),
        "patient_claims_view": models.join_patients_claims(patients, claims),
    }
    silver = {"silver_claims": claims, "silver_patients": patients, "silver_trials": trials}
    return {"audit_log": audit} | silver | staged | {name: store("gold", name, df) for name, df in gold.items()}


def row_counts(relations: dict[str, DataFrame]) -> DataFrame:
    """(relation, row_count) of each relation, 0 for an empty one."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count") for name, df in relations.items()]
    return reduce(DataFrame.unionByName, counts)


def daily_run(spark: SparkSession, root: str, day: str | None = None, run_date: _dt.date | None = None) -> DataFrame:
    """Run the whole project for one landing day, the session's run date by default, and report the rows of every relation."""
    return row_counts(run_day(spark, root, day or as_of_date(spark).isoformat(), run_date))


DAILY_RUN_SQL = f"""
WITH claim_rows AS (SELECT * FROM main.claim_rows WHERE ds = '{AS_OF_DATE}'),
patient_bundles AS (SELECT * FROM main.patient_bundles WHERE ds = '{AS_OF_DATE}'),
trial_documents AS (SELECT * FROM main.trial_documents WHERE ds = '{AS_OF_DATE}'),
{q.SILVER_CLAIMS}, {q.SILVER_PATIENTS}, {q.SILVER_TRIALS},
aged AS (SELECT gender, {AS_OF_DATE.year} - year(birth_date) AS age FROM silver_patients),
dated AS (SELECT status, {q.partial_date('start_date')} AS day FROM silver_trials)
SELECT 'audit_log' AS relation, count(*) AS row_count FROM source_registry
UNION ALL SELECT unnest(['silver_claims', 'stg_claims']), unnest([count(*), count(*) FILTER (facility_id IS NOT NULL AND avg_spending_hospital > 0)]) FROM silver_claims
UNION ALL SELECT unnest(['silver_patients', 'stg_patients']), unnest([count(*), count(*)]) FROM silver_patients
UNION ALL SELECT unnest(['silver_trials', 'stg_trials']), unnest([count(*), count(*)]) FROM silver_trials
UNION ALL SELECT 'patient_cohort_summary', count(*) FROM (SELECT DISTINCT gender, CASE WHEN age < 18 THEN 1 WHEN age <= 35 THEN 2 WHEN age <= 65 THEN 3 ELSE 4 END FROM aged)
UNION ALL SELECT 'trial_completion_rates', count(*) FROM (SELECT DISTINCT coalesce(status, 'Unknown'), year(day) FROM dated WHERE day IS NOT NULL)
UNION ALL SELECT 'patient_claims_view', count(*) FROM silver_patients p JOIN silver_claims c ON p.patient_id = c.patient_id
"""
