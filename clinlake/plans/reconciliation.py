"""Where every landed record went: repeated, superseded by another record of its key, or in silver and staging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.dedup import latest_per_key
from clinlake.plans import duckdb_sql as q
from clinlake.plans.claims_silver import silver_claims_frame
from clinlake.plans.patients_silver import patient_versions, patient_winning_order
from clinlake.plans.trials_silver import silver_trials_frame
from clinlake.sources import landing

STEPS = ["landed", "repeated", "silver", "staged"]


def _tally(records: DataFrame, source: str, **steps: Column) -> DataFrame:
    """Sums of the given steps per landing day; the other steps are 0."""
    sums = [F.sum(steps.get(s, F.lit(0)).cast("bigint")).alias(s) for s in STEPS]
    return records.groupBy(F.lit(source).alias("source"), "ds").agg(*sums)


def reconcile(lines: DataFrame, bundles: DataFrame, documents: DataFrame) -> DataFrame:
    """(source, ds, landed, repeated, superseded, silver, staged) for every source and day with a record.

    landed = repeated + superseded + silver in every row. Silver keeps one claims line per facility and one entry per
    patient, over all days, and every study. Staging drops claims without a facility or a positive spend.
    """
    one = F.lit(1)
    copies = lines.groupBy("source_file", "line_no", "ds").agg(F.count(one).alias("n"))
    claims = silver_claims_frame(lines)
    staged = F.col("facility_id").isNotNull() & (F.col("avg_spending_hospital") > 0)
    entries = patient_versions(bundles)
    patients = latest_per_key(entries, ["patient_id"], patient_winning_order())
    tallies = [
        _tally(copies, "claims", landed=F.col("n"), repeated=F.col("n") - 1),
        _tally(claims, "claims", silver=one, staged=F.when(staged, 1).otherwise(0)),
        _tally(entries, "patients", landed=one),
        _tally(patients, "patients", silver=one, staged=one),
        _tally(silver_trials_frame(documents), "trials", landed=one, silver=one, staged=one),
    ]
    counts = reduce(DataFrame.unionByName, tallies).groupBy("source", "ds").agg(*[F.sum(s).alias(s) for s in STEPS])
    superseded = F.col("landed") - F.col("repeated") - F.col("silver")
    return counts.select("source", "ds", "landed", "repeated", superseded.alias("superseded"), "silver", "staged")


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Account of all landed claims lines, patient entries and studies per landing day."""
    return reconcile(landing.claim_rows(spark, root), landing.patient_bundles(spark, root), landing.trial_documents(spark, root))


LOAD_RECONCILIATION_SQL = f"""
WITH {q.SILVER_CLAIMS}, {q.SILVER_TRIALS}, {q.PATIENT_ENTRIES},
winners AS (SELECT ds FROM (SELECT ds, row_number() OVER (PARTITION BY patient_id ORDER BY last_updated DESC NULLS LAST, ds DESC,
            source_file DESC, entry_index DESC) AS place FROM patient_entries) WHERE place = 1),
landed AS (
  SELECT 'claims' AS source, ds, count(*) AS landed, count(*) - count(DISTINCT (source_file, line_no)) AS repeated FROM claim_rows GROUP BY ds
  UNION ALL SELECT 'patients', ds, count(*), 0 FROM patient_entries GROUP BY ds
  UNION ALL SELECT 'trials', ds, count(*), 0 FROM silver_trials GROUP BY ds),
kept AS (
  SELECT 'claims' AS source, ds, count(*) AS silver, count(*) FILTER (WHERE facility_id IS NOT NULL AND avg_spending_hospital > 0) AS staged
  FROM silver_claims GROUP BY ds
  UNION ALL SELECT 'patients', ds, count(*), count(*) FROM winners GROUP BY ds
  UNION ALL SELECT 'trials', ds, count(*), count(*) FROM silver_trials GROUP BY ds)
SELECT source, ds, landed, repeated, landed - repeated - coalesce(silver, 0) AS superseded, coalesce(silver, 0) AS silver, coalesce(staged, 0) AS staged
FROM landed LEFT JOIN kept USING (source, ds)
"""
