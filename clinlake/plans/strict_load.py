"""Which landed files a load that stops at unreadable values would accept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.plans import duckdb_sql as q
from clinlake.plans.claims_silver import claims_acceptance
from clinlake.plans.patients_silver import bundles_acceptance
from clinlake.sources import landing


def strict_load_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per claims file and readable bundle, with its unreadable values and the first of them.

    A strict run of the silver jobs fails at the files that are not accepted, before it writes anything.
    """
    claims = claims_acceptance(landing.claim_rows(spark, root)).select(F.lit("claims").alias("source"), "*")
    return claims.unionByName(bundles_acceptance(landing.patient_bundles(spark, root)).select(F.lit("patients").alias("source"), "*"))


def _bad_spend(column: str) -> str:
    return f"CASE WHEN {column} IS NOT NULL AND {q.spend_missing(column)} THEN {column} END"


STRICT_LOAD_REPORT_SQL = f"""
WITH cells AS (
  SELECT source_file, line_no, unnest([0, 1, 2]) AS place,
         unnest([{_bad_spend('avg_spndg_per_ep_hospital')}, {_bad_spend('avg_spndg_per_ep_state')}, {_bad_spend('avg_spndg_per_ep_national')}]) AS bad
  FROM (SELECT DISTINCT source_file, line_no, avg_spndg_per_ep_hospital, avg_spndg_per_ep_state, avg_spndg_per_ep_national FROM claim_rows)
),
{q.PATIENT_ENTRIES},
births AS (
  SELECT b.source_file, CAST(e.entry_index AS BIGINT) AS position, CASE WHEN e.birth_date IS NULL THEN e.birth_date_raw END AS bad
  FROM patient_bundles b LEFT JOIN patient_entries e ON e.source_file = b.source_file WHERE b._corrupt_record IS NULL
)
SELECT 'claims' AS source, source_file, count(bad) = 0 AS accepted, count(bad) AS bad_values,
       min(line_no) FILTER (bad IS NOT NULL) AS first_position, arg_min(bad, line_no * 3 + place) FILTER (bad IS NOT NULL) AS first_value
FROM cells GROUP BY source_file
UNION ALL
SELECT 'patients', source_file, count(bad) = 0, count(bad), min(position) FILTER (bad IS NOT NULL), arg_min(bad, position) FILTER (bad IS NOT NULL)
FROM births GROUP BY source_file
"""
