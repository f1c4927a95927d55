"""Staging views, gold models and the bronze-to-silver entry point.

Staging renames and filters silver rows for analysis; gold aggregates them.
Jobs here take the landing-table folder, build what they need and store their
result under the lake root.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.dates import age_band, age_years, parse_partial_date
from clinlake.operators.quality import raise_on_failures, run_rules, schema_issues
from clinlake.operators.ranking import global_row_number
from clinlake.plans import duckdb_sql as q
from clinlake.plans.claims_silver import SILVER_CLAIMS_PATH, silver_claims_frame, write_silver_claims
from clinlake.plans.patients_silver import SILVER_PATIENTS_PATH, silver_patients_frame, write_silver_patients
from clinlake.plans.trials_silver import silver_trials_frame
from clinlake.session import AS_OF_DATE, as_of_date, lake_path, run_timestamp
from clinlake.sources import landing
from clinlake.sources.builds import latest_build, write_build
from clinlake.sources.files import input_listing, is_fresh, mark_fresh, read_stored

# Status given to a study that reports none.
UNKNOWN_STATUS = "Unknown"


# ---------------------------------------------------------------- staging


def stg_claims_frame(silver: DataFrame) -> DataFrame:
    """Claims with a facility and a hospital spend above 0 (NaN counts as above).

    Runs after the one-row-per-facility step, so a facility whose winning row
    fails the filter disappears. State and national sentinels stay.
    """
    kept = silver.where(F.col("facility_id").isNotNull() & (F.col("avg_spending_hospital") > 0))
    return kept.select(
        "facility_id",
        "facility_name",
        "period",
        F.col("standardized_date").alias("service_date"),
        "avg_spending_hospital",
        "avg_spending_state",
        "avg_spending_national",
        "year",
        "month",
        F.col("ingestion_timestamp").alias("processed_at"),
    )


def stg_patients_frame(silver: DataFrame) -> DataFrame:
    """Silver patients renamed for analysis."""
    return silver.select(
        "patient_id",
        "first_name",
        "last_name",
        "gender",
        "birth_date",
        F.col("year").alias("birth_year"),
        F.col("month").alias("birth_month"),
        F.col("ingestion_timestamp").alias("processed_at"),
    )


def stg_trials_frame(silver: DataFrame) -> DataFrame:
    """Every silver study row with its start date parsed and a status filled in."""
    return silver.select(
        "nct_id",
        F.col("start_date").alias("start_date_raw"),
        parse_partial_date(F.col("start_date")).alias("start_date"),
        F.coalesce(F.col("status"), F.lit(UNKNOWN_STATUS)).alias("status"),
    )


def stg_claims(spark: SparkSession, root: str) -> DataFrame:
    """Staged claims from all landed lines."""
    return stg_claims_frame(silver_claims_frame(landing.claim_rows(spark, root), run_timestamp(spark)))


def stg_patients(spark: SparkSession, root: str) -> DataFrame:
    """Staged patients from all landed bundles."""
    return stg_patients_frame(silver_patients_frame(landing.patient_bundles(spark, root), run_timestamp(spark)))


def stg_trials(spark: SparkSession, root: str) -> DataFrame:
    """Staged trials from all landed dumps."""
    return stg_trials_frame(silver_trials_frame(landing.trial_documents(spark, root), run_timestamp(spark)))


STG_CLAIMS_SQL = f"""
WITH {q.SILVER_CLAIMS}
SELECT facility_id, facility_name, period, standardized_date AS service_date, avg_spending_hospital,
       avg_spending_state, avg_spending_national, year, month, ingestion_timestamp AS processed_at
FROM silver_claims WHERE facility_id IS NOT NULL AND avg_spending_hospital > 0
"""

STG_PATIENTS_SQL = f"""
WITH {q.SILVER_PATIENTS}
SELECT patient_id, first_name, last_name, gender, birth_date, year AS birth_year, month AS birth_month,
       ingestion_timestamp AS processed_at
FROM silver_patients
"""

STG_TRIALS_SQL = f"""
WITH {q.SILVER_TRIALS}
SELECT nct_id, start_date AS start_date_raw, {q.partial_date('start_date')} AS start_date,
       coalesce(status, 'Unknown') AS status
FROM silver_trials
"""


# ---------------------------------------------------------------- gold


def cohort_summary_frame(stg: DataFrame, as_of: _dt.date = AS_OF_DATE, completed_age: bool = False) -> DataFrame:
    """Distinct patients per age group and gender.

    Age is the calendar-year difference by default, completed years on request.
    A null age falls in the last band. Null ids are not counted, but a group
    holding only null ids still appears with 0.
    """
    age = age_years(F.col("birth_date"), as_of, completed=completed_age)
    banded = stg.select(age_band(age).alias("age_group"), "gender", "patient_id")
    counted = banded.groupBy("age_group", "gender").agg(F.count_distinct("patient_id").alias("patient_count"))
    return counted.orderBy(F.col("age_group").asc_nulls_last(), F.col("gender").asc_nulls_last())


def trial_counts_frame(stg: DataFrame) -> DataFrame:
    """Study rows with a parsed start date per status and start year (non-null ids counted)."""
    dated = stg.where(F.col("start_date").isNotNull())
    counted = dated.groupBy("status", F.year("start_date").cast("long").alias("trial_year")).agg(
        F.count("nct_id").alias("trial_count")
    )
    return counted.orderBy(
        F.col("trial_count").desc(), F.col("status").asc_nulls_last(), F.col("trial_year").asc_nulls_last()
    )


def _publish(spark: SparkSession, root: str, df: DataFrame, *parts: str) -> DataFrame:
    return write_build(df, lake_path(spark, root, *parts))


def patient_cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold cohort summary as of the run date, published as a gold table."""
    gold = cohort_summary_frame(stg_patients(spark, root), as_of_date(spark))
    stored = _publish(spark, root, gold, "gold", "patient_cohort_summary")
    return stored.orderBy(F.col("age_group").asc_nulls_last(), F.col("gender").asc_nulls_last())


def patient_cohort_summary_completed_age(spark: SparkSession, root: str) -> DataFrame:
    """Cohort summary with age in completed years."""
    return cohort_summary_frame(stg_patients(spark, root), as_of_date(spark), completed_age=True)


def trial_completion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Gold trial counts per status and start year, published as a gold table."""
    gold = trial_counts_frame(stg_trials(spark, root))
    stored = _publish(spark, root, gold, "gold", "trial_completion_rates")
    return stored.orderBy(
        F.col("trial_count").desc(), F.col("status").asc_nulls_last(), F.col("trial_year").asc_nulls_last()
    )


def _cohort_sql(age_expr: str) -> str:
    return f"""
WITH {q.SILVER_PATIENTS},
aged AS (SELECT patient_id, gender, {age_expr} AS age FROM silver_patients)
SELECT CASE WHEN age < 18 THEN 'Pediatric (0-17)' WHEN age BETWEEN 18 AND 35 THEN 'Young Adult (18-35)'
            WHEN age BETWEEN 35 AND 65 THEN 'Adult (35-65)' ELSE 'Senior (65+)' END AS age_group,
       gender, count(DISTINCT patient_id) AS patient_count
FROM aged GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


PATIENT_COHORT_SUMMARY_SQL = _cohort_sql("2026 - year(birth_date)")
PATIENT_COHORT_SUMMARY_COMPLETED_AGE_SQL = _cohort_sql(
    "2026 - year(birth_date) - CASE WHEN month(birth_date) > 3 OR (month(birth_date) = 3 AND day(birth_date) > 29) "
    "THEN 1 ELSE 0 END"
)

TRIAL_COMPLETION_RATES_SQL = f"""
WITH {q.SILVER_TRIALS},
stg AS (SELECT nct_id, {q.partial_date('start_date')} AS start_date, coalesce(status, 'Unknown') AS status
        FROM silver_trials)
SELECT status, CAST(year(start_date) AS BIGINT) AS trial_year, count(nct_id) AS trial_count
FROM stg WHERE start_date IS NOT NULL GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2
"""


# ---------------------------------------------------------------- patient-claims view


class MissingJoinKeyError(ValueError):
    """The claims table carries no patient id to join on."""


def join_patients_claims(patients: DataFrame, claims: DataFrame, key: str = "patient_id") -> DataFrame:
    """Inner join on the exact key; claims lose their load stamp and partition columns first.

    The surviving ``year`` and ``month`` are therefore the patient's. Null keys
    never match. No side is forced to broadcast: both grow with the data, and
    adaptive execution picks broadcast only when a side turns out small.
    """
    if key not in claims.columns:
        raise MissingJoinKeyError(f"claims have no {key!r} column; use bridge_join for a demo link")
    right = claims.drop("ingestion_timestamp", "year", "month")
    return patients.join(right, [key], "inner")


def stored_silver(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored silver patients and claims tables, rebuilt unless they were built from exactly the files landed now."""
    patients_schema = silver_patients_frame(landing.patient_bundles(spark, root)).schema
    claims_schema = silver_claims_frame(landing.claim_rows(spark, root)).schema
    tables = []
    for parts, table, build, schema in (
        (SILVER_PATIENTS_PATH, "patient_bundles", write_silver_patients, patients_schema),
        (SILVER_CLAIMS_PATH, "claim_rows", write_silver_claims, claims_schema),
    ):
        path = lake_path(spark, root, *parts)
        listing = input_listing(spark, [landing.table_path(root, table)])
        folder = latest_build(spark, path)
        if folder is None or not is_fresh(spark, folder, listing):
            build(spark, root)
            folder = latest_build(spark, path)
            mark_fresh(spark, folder, listing)
        tables.append(read_stored(spark, folder, schema))
    return tables[0], tables[1]


def patient_claims_view(spark: SparkSession, root: str) -> DataFrame:
    """Join the stored silver tables and store the result as a gold table."""
    patients, claims = stored_silver(spark, root)
    view = join_patients_claims(patients, claims)
    return _publish(spark, root, view, "gold", "patient_claims_view")


PATIENT_CLAIMS_VIEW_SQL = f"""
WITH {q.SILVER_CLAIMS}, {q.SILVER_PATIENTS}
SELECT p.patient_id, p.birth_date_raw, p.gender, p.last_name, p.first_name, p.birth_date, p.last_updated,
       p.ingestion_timestamp, p.year, p.month, c.source_file, c.line_no, c.ds, c.facility_id, c.facility_name,
       c.state, c.period, c.claim_type, c.avg_spending_hospital, c.avg_spending_state, c.avg_spending_national,
       c.percent_of_spndg_hospital, c.end_date_raw, c.standardized_date
FROM silver_patients p JOIN silver_claims c ON p.patient_id = c.patient_id
"""


def patient_claims_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the stored patient-claims view by (patient_id, facility_id)."""
    view = patient_claims_view(spark, root)
    return (
        view.select("patient_id", "facility_id", "last_name", "claim_type", "standardized_date")
        .orderBy(F.col("patient_id").asc_nulls_last(), F.col("facility_id").asc_nulls_last())
        .limit(n)
    )


PATIENT_CLAIMS_PREVIEW_SQL = f"""
WITH {q.SILVER_CLAIMS}, {q.SILVER_PATIENTS}
SELECT p.patient_id, c.facility_id, p.last_name, c.claim_type, c.standardized_date
FROM silver_patients p JOIN silver_claims c ON p.patient_id = c.patient_id
ORDER BY 1, 2 LIMIT 5
"""


# ---------------------------------------------------------------- numbering and bridge


def sequence_patients(stg: DataFrame, rows_per_range: int | None = None) -> DataFrame:
    """(patient_id, seq): patients numbered 1..N by id in code-point order, null last."""
    kwargs = {"rows_per_range": rows_per_range} if rows_per_range else {}
    return global_row_number(stg.select("patient_id"), ["patient_id"], "seq", nulls_last=True, **kwargs)


def patient_sequence_ids(spark: SparkSession, root: str) -> DataFrame:
    """Staged patients numbered 1..N in id order, consecutive whatever the partitioning."""
    return sequence_patients(stg_patients(spark, root)).select("patient_id", "seq")


PATIENT_SEQUENCE_IDS_SQL = f"""
WITH {q.SILVER_PATIENTS}
SELECT patient_id, row_number() OVER (ORDER BY patient_id NULLS LAST) AS seq FROM silver_patients
"""

# Number of bucket keys the demo bridge deals claims into.
BRIDGE_BUCKETS = 10


def bridge_link(patients: DataFrame, claims: DataFrame, buckets: int = BRIDGE_BUCKETS) -> DataFrame:
    """Demo link for claims without patient ids: a bucket key, never the real ids.

    Patients get their sequence number as the key; claims, numbered by facility
    id (null last), get ``(r - 1) mod buckets``. Only patients numbered below
    ``buckets`` can match, so that side has at most ``buckets`` rows and is
    broadcast; the claims side is never shuffled for the join.
    """
    numbered_patients = sequence_patients(patients.select("patient_id"))
    candidates = numbered_patients.where(F.col("seq") < buckets).select(
        "patient_id", F.col("seq").cast("string").alias("bridge_key")
    )
    claim_side = claims.drop("patient_id", "ingestion_timestamp", "year", "month")
    numbered_claims = global_row_number(claim_side.select("facility_id"), ["facility_id"], "__r")
    keyed = numbered_claims.select(
        "facility_id", F.pmod(F.col("__r") - 1, F.lit(buckets)).cast("string").alias("bridge_key")
    )
    return keyed.join(F.broadcast(candidates), "bridge_key").select("patient_id", "facility_id", "bridge_key")


def bridge_join(spark: SparkSession, root: str) -> DataFrame:
    """Demo bucket link of silver patients to silver claims."""
    patients = silver_patients_frame(landing.patient_bundles(spark, root), run_timestamp(spark))
    claims = silver_claims_frame(landing.claim_rows(spark, root), run_timestamp(spark))
    return bridge_link(patients, claims)


BRIDGE_JOIN_SQL = f"""
WITH {q.SILVER_CLAIMS}, {q.SILVER_PATIENTS},
p AS (SELECT patient_id, CAST(row_number() OVER (ORDER BY patient_id NULLS LAST) AS VARCHAR) AS bridge_key
      FROM silver_patients),
c AS (SELECT facility_id, CAST((row_number() OVER (ORDER BY facility_id NULLS LAST) - 1) % 10 AS VARCHAR) AS bridge_key
      FROM silver_claims)
SELECT p.patient_id, c.facility_id, c.bridge_key FROM c JOIN p ON c.bridge_key = p.bridge_key
"""


# ---------------------------------------------------------------- runs and reports


def bronze_to_silver_run(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Build silver claims, then silver patients; one row per table with the rows written.

    A failure in the claims step propagates before patients are touched. ``strict`` runs fail at unreadable values.
    Rows are counted in the builds themselves, which later runs leave as they are.
    """
    claims = write_silver_claims(spark, root, strict=strict)
    patients = write_silver_patients(spark, root, strict=strict)

    def written(stored: DataFrame, name: str) -> DataFrame:
        return stored.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written"
        )

    return written(claims, "claims").unionByName(written(patients, "patients"))


BRONZE_TO_SILVER_RUN_SQL = f"""
WITH {q.SILVER_CLAIMS}, {q.SILVER_PATIENTS}
SELECT 'claims' AS table_name, count(*) AS rows_written FROM silver_claims
UNION ALL SELECT 'patients', count(*) FROM silver_patients
"""


def schema_check_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing columns and type mismatches of both silver tables against the declared contracts."""
    contracts = landing.schema_contracts(spark, root)
    claims = silver_claims_frame(landing.claim_rows(spark, root), run_timestamp(spark))
    patients = silver_patients_frame(landing.patient_bundles(spark, root), run_timestamp(spark))
    return schema_issues(claims, contracts.where(F.col("contract") == "claims")).unionByName(
        schema_issues(patients, contracts.where(F.col("contract") == "patients"))
    )


def silver_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (year, month) partition of silver claims and silver patients."""
    claims = silver_claims_frame(landing.claim_rows(spark, root), run_timestamp(spark))
    patients = silver_patients_frame(landing.patient_bundles(spark, root), run_timestamp(spark))

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "year", "month", "row_count"
        )

    return counts(claims, "claims").unionByName(counts(patients, "patients"))


SILVER_PARTITION_COUNTS_SQL = f"""
WITH {q.SILVER_CLAIMS}, {q.SILVER_PATIENTS}
SELECT 'claims' AS table_name, year, month, count(*) AS row_count FROM silver_claims GROUP BY 2, 3
UNION ALL SELECT 'patients', year, month, count(*) FROM silver_patients GROUP BY 2, 3
"""


def gold_build_and_test(spark: SparkSession, root: str, fail_on_error: bool = False) -> DataFrame:
    """Publish staging views and gold tables, then evaluate every declared quality rule.

    Returns one row per rule. With ``fail_on_error`` the report is produced and
    then the run fails when any rule failed.
    """
    views = {
        "stg_claims": stg_claims(spark, root),
        "stg_patients": stg_patients(spark, root),
        "stg_trials": stg_trials(spark, root),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    patient_cohort_summary(spark, root)
    trial_completion_rates(spark, root)
    rules = landing.quality_rules(spark, root).collect()
    models = {name: spark.table(name) for name in views}
    report = run_rules(models, rules)
    if fail_on_error:
        raise_on_failures(report.collect())
    return report


GOLD_BUILD_AND_TEST_SQL = f"""
WITH {q.SILVER_CLAIMS}, {q.SILVER_PATIENTS},
stg_p AS (SELECT * FROM silver_patients),
stg_c AS (SELECT * FROM silver_claims WHERE facility_id IS NOT NULL AND avg_spending_hospital > 0),
results AS (
  SELECT r.model, r.column_name, r.rule,
    CASE
      WHEN r.model = 'stg_patients' AND r.column_name = 'patient_id' AND r.rule = 'not_null'
        THEN (SELECT count(*) FROM stg_p WHERE patient_id IS NULL)
      WHEN r.model = 'stg_patients' AND r.column_name = 'patient_id' AND r.rule = 'unique'
        THEN (SELECT count(*) FROM (SELECT patient_id FROM stg_p WHERE patient_id IS NOT NULL
                                    GROUP BY 1 HAVING count(*) > 1))
      WHEN r.model = 'stg_patients' AND r.column_name = 'gender' AND r.rule = 'accepted_values'
        THEN (SELECT count(DISTINCT gender) FROM stg_p WHERE gender IS NOT NULL AND NOT list_contains(r.accepted, gender))
      WHEN r.model = 'stg_claims' AND r.column_name = 'facility_id' AND r.rule = 'not_null'
        THEN (SELECT count(*) FROM stg_c WHERE facility_id IS NULL)
    END AS failures
  FROM quality_rules r
)
SELECT model, column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results
"""
