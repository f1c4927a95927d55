"""Jobs that relate claims to the patients behind them: readmissions, spend per cohort, attributes as of landing.

One patient or facility may have a large part of all lines. Lines are therefore reduced to one row per
patient, or per patient and day, before anything is compared within a patient.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.functions.dates import age_band, age_years, parse_iso_date_strict, parse_service_date, period_end, period_start, utc_date
from clinlake.functions.numbers import parse_spend, valid_spend
from clinlake.functions.text import repair_facility_id
from clinlake.operators.dedup import dedupe_lines, latest_per_key
from clinlake.plans import duckdb_sql as q
from clinlake.plans.care import merge_periods
from clinlake.plans.models import stg_patients
from clinlake.plans.patients_analytics import PATIENT_VERSIONS_SCD2_SQL, patient_history
from clinlake.session import as_of_date, lake_path
from clinlake.sources import landing
from clinlake.sources.builds import write_build

# ---------------------------------------------------------------- readmissions

INPATIENT = "inpatient"
# A stay counts as readmitted when the next one starts at most this many days after its last day.
READMISSION_DAYS = 30


def facility_readmissions(lines: DataFrame, within_days: int = READMISSION_DAYS) -> DataFrame:
    """(facility_id, stays, readmitted, readmission_rate) from inpatient lines.

    A stay is a run of overlapping or adjoining periods of one patient, at whatever facilities. It counts for
    each facility that has a line ending on its last day. Lines without a patient or a readable period are left
    out, and facility ids that cannot be repaired name no facility.
    """
    periods = lines.where(F.lower(F.trim("claim_type")) == INPATIENT).select(
        F.lower("patient_id").alias("patient_id"),
        parse_service_date(period_start("period")).alias("start"),
        parse_service_date(period_end("period")).alias("end"),
        repair_facility_id("facility_id").alias("facility_id"),
    )
    periods = periods.where(F.col("patient_id").isNotNull() & (F.col("start") <= F.col("end"))).distinct()
    stays = merge_periods(periods, "patient_id", "start", "end")
    # At most one row per patient and calendar day.
    in_order = Window.partitionBy("patient_id").orderBy("episode_start")
    followed = stays.select("patient_id", "episode_start", "episode_end").distinct().withColumn("next", F.lead("episode_start").over(in_order))
    back = F.coalesce(F.col("next") <= F.date_add("episode_end", within_days), F.lit(False))
    followed = stays.join(followed.select("patient_id", "episode_start", back.alias("back")), ["patient_id", "episode_start"])
    last_days = periods.where(F.col("facility_id").isNotNull()).join(followed, ["patient_id", "start"]).where(F.col("end") == F.col("episode_end"))
    counted = last_days.select("facility_id", "patient_id", "episode_start", "back").distinct().groupBy("facility_id")
    counts = counted.agg(F.count(F.lit(1)).alias("stays"), F.count_if("back").alias("readmitted"))
    return counts.withColumn("readmission_rate", F.col("readmitted") / F.col("stays"))


def readmission_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of each facility's inpatient stays after which the patient is back in hospital within 30 days."""
    return facility_readmissions(landing.claim_rows(spark, root))


READMISSION_RATES_SQL = f"""
WITH p AS (SELECT DISTINCT lower(patient_id) AS patient_id,
                  CASE WHEN regexp_full_match(trim(facility_id), '[0-9]{{1,7}}') THEN lpad(trim(facility_id), 7, '0') END AS facility_id,
                  {q.service_date("string_split(period, ' - ')[1]")} AS s, {q.service_date(q.period_end('period'))} AS e
           FROM claim_rows WHERE lower(trim(claim_type)) = 'inpatient'),
o AS (SELECT *, max(e) OVER (PARTITION BY patient_id ORDER BY s, e, facility_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
      FROM p WHERE patient_id IS NOT NULL AND s <= e),
g AS (SELECT *, sum(CASE WHEN reached IS NULL OR s > reached + 1 THEN 1 ELSE 0 END)
      OVER (PARTITION BY patient_id ORDER BY s, e, facility_id ROWS UNBOUNDED PRECEDING) AS stay FROM o),
n AS (SELECT patient_id, stay, max(e) AS last_day, lead(min(s)) OVER (PARTITION BY patient_id ORDER BY stay) AS next_start
      FROM g GROUP BY patient_id, stay),
f AS (SELECT DISTINCT facility_id, patient_id, stay, coalesce(next_start <= last_day + {READMISSION_DAYS}, false) AS back
      FROM g JOIN n USING (patient_id, stay) WHERE e = last_day AND facility_id IS NOT NULL)
SELECT facility_id, count(*) AS stays, count(*) FILTER (WHERE back) AS readmitted,
       count(*) FILTER (WHERE back) / count(*) AS readmission_rate
FROM f GROUP BY facility_id
"""


# ---------------------------------------------------------------- cohorts


def spend_by_cohort(patients: DataFrame, lines: DataFrame, as_of: _dt.date) -> DataFrame:
    """Patients, claimants, claims lines and mean valid hospital spend per age group and gender.

    Ids compare in lower case; a line that fits several patients counts for each. Patients without claims count
    as patients.
    """
    spend = valid_spend(parse_spend("avg_spndg_per_ep_hospital"))
    claims = dedupe_lines(lines, columns=["patient_id", "avg_spndg_per_ep_hospital"]).where(F.col("patient_id").isNotNull())
    claims = claims.groupBy(F.lower("patient_id").alias("key")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(spend).alias("spend"), F.count(spend).alias("spends")
    )
    people = patients.where(F.col("patient_id").isNotNull()).select(
        F.lower("patient_id").alias("key"), age_band(age_years("birth_date", as_of)).alias("age_group"), "gender"
    )
    return people.join(claims, "key", "left").groupBy("age_group", "gender").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count("lines").alias("claimants"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("claim_lines"),
        F.try_divide(F.sum("spend"), F.sum("spends")).alias("avg_hospital_spend"),
    )


def cohort_spend(spark: SparkSession, root: str) -> DataFrame:
    """Claims use and hospital spend of each patient cohort, published as a gold table."""
    cohorts = spend_by_cohort(stg_patients(spark, root), landing.claim_rows(spark, root), as_of_date(spark))
    return write_build(cohorts, lake_path(spark, root, "gold", "cohort_spend"))


COHORT_SPEND_SQL = f"""
WITH {q.SILVER_PATIENTS}, {q.DISTINCT_CLEAN_CLAIMS},
p AS (SELECT patient_id, gender, 2026 - year(birth_date) AS age FROM silver_patients WHERE patient_id IS NOT NULL)
SELECT CASE WHEN age < 18 THEN 'Pediatric (0-17)' WHEN age <= 35 THEN 'Young Adult (18-35)'
            WHEN age <= 65 THEN 'Adult (35-65)' ELSE 'Senior (65+)' END AS age_group,
       p.gender, count(DISTINCT p.patient_id) AS patients,
       count(DISTINCT CASE WHEN l.source_file IS NOT NULL THEN p.patient_id END) AS claimants,
       count(l.source_file) AS claim_lines, avg({q.valid('l.avg_spending_hospital')}) AS avg_hospital_spend
FROM p LEFT JOIN lines l ON lower(l.patient_id) = lower(p.patient_id) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- attributes as of landing


def attributes_at_landing(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Each claims line, once, with the version of its patient that was valid at the end of its landing day.

    ``history`` holds type-2 patient versions. Ids compare in lower case; of versions valid from the same
    instant the highest number wins, then the smallest id. Lines whose patient has no version by then keep nulls.
    """
    claims = dedupe_lines(lines, columns=["patient_id", "ds"]).withColumn("key", F.lower("patient_id")).withColumn("day", parse_iso_date_strict("ds"))
    versions = history.where(F.col("patient_id").isNotNull()).withColumns({"key": F.lower("patient_id"), "day": utc_date("valid_from")})
    newest = latest_per_key(versions, ["key", "day"], [F.col("valid_from").desc(), F.col("version_no").desc(), F.col("patient_id").asc()])
    version = F.struct("version_no", "gender", "birth_date_raw", (~F.col("is_current")).alias("outdated"))
    newest = newest.select("key", "day", version.alias("version"))
    asked = claims.select("key", "day").where(F.col("key").isNotNull() & F.col("day").isNotNull()).distinct()
    # One row per patient and day, however many lines and versions the day has.
    days = asked.withColumn("asked", F.lit(True)).join(newest, ["key", "day"], "full")
    valid = F.last("version", ignorenulls=True).over(Window.partitionBy("key").orderBy("day"))
    known = days.withColumn("valid", valid).where("asked").select("key", "day", "valid")
    return claims.join(known, ["key", "day"], "left").select("source_file", "line_no", "patient_id", "valid.*")


def claims_patient_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Claims lines with the patient attributes that were valid when each line landed."""
    return attributes_at_landing(landing.claim_rows(spark, root), patient_history(landing.patient_bundles(spark, root)))


CLAIMS_PATIENT_AS_OF_SQL = f"""
WITH h AS ({PATIENT_VERSIONS_SCD2_SQL}),
l AS (SELECT DISTINCT source_file, line_no, patient_id, ds FROM claim_rows),
m AS (SELECT l.source_file, l.line_no, h.version_no, h.gender, h.birth_date_raw, NOT h.is_current AS outdated,
             row_number() OVER (PARTITION BY l.source_file, l.line_no ORDER BY h.valid_from DESC, h.version_no DESC, h.patient_id) AS place
      FROM l JOIN h ON lower(h.patient_id) = lower(l.patient_id) AND h.valid_from < CAST(l.ds AS DATE) + 1)
SELECT l.source_file, l.line_no, l.patient_id, m.version_no, m.gender, m.birth_date_raw, m.outdated
FROM l LEFT JOIN m ON m.source_file = l.source_file AND m.line_no = l.line_no AND m.place = 1
"""
