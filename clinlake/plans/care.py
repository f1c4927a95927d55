"""Jobs that follow patients through their claims: episodes of care, timelines and the de-identified extract.

A few patients may have a large part of all lines. No job here gathers a patient's lines in one task:
they are first reduced to one row per patient and day, or numbered over the whole table.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.functions.dates import age_years, parse_iso_instant, parse_service_date, period_end, period_start, utc_date
from clinlake.functions.numbers import parse_spend
from clinlake.operators.dedup import dedupe_lines
from clinlake.operators.ranking import ROWS_PER_RANGE, keyed_row_number
from clinlake.plans import duckdb_sql as q
from clinlake.plans.patients_silver import PATIENT_RESOURCE, bundle_entries, silver_patients_frame
from clinlake.session import as_of_date, lake_path
from clinlake.sources import landing
from clinlake.sources.builds import write_build

# ---------------------------------------------------------------- episodes


def merge_periods(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """(key, start, episode_start, episode_end) for every distinct start: periods that overlap or adjoin are one episode.

    Only the latest end of each start matters, so a key brings at most one row per calendar day to its task.
    Periods that touch belong together transitively. ``start`` and ``end`` are dates with start <= end.
    """
    longest = periods.groupBy(key, start).agg(F.max(end).alias("__end"))
    in_order = Window.partitionBy(key).orderBy(start)
    reached = F.max("__end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = longest.withColumn("__opens", F.when(reached.isNull() | (F.col(start) > F.date_add(reached, 1)), F.col(start)))
    numbered = opened.withColumn("episode_start", F.max("__opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy(key, "episode_start")
    return numbered.select(key, start, "episode_start", F.max("__end").over(whole).alias("episode_end"))


def episodes_of_care(lines: DataFrame) -> DataFrame:
    """(patient_id, episode_start, episode_end, claim_lines, facilities) from claims lines; ids compare in lower case.

    Lines without a patient, or whose period has no readable start and end in this order, are left out. A
    null or blank facility is none.
    """
    dated = dedupe_lines(lines, columns=["patient_id", "period", "facility_id"]).select(
        F.lower("patient_id").alias("patient_id"),
        parse_service_date(period_start("period")).alias("start"),
        parse_service_date(period_end("period")).alias("end"),
        F.when(F.trim("facility_id") != "", F.col("facility_id")).alias("facility_id"),
    )
    dated = dated.where(F.col("patient_id").isNotNull() & (F.col("start") <= F.col("end")))
    # One row per patient, start and facility is all that episodes are made of.
    reduced = dated.groupBy("patient_id", "start", "facility_id").agg(F.max("end").alias("end"), F.count(F.lit(1)).alias("lines"))
    merged = merge_periods(reduced, "patient_id", "start", "end")
    return (
        reduced.join(merged, ["patient_id", "start"])
        .groupBy("patient_id", "episode_start", "episode_end", "facility_id")
        .agg(F.sum("lines").alias("lines"))
        .groupBy("patient_id", "episode_start", "episode_end")
        .agg(F.sum("lines").alias("claim_lines"), F.count("facility_id").alias("facilities"))
    )


def care_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Continuous episodes of care: each patient's overlapping or adjoining claim periods joined."""
    return episodes_of_care(landing.claim_rows(spark, root))


CARE_EPISODES_SQL = f"""
WITH lines AS (SELECT DISTINCT source_file, line_no, lower(patient_id) AS patient_id, facility_id, period FROM claim_rows),
p AS (SELECT patient_id, facility_id, {q.service_date("string_split(period, ' - ')[1]")} AS s, {q.service_date(q.period_end('period'))} AS e FROM lines),
o AS (SELECT *, max(e) OVER (PARTITION BY patient_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
      FROM p WHERE patient_id IS NOT NULL AND s <= e),
g AS (SELECT *, sum(CASE WHEN reached IS NULL OR s > reached + 1 THEN 1 ELSE 0 END)
      OVER (PARTITION BY patient_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS episode FROM o)
SELECT patient_id, min(s) AS episode_start, max(e) AS episode_end, count(*) AS claim_lines,
       count(DISTINCT CASE WHEN trim(facility_id) <> '' THEN facility_id END) AS facilities
FROM g GROUP BY patient_id, episode
"""


# ---------------------------------------------------------------- timeline


def timeline(bundles: DataFrame, lines: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """All record updates and claims of every patient, numbered by date within the patient.

    Undated events come last; events of a day are ordered by kind, file and position.
    """
    entries = bundle_entries(bundles).where((F.col("resource_type") == PATIENT_RESOURCE) & F.col("resource_id").isNotNull())
    records = entries.select(
        F.lower("resource_id").alias("patient_id"),
        F.lit("record").alias("kind"),
        utc_date(parse_iso_instant("last_updated")).alias("event_date"),
        "source_file",
        F.col("entry_index").cast("bigint").alias("position"),
        F.lit(None).cast("string").alias("facility_id"),
    )
    claims = dedupe_lines(lines, columns=["patient_id", "period", "facility_id"]).where(F.col("patient_id").isNotNull()).select(
        F.lower("patient_id").alias("patient_id"),
        F.lit("claim").alias("kind"),
        parse_service_date(period_end("period")).alias("event_date"),
        "source_file",
        F.col("line_no").alias("position"),
        "facility_id",
    )
    events = records.unionByName(claims)
    numbered = keyed_row_number(events, ["patient_id"], ["event_date", "kind", "source_file", "position"], "seq", rows_per_range)
    return numbered.select("patient_id", "seq", "kind", "event_date", "source_file", "position", "facility_id")


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Everything known about each patient in one ordered timeline."""
    return timeline(landing.patient_bundles(spark, root), landing.claim_rows(spark, root))


PATIENT_TIMELINE_SQL = f"""
WITH {q.PATIENT_ENTRIES}, {q.DISTINCT_CLEAN_CLAIMS},
events AS (
  SELECT lower(patient_id) AS patient_id, 'record' AS kind, CAST(last_updated AS DATE) AS event_date, source_file,
         CAST(entry_index AS BIGINT) AS position, CAST(NULL AS VARCHAR) AS facility_id
  FROM patient_entries WHERE patient_id IS NOT NULL
  UNION ALL
  SELECT lower(patient_id), 'claim', standardized_date, source_file, line_no, facility_id FROM lines WHERE patient_id IS NOT NULL
)
SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY event_date NULLS LAST, kind, source_file, position) AS seq,
       kind, event_date, source_file, position, facility_id
FROM events
"""


# ---------------------------------------------------------------- de-identified extract

# Session setting that holds the secret behind pseudonyms. Spark redacts settings whose name holds "secret".
PSEUDONYM_SECRET_CONF = "spark.clinlake.pseudonym.secret"
# Ages above this one are published as one age, since very old patients are few.
OLDEST_PUBLISHED_AGE = 90


def keyed_pseudonym(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of ``text`` in hex: equal for equal texts, and not to be recomputed without ``secret``.

    Keys derived from the secret stand in the query plan, so plans and event logs deserve the same care.
    """
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def deidentify(lines: DataFrame, patients: DataFrame, secret: bytes, as_of) -> DataFrame:
    """Claims with their patients' age and gender, under pseudonyms; no names, ids or exact dates."""
    published = ["facility_id", "state", "claim_type"]
    claims = dedupe_lines(lines, columns=["patient_id", "period", "avg_spndg_per_ep_hospital", *published]).select(
        F.lower("patient_id").alias("__key"),
        *published,
        F.year(parse_service_date(period_end("period"))).alias("service_year"),
        parse_spend("avg_spndg_per_ep_hospital").alias("avg_spending_hospital"),
    )
    age = age_years("birth_date", as_of)
    people = patients.where(F.col("patient_id").isNotNull()).select(
        F.lower("patient_id").alias("__key"),
        keyed_pseudonym(F.col("patient_id"), secret).alias("pseudo_id"),
        F.when(age.isNotNull(), F.least(age, F.lit(OLDEST_PUBLISHED_AGE))).alias("age"),
        "gender",
    )
    return claims.join(people, "__key").select("pseudo_id", "age", "gender", *published, "service_year", "avg_spending_hospital")


def deidentified_claims(spark: SparkSession, root: str) -> DataFrame:
    """Research extract of claims, stored as a table of its own.

    Pseudonyms follow from the secret in ``spark.clinlake.pseudonym.secret``. Without one, a random secret is
    used and forgotten, so the pseudonyms of two runs cannot be linked.
    """
    configured = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    secret = configured.encode() if configured else secrets.token_bytes(32)
    patients = silver_patients_frame(landing.patient_bundles(spark, root))
    extract = deidentify(landing.claim_rows(spark, root), patients, secret, as_of_date(spark))
    return write_build(extract, lake_path(spark, root, "gold", "deidentified_claims"))


# The pseudonym stands for one silver patient; which text it is, is free.
DEIDENTIFIED_CLAIMS_SQL = f"""
WITH {q.SILVER_PATIENTS}, {q.DISTINCT_CLEAN_CLAIMS}
SELECT p.patient_id AS pseudo_id, CAST(CASE WHEN p.birth_date IS NOT NULL THEN least(2026 - year(p.birth_date), 90) END AS INTEGER) AS age, p.gender, c.facility_id, c.state, c.claim_type,
       CAST(year(c.standardized_date) AS INTEGER) AS service_year, c.avg_spending_hospital
FROM lines c JOIN silver_patients p ON lower(p.patient_id) = lower(c.patient_id)
"""
