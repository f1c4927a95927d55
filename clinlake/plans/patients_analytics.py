"""Analysis and data-quality jobs over landed patient bundles.

Bundles are flattened once into entries; patient-level jobs work on the
``Patient`` entries typed as in silver patients. Joins with claims aggregate
the claims side per patient key first, so the join moves one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.dates import parse_iso_date_strict, parse_iso_instant
from clinlake.functions.names import is_name_array
from clinlake.functions.text import is_blank
from clinlake.operators.components import connected_components
from clinlake.operators.dedup import dedupe_lines
from clinlake.operators.history import scd2_versions
from clinlake.plans import duckdb_sql as q
from clinlake.plans.claims_silver import clean_claim_lines
from clinlake.plans.patients_silver import (
    PATIENT_RESOURCE,
    bundle_entries,
    patient_entries,
    silver_patients_frame,
)
from clinlake.session import lake_path
from clinlake.sources import landing
from clinlake.sources.builds import write_build

# Gender codes a staged patient may carry; anything else is a violation.
ACCEPTED_GENDERS = ["male", "female", "other", "unknown"]


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return bundle_entries(landing.patient_bundles(spark, root))


def _patient_entries_raw(spark: SparkSession, root: str) -> DataFrame:
    return _entries(spark, root).where(F.col("resource_type") == PATIENT_RESOURCE)


# ---------------------------------------------------------------- entries


def patient_entries_flat(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of every readable bundle, one row each, fields as landed text."""
    return _entries(spark, root)


PATIENT_ENTRIES_FLAT_SQL = """
SELECT source_file, ds, CAST(i - 1 AS INTEGER) AS entry_index, entry[i].resource.resourceType AS resource_type,
       entry[i].resource.id AS resource_id, entry[i].resource.meta.versionId AS version_id,
       entry[i].resource.meta.lastUpdated AS last_updated, entry[i].resource.birthDate AS birth_date_raw,
       entry[i].resource.gender AS gender, entry[i].resource.name AS name_json
FROM (SELECT source_file, ds, entry, generate_series(1, len(entry)) AS idx
      FROM patient_bundles WHERE _corrupt_record IS NULL AND entry IS NOT NULL AND len(entry) > 0),
     unnest(idx) AS t(i)
"""


def resource_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Entries per landing day and resource type (exact text; null is its own type)."""
    return _entries(spark, root).groupBy("ds", "resource_type").agg(F.count(F.lit(1)).alias("entries"))


RESOURCE_COUNTS_DAILY_SQL = f"""
WITH e AS ({PATIENT_ENTRIES_FLAT_SQL})
SELECT ds, resource_type, count(*) AS entries FROM e GROUP BY 1, 2
"""


def profile_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Entries per resource type across all landed bundles."""
    return _entries(spark, root).groupBy("resource_type").agg(F.count(F.lit(1)).alias("entry_count"))


PROFILE_BUNDLES_SQL = f"""
WITH e AS ({PATIENT_ENTRIES_FLAT_SQL})
SELECT resource_type, count(*) AS entry_count FROM e GROUP BY 1
"""


def corrupt_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Bundle and trial files that could not be read as JSON, with the length of the kept text."""

    def corrupt(df: DataFrame, source: str) -> DataFrame:
        return df.where(F.col("_corrupt_record").isNotNull()).select(
            "source_file",
            F.lit(source).alias("source"),
            "ds",
            F.length("_corrupt_record").cast("int").alias("prefix_chars"),
        )

    return corrupt(landing.patient_bundles(spark, root), "patients").unionByName(
        corrupt(landing.trial_documents(spark, root), "trials")
    )


CORRUPT_FILE_REPORT_SQL = """
SELECT source_file, 'patients' AS source, ds, CAST(length(_corrupt_record) AS INTEGER) AS prefix_chars
FROM patient_bundles WHERE _corrupt_record IS NOT NULL
UNION ALL
SELECT source_file, 'trials', ds, CAST(length(_corrupt_record) AS INTEGER) FROM trial_documents
WHERE _corrupt_record IS NOT NULL
"""


# ---------------------------------------------------------------- validation


def patient_gender_violations(spark: SparkSession, root: str) -> DataFrame:
    """Gender codes on patient entries outside the accepted set, with entry and patient counts."""
    bad = _patient_entries_raw(spark, root).where(
        F.col("gender").isNotNull() & ~F.col("gender").isin(ACCEPTED_GENDERS)
    )
    return bad.groupBy("gender").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("resource_id").alias("patients")
    )


PATIENT_GENDER_VIOLATIONS_SQL = f"""
WITH e AS ({PATIENT_ENTRIES_FLAT_SQL})
SELECT gender, count(*) AS entries, count(DISTINCT resource_id) AS patients
FROM e WHERE resource_type = 'Patient' AND gender IS NOT NULL
  AND gender NOT IN ('male', 'female', 'other', 'unknown')
GROUP BY 1
"""


def quarantine_patient_entries(bundles: DataFrame) -> DataFrame:
    """One row per failing patient entry and reason."""
    entries = bundle_entries(bundles).where(F.col("resource_type") == PATIENT_RESOURCE)
    raw_birth = F.col("birth_date_raw")
    reasons = F.array(
        F.when(F.col("resource_id").isNull(), F.lit("missing_id")),
        F.when(raw_birth.isNotNull() & parse_iso_date_strict(raw_birth).isNull(), F.lit("bad_birth_date")),
        F.when(F.col("gender").isNotNull() & ~F.col("gender").isin(ACCEPTED_GENDERS), F.lit("bad_gender")),
        F.when(F.col("name_json").isNotNull() & ~is_name_array(F.col("name_json")), F.lit("bad_name")),
    )
    return entries.select(
        "source_file",
        "entry_index",
        F.col("resource_id").alias("patient_id"),
        F.explode(F.array_compact(reasons)).alias("reason"),
    )


def patient_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table of failing patient entries, stored as its own table."""
    bad = quarantine_patient_entries(landing.patient_bundles(spark, root))
    path = lake_path(spark, root, "quarantine", "patients")
    return write_build(bad, path)


PATIENT_QUARANTINE_SQL = f"""
WITH e AS ({PATIENT_ENTRIES_FLAT_SQL}), p AS (SELECT * FROM e WHERE resource_type = 'Patient')
SELECT source_file, entry_index, resource_id AS patient_id, 'missing_id' AS reason FROM p WHERE resource_id IS NULL
UNION ALL
SELECT source_file, entry_index, resource_id, 'bad_birth_date' FROM p
WHERE birth_date_raw IS NOT NULL AND NOT (regexp_full_match(birth_date_raw, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND try_strptime(birth_date_raw, '%Y-%m-%d') IS NOT NULL)
UNION ALL
SELECT source_file, entry_index, resource_id, 'bad_gender' FROM p
WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female', 'other', 'unknown')
UNION ALL
SELECT source_file, entry_index, resource_id, 'bad_name' FROM p
WHERE name_json IS NOT NULL AND NOT {q.is_name_array('name_json')}
"""


# ---------------------------------------------------------------- claims links


def orphan_claim_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids cited by claims lines that no landed bundle holds as a patient (exact text)."""
    cited = (
        landing.claim_rows(spark, root)
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("claim_rows"))
    )
    known = _patient_entries_raw(spark, root).select(F.col("resource_id").alias("patient_id")).distinct()
    return cited.join(known, "patient_id", "left_anti")


ORPHAN_CLAIM_PATIENTS_SQL = f"""
WITH e AS ({PATIENT_ENTRIES_FLAT_SQL}),
known AS (SELECT DISTINCT resource_id FROM e WHERE resource_type = 'Patient' AND resource_id IS NOT NULL)
SELECT patient_id, count(*) AS claim_rows FROM claim_rows
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT resource_id FROM known)
GROUP BY 1
"""


def patient_claim_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per silver patient: claims lines and facilities citing them (ids ignoring case) and the service span."""
    patients = silver_patients_frame(landing.patient_bundles(spark, root)).where(F.col("patient_id").isNotNull())
    distinct = dedupe_lines(landing.claim_rows(spark, root), columns=["patient_id", "facility_id", "period"])
    lines = clean_claim_lines(distinct).where(F.col("patient_id").isNotNull())
    facility = F.when(~is_blank(F.col("facility_id")), F.col("facility_id"))
    per_key = lines.groupBy(F.lower(F.col("patient_id")).alias("__key")).agg(
        F.count(F.lit(1)).alias("claim_lines"),
        F.count_distinct(facility).alias("facilities"),
        F.min("standardized_date").alias("first_service"),
        F.max("standardized_date").alias("last_service"),
    )
    joined = patients.select("patient_id", F.lower(F.col("patient_id")).alias("__key")).join(per_key, "__key", "left")
    return joined.select(
        "patient_id",
        F.coalesce(F.col("claim_lines"), F.lit(0)).cast("long").alias("claim_lines"),
        F.coalesce(F.col("facilities"), F.lit(0)).cast("long").alias("facilities"),
        "first_service",
        "last_service",
    )


PATIENT_CLAIM_COUNTS_SQL = f"""
WITH {q.DISTINCT_CLEAN_CLAIMS}, {q.SILVER_PATIENTS},
per_key AS (SELECT lower(patient_id) AS k, count(*) AS claim_lines,
                   count(DISTINCT CASE WHEN facility_id IS NOT NULL AND trim(facility_id) <> '' THEN facility_id END) AS facilities,
                   min(standardized_date) AS first_service, max(standardized_date) AS last_service
            FROM lines WHERE patient_id IS NOT NULL GROUP BY 1)
SELECT p.patient_id, coalesce(claim_lines, 0) AS claim_lines, coalesce(facilities, 0) AS facilities,
       first_service, last_service
FROM silver_patients p LEFT JOIN per_key ON lower(p.patient_id) = per_key.k
WHERE p.patient_id IS NOT NULL
"""


# ---------------------------------------------------------------- history and linkage


# Attributes that silver patients keeps from an entry; two entries with the same
# stamp that differ in any of them leave the winner to the tie-breakers alone.
TIE_ATTRIBUTES = ["birth_date_raw", "gender", "last_name", "first_name"]


def patient_stamp_ties(bundles: DataFrame) -> DataFrame:
    """Patient ids whose entries in several bundles share a lastUpdated stamp but differ in attributes.

    Silver patients keeps the entry with the latest stamp; for these groups the
    stamp cannot decide, so landing day, file name and entry position pick the
    winner. Each row is one (patient id, stamp) group with its entry, bundle and
    attribute-version counts. The grouping is a hash aggregate with partial
    steps before the shuffle, so a patient id with very many entries is reduced
    in every map task.
    """
    entries = patient_entries(bundles).where(F.col("patient_id").isNotNull() & F.col("last_updated").isNotNull())
    version = F.struct(*[F.col(c) for c in TIE_ATTRIBUTES])
    grouped = entries.groupBy("patient_id", "last_updated").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("source_file").alias("bundles"),
        F.countDistinct(version).alias("versions"),
    )
    return grouped.where((F.col("bundles") >= 2) & (F.col("versions") >= 2))


def patient_duplicate_entries(spark: SparkSession, root: str) -> DataFrame:
    """Unresolvable same-stamp patient versions across bundles, to audit the silver tie-break."""
    return patient_stamp_ties(landing.patient_bundles(spark, root))


_TIE_VERSION_SQL = "struct_pack(" + ", ".join(f"{c} := {c}" for c in TIE_ATTRIBUTES) + ")"

PATIENT_DUPLICATE_ENTRIES_SQL = f"""
WITH {q.PATIENT_ENTRIES}
SELECT patient_id, last_updated, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT source_file) AS BIGINT) AS bundles,
       CAST(count(DISTINCT {_TIE_VERSION_SQL}) AS BIGINT) AS versions
FROM patient_entries
WHERE patient_id IS NOT NULL AND last_updated IS NOT NULL
GROUP BY patient_id, last_updated
HAVING count(DISTINCT source_file) >= 2 AND count(DISTINCT {_TIE_VERSION_SQL}) >= 2
"""


def patient_history(bundles: DataFrame) -> DataFrame:
    """Type-2 versions of each patient's gender, birth date text and name JSON."""
    entries = (
        bundle_entries(bundles)
        .where((F.col("resource_type") == PATIENT_RESOURCE) & F.col("resource_id").isNotNull())
        .withColumn("updated_at", parse_iso_instant(F.col("last_updated")))
        .where(F.col("updated_at").isNotNull())
        .withColumnRenamed("resource_id", "patient_id")
    )
    return scd2_versions(
        entries,
        key="patient_id",
        order_by=["updated_at", "ds", "source_file", "entry_index"],
        attributes=["gender", "birth_date_raw", "name_json"],
        effective="updated_at",
    )


def patient_versions_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 patient history, stored as a table; a rerun on the same input gives the same versions."""
    history = patient_history(landing.patient_bundles(spark, root))
    path = lake_path(spark, root, "gold", "patient_versions_scd2")
    return write_build(history, path)


PATIENT_VERSIONS_SCD2_SQL = f"""
WITH {q.PATIENT_ENTRIES},
e AS (SELECT patient_id, last_updated, ds, source_file, entry_index, gender, birth_date_raw, name_json
      FROM patient_entries WHERE patient_id IS NOT NULL AND last_updated IS NOT NULL),
s AS (SELECT *, row_number() OVER w = 1
             OR gender IS DISTINCT FROM lag(gender) OVER w
             OR birth_date_raw IS DISTINCT FROM lag(birth_date_raw) OVER w
             OR name_json IS DISTINCT FROM lag(name_json) OVER w AS start
      FROM e WINDOW w AS (PARTITION BY patient_id ORDER BY last_updated, ds, source_file, entry_index)),
v AS (SELECT * FROM s WHERE start)
SELECT patient_id,
       CAST(row_number() OVER w AS INTEGER) AS version_no, gender, birth_date_raw, name_json,
       last_updated AS valid_from, lead(last_updated) OVER w AS valid_to, lead(last_updated) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY patient_id ORDER BY last_updated, ds, source_file, entry_index)
"""


def linkage_signatures(entries: DataFrame) -> DataFrame:
    """(node, sig) for patient entries with a last name, first given name and birth date."""
    first_given = F.substring_index(F.col("first_name"), " ", 1)
    sig = F.array(
        F.lower(F.trim(F.col("last_name"))),
        F.lower(F.trim(first_given)),
        F.col("birth_date").cast("string"),
    )
    complete = F.col("last_name").isNotNull() & F.col("first_name").isNotNull() & F.col("birth_date").isNotNull()
    return entries.where(complete & F.col("patient_id").isNotNull()).select(
        F.col("patient_id").alias("node"), sig.alias("sig")
    )


def link_patient_records(bundles: DataFrame) -> DataFrame:
    """(patient_id, cluster_id, cluster_size): ids linked transitively by equal signatures."""
    entries = patient_entries(bundles)
    nodes = entries.where(F.col("patient_id").isNotNull()).select(F.col("patient_id").alias("node"))
    comps = connected_components(nodes, linkage_signatures(entries))
    return comps.select(
        F.col("node").alias("patient_id"), F.col("component").alias("cluster_id"), F.col("size").alias("cluster_size")
    )


def patient_record_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of patient ids that probably denote one person, stored as a table."""
    linked = link_patient_records(landing.patient_bundles(spark, root))
    path = lake_path(spark, root, "gold", "patient_record_linkage")
    return write_build(linked, path)
