"""DuckDB SQL fragments used by the plain-SQL versions that test each job.

Each job module states, next to its code, a plain-SQL version of what it
returns. These fragments spell the shared cleaning rules once: spend text to
double with the -1.0 sentinel, the service end date of a reporting period, and
the cleaned claims lines.
"""

from __future__ import annotations

# Decimal number text, anchored by regexp_full_match.
DECIMAL_REGEX = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def spend(col: str) -> str:
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_REGEX}') THEN CAST({t} AS DOUBLE) "
        f"WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE -1.0 END)"
    )


def spend_missing(col: str) -> str:
    t = f"trim({col})"
    return f"(coalesce(NOT (regexp_full_match({t}, '{DECIMAL_REGEX}') OR {t} = 'NaN'), true))"


def valid(col: str) -> str:
    return f"(CASE WHEN {col} > 0 AND NOT isnan({col}) THEN {col} END)"


def service_date(col: str) -> str:
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"
    )


def partial_date(col: str) -> str:
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({t} || '-1', '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[A-Za-z]+ [0-9]{{4}}') "
        f"AND lower(split_part({t}, ' ', 1)) IN ('january','february','march','april','may','june',"
        f"'july','august','september','october','november','december') "
        f"THEN CAST(try_strptime(lower({t}), '%B %Y') AS DATE) END)"
    )


def period_end(col: str) -> str:
    return f"(string_split({col}, ' - ')[2])"


RUN_TS = "TIMESTAMP '2026-03-29 00:00:00'"

# Cleaned claims lines, one per landed line (repeats kept).
CLEAN_CLAIMS = f"""
clean AS (
  SELECT source_file, line_no, ds, facility_id, facility_name, state, period, claim_type,
         {spend('avg_spndg_per_ep_hospital')} AS avg_spending_hospital,
         {spend('avg_spndg_per_ep_state')} AS avg_spending_state,
         {spend('avg_spndg_per_ep_national')} AS avg_spending_national,
         percent_of_spndg_hospital, patient_id,
         {period_end('period')} AS end_date_raw,
         {service_date(period_end('period'))} AS standardized_date,
         {RUN_TS} AS ingestion_timestamp
  FROM claim_rows
)"""

# Silver claims: the winning cleaned line per facility id.
SILVER_CLAIMS = f"""
{CLEAN_CLAIMS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY standardized_date DESC NULLS LAST,
         ds DESC NULLS LAST, source_file DESC NULLS LAST, line_no DESC NULLS LAST) AS rn
  FROM clean
),
silver_claims AS (
  SELECT source_file, line_no, ds, facility_id, facility_name, state, period, claim_type,
         avg_spending_hospital, avg_spending_state, avg_spending_national,
         percent_of_spndg_hospital, patient_id, end_date_raw, standardized_date, ingestion_timestamp,
         CAST(year(standardized_date) AS INTEGER) AS year, CAST(month(standardized_date) AS INTEGER) AS month
  FROM ranked WHERE rn = 1
)"""

# Lines with repeated copies (same file and line) counted once.
DISTINCT_CLEAN_CLAIMS = f"""
{CLEAN_CLAIMS},
lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY ds) AS copy_no FROM clean
  ) WHERE copy_no = 1
)"""


def is_name_array(col: str) -> str:
    return (
        f"(coalesce(CASE WHEN json_valid({col}) THEN json_type({col}) = 'ARRAY' AND "
        f"coalesce(list_bool_and(list_transform(json_extract({col}, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true) END, false))"
    )


# Patient entries of readable bundles, typed as in silver patients.
PATIENT_ENTRIES = f"""
entries AS (
  SELECT source_file, ds, CAST(i - 1 AS INTEGER) AS entry_index, entry[i].resource AS r
  FROM (SELECT source_file, ds, entry, generate_series(1, len(entry)) AS idx
        FROM patient_bundles WHERE _corrupt_record IS NULL AND entry IS NOT NULL AND len(entry) > 0),
       unnest(idx) AS t(i)
),
patient_entries AS (
  SELECT source_file, ds, entry_index, r.id AS patient_id, r.birthDate AS birth_date_raw, r.gender AS gender,
         CASE WHEN {is_name_array('r.name')} THEN json_extract_string(r.name, '$[0].family') END AS last_name,
         CASE WHEN {is_name_array('r.name')} THEN CASE WHEN json_type(r.name, '$[0].given') = 'ARRAY'
              THEN array_to_string(CAST(json_extract(r.name, '$[0].given') AS VARCHAR[]), ' ') END END AS first_name,
         CASE WHEN regexp_full_match(r.birthDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(r.birthDate, '%Y-%m-%d') AS DATE) END AS birth_date,
         CASE WHEN regexp_full_match(r.meta.lastUpdated,
                '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
              THEN CAST(CAST(r.meta.lastUpdated AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS last_updated,
         {RUN_TS} AS ingestion_timestamp,
         r.name AS name_json
  FROM entries WHERE r.resourceType = 'Patient'
)"""

# Silver patients: the latest version per patient id.
SILVER_PATIENTS = f"""
{PATIENT_ENTRIES},
silver_patients AS (
  SELECT patient_id, birth_date_raw, gender, last_name, first_name, birth_date, last_updated,
         ingestion_timestamp, CAST(year(birth_date) AS INTEGER) AS year, CAST(month(birth_date) AS INTEGER) AS month
  FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY last_updated DESC NULLS LAST,
               ds DESC NULLS LAST, source_file DESC NULLS LAST, entry_index DESC NULLS LAST) AS rn
        FROM patient_entries) WHERE rn = 1
)"""

# Studies of readable trial dumps, one row per occurrence.
SILVER_TRIALS = f"""
studies AS (
  SELECT source_file, ds, CAST(i - 1 AS INTEGER) AS study_index, studies[i].protocolSection AS p
  FROM (SELECT source_file, ds, studies, generate_series(1, len(studies)) AS idx
        FROM trial_documents WHERE _corrupt_record IS NULL AND studies IS NOT NULL AND len(studies) > 0),
       unnest(idx) AS t(i)
),
silver_trials AS (
  SELECT source_file, ds, study_index, p.identificationModule.nctId AS nct_id,
         p.identificationModule.briefTitle AS title, p.statusModule.overallStatus AS status,
         p.statusModule.startDateStruct.date AS start_date, {RUN_TS} AS ingestion_timestamp,
         p.statusModule.lastUpdatePostDateStruct.date AS last_update_raw
  FROM studies
)"""
