"""Registry and profile jobs over landed clinical-trial studies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.dates import parse_iso_date_strict, parse_partial_date
from clinlake.operators.dedup import latest_per_key
from clinlake.operators.ranking import with_previous
from clinlake.plans import duckdb_sql as q
from clinlake.plans.trials_silver import flatten_studies
from clinlake.sources import landing

# Status of a study report that carries none, after normalisation.
UNKNOWN = "UNKNOWN"

# Columns that order the reports of one study, oldest first.
REPORT_ORDER = ["ds", "source_file", "study_index"]


def _norm_id() -> Column:
    return F.upper(F.trim(F.col("nct_id")))


def _norm_status() -> Column:
    return F.coalesce(F.upper(F.trim(F.col("status"))), F.lit(UNKNOWN))


def _studies(spark: SparkSession, root: str) -> DataFrame:
    return flatten_studies(landing.trial_documents(spark, root))


# Winning order of a study report: latest last-update date (unreadable loses), then ds, file, position.
REPORT_WINNING_COLUMNS = ["last_update", "ds", "source_file", "study_index"]
REGISTRY_COLUMNS = ["nct_id", "status", "start_date_raw", "last_update", "source_file"]


def report_winning_order() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in REPORT_WINNING_COLUMNS]


def study_reports(studies: DataFrame, *more: str) -> DataFrame:
    """Reports with a study id, keyed by the normalised id, with the columns that order them and those in ``more``."""
    return studies.where(F.col("nct_id").isNotNull()).select(
        _norm_id().alias("nct_id"),
        "status",
        F.col("start_date").alias("start_date_raw"),
        parse_iso_date_strict(F.col("last_update_raw")).alias("last_update"),
        "source_file",
        "ds",
        "study_index",
        *more,
    )


def latest_study_reports(studies: DataFrame) -> DataFrame:
    """Latest report per normalised study id."""
    latest = latest_per_key(study_reports(studies), ["nct_id"], report_winning_order())
    return latest.select(*REGISTRY_COLUMNS)


def trial_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """The latest reported version of each study across all landed dumps."""
    return latest_study_reports(_studies(spark, root))


TRIAL_LATEST_STATUS_SQL = f"""
WITH {q.SILVER_TRIALS},
k AS (SELECT upper(trim(nct_id)) AS nct_id, status, start_date AS start_date_raw,
             CASE WHEN regexp_full_match(last_update_raw, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN CAST(try_strptime(last_update_raw, '%Y-%m-%d') AS DATE) END AS last_update,
             source_file, ds, study_index
      FROM silver_trials WHERE nct_id IS NOT NULL)
SELECT nct_id, status, start_date_raw, last_update, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY nct_id ORDER BY last_update DESC NULLS LAST, ds DESC,
                               source_file DESC, study_index DESC) AS rn FROM k) WHERE rn = 1
"""


def status_transitions(studies: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) between successive reports of each study.

    Each report is paired with the one before it for the same study through the
    global report numbering of ``with_previous``, so a study reported very
    often is not handled by a single task.
    """
    reports = studies.where(F.col("nct_id").isNotNull()).select(
        _norm_id().alias("nct_id"), _norm_status().alias("status"), *REPORT_ORDER
    )
    paired = with_previous(reports, ["nct_id"], REPORT_ORDER, ["status"]).select(
        F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")
    )
    moved = paired.where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
    return moved.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def trial_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often studies move from one reported status to another."""
    return status_transitions(_studies(spark, root))


TRIAL_STATUS_TRANSITIONS_SQL = f"""
WITH {q.SILVER_TRIALS},
r AS (SELECT upper(trim(nct_id)) AS nct_id, coalesce(upper(trim(status)), 'UNKNOWN') AS status, ds, source_file,
             study_index FROM silver_trials WHERE nct_id IS NOT NULL),
p AS (SELECT lag(status) OVER (PARTITION BY nct_id ORDER BY ds, source_file, study_index) AS from_status,
             status AS to_status FROM r)
SELECT from_status, to_status, count(*) AS transitions FROM p
WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY 1, 2
"""


def trial_start_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct studies per start year and latest status."""
    latest = latest_study_reports(_studies(spark, root))
    dated = latest.select(
        F.year(parse_partial_date(F.col("start_date_raw"))).alias("start_year"),
        _norm_status().alias("status"),
        "nct_id",
    ).where(F.col("start_year").isNotNull())
    return dated.groupBy("start_year", "status").agg(F.count_distinct("nct_id").alias("studies"))


TRIAL_START_COHORTS_SQL = f"""
WITH l AS ({TRIAL_LATEST_STATUS_SQL})
SELECT CAST(year({q.partial_date('start_date_raw')}) AS INTEGER) AS start_year,
       coalesce(upper(trim(status)), 'UNKNOWN') AS status, count(DISTINCT nct_id) AS studies
FROM l WHERE {q.partial_date('start_date_raw')} IS NOT NULL GROUP BY 1, 2
"""

# Flat study fields a profile reports on, in output order.
PROFILED_FIELDS = ["nct_id", "title", "status", "start_date"]


def profile_studies(spark: SparkSession, root: str) -> DataFrame:
    """Study count and null share of the four flat study fields, in one aggregation."""
    studies = _studies(spark, root)
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.count(f).alias(f"__c{i}") for i, f in enumerate(PROFILED_FIELDS)]
    counts = studies.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col("__n").alias("study_count"),
                F.col(f"__c{i}").alias("non_null"),
                F.when(F.col("__n") > 0, F.lit(100.0) * (F.col("__n") - F.col(f"__c{i}")) / F.col("__n"))
                .cast("double")
                .alias("null_pct"),
            )
            for i, f in enumerate(PROFILED_FIELDS)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


PROFILE_STUDIES_SQL = f"""
WITH {q.SILVER_TRIALS}
SELECT 'nct_id' AS field, count(*) AS study_count, count(nct_id) AS non_null,
       100.0 * (count(*) - count(nct_id)) / count(*) AS null_pct FROM silver_trials
UNION ALL SELECT 'title', count(*), count(title), 100.0 * (count(*) - count(title)) / count(*) FROM silver_trials
UNION ALL SELECT 'status', count(*), count(status), 100.0 * (count(*) - count(status)) / count(*) FROM silver_trials
UNION ALL SELECT 'start_date', count(*), count(start_date), 100.0 * (count(*) - count(start_date)) / count(*)
FROM silver_trials
"""


def trial_start_date_failures(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct start-date text (as landed; null is one group) that staging cannot parse, with study rows."""
    studies = _studies(spark, root)
    failed = studies.where(parse_partial_date(F.col("start_date")).isNull())
    return failed.groupBy(F.col("start_date").alias("start_date_raw")).agg(F.count(F.lit(1)).alias("row_count"))


TRIAL_START_DATE_FAILURES_SQL = f"""
WITH {q.SILVER_TRIALS}
SELECT start_date AS start_date_raw, count(*) AS row_count FROM silver_trials
WHERE {q.partial_date('start_date')} IS NULL GROUP BY 1
"""
