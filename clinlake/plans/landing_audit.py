"""The landing area: manifest, per-source validation, the audit log and arrival reports.

Sources are configured in ``source_registry``: a name, a format and a path
template with a ``{{ ds }}`` day slot and ``*`` wildcards (never matching ``/``).
A listed file belongs to a source on day d when its path matches the template
filled with d. Matching is an equi-join on the wildcard-free folder prefix of
the filled template, followed by a regular-expression check on the full path,
so the listing is never crossed with the grid of sources and days.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.dates import utc_date
from clinlake.functions.text import MISSING_TOKENS
from clinlake.session import lake_path
from clinlake.sources import landing
from clinlake.sources.files import append_table, read_stored, table_exists

DAY_SLOT = "{{ ds }}"
KNOWN_FORMATS = ["csv", "json", "fhir_json"]

AUDIT_LOG_SCHEMA = "source string, rows bigint, nulls bigint, timestamp string, run_id string, status string"
AUDIT_LOG_PATH = ("audit", "ingestion_log")


# ---------------------------------------------------------------- templates


def template_regex(template: str, day: str) -> str:
    """Anchored regular expression of a path template filled with ``day``."""
    filled = template.replace(DAY_SLOT, day)
    return "^" + "[^/]*".join(re.escape(part) for part in filled.split("*")) + "$"


def static_prefix_depth(template: str) -> int:
    """Leading folder segments of a template that hold no wildcard."""
    segments = template.split("/")[:-1]
    depth = 0
    for seg in segments:
        if "*" in seg:
            break
        depth += 1
    return depth


def landing_days(listing: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest listed ``ds``, as ``ds`` text."""
    bounds = listing.agg(F.min(F.try_to_date(F.col("ds"), "yyyy-MM-dd")).alias("lo"), F.max(F.try_to_date(F.col("ds"), "yyyy-MM-dd")).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("d")).select(
        F.date_format("d", "yyyy-MM-dd").alias("ds")
    )


def source_day_grid(registry: DataFrame, listing: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """One row per configured source and landing day (those in ``days``, if given) with its expected path and match keys.

    The registry is configuration (a handful of rows), so its templates are
    read on the driver to build the match expressions; the days come from the
    listing. The grid has sources x days rows.
    """
    sources = registry.select("name", "format", "path_template").collect()
    days = landing_days(listing) if days is None else listing.sparkSession.createDataFrame([(day,) for day in days], "ds string")
    grids = []
    for s in sources:
        depth = static_prefix_depth(s["path_template"])
        filled = F.replace(F.lit(s["path_template"]), F.lit(DAY_SLOT), F.col("ds"))
        # The day is digits and hyphens, so it can replace the escaped slot as is.
        slotted = template_regex(s["path_template"], DAY_SLOT)
        regex = F.replace(F.lit(slotted), F.lit(re.escape(DAY_SLOT)), F.col("ds"))
        grids.append(
            days.select(
                F.lit(s["name"]).alias("source"),
                F.lit(s["format"]).alias("format"),
                "ds",
                filled.alias("expected"),
                regex.alias("regex"),
                F.lit(depth).alias("depth"),
                F.substring_index(filled, "/", depth).alias("prefix"),
            )
        )
    grid = grids[0]
    for g in grids[1:]:
        grid = grid.unionByName(g)
    return grid


def template_depths(registry: DataFrame) -> list[int]:
    """Distinct wildcard-free folder depths of the configured templates."""
    return sorted({static_prefix_depth(r["path_template"]) for r in registry.select("path_template").collect()})


def match_files(grid: DataFrame, listing: DataFrame, depths: list[int]) -> DataFrame:
    """(source, format, ds, path, size_bytes) for every listed path matching a grid row."""
    matched = None
    for depth in depths:
        files = listing.select("path", "size_bytes", F.substring_index("path", "/", depth).alias("prefix"))
        rows = grid.where(F.col("depth") == depth).join(files, "prefix").where(F.regexp_like(F.col("path"), F.col("regex")))
        part = rows.select("source", "format", "ds", "path", "size_bytes")
        matched = part if matched is None else matched.unionByName(part)
    return matched


def landing_manifest_frame(registry: DataFrame, listing: DataFrame) -> DataFrame:
    grid = source_day_grid(registry, listing)
    matched = match_files(grid, listing, template_depths(registry))
    joined = grid.join(matched.drop("format"), ["source", "ds"], "left")
    agg = joined.groupBy("source", "ds", "expected").agg(
        F.count("path").alias("matched_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("matched_bytes"),
        F.max("size_bytes").alias("__max_size"),
    )
    status = (
        F.when(F.col("matched_files") == 0, F.lit("missing"))
        .when(F.col("__max_size") == 0, F.lit("empty"))
        .otherwise(F.lit("found"))
    )
    return agg.select("source", "ds", "expected", "matched_files", "matched_bytes", status.alias("status"))


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Expected path pattern and matching listed files for every configured source and landing day."""
    return landing_manifest_frame(landing.source_registry(spark, root), landing.landed_files(spark, root))


def _manifest_sql() -> str:
    return """
WITH days AS (SELECT strftime(d, '%Y-%m-%d') AS ds FROM (
        SELECT unnest(generate_series(min(CAST(ds AS DATE)), max(CAST(ds AS DATE)), INTERVAL 1 DAY)) AS d
        FROM landed_files)),
grid AS (SELECT name AS source, format, days.ds, replace(path_template, '{{ ds }}', days.ds) AS expected
         FROM source_registry, days),
m AS (SELECT g.source, g.format, g.ds, g.expected, f.path, f.size_bytes FROM grid g LEFT JOIN landed_files f
      ON regexp_full_match(f.path, replace(regexp_replace(replace(g.expected, '.', '\\.'), '\\*', '[^/]*', 'g'), '?', '\\?')))
"""


LANDING_MANIFEST_SQL = (
    _manifest_sql()
    + """
SELECT source, ds, expected, count(path) AS matched_files, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS matched_bytes,
       CASE WHEN count(path) = 0 THEN 'missing' WHEN max(size_bytes) = 0 THEN 'empty' ELSE 'found' END AS status
FROM m GROUP BY source, ds, expected
"""
)


# ---------------------------------------------------------------- validation


def file_statistics(claim_lines: DataFrame, bundles: DataFrame, trials: DataFrame,
                    missing_tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """(source_file, format, rows, nulls, corrupt) per landed content file.

    Claims files count lines and missing cells of the CSV columns; bundle files
    count entries; trial files count studies. Corrupt documents count 0 records.
    """
    csv_cols = [c for c in landing.CLAIM_CSV_COLUMNS if c in claim_lines.columns]
    null_cells = sum(
        (F.when(F.col(c).isNull() | F.col(c).isin(list(missing_tokens)), 1).otherwise(0) for c in csv_cols),
        F.lit(0),
    )
    csv = claim_lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(null_cells).cast("long").alias("nulls")
    ).select("source_file", F.lit("csv").alias("format"), "rows", "nulls", F.lit(False).alias("corrupt"))

    def documents(df: DataFrame, array_col: str, fmt: str) -> DataFrame:
        corrupt = F.col("_corrupt_record").isNotNull()
        records = F.when(corrupt, 0).otherwise(F.coalesce(F.size(array_col), F.lit(0)))
        records = F.greatest(records, F.lit(0))
        return df.groupBy("source_file").agg(
            F.sum(records).cast("long").alias("rows"),
            F.lit(0).cast("long").alias("nulls"),
            F.max(corrupt).alias("corrupt"),
        ).select("source_file", F.lit(fmt).alias("format"), "rows", "nulls", "corrupt")

    return csv.unionByName(documents(bundles, "entry", "fhir_json")).unionByName(documents(trials, "studies", "json"))


def validate_frame(registry: DataFrame, listing: DataFrame, stats: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """(source, ds, rows, nulls, status) for every configured source and landing day (those in ``days``, if given)."""
    grid = source_day_grid(registry, listing, days)
    matched = match_files(grid, listing, template_depths(registry))
    with_stats = matched.join(
        stats.select(F.col("source_file").alias("path"), F.col("format"), "rows", "nulls", "corrupt"),
        ["path", "format"],
        "left",
    )
    per_day = with_stats.groupBy("source", "ds").agg(
        F.count("path").alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.max("corrupt"), F.lit(False)).alias("corrupt"),
    )
    joined = grid.select("source", "format", "ds").join(per_day, ["source", "ds"], "left")
    known = F.col("format").isin(KNOWN_FORMATS)
    status = (
        F.when(~known, F.lit("unknown_format"))
        .when(F.coalesce(F.col("files"), F.lit(0)) == 0, F.lit("missing"))
        .when(F.col("corrupt"), F.lit("corrupt"))
        .when(F.col("rows") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "source",
        "ds",
        F.when(known, F.coalesce(F.col("rows"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows"),
        F.when(known, F.coalesce(F.col("nulls"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("nulls"),
        status.alias("status"),
    )


def validate_sources(spark: SparkSession, root: str, days: Sequence[str] | None = None) -> DataFrame:
    """Records, null cells and outcome for every configured source and landing day.

    With ``days`` only these are validated, whether or not anything has landed on them. Sources whose paths all
    name the day are then read for these days alone.
    """
    registry = landing.source_registry(spark, root)
    tables = [landing.read_table(spark, root, t) for t in ("landed_files", "claim_rows", "patient_bundles", "trial_documents")]
    if days is not None and all(DAY_SLOT in r["path_template"] for r in registry.select("path_template").collect()):
        tables = [t.where(F.col("ds").isin(list(days))) for t in tables]
    return validate_frame(registry, tables[0], file_statistics(*tables[1:]), days)


def _stats_sql() -> str:
    tokens = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
    cells = " + ".join(f"CASE WHEN {c} IS NULL OR {c} IN ({tokens}) THEN 1 ELSE 0 END" for c in landing.CLAIM_CSV_COLUMNS)
    return f""",
stats AS (
  SELECT source_file, 'csv' AS format, count(*) AS rows, sum({cells}) AS nulls, false AS corrupt
  FROM claim_rows GROUP BY 1
  UNION ALL
  SELECT source_file, 'fhir_json', sum(CASE WHEN _corrupt_record IS NOT NULL THEN 0 ELSE coalesce(len(entry), 0) END),
         0, bool_or(_corrupt_record IS NOT NULL) FROM patient_bundles GROUP BY 1
  UNION ALL
  SELECT source_file, 'json', sum(CASE WHEN _corrupt_record IS NOT NULL THEN 0 ELSE coalesce(len(studies), 0) END),
         0, bool_or(_corrupt_record IS NOT NULL) FROM trial_documents GROUP BY 1
),
v AS (
  SELECT m.source, m.format, m.ds, count(m.path) AS files, coalesce(sum(s.rows), 0) AS rows,
         coalesce(sum(s.nulls), 0) AS nulls, coalesce(bool_or(s.corrupt), false) AS corrupt
  FROM m LEFT JOIN stats s ON s.source_file = m.path AND s.format = m.format
  GROUP BY 1, 2, 3
),
checked AS (
  SELECT source, ds,
         CAST(CASE WHEN format IN ('csv', 'json', 'fhir_json') THEN rows ELSE 0 END AS BIGINT) AS rows,
         CAST(CASE WHEN format IN ('csv', 'json', 'fhir_json') THEN nulls ELSE 0 END AS BIGINT) AS nulls,
         CASE WHEN format NOT IN ('csv', 'json', 'fhir_json') THEN 'unknown_format' WHEN files = 0 THEN 'missing'
              WHEN corrupt THEN 'corrupt' WHEN rows = 0 THEN 'empty' ELSE 'ok' END AS status
  FROM v
)"""


VALIDATE_SOURCES_SQL = _manifest_sql().rstrip() + _stats_sql() + "\nSELECT source, ds, rows, nulls, status FROM checked\n"


# ---------------------------------------------------------------- audit log


def history_as_log(history: DataFrame) -> DataFrame:
    """Earlier audit rows in the log layout: run id and status unknown, rows kept as they are."""
    return history.select(
        "source",
        "rows",
        "nulls",
        "timestamp",
        F.lit(None).cast("string").alias("run_id"),
        F.lit(None).cast("string").alias("status"),
    )


def audit_rows(validation: DataFrame) -> DataFrame:
    """Audit rows of daily runs: run id is the landing day; the stamp is this run's local time."""
    stamp = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return validation.select(
        F.col("ds").alias("run_id"), "source", "rows", "nulls", "status", stamp.alias("timestamp")
    )


def ensure_audit_log(spark: SparkSession, root: str, path: str) -> None:
    """Start the append-only log with the earlier audit history, unless an earlier run has finished doing so.

    Rows of the history have no run id. It is written first and as one job, so the log holds all of
    them or, after a stop, none.
    """
    started = table_exists(spark, path)
    if not started or read_stored(spark, path, AUDIT_LOG_SCHEMA).where(F.col("run_id").isNull()).isEmpty():
        append_table(history_as_log(landing.audit_history(spark, root)), path)


def append_runs(spark: SparkSession, runs: DataFrame, path: str) -> int:
    """Append audit rows whose (run_id, source) the log lacks; returns how many were added.

    The anti-join makes replays idempotent: a day already logged adds nothing.
    The log's file listing is fixed when the plan is built, so the rows this
    append writes are never read back by it.
    """
    existing = read_stored(spark, path, AUDIT_LOG_SCHEMA).select("run_id", "source").where(F.col("run_id").isNotNull())
    fresh = runs.select("source", "rows", "nulls", "timestamp", "run_id", "status").join(
        existing.distinct(), ["run_id", "source"], "left_anti"
    )
    staged = fresh.cache()
    added = staged.count()
    if added:
        append_table(staged, path)
    staged.unpersist()
    return added


class SourceValidationFailed(RuntimeError):
    """At least one configured source was not ok in an audit run."""


def run_ingestion_audit(spark: SparkSession, root: str, days: Sequence[str] | None = None,
                        log_path: str | None = None, fail_on_error: bool = False) -> DataFrame:
    """Locate, validate and log every configured source for the given landing days (all by default).

    The manifest is built first, every source is validated whatever happens to
    the others, the audit rows are appended before any failure is raised, and a
    rerun of a logged day appends nothing. Returns the audit rows of these runs.
    """
    path = log_path or lake_path(spark, root, *AUDIT_LOG_PATH)
    runs = audit_rows(validate_sources(spark, root, days)).cache()
    ensure_audit_log(spark, root, path)
    append_runs(spark, runs, path)
    if fail_on_error:
        bad = runs.where(F.col("status") != "ok").select("run_id", "source", "status").collect()
        if bad:
            raise SourceValidationFailed(", ".join(f"{r['run_id']} {r['source']}: {r['status']}" for r in bad))
    return runs


def ingestion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of the daily runs for every landing day, appended once to the audit log."""
    return run_ingestion_audit(spark, root)


def append_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The full audit log: earlier rows plus one row per source and run, never duplicated by replays."""
    path = lake_path(spark, root, *AUDIT_LOG_PATH)
    run_ingestion_audit(spark, root, log_path=path)
    return read_stored(spark, path, AUDIT_LOG_SCHEMA)


INGESTION_AUDIT_SQL = VALIDATE_SOURCES_SQL.replace(
    "SELECT source, ds, rows, nulls, status FROM checked",
    "SELECT ds AS run_id, source, rows, nulls, status, CAST(NULL AS VARCHAR) AS timestamp FROM checked",
)

APPEND_AUDIT_LOG_SQL = VALIDATE_SOURCES_SQL.replace(
    "SELECT source, ds, rows, nulls, status FROM checked",
    "SELECT source, rows, nulls, timestamp, CAST(NULL AS VARCHAR) AS run_id, CAST(NULL AS VARCHAR) AS status "
    "FROM audit_history UNION ALL "
    "SELECT source, rows, nulls, CAST(NULL AS VARCHAR), ds, status FROM checked",
)


# ---------------------------------------------------------------- arrivals


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Files that arrived on or after the day after their landing day, with days late."""
    files = landing.landed_files(spark, root)
    days_late = F.datediff(utc_date(F.col("arrived_at")), F.try_to_date(F.col("ds"), "yyyy-MM-dd"))
    return files.where(days_late >= 1).select("path", "source", "ds", "arrived_at", days_late.cast("int").alias("days_late"))


LATE_FILE_REPORT_SQL = """
SELECT path, source, ds, CAST(arrived_at AS TIMESTAMP) AS arrived_at,
       CAST(date_diff('day', CAST(ds AS DATE), CAST(CAST(arrived_at AS TIMESTAMP) AS DATE)) AS INTEGER) AS days_late
FROM landed_files WHERE CAST(CAST(arrived_at AS TIMESTAMP) AS DATE) > CAST(ds AS DATE)
"""


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty files delivered more than once with identical content, grouped by checksum."""
    files = landing.landed_files(spark, root).where(F.col("size_bytes") > 0)
    # Most checksums have one file; their paths are never gathered.
    repeated = files.groupBy(F.col("content_md5").alias("md5")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    files = files.join(repeated, files["content_md5"].eqNullSafe(repeated["md5"]), "left_semi")
    groups = files.groupBy("content_md5").agg(
        F.count(F.lit(1)).alias("files"),
        F.array_sort(F.collect_list("path")).alias("paths"),
        F.sum("size_bytes").cast("long").alias("bytes"),
    )
    return groups


DUPLICATE_DELIVERIES_SQL = """
SELECT content_md5, count(*) AS files, list_sort(list(path)) AS paths, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM landed_files WHERE size_bytes > 0 GROUP BY 1 HAVING count(*) >= 2
"""


def landing_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes, empty files and late arrivals per source folder and landing day."""
    files = landing.landed_files(spark, root)
    late = utc_date(F.col("arrived_at")) > F.try_to_date(F.col("ds"), "yyyy-MM-dd")
    return files.groupBy("source", "ds").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.count_if(late).alias("late_files"),
    )


LANDING_VOLUME_DAILY_SQL = """
SELECT source, ds, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       CAST(count_if(size_bytes = 0) AS BIGINT) AS empty_files,
       CAST(count_if(CAST(CAST(arrived_at AS TIMESTAMP) AS DATE) > CAST(ds AS DATE)) AS BIGINT) AS late_files
FROM landed_files GROUP BY 1, 2
"""
