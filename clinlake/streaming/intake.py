"""Streaming intake of the landing listing: per-file validation and hourly arrival counts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import MISSING_TOKENS
from clinlake.plans.landing_audit import DAY_SLOT, KNOWN_FORMATS, file_statistics, static_prefix_depth, template_regex
from clinlake.session import lake_path, stream_checkpoint
from clinlake.sources import landing
from clinlake.sources.files import append_table, read_stored, table_exists
from clinlake.sources.merged import MergedTable
from clinlake.streaming.upserts import run_merge_stream

INTAKE_LOG_SCHEMA = "path string, source string, ds string, rows bigint, nulls bigint, status string, arrived_at timestamp"
INTAKE_COLUMNS = ["path", "source", "ds", "rows", "nulls", "status"]


def registry_patterns(spark: SparkSession, registry: DataFrame) -> DataFrame:
    """(source, format, depth, key, pattern): match keys of each configured source.

    The registry is a handful of configuration rows; ``key`` is the
    wildcard-free folder prefix of the template with the day slot left in,
    and ``pattern`` the anchored regular expression with the slot in place.
    """
    rows = []
    for s in registry.select("name", "format", "path_template").collect():
        depth = static_prefix_depth(s["path_template"])
        key = "/".join(s["path_template"].split("/")[:depth])
        rows.append((s["name"], s["format"], depth, key, template_regex(s["path_template"], DAY_SLOT)))
    return spark.createDataFrame(rows, "source string, format string, depth int, key string, pattern string")


def match_own_day(files: DataFrame, patterns: DataFrame) -> DataFrame:
    """Listed files that match some source's template filled with the file's own ``ds``.

    The join key is the file's folder prefix with its day put back as the slot,
    so each file meets only the templates of its own folder.
    """
    depths = sorted({r["depth"] for r in patterns.select("depth").distinct().collect()})
    matched = None
    for depth in depths:
        keyed = files.withColumn(
            "key", F.replace(F.substring_index("path", "/", depth), F.col("ds"), F.lit(DAY_SLOT))
        )
        regex = F.replace(F.col("pattern"), F.lit(re.escape(DAY_SLOT)), F.col("ds"))
        part = keyed.join(F.broadcast(patterns.where(F.col("depth") == depth)), "key").where(
            F.regexp_like(F.col("path"), regex)
        ).drop("key", "depth", "pattern")
        matched = part if matched is None else matched.unionByName(part)
    return matched


def classify_files(matched: DataFrame, stats: DataFrame) -> DataFrame:
    """Rows, null cells and status of each matched file, counted for that file alone."""
    joined = matched.join(
        stats.select(F.col("source_file").alias("path"), "format", "rows", "nulls", "corrupt"), ["path", "format"], "left"
    )
    known = F.col("format").isin(KNOWN_FORMATS)
    rows = F.when(known, F.coalesce(F.col("rows"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    nulls = F.when(known, F.coalesce(F.col("nulls"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    status = (
        F.when(~known, F.lit("unknown_format"))
        .when(F.coalesce(F.col("corrupt"), F.lit(False)), F.lit("corrupt"))
        .when(rows == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("path", "source", "ds", rows.alias("rows"), nulls.alias("nulls"), status.alias("status"), "arrived_at")


def statistics_of(files: DataFrame, contents: list[DataFrame]) -> DataFrame:
    """Statistics of the given ``files`` only: other files' rows are left out before anything is counted."""
    paths = files.select(F.col("path").alias("source_file")).distinct()
    return file_statistics(*[rows.join(paths, "source_file", "left_semi") for rows in contents])


def ingest_new_files(spark: SparkSession, root: str, log_path: str | None = None,
                     checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Validate and log each newly listed file once; returns the intake log path.

    The listing streams in; each micro-batch is matched to sources, classified,
    sorted by arrival and appended to the intake log, skipping paths already
    logged, so a replayed batch adds nothing and late files are handled when
    they appear in the listing. Of the landed content, only rows of the batch's
    own files are counted.
    """
    target = log_path or lake_path(spark, root, "audit", "file_intake")
    patterns = registry_patterns(spark, landing.source_registry(spark, root))
    contents = [landing.claim_rows(spark, root), landing.patient_bundles(spark, root), landing.trial_documents(spark, root)]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        matched = match_own_day(batch, patterns)
        if table_exists(spark, target):
            logged = read_stored(spark, target, INTAKE_LOG_SCHEMA).select("path")
            matched = matched.join(logged, "path", "left_anti")
        checked = classify_files(matched, statistics_of(matched, contents))
        append_table(checked.dropDuplicates(["path"]).orderBy("arrived_at", "path"), target)

    listing = landing.stream_table(spark, root, "landed_files", max_files_per_trigger)
    query = (
        listing.select("path", "ds", "arrived_at")
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint or stream_checkpoint(spark, root, "file_intake"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return target


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per processed landed file: source, day, records, null cells and status."""
    target = ingest_new_files(spark, root)
    return read_stored(spark, target, INTAKE_LOG_SCHEMA).select(*INTAKE_COLUMNS)


# ---------------------------------------------------------------- hourly arrivals

ARRIVAL_COLUMNS = ["window_start", "source", "files", "bytes"]


def hourly_arrivals(listing: DataFrame) -> DataFrame:
    """Files and bytes per source in one-hour windows of arrival time (aligned to UTC hours), with the window's day."""
    counts = listing.groupBy(F.window("arrived_at", "1 hour"), "source").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("long").alias("bytes")
    )
    return counts.select(F.col("window.start").alias("window_start"), "source", "files", "bytes", F.to_date("window.start").alias("day"))


def replace_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The incoming counts, and the stored ones of all other windows."""
    return stored.join(incoming.select("window_start", "source"), ["window_start", "source"], "left_anti").unionByName(incoming)


def count_arrivals(spark: SparkSession, root: str, checkpoint: str | None = None,
                   max_files_per_trigger: int | None = None) -> MergedTable:
    """Hourly arrivals of everything listed so far, in a table partitioned by day.

    A streaming aggregation keeps one state row per window and source in the
    checkpoint. There is no watermark: listings may bring days of any age, and
    the state has only as many rows as the result. Updated windows replace the
    previous counts of the same window.
    """
    schema = hourly_arrivals(landing.landed_files(spark, root)).schema
    path = lake_path(spark, root, "stream", "arrivals")
    table = MergedTable(spark, path, schema, ["window_start", "source"], ["day"], replace_counts)
    counts = hourly_arrivals(landing.stream_table(spark, root, "landed_files", max_files_per_trigger))
    progress = checkpoint or stream_checkpoint(spark, root, "arrivals")
    return run_merge_stream(counts, table, lambda batch: batch, progress, "update")


def arrival_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly arrival counts per source folder after the whole listing has streamed in."""
    return count_arrivals(spark, root).read().select(*ARRIVAL_COLUMNS)


INCREMENTAL_INGEST_SQL = """
WITH reg AS (SELECT name AS source, format, path_template FROM source_registry),
m AS (SELECT f.path, r.source, r.format, f.ds FROM landed_files f JOIN reg r
      ON regexp_full_match(f.path, replace(regexp_replace(replace(replace(r.path_template, '{{ ds }}', f.ds), '.', '\\.'),
                                                          '\\*', '[^/]*', 'g'), '?', '\\?'))),
stats AS (
  SELECT source_file, 'csv' AS format, count(*) AS rows,
         sum(""" + " + ".join(
    f"CASE WHEN {c} IS NULL OR {c} IN ({', '.join("'" + t + "'" for t in MISSING_TOKENS)}) THEN 1 ELSE 0 END"
    for c in landing.CLAIM_CSV_COLUMNS
) + """) AS nulls, false AS corrupt
  FROM claim_rows GROUP BY 1
  UNION ALL
  SELECT source_file, 'fhir_json', sum(CASE WHEN _corrupt_record IS NOT NULL THEN 0 ELSE coalesce(len(entry), 0) END),
         0, bool_or(_corrupt_record IS NOT NULL) FROM patient_bundles GROUP BY 1
  UNION ALL
  SELECT source_file, 'json', sum(CASE WHEN _corrupt_record IS NOT NULL THEN 0 ELSE coalesce(len(studies), 0) END),
         0, bool_or(_corrupt_record IS NOT NULL) FROM trial_documents GROUP BY 1
)
SELECT m.path, m.source, m.ds,
       CAST(CASE WHEN m.format IN ('csv', 'json', 'fhir_json') THEN coalesce(s.rows, 0) ELSE 0 END AS BIGINT) AS rows,
       CAST(CASE WHEN m.format IN ('csv', 'json', 'fhir_json') THEN coalesce(s.nulls, 0) ELSE 0 END AS BIGINT) AS nulls,
       CASE WHEN m.format NOT IN ('csv', 'json', 'fhir_json') THEN 'unknown_format'
            WHEN coalesce(s.corrupt, false) THEN 'corrupt' WHEN coalesce(s.rows, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM m LEFT JOIN stats s ON s.source_file = m.path AND s.format = m.format
"""

ARRIVAL_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', CAST(arrived_at AS TIMESTAMP)) AS window_start, source, count(*) AS files,
       CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM landed_files GROUP BY 1, 2
"""
