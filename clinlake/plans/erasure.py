"""Erasure of patients who ask for it, from landed bundles and claims and from everything built on them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.dedup import dedupe_lines
from clinlake.operators.joins import broadcast_if_small
from clinlake.plans import duckdb_sql as q
from clinlake.plans import models
from clinlake.plans.patients_silver import PATIENT_RESOURCE, bundle_entries
from clinlake.session import ensure_checkpoint_dir, lake_path
from clinlake.sources import landing
from clinlake.sources.files import write_table

# Runs of letters and digits, of which ids are made.
_RUNS = r"[\p{L}\p{N}]+"


def unreadable_mentions(bundles: DataFrame, requests: DataFrame) -> DataFrame:
    """source_file of every unreadable bundle whose text holds a requested id.

    Texts and ids meet on the id's last run of letters and digits, then the whole id is looked for in the text.
    """
    texts = bundles.where(F.col("_corrupt_record").isNotNull()).select("source_file", F.lower("_corrupt_record").alias("text"))
    runs = lambda text: F.regexp_extract_all(text, F.lit(_RUNS), F.lit(0))
    named = texts.select("source_file", F.explode(F.array_distinct(runs("text"))).alias("run"))
    candidates = named.join(requests.withColumn("run", F.try_element_at(runs("patient_id"), F.lit(-1))), "run").select("source_file", "patient_id")
    return texts.join(candidates, "source_file").where(F.contains("text", "patient_id")).select("source_file").distinct()


def erase_from_bundles(bundles: DataFrame, requests: DataFrame) -> DataFrame:
    """``bundles`` without the entries of requested ids, and without unreadable bundles that name one.

    ``requests`` has one column, ``patient_id``, in lower case. Entries of every resource type go. Bundles that lose all entries stay, empty.
    """
    hits = bundle_entries(bundles).select("source_file", F.lower("resource_id").alias("patient_id")).join(requests, "patient_id", "left_semi")
    # At most as many ids as the bundle has entries.
    erased = hits.groupBy("source_file").agg(F.collect_set("patient_id").alias("__erased"))
    stays = lambda e: ~F.coalesce(F.array_contains("__erased", F.lower(e["resource"]["id"])), F.lit(False))
    kept = bundles.join(unreadable_mentions(bundles, requests), "source_file", "left_anti").join(erased, "source_file", "left")
    entry = F.when(F.col("__erased").isNull(), F.col("entry")).otherwise(F.filter("entry", stays))
    return kept.withColumn("entry", entry).select(*bundles.columns)


def unlink_claims(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """``lines`` with the patient id taken out where it is a requested one; all else stays."""
    asked = requests.select(F.col("patient_id").alias("__asked"))
    linked = lines.join(asked, F.lower("patient_id") == F.col("__asked"), "left")
    return linked.withColumn("patient_id", F.when(F.col("__asked").isNull(), F.col("patient_id"))).select(*lines.columns)


def erasure_receipts(bundles: DataFrame, lines: DataFrame, requests: DataFrame) -> DataFrame:
    """(patient_id, entries_erased, lines_unlinked) per request; copies of an entry count, copies of a line do not."""
    one = F.count(F.lit(1))
    entries = bundle_entries(bundles).groupBy(F.lower("resource_id").alias("patient_id")).agg(one.alias("entries"))
    cited = dedupe_lines(lines, columns=["patient_id"]).groupBy(F.lower("patient_id").alias("patient_id")).agg(one.alias("lines"))
    counted = requests.join(entries, "patient_id", "left").join(cited, "patient_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0))
    return counted.select("patient_id", count("entries").alias("entries_erased"), count("lines").alias("lines_unlinked"))


def erase_patients(spark: SparkSession, root: str, ids: DataFrame) -> tuple[str, DataFrame]:
    """Erase the patients in the one column of ``ids``, in any letter case; returns the cleaned landing folder and the receipts.

    Bundles and claims are written without them to a new landing folder, and silver and gold tables are built from that.
    The tables landed before stay as they are until their owner switches to the new folder and removes them.
    Erasing the same patients from the new folder changes nothing.
    """
    ensure_checkpoint_dir(spark)
    asked = ids.select(F.lower(ids.columns[0]).alias("patient_id")).where(F.col("patient_id").isNotNull()).distinct()
    requests = broadcast_if_small(asked.checkpoint())
    bundles, lines = landing.patient_bundles(spark, root), landing.claim_rows(spark, root)
    cleaned = lake_path(spark, root, "erased", uuid.uuid4().hex)
    write_table(erase_from_bundles(bundles, requests), landing.table_path(cleaned, "patient_bundles"))
    write_table(unlink_claims(lines, requests), landing.table_path(cleaned, "claim_rows"))
    write_table(landing.schema_contracts(spark, root), landing.table_path(cleaned, "schema_contracts"))
    # Builds silver patients and silver claims first.
    models.patient_claims_view(spark, cleaned)
    return cleaned, erasure_receipts(bundles, lines, requests)


def patient_erasure(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Receipts of an erasure run. Without a list of ids, patients whose id ends in 7 stand in for those who asked."""
    if ids is None:
        entries = bundle_entries(landing.patient_bundles(spark, root))
        ids = entries.where((F.col("resource_type") == PATIENT_RESOURCE) & F.col("resource_id").endswith("7")).select("resource_id")
    return erase_patients(spark, root, ids)[1]


PATIENT_ERASURE_SQL = f"""
WITH {q.PATIENT_ENTRIES},
asked AS (SELECT DISTINCT lower(patient_id) AS patient_id FROM patient_entries WHERE patient_id LIKE '%7'),
e AS (SELECT lower(r.id) AS patient_id, count(*) AS n FROM entries GROUP BY 1),
c AS (SELECT lower(patient_id) AS patient_id, count(DISTINCT (source_file, line_no)) AS n FROM claim_rows GROUP BY 1)
SELECT patient_id, coalesce(e.n, 0) AS entries_erased, coalesce(c.n, 0) AS lines_unlinked
FROM asked LEFT JOIN e USING (patient_id) LEFT JOIN c USING (patient_id)
"""
