"""Patient bundles from landed documents to the silver patients table.

Bundles are flattened to one row per entry; entries whose resource type is
exactly ``Patient`` are typed (strict ISO birth date, ISO-8601 update instant,
primary name from the JSON name list) and reduced to the latest version per
patient id, partitioned by birth year and month.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.dates import parse_iso_date_strict, parse_iso_instant
from clinlake.functions.names import parse_json_names, primary_name
from clinlake.operators.dedup import latest_per_key
from clinlake.operators.quality import refuse_unaccepted, schema_issues
from clinlake.plans.claims_silver import with_date_parts
from clinlake.session import RUN_TIMESTAMP, lake_path, run_timestamp
from clinlake.sources import landing
from clinlake.sources.builds import write_build

log = logging.getLogger(__name__)

# Resource type of patient entries; the match is case-sensitive.
PATIENT_RESOURCE = "Patient"

# Winning order of a patient entry: latest update (null loses), then latest
# landing day, greatest file, greatest entry position.
PATIENT_WINNING_COLUMNS = ["last_updated", "ds", "source_file", "entry_index"]


def patient_winning_order() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in PATIENT_WINNING_COLUMNS]


SILVER_PATIENTS_PATH = ("silver", "patients")


def readable(docs: DataFrame) -> DataFrame:
    """Documents that parsed as JSON (no corrupt-record text)."""
    return docs.where(F.col("_corrupt_record").isNull())


def bundle_entries(bundles: DataFrame) -> DataFrame:
    """One row per entry of every readable bundle, with its 0-based position.

    Null and empty entry arrays give no row.
    """
    exploded = readable(bundles).select(
        "source_file", "ds", F.posexplode("entry").alias("entry_index", "entry")
    )
    r = F.col("entry.resource")
    return exploded.select(
        "source_file",
        "ds",
        F.col("entry_index").cast("int").alias("entry_index"),
        r.getField("resourceType").alias("resource_type"),
        r.getField("id").alias("resource_id"),
        r.getField("meta").getField("versionId").alias("version_id"),
        r.getField("meta").getField("lastUpdated").alias("last_updated"),
        r.getField("birthDate").alias("birth_date_raw"),
        r.getField("gender").alias("gender"),
        r.getField("name").alias("name_json"),
    )


def patient_entries(bundles: DataFrame, run_ts: _dt.datetime = RUN_TIMESTAMP) -> DataFrame:
    """Typed patient entries, before keeping one version per patient."""
    return with_primary_names(patient_versions(bundles, run_ts))


def with_primary_names(versions: DataFrame) -> DataFrame:
    last_name, first_name = primary_name(parse_json_names(F.col("name_json")))
    return versions.withColumns({"last_name": last_name, "first_name": first_name})


def patient_versions(bundles: DataFrame, run_ts: _dt.datetime = RUN_TIMESTAMP) -> DataFrame:
    """Patient entries with typed dates and names still as JSON text."""
    entries = bundle_entries(bundles).where(F.col("resource_type") == PATIENT_RESOURCE)
    return entries.select(
        "source_file",
        "ds",
        "entry_index",
        F.col("resource_id").alias("patient_id"),
        "birth_date_raw",
        "gender",
        parse_iso_date_strict(F.col("birth_date_raw")).alias("birth_date"),
        parse_iso_instant(F.col("last_updated")).alias("last_updated"),
        F.lit(run_ts).alias("ingestion_timestamp"),
        "name_json",
    )


SILVER_PATIENT_COLUMNS = [
    "patient_id",
    "birth_date_raw",
    "gender",
    "last_name",
    "first_name",
    "birth_date",
    "last_updated",
    "ingestion_timestamp",
    "year",
    "month",
]


def silver_patients_frame(bundles: DataFrame, run_ts: _dt.datetime = RUN_TIMESTAMP) -> DataFrame:
    """Silver patient rows: latest version per patient id, with birth year and month.

    Only the winners' names are parsed; the order of versions does not depend on them.
    """
    latest = latest_per_key(patient_versions(bundles, run_ts), ["patient_id"], patient_winning_order())
    return with_date_parts(with_primary_names(latest), "birth_date").select(*SILVER_PATIENT_COLUMNS)


def bundles_acceptance(bundles: DataFrame) -> DataFrame:
    """Whether a load that stops at unreadable birth dates accepts each readable bundle, and where it would stop.

    Columns as in ``claims_acceptance``; ``first_position`` is an entry's 0-based place. A missing birth date is no fault.
    """
    entries = F.transform("entry", lambda e, i: F.struct(i.cast("bigint").alias("position"), e["resource"]["resourceType"].alias("type"), e["resource"]["birthDate"].alias("value")))
    bad = F.filter(entries, lambda e: (e["type"] == PATIENT_RESOURCE) & e["value"].isNotNull() & parse_iso_date_strict(e["value"]).isNull())
    found = readable(bundles).select("source_file", F.coalesce(bad, F.array().cast("array<struct<position:bigint,type:string,value:string>>")).alias("bad"))
    first = F.get("bad", F.lit(0))
    return found.select(
        "source_file", (F.size("bad") == 0).alias("accepted"), F.size("bad").cast("bigint").alias("bad_values"), first["position"].alias("first_position"), first["value"].alias("first_value")
    )


def write_silver_patients(spark: SparkSession, root: str, path: str | None = None, strict: bool = False) -> DataFrame:
    """Build silver patients, check the schema, replace the stored table; returns it.

    A ``strict`` run fails before it writes anything when a landed bundle holds an unreadable birth date.
    """
    bundles = landing.patient_bundles(spark, root)
    if strict:
        refuse_unaccepted(bundles_acceptance(bundles))
    silver = silver_patients_frame(bundles, run_timestamp(spark))
    contracts = landing.schema_contracts(spark, root).where(F.col("contract") == "patients")
    for p in schema_issues(silver, contracts).collect():
        log.warning("patients schema: %s %s expected %s got %s", p["column_name"], p["issue"], p["expected"], p["actual"])
    target = path or lake_path(spark, root, *SILVER_PATIENTS_PATH)
    return write_build(silver, target, ("year", "month"))


def silver_patients(spark: SparkSession, root: str) -> DataFrame:
    """Silver patients over all landed bundles, written partitioned by birth year and month."""
    return write_silver_patients(spark, root)
