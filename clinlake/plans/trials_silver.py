"""Clinical-trial dumps from landed documents to the silver trials table.

Every study of every readable dump becomes one row, repeats included; the
table is the input of trial staging and of the latest-status registry.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.plans.patients_silver import readable
from clinlake.session import RUN_TIMESTAMP, lake_path, run_timestamp
from clinlake.sources import landing
from clinlake.sources.builds import write_build

SILVER_TRIALS_COLUMNS = [
    "source_file",
    "ds",
    "study_index",
    "nct_id",
    "title",
    "status",
    "start_date",
    "ingestion_timestamp",
]

SILVER_TRIALS_PATH = ("silver", "trials")


def flatten_studies(documents: DataFrame, run_ts: _dt.datetime = RUN_TIMESTAMP) -> DataFrame:
    """One row per study of every readable dump, with its 0-based position.

    Fields are taken as landed; a missing struct at any level gives null. Also
    keeps ``last_update_raw`` (the last-update post date) for registries.
    """
    exploded = readable(documents).select(
        "source_file", "ds", F.posexplode("studies").alias("study_index", "study")
    )
    proto = F.col("study.protocolSection")
    ident = proto.getField("identificationModule")
    status = proto.getField("statusModule")
    return exploded.select(
        "source_file",
        "ds",
        F.col("study_index").cast("int").alias("study_index"),
        ident.getField("nctId").alias("nct_id"),
        ident.getField("briefTitle").alias("title"),
        status.getField("overallStatus").alias("status"),
        status.getField("startDateStruct").getField("date").alias("start_date"),
        F.lit(run_ts).alias("ingestion_timestamp"),
        status.getField("lastUpdatePostDateStruct").getField("date").alias("last_update_raw"),
    )


def silver_trials_frame(documents: DataFrame, run_ts: _dt.datetime = RUN_TIMESTAMP) -> DataFrame:
    return flatten_studies(documents, run_ts).select(*SILVER_TRIALS_COLUMNS)


def write_silver_trials(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    silver = silver_trials_frame(landing.trial_documents(spark, root), run_timestamp(spark))
    target = path or lake_path(spark, root, *SILVER_TRIALS_PATH)
    return write_build(silver, target)


def silver_trials(spark: SparkSession, root: str) -> DataFrame:
    """Silver trials over all landed dumps: one row per study occurrence, overwritten."""
    return write_silver_trials(spark, root)
