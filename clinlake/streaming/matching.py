"""Streaming match of claims lines to patients, whichever lands first.

Both landing tables are read as streams and joined by patient id. Neither side has a time limit, so a line
waits in the join's state until its patient's record has landed, however long that takes. Spark keeps the
state and the progress in the query's checkpoint, and the file sink adds each batch exactly once.

State grows with the landed lines and patients. On a cluster keep it out of the executors' heap:
``spark.sql.streaming.stateStore.providerClass`` set to Spark's RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.plans.patients_silver import PATIENT_RESOURCE, bundle_entries
from clinlake.session import lake_path
from clinlake.sources import landing
from clinlake.sources.files import read_stored

MATCH_SCHEMA = "source_file string, line_no bigint, patient_id string, facility_id string"
# A patient's lines are spread over so many parts of the join's state.
PARTS = 8


def match_lines(lines: DataFrame, bundles: DataFrame, parts: int = PARTS) -> DataFrame:
    """Claims lines whose patient has a record in a readable bundle, each once; works on streams and tables.

    Ids compare in lower case. Repeated copies of a line count once, as do a patient's several records. Patients are
    repeated per part, so that the lines of one very frequent patient do not meet in one task.
    """
    own = lines.where(F.col("patient_id").isNotNull()).select("source_file", "line_no", F.lower("patient_id").alias("patient_id"), "facility_id")
    own = own.dropDuplicates(["source_file", "line_no"]).withColumn("part", F.pmod(F.xxhash64("source_file", "line_no"), F.lit(parts)).cast("int"))
    patients = bundle_entries(bundles).where((F.col("resource_type") == PATIENT_RESOURCE) & F.col("resource_id").isNotNull())
    patients = patients.select(F.lower("resource_id").alias("known_id")).dropDuplicates(["known_id"])
    patients = patients.withColumn("known_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    matched = own.join(patients, (F.col("patient_id") == F.col("known_id")) & (F.col("part") == F.col("known_part")))
    return matched.select("source_file", "line_no", "patient_id", "facility_id")


def stream_matches(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> str:
    """Match everything that has landed since the last run; returns the folder of the matched lines.

    Progress is kept inside that folder, so that the two cannot come apart.
    """
    target = lake_path(spark, root, "stream", "claims_with_patient")
    lines, bundles = (landing.stream_table(spark, root, name, max_files_per_trigger) for name in ("claim_rows", "patient_bundles"))
    query = (
        match_lines(lines, bundles)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", f"{target}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return target


def claims_patient_match_stream(spark: SparkSession, root: str) -> DataFrame:
    """Claims lines released by the landing of their patient's record, after everything has streamed in."""
    return read_stored(spark, stream_matches(spark, root), MATCH_SCHEMA)


CLAIMS_PATIENT_MATCH_SQL = """
SELECT DISTINCT source_file, line_no, lower(patient_id) AS patient_id, facility_id FROM claim_rows
WHERE lower(patient_id) IN (SELECT lower(e.resource.id) FROM (SELECT unnest(entry) AS e FROM patient_bundles WHERE _corrupt_record IS NULL)
                            WHERE e.resource.resourceType = 'Patient' AND e.resource.id IS NOT NULL)
"""
