"""Readers for the landing area and its configuration tables.

The landing area is kept as Parquet tables, one per kind of landed content:

- ``claim_rows``: one row per data line of a landed claims CSV file, every
  CSV column as text, plus ``source_file``, ``line_no`` and ``ds``.
- ``patient_bundles``: one row per landed patient bundle document.
- ``trial_documents``: one row per landed clinical-trial study dump.
- ``landed_files``: the listing of every file in the landing area.
- ``source_registry``, ``schema_contracts``, ``quality_rules``: configuration.
- ``audit_history``: the earlier audit log.

Raw CSV and JSON files are turned into the first three shapes by
``clinlake.sources.files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of a landed claims line that come from the CSV itself, in file order.
CLAIM_CSV_COLUMNS = [
    "facility_id",
    "facility_name",
    "state",
    "period",
    "claim_type",
    "avg_spndg_per_ep_hospital",
    "avg_spndg_per_ep_state",
    "avg_spndg_per_ep_national",
    "percent_of_spndg_hospital",
    "patient_id",
]

# Columns that say where a landed line or document came from.
LINE_ORIGIN_COLUMNS = ["source_file", "line_no", "ds"]

# Read schema of a patient bundle document; ``name`` stays raw JSON text because
# its shape differs between resource types.
BUNDLE_SCHEMA = (
    "resourceType string, type string, "
    "entry array<struct<fullUrl:string, resource:struct<resourceType:string, id:string, "
    "meta:struct<versionId:string, lastUpdated:string>, birthDate:string, gender:string, "
    "name:string>>>, _corrupt_record string"
)

# Read schema of a clinical-trial study dump.
TRIALS_SCHEMA = (
    "nextPageToken string, "
    "studies array<struct<protocolSection:struct<"
    "identificationModule:struct<nctId:string, briefTitle:string>, "
    "statusModule:struct<overallStatus:string, startDateStruct:struct<date:string, type:string>, "
    "lastUpdatePostDateStruct:struct<date:string>>>>>, _corrupt_record string"
)

_ORIGIN = "source_file string, ds string"
# Schemas of the tables that hold landed content, for sources that have landed nothing yet.
TABLE_SCHEMAS = {
    "claim_rows": f"{_ORIGIN}, line_no bigint, " + ", ".join(f"{c} string" for c in CLAIM_CSV_COLUMNS),
    "patient_bundles": f"{_ORIGIN}, {BUNDLE_SCHEMA}",
    "trial_documents": f"{_ORIGIN}, {TRIALS_SCHEMA}",
}

TABLES = [
    "claim_rows",
    "patient_bundles",
    "trial_documents",
    "landed_files",
    "source_registry",
    "schema_contracts",
    "quality_rules",
    "audit_history",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landing or configuration table stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def claim_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "claim_rows")


def patient_bundles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "patient_bundles")


def trial_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trial_documents")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def source_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_registry")


def schema_contracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "schema_contracts")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quality_rules")


def audit_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "audit_history")


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table read as a file stream: every new Parquet file of the table is a new input.

    A table stored as a folder of part files streams that folder; a table
    stored as one file streams its parent folder filtered to the file's name.
    The schema is taken from the stored table, since file streams need one up
    front. Files are picked up in modification-time order.
    """
    path = table_path(root, name)
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
