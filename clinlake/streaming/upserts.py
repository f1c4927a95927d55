"""Streaming merges: silver claims, silver patients and the trial registry kept current as files land.

Each stream reads a landing table as a file stream and merges every
micro-batch into a stored table with ``foreachBatch``. The merge keeps the
winning row per key under the batch job's order, so arrival order and batching
do not change the final table, and a batch repeated after a failure changes
nothing. Stream progress lives in the query checkpoint.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.dedup import latest_per_key
from clinlake.plans.claims_silver import silver_claims_frame
from clinlake.plans.incremental import merge_claims, merge_patients, patient_day_winners
from clinlake.plans.patients_silver import SILVER_PATIENT_COLUMNS
from clinlake.plans.trials_analytics import REGISTRY_COLUMNS, report_winning_order, study_reports
from clinlake.plans.trials_silver import flatten_studies
from clinlake.session import lake_path, stream_checkpoint
from clinlake.sources import landing
from clinlake.sources.files import append_table, read_stored, table_exists
from clinlake.sources.merged import MergedTable


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def run_merge_stream(
    stream: DataFrame,
    table: MergedTable,
    prepare: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    output_mode: str = "append",
) -> MergedTable:
    """Merge every available micro-batch of ``stream`` into ``table``, then stop.

    ``prepare(batch)`` turns a micro-batch into the rows to merge. They are cached while the merge passes over
    them; a lost block is recomputed from the batch. A new checkpoint merges everything again, which changes
    nothing already merged.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = prepare(batch).persist()
        try:
            table.upsert(incoming)
        finally:
            incoming.unpersist()

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def stream_claims(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> MergedTable:
    """Keep a streamed silver claims table merged by facility id."""
    schema = silver_claims_frame(landing.claim_rows(spark, root)).schema
    table = MergedTable(spark, lake_path(spark, root, "stream", "claims"), schema, ["facility_id"], ["year", "month"], merge_claims)
    stream = landing.stream_table(spark, root, "claim_rows", max_files_per_trigger)

    def prepare(batch: DataFrame) -> DataFrame:
        return silver_claims_frame(batch, run_ts=_now())

    return run_merge_stream(stream, table, prepare, stream_checkpoint(spark, root, "claims"))


def claims_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Streaming silver claims: the merged table after every landed claims line has streamed in."""
    return stream_claims(spark, root).read()


def stream_patients(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> MergedTable:
    """Keep a streamed silver patients table at the latest version per patient id."""
    schema = patient_day_winners(landing.patient_bundles(spark, root), _now()).schema
    table = MergedTable(spark, lake_path(spark, root, "stream", "patients"), schema, ["patient_id"], ["year", "month"], merge_patients)
    stream = landing.stream_table(spark, root, "patient_bundles", max_files_per_trigger)

    def prepare(batch: DataFrame) -> DataFrame:
        log_corrupt_bundles(spark, root, batch)
        return patient_day_winners(batch, _now())

    return run_merge_stream(stream, table, prepare, stream_checkpoint(spark, root, "patients"))


CORRUPT_BUNDLES_SCHEMA = "ds string, source_file string"


def corrupt_bundles(spark: SparkSession, root: str) -> DataFrame:
    """(ds, source_file) of each bundle file that the patient stream had to skip, once."""
    path = lake_path(spark, root, "stream", "corrupt_bundles")
    if not table_exists(spark, path):
        return spark.createDataFrame([], CORRUPT_BUNDLES_SCHEMA)
    return read_stored(spark, path, CORRUPT_BUNDLES_SCHEMA)


def log_corrupt_bundles(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Add the unreadable bundles of a batch to the log of skipped files, unless they are in it."""
    skipped = batch.where(F.col("_corrupt_record").isNotNull()).select("ds", "source_file").distinct()
    fresh = skipped.join(corrupt_bundles(spark, root), ["source_file"], "left_anti").select("ds", "source_file")
    append_table(fresh, lake_path(spark, root, "stream", "corrupt_bundles"))


def patients_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Streaming silver patients: latest version per patient id, late bundles included."""
    return stream_patients(spark, root).read().select(*SILVER_PATIENT_COLUMNS)


def stream_trials(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> MergedTable:
    """Keep a streamed trial registry at the latest report per study."""
    stream = landing.stream_table(spark, root, "trial_documents", max_files_per_trigger)

    def prepare(batch: DataFrame) -> DataFrame:
        return study_reports(flatten_studies(batch)).withColumn("update_year", F.year("last_update"))

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return latest_per_key(stored.unionByName(incoming), ["nct_id"], report_winning_order())

    schema = prepare(landing.trial_documents(spark, root)).schema
    table = MergedTable(spark, lake_path(spark, root, "stream", "trials"), schema, ["nct_id"], ["update_year"], merge)
    return run_merge_stream(stream, table, prepare, stream_checkpoint(spark, root, "trials"))


def trials_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Streaming trial registry: the latest report per study as dumps arrive."""
    return stream_trials(spark, root).read().select(*REGISTRY_COLUMNS)
