"""Where jobs store their tables and checkpoints.

Jobs never invent machine-local folders. Stored tables go under the lake root:
the session setting ``spark.clinlake.lake.dir`` when present, otherwise a
``clinlake`` folder inside ``spark.sql.warehouse.dir`` (the shared warehouse on a
cluster). Lineage checkpoints use ``spark.checkpoint.dir``; when a session has
none, one under the lake root is set.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
import re

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

LAKE_DIR_CONF = "spark.clinlake.lake.dir"
# Day that a batch run stamps its rows with and measures ages on, as yyyy-MM-dd.
RUN_DATE_CONF = "spark.clinlake.run.date"

# Load stamp of the batch run: every row a batch job writes carries it.
RUN_TIMESTAMP = _dt.datetime(2026, 3, 29, 0, 0, 0, tzinfo=_dt.timezone.utc)
# Date that ages are measured on.
AS_OF_DATE = _dt.date(2026, 3, 29)


def run_timestamp(spark: SparkSession) -> _dt.datetime:
    """Load stamp of this session's batch runs: midnight UTC of the configured run date, or the default stamp."""
    day = spark.conf.get(RUN_DATE_CONF, None)
    return _dt.datetime.combine(_dt.date.fromisoformat(day), _dt.time(), _dt.timezone.utc) if day else RUN_TIMESTAMP


def as_of_date(spark: SparkSession) -> _dt.date:
    """Date that this session measures ages on: the configured run date, or the default one."""
    day = spark.conf.get(RUN_DATE_CONF, None)
    return _dt.date.fromisoformat(day) if day else AS_OF_DATE


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the stored bronze, silver and gold tables.

    Without a configured folder it lies in the warehouse. On a cluster either must be storage that all machines
    share. A ``file:`` path can be such storage, mounted on each of them, so it is taken with a warning.
    """
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        log.warning("tables are stored under %s, which all machines of the cluster must share", warehouse)
    return warehouse.rstrip("/") + "/clinlake"


def landing_key(root: str) -> str:
    """Stable folder name for the tables derived from one landing area."""
    clean = root.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1]) or "landing"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{name}-{digest}"


def lake_path(spark: SparkSession, root: str, *parts: str) -> str:
    """Path of a table or folder derived from the landing area at ``root``.

    Tables of different landing areas never share a folder, so stored state
    (audit logs, merged tables, stream progress) always belongs to one input.
    """
    return "/".join([lake_dir(spark), landing_key(root), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the lake root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = lake_dir(spark) + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def stream_checkpoint(spark: SparkSession, root: str, name: str) -> str:
    """Checkpoint location of a named streaming query over the landing area at ``root``."""
    base = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if base:
        return "/".join([base.rstrip("/"), landing_key(root), name])
    return lake_path(spark, root, "_streams", name)
