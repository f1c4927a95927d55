"""Stored tables that are replaced as a whole without disturbing their readers.

Every build of a table goes to a folder of its own, named by the time it began. The newest finished
build is the table. A DataFrame over an earlier build keeps working while and after a new one is written,
and a build that stops halfway is never read. Nothing is removed here: how long earlier builds are kept is
up to the storage's retention rules.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clinlake.sources.files import read_stored, write_partitioned, write_table

_PREFIX = "build-"


def write_build(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the newest build of the table at ``path`` and return it as stored."""
    started = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    folder = f"{path.rstrip('/')}/{_PREFIX}{started}-{uuid.uuid4().hex[:8]}"
    if partition_by:
        write_partitioned(df, folder, partition_by)
    else:
        write_table(df, folder)
    return read_stored(df.sparkSession, folder, df.schema)


def latest_build(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished build of the table at ``path``; None before the first."""
    jvm = spark.sparkContext._jvm
    table = jvm.org.apache.hadoop.fs.Path(path)
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(table):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(table)]
    for name in sorted((n for n in names if n.startswith(_PREFIX)), reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}/_SUCCESS")):
            return f"{path.rstrip('/')}/{name}"
    return None


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as its newest finished build left it."""
    folder = latest_build(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no finished build of {path}")
    return read_stored(spark, folder)
