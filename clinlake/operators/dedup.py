"""Keep one row per key: the latest under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _free_name(df: DataFrame, base: str) -> str:
    name = base
    while name in df.columns:
        name = "_" + name
    return name


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct key, the first under ``order`` (give descending columns for "latest").

    Null keys form one group. The order should be total, with the caller's
    tie-breakers last, so the result does not depend on partitioning. Spark plans
    ``row_number() == 1`` as a partial top-1 before the shuffle and a final one
    after it, so a key holding many rows is reduced in every map task and only a
    handful of its rows cross the network.
    """
    rank = _free_name(df, "__latest_rank")
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def dedupe_lines(df: DataFrame, keys: Sequence[str] = ("source_file", "line_no"),
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Drop repeated copies of a landed line; copies share ``keys`` and all content.

    With ``columns``, only the keys and those columns are kept and the copies
    are removed by a plain ``distinct``: since copies are identical, that is
    the same as one row per key, and it plans as a hash aggregate over the
    few columns a job reads. Either way the aggregation is partial on the map
    side, so a line copied many times is collapsed before the shuffle.
    """
    if columns is None:
        return df.dropDuplicates(list(keys))
    wanted = list(keys) + [c for c in columns if c not in keys]
    return df.select(*wanted).distinct()
