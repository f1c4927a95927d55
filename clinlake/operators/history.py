"""Type-2 slowly changing history from an ordered stream of observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.operators.ranking import ROWS_PER_RANGE, global_row_number, with_previous


def scd2_versions(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    attributes: Sequence[str],
    effective: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Collapse observations into versions: a new version wherever an attribute changes.

    Observations of one key are ordered ascending by ``order_by`` (a total
    order); the first observation and every one whose attributes differ from
    the previous observation (null equal to null) start a version. Output per
    version: ``key``, ``version_no`` (from 1), the attributes of its first
    observation, ``valid_from`` (its ``effective`` value), ``valid_to`` (the next
    version's ``valid_from``, null for the last) and ``is_current``.

    No key is processed by a single task: observations and then versions are
    numbered over the whole table, and neighbours are found by joining on the
    number minus one; a version's number within its key is its global number
    minus the key's first one.
    """
    observed = with_previous(df, [key], order_by, attributes, rows_per_range=rows_per_range)
    changed = ~F.col("has_previous")
    for a in attributes:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"prev_{a}"))
    starts = observed.where(changed).select(key, *attributes, *order_by, F.col(effective).alias("valid_from"))
    numbered = global_row_number(starts, [key, *order_by], "__vseq", rows_per_range=rows_per_range)
    first = numbered.groupBy(key).agg(F.min("__vseq").alias("__first"))
    following = numbered.select(
        (F.col("__vseq") - F.lit(1)).alias("__vseq"),
        F.col(key).alias("__next_key"),
        F.col("valid_from").alias("__next_from"),
    )
    linked = numbered.join(first, key).join(following, "__vseq", "left")
    valid_to = F.when(F.col("__next_key").eqNullSafe(F.col(key)), F.col("__next_from"))
    return linked.select(
        key,
        (F.col("__vseq") - F.col("__first") + F.lit(1)).cast("int").alias("version_no"),
        *attributes,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
