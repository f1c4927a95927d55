"""Order statistics over whole tables without funnelling rows into one task.

A plain ``row_number() over (order by k)`` or an exact ``percentile`` sends every
row of a table (or of a group) to a single task. These operators instead cut
the ordered data into ranges with Spark's range partitioner, store that layout
once as a reliable checkpoint (so the sampled range bounds cannot change between
passes), count rows per range, and broadcast the running offsets. The offsets
table has one row per range, so its size is bounded by the partition count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.session import ensure_checkpoint_dir

# Rows that one range (one task) holds at most, on average.
ROWS_PER_RANGE = 2_000_000

_RANGE = "__range_id"
_POS = "__pos_in_range"


def _order_columns(cols: Sequence[str], nulls_last: bool) -> list[Column]:
    return [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first() for c in cols]


def _ranged(df: DataFrame, order: list[Column], rows_per_range: int) -> DataFrame:
    """``df`` sorted into contiguous ranges, one per partition, stored once.

    Adds the range id and each row's 0-based position within its range.
    """
    spark = df.sparkSession
    n = max(1, math.ceil(df.count() / max(1, rows_per_range)))
    ensure_checkpoint_dir(spark)
    laid_out = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    stored = laid_out.checkpoint(eager=True)
    # After the checkpoint each partition is one stored range in sorted order, so
    # the partition id is the range id, and the documented layout of
    # monotonically_increasing_id (partition id in the upper 31 bits, record
    # number in the lower 33) gives the position within it.
    pid = F.spark_partition_id()
    pos = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return stored.withColumn(_RANGE, pid).withColumn(_POS, pos)


def global_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    out_col: str = "seq",
    nulls_last: bool = True,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Number all rows 1..N ascending by ``order_by`` (code-point order for text).

    Numbers are consecutive and unique whatever the partitioning. Ties get
    distinct numbers in an unspecified order, so give a total order for a
    repeatable result.
    """
    ranged = _ranged(df, _order_columns(order_by, nulls_last), rows_per_range)
    counts = ranged.groupBy(_RANGE).count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r[_RANGE]):
        offsets.append((row[_RANGE], running))
        running += row["count"]
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], f"{_RANGE} int, __offset long")
    numbered = ranged.join(F.broadcast(offset_df), _RANGE).withColumn(
        out_col, F.col("__offset") + F.col(_POS) + F.lit(1)
    )
    return numbered.drop(_RANGE, _POS, "__offset")


def keyed_row_number(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    out_col: str = "seq",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Number the rows of each key from 1 by ``order_by``, nulls last, without gathering a key in one task.

    Rows are laid out in ranges by (key, order). A row's number is its place among the rows of its key in its range,
    plus the key's rows in earlier ranges. Only the first key of a range can have such rows, so one
    number per range is carried over. Null keys are keys like others.
    """
    keys = list(key_cols)
    ranged = _ranged(df, _order_columns([*keys, *order_by], True), rows_per_range)
    runs = ranged.groupBy(_RANGE, F.struct(*keys).alias("__key")).agg(F.min(_POS).alias("__at"), F.count(F.lit(1)).alias("__n"))
    ends = runs.groupBy(_RANGE).agg(
        F.min_by("__key", "__at").alias("first"), F.max_by("__key", "__at").alias("last"), F.max_by("__n", "__at").alias("tail")
    )
    carried, last, tail = [(-1, 0)], None, 0
    for row in sorted(ends.collect(), key=lambda r: r[_RANGE]):
        earlier = tail if row["first"] == last else 0
        carried.append((row[_RANGE], earlier))
        tail = row["tail"] + (earlier if row["first"] == row["last"] else 0)
        last = row["last"]
    offsets = df.sparkSession.createDataFrame(carried, f"{_RANGE} int, __earlier long")
    of_key = Window.partitionBy(_RANGE, *keys)
    placed = ranged.join(F.broadcast(offsets), _RANGE).withColumn("__start", F.min(_POS).over(of_key))
    number = F.col(_POS) - F.col("__start") + 1 + F.when(F.col("__start") == 0, F.col("__earlier")).otherwise(0)
    return placed.withColumn(out_col, number).select(*df.columns, out_col)


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Exact percentiles of ``value_col`` per group, with linear interpolation.

    The 0.5 percentile of an even count is the mean of the two middle values.
    Null values are ignored; groups with no value give no row. Output columns are
    the group columns, ``n`` and ``p_<i>`` for each entry of ``probs``.

    Values are first reduced to (group, value, count) with a map-side combine, so
    the ordered data is the set of distinct values, spread over ranges that may
    split one group across many tasks.
    """
    groups = list(group_cols)
    counted = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*groups, value_col)
        .agg(F.count(F.lit(1)).alias("__w"))
    )
    order = [F.col(g).asc_nulls_last() for g in groups] + [F.col(value_col).asc()]
    ranged = _ranged(counted, order, rows_per_range).drop(_POS)

    # Weight of each group inside each range: at most ranges + groups rows.
    per_range = ranged.groupBy(_RANGE, *groups).agg(F.sum("__w").alias("__rw"))
    by_group = Window.partitionBy(*groups)
    before = by_group.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        _RANGE,
        *groups,
        F.coalesce(F.sum("__rw").over(before), F.lit(0)).alias("__off"),
        F.sum("__rw").over(by_group).alias("n"),
    )
    key = [_RANGE, *groups]
    renamed = offsets.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(key)], "__off", "n")
    cond = [ranged[c].eqNullSafe(renamed[f"__k{i}"]) for i, c in enumerate(key)]
    joined = ranged.join(renamed, cond).select(*key, value_col, "__w", "__off", "n")
    within = Window.partitionBy(*key).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    cum_end = F.col("__off") + F.sum("__w").over(within)
    spans = joined.withColumn("__end", cum_end).withColumn("__start", F.col("__end") - F.col("__w"))
    return _pick_percentiles(spans, groups, value_col, probs)


def _pick_percentiles(spans: DataFrame, groups: list[str], value_col: str, probs: Sequence[float]) -> DataFrame:
    """Interpolated percentiles from rows carrying their cumulative rank span [__start, __end) and group size n."""
    aggs, finals = [], []
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        frac = pos - lo
        at_lo = F.max(F.when((F.col("__start") <= lo) & (lo < F.col("__end")), F.col(value_col)))
        at_hi = F.max(F.when((F.col("__start") <= hi) & (hi < F.col("__end")), F.col(value_col)))
        at_frac = F.max(frac)
        aggs += [at_lo.alias(f"__lo{i}"), at_hi.alias(f"__hi{i}"), at_frac.alias(f"__fr{i}")]
        finals.append(
            (F.col(f"__lo{i}") + (F.col(f"__hi{i}") - F.col(f"__lo{i}")) * F.col(f"__fr{i}")).alias(f"p_{i}")
        )
    # Only rows whose span holds a target rank survive, at most two per percentile and group.
    targets = F.lit(False)
    for p in probs:
        pos = (F.col("n") - 1) * F.lit(float(p))
        for r in (F.floor(pos), F.ceil(pos)):
            targets = targets | ((F.col("__start") <= r) & (r < F.col("__end")))
    picked = spans.where(targets).groupBy(*groups).agg(F.max("n").alias("n"), *aggs)
    return picked.select(*groups, "n", *finals)


def with_previous(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    prefix: str = "prev_",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add the previous row's ``columns`` within the same key, in ``order_by`` order.

    Rows are numbered over the whole table by (key, order) and joined to the row
    numbered one less. That join is on a unique number, so it spreads evenly
    whatever the key skew, where a window over the key would give a hot key to
    one task. ``order_by`` (after the key) must be a total order. Adds
    ``has_previous`` and ``<prefix><column>`` (null for a key's first row) and
    the global number ``__seq``.
    """
    keys = list(key_cols)
    numbered = global_row_number(df, [*keys, *order_by], "__seq", nulls_last=True, rows_per_range=rows_per_range)
    earlier = numbered.select(
        (F.col("__seq") + F.lit(1)).alias("__seq"),
        *[F.col(k).alias(f"__pk{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(f"__pv{i}") for i, c in enumerate(columns)],
    )
    joined = numbered.join(earlier, "__seq", "left")
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__pk{i}"))
    out = joined.withColumn("has_previous", same)
    for i, c in enumerate(columns):
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("has_previous"), F.col(f"__pv{i}")))
    return out.drop(*[f"__pk{i}" for i in range(len(keys))], *[f"__pv{i}" for i in range(len(columns))])
