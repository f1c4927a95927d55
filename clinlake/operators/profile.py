"""Column profiles computed in few passes over a table.

The per-column statistics of a profile are aggregates over the whole table:
one ``agg`` computes every count, and exact distinct counts come from one
unpivoted aggregation, so the table is read at most twice whatever its width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.text import MISSING_TOKENS

# Text forms a CSV reader would infer as whole numbers or as floating point.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# How many columns get an inferred type, how many a distinct count, how many a null rank.
TYPED_COLUMNS = 10
DISTINCT_COLUMNS = 5
NULL_RANKS = 10


def profile_columns(
    df: DataFrame,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    typed_columns: int = TYPED_COLUMNS,
    distinct_columns: int = DISTINCT_COLUMNS,
    null_ranks: int = NULL_RANKS,
) -> DataFrame:
    """One row per column: row_count, null_count, null_pct, null_rank, inferred_type, distinct_count.

    A cell is missing when it is null or exactly one of ``missing_tokens``.
    ``inferred_type`` (first ``typed_columns`` columns) is ``int64`` when every
    non-missing value is integer text, ``float64`` when every one is decimal
    text or the column is all missing, else ``object``. ``distinct_count`` (first
    ``distinct_columns`` columns) counts distinct non-missing texts.
    """
    cols = df.columns
    tokens = list(missing_tokens)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        text = F.col(c).cast("string")
        missing = text.isNull() | text.isin(tokens)
        aggs.append(F.count_if(missing).alias(f"__m{i}"))
        if i < typed_columns:
            aggs.append(F.count_if(~missing & ~text.rlike(_INTEGER_TEXT)).alias(f"__ni{i}"))
            aggs.append(F.count_if(~missing & ~text.rlike(_DECIMAL_TEXT)).alias(f"__nd{i}"))
    counts = df.agg(*aggs)

    stacked = []
    for i, c in enumerate(cols):
        if i < typed_columns:
            non_missing = F.col("__rows") - F.col(f"__m{i}")
            inferred = (
                F.when(non_missing == 0, F.lit("float64"))
                .when(F.col(f"__ni{i}") == 0, F.lit("int64"))
                .when(F.col(f"__nd{i}") == 0, F.lit("float64"))
                .otherwise(F.lit("object"))
            )
        else:
            inferred = F.lit(None).cast("string")
        stacked.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.col("__rows").alias("row_count"),
                F.col(f"__m{i}").cast("long").alias("null_count"),
                inferred.alias("inferred_type"),
            )
        )
    per_column = counts.select(F.explode(F.array(*stacked)).alias("p")).select("p.*")

    distinct = _distinct_counts(df, cols[:distinct_columns], tokens)
    joined = per_column.join(distinct, "position", "left")
    null_pct = F.when(F.col("row_count") > 0, F.lit(100.0) * F.col("null_count") / F.col("row_count"))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("null_pct"), F.col("position")))
    ranked = joined.withColumn("null_pct", null_pct.cast("double")).withColumn("__rank", rank)
    return ranked.select(
        "column_name",
        F.col("position").cast("int").alias("position"),
        "row_count",
        "null_count",
        "null_pct",
        F.when(F.col("__rank") <= null_ranks, F.col("__rank")).cast("int").alias("null_rank"),
        "inferred_type",
        "distinct_count",
    )


def _distinct_counts(df: DataFrame, cols: Sequence[str], tokens: Sequence[str]) -> DataFrame:
    """(position, distinct_count) for the given leading columns, from one unpivoted aggregation."""
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "position int, distinct_count long")
    cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)])
    unpivoted = df.select(F.explode(cells).alias("cell")).select("cell.position", "cell.v")
    present = unpivoted.where(F.col("v").isNotNull() & ~F.col("v").isin(list(tokens)))
    distinct = present.distinct().groupBy("position").agg(F.count(F.lit(1)).alias("distinct_count"))
    positions = spark.range(1, len(cols) + 1).select(F.col("id").cast("int").alias("position"))
    return positions.join(distinct, "position", "left").select(
        "position", F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count")
    )


def approx_distinct_by_column(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(column_name, approx_distinct): HyperLogLog++ estimates for every column in one pass.

    Nulls are ignored and values compare as exact text; ``rsd`` is the relative
    standard error of each estimate.
    """
    cols = df.columns
    aggs = [F.approx_count_distinct(F.col(c).cast("string"), rsd).alias(f"__d{i}") for i, c in enumerate(cols)]
    est = df.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__d{i}").cast("double").alias("approx_distinct")) for i, c in enumerate(cols)]
    )
    return est.select(F.explode(rows).alias("r")).select("r.*")
