"""Record counts of sources against their own recent days, to spot short or swollen deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.plans.landing_audit import VALIDATE_SOURCES_SQL, validate_sources
from clinlake.sources import landing

# Earlier days with records that a day is compared with.
BASELINE_DAYS = 7


def logged_counts(validation: DataFrame, history: DataFrame) -> DataFrame:
    """(source, ds, rows, current): one count per source and day, from ``validation`` where it has one, else the earlier log.

    Of several earlier rows for a source and day, the latest stamp counts, then the most rows. Rows without a readable stamp are left out.
    """
    stamp = F.try_to_timestamp("timestamp")
    earlier = history.select("source", F.date_format(stamp, "yyyy-MM-dd").alias("ds"), F.struct(stamp.alias("stamp"), "rows").alias("entry"))
    earlier = earlier.where(F.col("ds").isNotNull()).groupBy("source", "ds").agg(F.max("entry").alias("entry")).select("source", "ds", "entry.rows")
    current = validation.select("source", "ds", "rows", F.lit(True).alias("current"))
    return current.unionByName(earlier.join(current, ["source", "ds"], "left_anti").withColumn("current", F.lit(False)))


def _median(values: Column) -> Column:
    """Middle value, or mean of the two middle ones, of an array of numbers; null when it is empty."""
    ordered = F.sort_array(values)
    low, high = F.floor((F.size(values) - 1) / 2).cast("int"), F.floor(F.size(values) / 2).cast("int")
    return F.when(F.size(values) > 0, (F.get(ordered, low).cast("double") + F.get(ordered, high)) / 2)


def compare_volumes(counts: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """(source, ds, rows, baseline, ratio) of the current counts.

    ``baseline`` is the median of the source's last ``days`` days before with records; days without any are passed over.
    """
    in_order = Window.partitionBy("source").orderBy("ds")
    filled = counts.where("rows > 0").withColumn("recent", F.collect_list("rows").over(in_order.rowsBetween(1 - days, 0)))
    empty = counts.where("rows <= 0").withColumn("recent", F.lit(None).cast("array<bigint>"))
    before = F.last("recent", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    compared = filled.unionByName(empty).withColumn("baseline", _median(before)).where("current")
    return compared.select("source", "ds", "rows", "baseline", (F.col("rows") / F.col("baseline")).alias("ratio"))


def source_volume_check(spark: SparkSession, root: str) -> DataFrame:
    """Each source's daily record count and its ratio to the median of its recent days."""
    return compare_volumes(logged_counts(validate_sources(spark, root), landing.audit_history(spark, root)))


SOURCE_VOLUME_CHECK_SQL = (
    VALIDATE_SOURCES_SQL.replace("SELECT source, ds, rows, nulls, status FROM checked", "")
    + """,
h AS (SELECT source, strftime(CAST(timestamp AS TIMESTAMP), '%Y-%m-%d') AS ds, rows,
             row_number() OVER (PARTITION BY source, CAST(CAST(timestamp AS TIMESTAMP) AS DATE) ORDER BY CAST(timestamp AS TIMESTAMP) DESC, rows DESC) AS rn
      FROM audit_history WHERE timestamp IS NOT NULL),
logged AS (SELECT source, ds, rows FROM checked UNION ALL
           SELECT source, ds, rows FROM h WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM checked c WHERE c.source = h.source AND c.ds = h.ds)),
near AS (SELECT c.source, c.ds, c.rows, l.rows AS earlier, row_number() OVER (PARTITION BY c.source, c.ds ORDER BY l.ds DESC) AS n
         FROM checked c LEFT JOIN logged l ON l.source = c.source AND l.ds < c.ds AND l.rows > 0)
SELECT source, ds, rows, median(earlier) AS baseline, rows / median(earlier) AS ratio FROM near WHERE n <= 7 GROUP BY source, ds, rows
"""
)
