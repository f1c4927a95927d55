"""The patient cohort summary as of every past run date, from one pass over the bundles."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.functions.dates import AGE_BANDS, age_band, age_years, utc_date
from clinlake.operators.dedup import latest_per_key
from clinlake.plans import duckdb_sql as q
from clinlake.plans.patients_silver import PATIENT_WINNING_COLUMNS, patient_versions, patient_winning_order
from clinlake.sources import landing


def winning_stretches(bundles: DataFrame, listing: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """(patient_id, gender, birth_date, since, until): the stretch of run dates in which each winning version wins.

    A run sees the bundles that had arrived by its date. Versions are first reduced to the best per patient and
    arrival date, so a patient brings at most one row per date to its task, however many versions there are.
    """
    arrived = listing.groupBy(F.col("path").alias("source_file")).agg(F.min(utc_date("arrived_at")).alias("arrived"))
    seen = patient_versions(bundles).join(arrived.where(F.col("arrived") <= F.lit(last)), "source_file")
    seen = seen.withColumn("since", F.greatest("arrived", F.lit(first)))
    best = latest_per_key(seen, ["patient_id", "since"], patient_winning_order())
    # A struct compares like the winning order: by its fields in turn, nulls lowest.
    rank = F.struct(*PATIENT_WINNING_COLUMNS)
    in_order = Window.partitionBy("patient_id").orderBy("since")
    best = best.withColumn("rank", rank).withColumn("top", F.max("rank").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    winners = best.where(F.col("rank") == F.col("top"))
    until = F.coalesce(F.date_sub(F.lead("since").over(in_order), 1), F.lit(last))
    return winners.select("patient_id", "gender", "birth_date", "since", until.alias("until"))


def by_age_group(stretches: DataFrame) -> DataFrame:
    """The same stretches, cut at each January in which the patient's age enters another band."""
    ages = sorted({age for _, low, high in AGE_BANDS for age in (low, None if high is None else high + 1) if age})
    turns = [F.make_date(F.year("birth_date") + age, F.lit(1), F.lit(1)) for age in ages]
    within = F.filter(F.array(*turns), lambda day: (day > F.col("since")) & (day <= F.col("until")))
    starts = F.concat(F.array("since"), within)
    cut = stretches.withColumn("starts", starts).select("*", F.posexplode("starts").alias("i", "start"))
    end = F.coalesce(F.date_sub(F.get("starts", F.col("i") + 1), 1), F.col("until"))
    group = age_band(age_years("birth_date", F.col("start")))
    return cut.select("patient_id", "gender", group.alias("age_group"), F.col("start").alias("since"), end.alias("until"))


def cohorts_by_run_date(bundles: DataFrame, listing: DataFrame) -> DataFrame:
    """(run_date, age_group, gender, patient_count) for every date from the first to the last landing day.

    A patient adds one to its group where a stretch begins and takes it away where the stretch has ended; running
    sums over the dates give the counts. A patient without an id makes its group appear but is not counted.
    """
    day = F.try_to_date("ds", "yyyy-MM-dd")
    first, last = listing.agg(F.min(day), F.max(day)).first()
    if first is None:
        return listing.sparkSession.createDataFrame([], "run_date date, age_group string, gender string, patient_count bigint")
    stretches = by_age_group(winning_stretches(bundles, listing, first, last))
    steps = F.array(F.struct(F.col("since").alias("run_date"), F.lit(1).alias("step")), F.struct(F.date_add("until", 1).alias("run_date"), F.lit(-1).alias("step")))
    steps = stretches.select("age_group", "gender", "patient_id", F.explode(steps).alias("s"))
    changes = steps.groupBy("age_group", "gender", "s.run_date").agg(
        F.sum("s.step").alias("rows"), F.sum(F.when(F.col("patient_id").isNotNull(), F.col("s.step")).otherwise(0)).alias("patients")
    )
    # A change holds until the next one of its group.
    group = Window.partitionBy("age_group", "gender").orderBy("run_date")
    running = group.rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.select(
        "age_group", "gender", "run_date", F.sum("rows").over(running).alias("rows"), F.sum("patients").over(running).alias("patient_count"),
        F.coalesce(F.date_sub(F.lead("run_date").over(group), 1), F.lit(last)).alias("until"),
    )
    held = levels.where((F.col("rows") > 0) & (F.col("run_date") <= F.col("until")))
    return held.select(F.explode(F.sequence("run_date", "until")).alias("run_date"), "age_group", "gender", "patient_count")


def cohort_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The cohort summary recomputed for every past run date, as it would have been then."""
    return cohorts_by_run_date(landing.patient_bundles(spark, root), landing.landed_files(spark, root))


COHORT_BACKFILL_SQL = f"""
WITH {q.PATIENT_ENTRIES},
days AS (SELECT CAST(unnest(generate_series(min(CAST(ds AS DATE)), max(CAST(ds AS DATE)), INTERVAL 1 DAY)) AS DATE) AS run_date FROM landed_files),
seen AS (SELECT d.run_date, e.*, row_number() OVER (PARTITION BY d.run_date, e.patient_id ORDER BY last_updated DESC NULLS LAST,
                e.ds DESC NULLS LAST, source_file DESC NULLS LAST, entry_index DESC NULLS LAST) AS rn
         FROM patient_entries e JOIN landed_files f ON f.path = e.source_file JOIN days d ON CAST(CAST(f.arrived_at AS TIMESTAMP) AS DATE) <= d.run_date),
aged AS (SELECT run_date, patient_id, gender, year(run_date) - year(birth_date) AS age FROM seen WHERE rn = 1)
SELECT run_date, CASE WHEN age < 18 THEN 'Pediatric (0-17)' WHEN age BETWEEN 18 AND 35 THEN 'Young Adult (18-35)'
                      WHEN age BETWEEN 35 AND 65 THEN 'Adult (35-65)' ELSE 'Senior (65+)' END AS age_group,
       gender, count(DISTINCT patient_id) AS patient_count
FROM aged GROUP BY ALL
"""
