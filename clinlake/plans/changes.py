"""What each landing day changes in silver patients, for stores that follow the table without copying it whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.operators.dedup import latest_per_key
from clinlake.plans import duckdb_sql as q
from clinlake.plans.patients_silver import PATIENT_WINNING_COLUMNS, patient_versions, patient_winning_order, with_primary_names
from clinlake.session import lake_path
from clinlake.sources import landing
from clinlake.sources.files import append_table, read_stored, table_exists

FOLLOWED = ["gender", "birth_date", "last_name", "first_name"]
CHANGES_SCHEMA = "ds string, patient_id string, change string, gender string, birth_date date, last_name string, first_name string"


def patient_changes(bundles: DataFrame, published: DataFrame) -> DataFrame:
    """Changes of the landing days after the last one in ``published``, which holds all earlier changes.

    A patient's first row is an ``insert``, a later row with another gender, birth date or name an ``update``. Bundles that
    landed late for a published day count on the next new one, so the last change of a patient always holds their
    current values. Versions are first reduced to the best per patient and day, so a patient brings one row per day to its task.
    """
    last = published.agg(F.max("ds")).first()[0] or ""
    first_new = bundles.where(F.col("ds") > last).agg(F.min("ds")).first()[0]
    if first_new is None:
        return published.limit(0)
    versions = patient_versions(bundles).withColumn("day", F.greatest("ds", F.lit(first_new)))
    best = latest_per_key(versions, ["day", "patient_id"], patient_winning_order())
    # A struct compares like the winning order: by its fields in turn, nulls lowest.
    by_day = Window.partitionBy("patient_id").orderBy("day")
    best = best.withColumn("rank", F.struct(*PATIENT_WINNING_COLUMNS))
    best = best.withColumn("top", F.max("rank").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    winners = with_primary_names(best.where(F.col("rank") == F.col("top")))

    values = F.struct(*FOLLOWED)
    known = latest_per_key(published, ["patient_id"], [F.col("ds").desc()]).select("patient_id", F.lit("").alias("day"), values.alias("values"))
    rows = known.unionByName(winners.select("patient_id", "day", values.alias("values")))
    rows = rows.withColumn("before", F.lag("values").over(by_day)).where((F.col("day") != "") & ~F.col("values").eqNullSafe(F.col("before")))
    change = F.when(F.col("before").isNull(), "insert").otherwise("update")
    return rows.select(F.col("day").alias("ds"), "patient_id", change.alias("change"), "values.*")


def silver_patients_changes(spark: SparkSession, root: str) -> DataFrame:
    """The stored table of changes after adding those of new landing days; returns it whole.

    Days in the table are never written again, and a load only adds files, so readers are not disturbed.
    """
    path = lake_path(spark, root, "gold", "silver_patients_changes")
    published = read_stored(spark, path, CHANGES_SCHEMA) if table_exists(spark, path) else spark.createDataFrame([], CHANGES_SCHEMA)
    append_table(patient_changes(landing.patient_bundles(spark, root), published), path)
    return read_stored(spark, path, CHANGES_SCHEMA)


SILVER_PATIENTS_CHANGES_SQL = f"""
WITH {q.PATIENT_ENTRIES},
days AS (SELECT DISTINCT ds AS day FROM patient_bundles),
held AS (SELECT * FROM (SELECT day, e.*, row_number() OVER (PARTITION BY day, patient_id ORDER BY last_updated DESC NULLS LAST, ds DESC,
                               source_file DESC, entry_index DESC) AS place FROM days JOIN patient_entries e ON e.ds <= day) WHERE place = 1),
compared AS (SELECT *, (gender, birth_date, last_name, first_name) AS v, lag((gender, birth_date, last_name, first_name)) OVER w AS before,
                    row_number() OVER w AS n FROM held WINDOW w AS (PARTITION BY patient_id ORDER BY day))
SELECT day AS ds, patient_id, CASE WHEN n = 1 THEN 'insert' ELSE 'update' END AS change, gender, birth_date, last_name, first_name
FROM compared WHERE n = 1 OR v IS DISTINCT FROM before
"""
