"""One master record per person: patient ids that denote the same person, with the claims of all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.dedup import dedupe_lines, latest_per_key
from clinlake.plans import duckdb_sql as q
from clinlake.plans.patients_analytics import link_patient_records
from clinlake.plans.patients_silver import silver_patients_frame
from clinlake.sources import landing


def master_index(bundles: DataFrame, lines: DataFrame) -> DataFrame:
    """(master_id, patient_ids, last_name, first_name, gender, birth_date, claim_lines), one row per linked group of ids.

    Name, gender and birth date come together from the record updated last, ties by smallest id. Claims cite ids in
    any letter case; a line counts once per group, also when the group holds its id in several spellings.
    """
    attributes = ["last_name", "first_name", "gender", "birth_date"]
    groups = link_patient_records(bundles).select("patient_id", F.col("cluster_id").alias("master_id"))
    people = silver_patients_frame(bundles).select("patient_id", "last_updated", *attributes).join(groups, "patient_id")
    master = latest_per_key(people, ["master_id"], [F.col("last_updated").desc_nulls_last(), F.col("patient_id")])
    # Lines are counted per cited id before they meet the patients, so a much-cited id is one row in the join.
    cited = dedupe_lines(lines, columns=["patient_id"]).groupBy(F.lower("patient_id").alias("cited")).agg(F.count(F.lit(1)).alias("lines"))
    spellings = groups.groupBy("master_id", F.lower("patient_id").alias("cited")).agg(F.collect_list("patient_id").alias("ids"))
    gathered = spellings.join(cited, "cited", "left").groupBy("master_id").agg(
        F.array_sort(F.flatten(F.collect_list("ids"))).alias("patient_ids"), F.coalesce(F.sum("lines"), F.lit(0)).alias("claim_lines")
    )
    return gathered.join(master, "master_id").select("master_id", "patient_ids", *attributes, "claim_lines")


def patient_master_index(spark: SparkSession, root: str) -> DataFrame:
    """Master records of all patients in the landed bundles."""
    return master_index(landing.patient_bundles(spark, root), landing.claim_rows(spark, root))


PATIENT_MASTER_INDEX_SQL = f"""
WITH RECURSIVE {q.SILVER_PATIENTS}, {q.DISTINCT_CLEAN_CLAIMS},
signed AS (SELECT DISTINCT patient_id AS id, lower(trim(last_name)) AS l, lower(trim(string_split(first_name, ' ')[1])) AS f, birth_date AS b
           FROM patient_entries WHERE patient_id IS NOT NULL AND last_name IS NOT NULL AND first_name IS NOT NULL AND birth_date IS NOT NULL),
linked AS (SELECT DISTINCT x.id AS a, y.id AS b FROM signed x JOIN signed y ON x.l = y.l AND x.f = y.f AND x.b = y.b),
reach AS (SELECT patient_id AS a, patient_id AS b FROM silver_patients WHERE patient_id IS NOT NULL
          UNION SELECT reach.a, linked.b FROM reach JOIN linked ON reach.b = linked.a),
clusters AS (SELECT a AS patient_id, min(b) AS master_id FROM reach GROUP BY a),
people AS (SELECT c.master_id, s.*, row_number() OVER (PARTITION BY c.master_id ORDER BY last_updated DESC NULLS LAST, patient_id) AS place
           FROM clusters c JOIN silver_patients s USING (patient_id)),
cited AS (SELECT c.master_id, count(DISTINCT (source_file, line_no)) AS n FROM clusters c JOIN lines ON lower(lines.patient_id) = lower(c.patient_id) GROUP BY 1)
SELECT master_id, (SELECT list(c.patient_id ORDER BY c.patient_id) FROM clusters c WHERE c.master_id = people.master_id) AS patient_ids,
       last_name, first_name, gender, birth_date, coalesce(cited.n, 0) AS claim_lines
FROM people LEFT JOIN cited USING (master_id) WHERE place = 1
"""
