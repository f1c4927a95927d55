"""Second chance for quarantined claims lines: repair what can be read after all and release it for loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.dates import PERIOD_SEPARATOR, parse_service_date, period_end, period_start
from clinlake.functions.numbers import is_spend_missing, parse_spend
from clinlake.functions.text import is_blank, repair_facility_id
from clinlake.operators.dedup import dedupe_lines
from clinlake.operators.joins import broadcast_if_small
from clinlake.plans import duckdb_sql as q
from clinlake.plans.claims_analytics import quarantine_claim_lines
from clinlake.session import ensure_checkpoint_dir, lake_path
from clinlake.sources import landing
from clinlake.sources.builds import write_build

# Facility names that may be broadcast; some are several hundred characters long.
MAX_BROADCAST_NAMES = 200_000

# A number whose whole part is cut into groups of three digits by commas.
_GROUPED_NUMBER = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+([.eE][^,]*)?$"


def repair_period(period: str) -> Column:
    """The period with en dashes as hyphens and an end date ``M/d/yy`` as ``M/d/20yy``."""
    dashed = F.replace(F.col(period), F.lit("\u2013"), F.lit("-"))
    end = F.regexp_replace(F.trim(period_end(dashed)), r"^([0-9]{1,2}/[0-9]{1,2})/([0-9]{2})$", "$1/20$2")
    return F.coalesce(F.concat(period_start(dashed), F.lit(PERIOD_SEPARATOR), end), dashed)


def repair_spend(spend: str) -> Column:
    """Trimmed number text without thousands separators; ``12,34`` is no such number and stays."""
    text = F.trim(F.col(spend))
    return F.when(text.rlike(_GROUPED_NUMBER), F.replace(text, F.lit(","), F.lit(""))).otherwise(F.col(spend))


def facilities_by_name(lines: DataFrame) -> DataFrame:
    """(name, known_id) of facility names, trimmed and in upper case, whose lines carry exactly one repaired id."""
    named = lines.select(F.upper(F.trim("facility_name")).alias("name"), repair_facility_id("facility_id").alias("id"))
    ids = named.where((F.col("name") != "") & F.col("id").isNotNull()).groupBy("name").agg(F.min("id").alias("known_id"), F.max("id").alias("other"))
    return ids.where(F.col("known_id") == F.col("other")).select("name", "known_id")


def repair_lines(lines: DataFrame) -> DataFrame:
    """Every line that fails validation once, in the shape it landed in but repaired, with ``released``.

    ``released`` is true when no reason for quarantine is left. A missing facility is looked up by its name.
    """
    facility, period, spend = F.col("facility_id"), F.col("period"), F.col("avg_spndg_per_ep_hospital")
    sound = lambda: ~is_blank(facility) & parse_service_date(period_end(period)).isNotNull() & ~is_spend_missing(spend)
    failing = dedupe_lines(lines.where(~sound()), columns=lines.columns)
    # Stored first: beside a grouping in the same stage, a name that most lines lack an id for could not be split over tasks.
    ensure_checkpoint_dir(lines.sparkSession)
    known = broadcast_if_small(facilities_by_name(lines).checkpoint(), MAX_BROADCAST_NAMES)
    sought = F.when(is_blank(facility), F.upper(F.trim("facility_name")))
    found = failing.withColumn("name", sought).join(known, "name", "left")
    repaired = found.withColumns({
        "facility_id": F.when(is_blank(facility), F.col("known_id")).otherwise(facility),
        "period": repair_period("period"),
        "avg_spndg_per_ep_hospital": repair_spend("avg_spndg_per_ep_hospital"),
    })
    return repaired.select(*lines.columns, sound().alias("released"))


def claims_quarantine_repair(spark: SparkSession, root: str) -> DataFrame:
    """Outcome per quarantined line; released lines are stored for loading, the others stay in quarantine.

    Released lines have the columns of landed lines, so silver claims can be built from both alike. They are stored
    before they leave the quarantine table.
    """
    lines = landing.claim_rows(spark, root)
    repaired = repair_lines(lines).checkpoint()
    write_build(repaired.where("released").drop("released"), lake_path(spark, root, "repaired", "claims"))
    kept = repaired.where(~F.col("released")).select("source_file", "line_no")
    write_build(quarantine_claim_lines(lines).join(kept, ["source_file", "line_no"], "left_semi"), lake_path(spark, root, "quarantine", "claims"))
    return repaired.select(
        "source_file",
        "line_no",
        "facility_id",
        parse_service_date(period_end("period")).alias("standardized_date"),
        parse_spend("avg_spndg_per_ep_hospital").alias("avg_spending_hospital"),
        "released",
    )


_REPAIRED_END = f"regexp_replace(trim({q.period_end('replace(period, chr(8211), chr(45))')}), '^([0-9]+/[0-9]+)/([0-9][0-9])$', '\\1/20\\2')"
_REPAIRED_SPEND = (
    "CASE WHEN regexp_matches(trim(avg_spndg_per_ep_hospital), '^[+-]?[0-9]{1,3}(,[0-9]{3})+([.eE][^,]*)?$') "
    "THEN replace(avg_spndg_per_ep_hospital, ',', '') ELSE avg_spndg_per_ep_hospital END"
)
CLAIMS_QUARANTINE_REPAIR_SQL = f"""
WITH once AS (SELECT DISTINCT source_file, line_no, facility_id, facility_name, period, avg_spndg_per_ep_hospital FROM claim_rows),
named AS (SELECT upper(trim(facility_name)) AS name, min(lpad(trim(facility_id), 7, '0')) AS id FROM claim_rows
          WHERE regexp_full_match(trim(facility_id), '[0-9]{{1,7}}') AND trim(facility_name) <> ''
          GROUP BY 1 HAVING count(DISTINCT lpad(trim(facility_id), 7, '0')) = 1),
bad AS (SELECT * FROM once WHERE coalesce(trim(facility_id), '') = '' OR {q.service_date(q.period_end('period'))} IS NULL
        OR {q.spend_missing('avg_spndg_per_ep_hospital')}),
fixed AS (SELECT source_file, line_no, CASE WHEN coalesce(trim(facility_id), '') = '' THEN named.id ELSE facility_id END AS facility_id,
                 {_REPAIRED_END} AS ends, {_REPAIRED_SPEND} AS spend
          FROM bad LEFT JOIN named ON named.name = upper(trim(bad.facility_name)))
SELECT source_file, line_no, facility_id, {q.service_date('ends')} AS standardized_date, {q.spend('spend')} AS avg_spending_hospital,
       facility_id IS NOT NULL AND {q.service_date('ends')} IS NOT NULL AND NOT {q.spend_missing('spend')} AS released
FROM fixed
"""
