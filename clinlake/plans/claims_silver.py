"""Hospital claims from landed CSV lines to the silver claims table.

Cleaning keeps every landed column, renames the spend columns, derives the
service end date from the reporting period, turns spend text into doubles with
a -1.0 sentinel for missing or unreadable values, and stamps the run. The silver
table keeps one row per facility id, partitioned by service year and month.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.dates import parse_service_date, period_end
from clinlake.functions.numbers import is_spend_missing, parse_spend
from clinlake.operators.dedup import dedupe_lines, latest_per_key
from clinlake.operators.quality import refuse_unaccepted, schema_issues
from clinlake.session import RUN_TIMESTAMP, lake_path, run_timestamp
from clinlake.sources import landing
from clinlake.sources.builds import write_build
from clinlake.sources.files import normalize_headers

log = logging.getLogger(__name__)

# Raw spend columns and their silver names.
SPEND_RENAMES = {
    "avg_spndg_per_ep_hospital": "avg_spending_hospital",
    "avg_spndg_per_ep_state": "avg_spending_state",
    "avg_spndg_per_ep_national": "avg_spending_national",
}

# Winning order of a claims line inside its key: latest service date (null
# loses), then latest landing day, greatest file, greatest line.
CLAIMS_WINNING_COLUMNS = ["standardized_date", "ds", "source_file", "line_no"]



def claims_winning_order() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in CLAIMS_WINNING_COLUMNS]


SILVER_CLAIMS_PATH = ("silver", "claims")


def clean_claim_lines(lines: DataFrame, run_ts: _dt.datetime = RUN_TIMESTAMP) -> DataFrame:
    """Typed claims lines, one per landed line; other landed columns pass through unchanged."""
    return with_typed_spends(with_service_dates(lines, run_ts))


def with_typed_spends(df: DataFrame) -> DataFrame:
    return df.withColumns({new: parse_spend(F.col(new)) for new in SPEND_RENAMES.values() if new in df.columns})


def with_service_dates(lines: DataFrame, run_ts: _dt.datetime = RUN_TIMESTAMP) -> DataFrame:
    """Claims lines under their silver names, dated and stamped, with spends still as text."""
    df = normalize_headers(lines).withColumnsRenamed(SPEND_RENAMES)
    derived = {}
    if "period" in df.columns:
        end_raw = period_end("period")
        derived = {"end_date_raw": end_raw, "standardized_date": parse_service_date(end_raw)}
    return df.withColumns({**derived, "ingestion_timestamp": F.lit(run_ts)})


def with_date_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``year`` and ``month`` of a date column; null stays null."""
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def silver_claims_frame(lines: DataFrame, run_ts: _dt.datetime = RUN_TIMESTAMP) -> DataFrame:
    """Silver claims rows: the winning cleaned line per facility id, with year and month.

    Only the winners' spends are parsed; the order of lines does not depend on them.
    """
    latest = latest_per_key(with_service_dates(lines, run_ts), ["facility_id"], claims_winning_order())
    return with_date_parts(with_typed_spends(latest), "standardized_date")


def claims_contract_report(spark: SparkSession, root: str, silver: DataFrame) -> DataFrame:
    contracts = landing.schema_contracts(spark, root).where(F.col("contract") == "claims")
    return schema_issues(silver, contracts)


def claims_acceptance(lines: DataFrame) -> DataFrame:
    """Whether a load that stops at unreadable spends accepts each claims file, and where it would stop.

    Columns: source_file, accepted, bad_values, first_position (a line number), first_value. Missing spends are
    no fault; empty text is. Copies of a line count once.
    """
    spends = list(SPEND_RENAMES)
    bad = {c: F.when(F.col(c).isNotNull() & is_spend_missing(c), F.col(c)) for c in spends}
    checked = dedupe_lines(lines, columns=spends).select(
        "source_file",
        sum((F.when(b.isNotNull(), 1).otherwise(0) for b in bad.values()), F.lit(0)).alias("n"),
        F.when(F.coalesce(*bad.values()).isNotNull(), F.struct("line_no", F.coalesce(*bad.values()).alias("value"))).alias("fault"),
    )
    found = checked.groupBy("source_file").agg(F.sum("n").cast("bigint").alias("bad_values"), F.min("fault").alias("fault"))
    return found.select(
        "source_file", (F.col("bad_values") == 0).alias("accepted"), "bad_values", F.col("fault.line_no").alias("first_position"), F.col("fault.value").alias("first_value")
    )


def write_silver_claims(spark: SparkSession, root: str, path: str | None = None, strict: bool = False) -> DataFrame:
    """Build silver claims from the landing tables, check the schema, replace the stored table.

    Schema problems are logged and the run continues. A ``strict`` run fails before it writes anything when
    a landed file holds an unreadable spend. Returns the stored table.
    """
    lines = landing.claim_rows(spark, root)
    if strict:
        refuse_unaccepted(claims_acceptance(lines))
    silver = silver_claims_frame(lines, run_timestamp(spark))
    problems = claims_contract_report(spark, root, silver).collect()
    for p in problems:
        log.warning("claims schema: %s %s expected %s got %s", p["column_name"], p["issue"], p["expected"], p["actual"])
    target = path or lake_path(spark, root, *SILVER_CLAIMS_PATH)
    return write_build(silver, target, ("year", "month"))


def silver_claims(spark: SparkSession, root: str) -> DataFrame:
    """Silver claims over all landed lines, written partitioned by year and month."""
    return write_silver_claims(spark, root)
