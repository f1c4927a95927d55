"""A run for one landing day counts that day's files alone, and a rerun changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from clinlake.plans.daily import DAILY_RUN_SQL, daily_run, run_day
from clinlake.plans.landing_audit import AUDIT_LOG_PATH, AUDIT_LOG_SCHEMA
from clinlake.session import lake_path
from clinlake.sources.files import read_stored
from tests.compare import assert_same, normalized


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_plain_sql(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    assert_same(daily_run(spark, root), DAILY_RUN_SQL, root)


def test_rerun_changes_nothing(spark, tiny_dir):
    day, run_date = "2026-03-10", dt.date(2027, 1, 2)

    def state():
        relations = run_day(spark, tiny_dir, day, run_date)
        log = read_stored(spark, lake_path(spark, tiny_dir, *AUDIT_LOG_PATH), AUDIT_LOG_SCHEMA)
        tables = {name: sorted(normalized(df.drop("timestamp").collect()), key=repr) for name, df in relations.items()}
        return relations, tables, sorted(map(repr, log.where(f"run_id = '{day}'").collect()))

    relations, first, log = state()
    assert state()[1:] == (first, log) and len(log) == len(first["audit_log"]) == 4
    stamps = {r[0].date() for r in relations["silver_claims"].select("ingestion_timestamp").distinct().collect()}
    assert stamps == {run_date} and {r["ds"] for r in relations["silver_claims"].select("ds").distinct().collect()} == {day}


def test_day_without_files(spark, tiny_dir):
    counts = {r["relation"]: r["row_count"] for r in daily_run(spark, tiny_dir, "2031-01-01").collect()}
    assert len(counts) == 10 and counts.pop("audit_log") == 4 and set(counts.values()) == {0}
