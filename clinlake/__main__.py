"""Command line: run one job over a folder of landing tables.

    python -m clinlake JOB --tables DIR [--lake DIR] [--run-date DAY] [--show N]
    python -m clinlake build-landing --raw DIR --config DIR --tables DIR

``bronze-to-silver`` builds silver claims, then silver patients, and exits
non-zero when a step fails, with ``--strict`` also at unreadable values;
``daily_run`` audits and builds everything for one landing day (``--day``); ``gold`` builds staging and gold models and runs
the quality rules; ``audit`` runs the ingestion audit for ``--day``, or for all
landing days. Both print their report and then exit with 1 when a rule or
source failed, unless ``--allow-failures`` is given. ``build-landing``
scans a raw landing folder into landing tables, copying the configuration
tables from ``--config``. Any other job name of ``clinlake.jobs.JOBS`` prints
its result.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import logging
import sys

from pyspark.sql import SparkSession

from clinlake.jobs import JOBS
from clinlake.session import LAKE_DIR_CONF, RUN_DATE_CONF


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clinlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS) + ["bronze-to-silver", "gold", "audit", "build-landing"])
    parser.add_argument("--tables", required=True, help="folder holding the landing tables")
    parser.add_argument("--lake", help="root folder for stored tables (default: under the warehouse)")
    parser.add_argument("--raw", help="raw landing folder (build-landing)")
    parser.add_argument("--config", help="folder holding the configuration tables (build-landing)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--day", action="append", help="landing day, yyyy-MM-dd (audit, where it may be repeated, and daily_run)")
    parser.add_argument("--strict", action="store_true", help="fail at unreadable values, before anything is written (bronze-to-silver)")
    parser.add_argument("--run-date", help="day to stamp rows with and to measure ages on, yyyy-MM-dd")
    parser.add_argument("--allow-failures", action="store_true", help="exit with 0 even when checks fail (audit, gold)")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    builder = SparkSession.builder.appName(f"clinlake-{args.job}")
    if args.lake:
        builder = builder.config(LAKE_DIR_CONF, args.lake)
    if args.run_date:
        builder = builder.config(RUN_DATE_CONF, args.run_date)
    spark = builder.getOrCreate()
    failures = "false"
    try:
        if args.job == "build-landing":
            from clinlake.plans.bronze import build_landing_tables, copy_configuration
            from clinlake.sources import landing

            copy_configuration(spark, args.config, args.tables)
            counts = build_landing_tables(spark, args.raw, landing.source_registry(spark, args.tables), args.tables)
            result = spark.createDataFrame(sorted(counts.items()), "table_name string, rows_written long")
        elif args.job == "bronze-to-silver":
            result = JOBS["bronze_to_silver_run"](spark, args.tables, strict=args.strict)
        elif args.job == "daily_run" and args.day:
            run_date = _dt.date.fromisoformat(args.run_date) if args.run_date else None
            result = JOBS["daily_run"](spark, args.tables, args.day[0], run_date)
        elif args.job == "gold":
            from clinlake.plans.models import gold_build_and_test

            result = gold_build_and_test(spark, args.tables)
            failures = "NOT passed"
        elif args.job == "audit":
            from clinlake.plans.landing_audit import run_ingestion_audit

            result = run_ingestion_audit(spark, args.tables, days=args.day)
            failures = "status != 'ok'"
        else:
            result = JOBS[args.job](spark, args.tables)
        result.show(args.show, truncate=False)
        if not args.allow_failures and not result.where(failures).isEmpty():
            return 1
    except Exception:
        logging.getLogger("clinlake").exception("job %s failed", args.job)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
