"""Raw file scans round-trip landed content; stored tables are stable across reruns; plans stay JVM-side."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clinlake.plans import claims_analytics as ca
from clinlake.plans import models
from clinlake.plans.claims_silver import write_silver_claims
from clinlake.plans.patients_silver import silver_patients_frame
from clinlake.sources import files, landing
from clinlake.sources.builds import read_latest
from tests.compare import normalized

RAW_HEADERS = {
    "facility_id": "Facility ID",
    "facility_name": "Facility Name",
    "state": "State",
    "period": "Period",
    "claim_type": "Claim-Type",
    "avg_spndg_per_ep_hospital": "Avg Spndg Per EP Hospital",
    "avg_spndg_per_ep_state": "Avg Spndg Per EP State",
    "avg_spndg_per_ep_national": "Avg Spndg Per EP National",
    "percent_of_spndg_hospital": "Percent of Spndg Hospital",
    "patient_id": "Patient ID",
}


def test_csv_scan_round_trips_claim_lines(spark, tiny_dir, scratch_dir):
    lines = landing.claim_rows(spark, tiny_dir)
    first_file = lines.agg(F.min("source_file")).collect()[0][0]
    one = lines.where(F.col("source_file") == first_file).dropDuplicates(["line_no"]).orderBy("line_no")
    expected = normalized(one.select(*landing.CLAIM_CSV_COLUMNS).collect())
    landing_root = os.path.join(scratch_dir, "landing")
    day_dir = os.path.join(landing_root, "bronze", "claims", "2026-03-01")
    raw = one.select(*[F.col(c).alias(h) for c, h in RAW_HEADERS.items()]).coalesce(1)
    (raw.write.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(os.path.join(day_dir, "tmp")))
    scanned = files.scan_csv(spark, os.path.join(day_dir, "tmp"), landing_root)
    assert scanned.columns == ["source_file", "line_no", "ds", *landing.CLAIM_CSV_COLUMNS]
    rows = scanned.orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(2, len(expected) + 2))
    # Spark writes null as an empty field and empty text as a quoted one, so both come back as they were.
    assert normalized([tuple(r[c] for c in landing.CLAIM_CSV_COLUMNS) for r in rows]) == expected
    assert {r["ds"] for r in rows} == {"2026-03-01"}


def test_csv_files_are_read_by_their_own_headers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "bronze", "claims", "2026-03-02")
    os.makedirs(folder)
    # Made-up files: other column order, a missing column, blank lines, quotes.
    contents = {
        "a.csv": 'Facility ID,State,Claim-Type\n0000001,NY,Hospice\n\n0000002,"a ""b"", c",\n',
        "b.csv": "State,Facility ID\n\nCA, 0000003\n",
        "c.csv": "State,Facility ID\n",
    }
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write(text)
    scanned = files.scan_csv(spark, folder, scratch_dir)
    got = sorted((r.source_file[-5:], r.line_no, r.facility_id, r.state, r.claim_type) for r in scanned.collect())
    assert got == [
        ("a.csv", 2, "0000001", "NY", "Hospice"),
        ("a.csv", 4, "0000002", 'a "b", c', None),
        ("b.csv", 3, " 0000003", "CA", None),
    ]


def test_header_collisions_are_refused(spark):
    df = spark.createDataFrame([("a", "b")], "`Facility ID` string, `facility-id` string")
    try:
        files.normalize_headers(df)
    except files.HeaderCollisionError:
        return
    raise AssertionError("colliding headers were accepted")


def test_json_scan_reads_bundles_and_keeps_corrupt_text(spark, tiny_dir, scratch_dir):
    bundles = landing.patient_bundles(spark, tiny_dir).where(F.col("_corrupt_record").isNull())
    picked = bundles.orderBy("source_file").limit(3).collect()
    landing_root = os.path.join(scratch_dir, "landing")
    day_dir = os.path.join(landing_root, "bronze", "patients", "2026-03-01")
    for i, row in enumerate(picked):
        one = spark.createDataFrame([row], bundles.schema).select("resourceType", "type", "entry")
        out = os.path.join(day_dir, f"b{i}")
        one.coalesce(1).write.json(out)
    # A deliberately truncated document, made up for the test.
    os.makedirs(os.path.join(day_dir, "bad"), exist_ok=True)
    with open(os.path.join(day_dir, "bad", "part-broken.json"), "w") as fh:
        fh.write('{"resourceType": "Bundle", "entry": [{"resource": {"resourceType": "Patient", "id": "x')
    stored = os.path.join(scratch_dir, "patient_bundles")
    files.write_table(files.scan_bundles(spark, os.path.join(day_dir, "*", "*.json"), landing_root), stored)
    scanned = spark.read.parquet(stored)
    corrupt = scanned.where(F.col("_corrupt_record").isNotNull()).collect()
    assert len(corrupt) == 1 and corrupt[0]["ds"] == "2026-03-01"
    good = scanned.where(F.col("_corrupt_record").isNull())
    assert good.count() == 3
    got = sorted(normalized(good.select(F.explode("entry").alias("e")).select("e.resource.*").collect()), key=repr)
    want = sorted(
        normalized(spark.createDataFrame(picked, bundles.schema).select(F.explode("entry").alias("e")).select("e.resource.*").collect()),
        key=repr,
    )
    assert got == want
    assert silver_patients_frame(scanned).count() > 0


def test_silver_rerun_leaves_table_unchanged(spark, tiny_dir, scratch_dir):
    path = os.path.join(scratch_dir, "claims")
    first = normalized(write_silver_claims(spark, tiny_dir, path).collect())
    second = normalized(write_silver_claims(spark, tiny_dir, path).collect())
    assert sorted(first, key=repr) == sorted(second, key=repr)
    pruned = read_latest(spark, path).where("year = 2025 AND month = 1")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_is_reduced_before_the_shuffle(spark, small_dir):
    plan = _plan(models.stg_claims(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_plans_have_no_python_functions(spark, small_dir):
    for job in (ca.claims_spend_by_state, ca.profile_table, models.stg_patients, models.stg_trials,
                ca.facility_name_variants, ca.claims_content_duplicates):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(ca.claims_monthly_spend_trend(spark, small_dir))
    assert "ReadSchema: struct<source_file:string,line_no:bigint,period:string,claim_type:string," in plan
    assert "facility_name" not in plan


def test_freshness_follows_every_input_file(spark, scratch_dir):
    source = os.path.join(scratch_dir, "input.parquet")
    target = os.path.join(scratch_dir, "derived")
    spark.range(3).coalesce(1).write.parquet(source)

    def fresh():
        return files.is_fresh(spark, target, files.input_listing(spark, [source]))

    def build():
        listing = files.input_listing(spark, [source])
        files.write_table(spark.read.parquet(source), target)
        assert not fresh()
        files.mark_fresh(spark, target, listing)
        assert fresh() and spark.read.parquet(target).count() == spark.read.parquet(source).count()

    assert not fresh()
    build()
    # A file that carries an old date, as copies may, and then a file that has gone.
    added = os.path.join(source, "part-old.parquet")
    spark.range(4).toPandas().to_parquet(added)
    os.utime(added, (1_000_000_000, 1_000_000_000))
    assert not fresh()
    build()
    os.remove(added)
    assert not fresh()


def test_landing_listing_includes_empty_files(spark, scratch_dir):
    import hashlib

    root = os.path.join(scratch_dir, "landing")
    day = os.path.join(root, "bronze", "claims", "2026-03-01")
    os.makedirs(day)
    # Made-up landed files: one with content, one empty, one partial upload.
    contents = {"hospital_claims_dataset_00.csv": b"Facility ID\n0000007\n", "empty.csv": b"", "part.csv.tmp": b"x"}
    for name, data in contents.items():
        with open(os.path.join(day, name), "wb") as fh:
            fh.write(data)
    got = {r["path"]: r for r in files.list_landing_area(spark, root).collect()}
    assert set(got) == {f"bronze/claims/2026-03-01/{n}" for n in contents}
    for name, data in contents.items():
        row = got[f"bronze/claims/2026-03-01/{name}"]
        assert (row["source"], row["ds"], row["size_bytes"]) == ("claims", "2026-03-01", len(data))
        assert row["content_md5"] == hashlib.md5(data).hexdigest()
        assert row["arrived_at"] is not None


def test_not_empty_rule(spark):
    from clinlake.operators.quality import run_rule

    empty = spark.createDataFrame([], "id int")
    full = spark.createDataFrame([(1,)], "id int")
    assert run_rule(empty, "m", "id", "not_empty").collect()[0]["failures"] == 1
    assert run_rule(full, "m", "id", "not_empty").collect()[0]["passed"]
