"""The streaming match of lines and patients gives the same rows in any order, batching and number of runs."""

from __future__ import annotations

import os

import pytest

from clinlake.sources import landing
from clinlake.streaming import matching
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_plain_sql(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    assert_same(matching.claims_patient_match_stream(spark, root), matching.CLAIMS_PATIENT_MATCH_SQL, root)
    assert_same(matching.claims_patient_match_stream(spark, root), matching.CLAIMS_PATIENT_MATCH_SQL, root)


@pytest.mark.parametrize("first", ["claim_rows", "patient_bundles"])
def test_either_side_may_come_late(spark, tiny_dir, scratch_dir, first):
    halves = {}
    for name in ("claim_rows", "patient_bundles"):
        table = landing.read_table(spark, tiny_dir, name)
        halves[name] = [table.where("ds < '2026-03-12'"), table.where("ds >= '2026-03-12'")]
        table.limit(0).write.parquet(landing.table_path(scratch_dir, name))
    add = lambda name, half, files: halves[name][half].repartition(files).write.mode("append").parquet(landing.table_path(scratch_dir, name))
    second = ({"claim_rows", "patient_bundles"} - {first}).pop()
    add(first, 0, 3)
    add(first, 1, 1)
    matching.stream_matches(spark, scratch_dir, max_files_per_trigger=2)
    assert matching.claims_patient_match_stream(spark, scratch_dir).count() == 0
    add(second, 1, 2)
    matching.stream_matches(spark, scratch_dir, max_files_per_trigger=1)
    add(second, 0, 1)
    # Files that land again bring no line twice.
    add("claim_rows", 0, 1)
    found = matching.claims_patient_match_stream(spark, scratch_dir)
    assert os.path.isdir(os.path.join(scratch_dir, "claim_rows.parquet"))
    assert_same(found, matching.CLAIMS_PATIENT_MATCH_SQL, tiny_dir)
