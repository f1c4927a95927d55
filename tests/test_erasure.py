"""Erasure of patients from landed, silver and gold tables. Small rows are made up for the test."""

from __future__ import annotations

import pytest

from clinlake.plans import erasure
from clinlake.session import lake_path
from clinlake.sources import landing
from clinlake.sources.builds import read_latest
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["small", "odd"])
def test_receipts_match_plain_sql(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    assert_same(erasure.patient_erasure(spark, root), erasure.PATIENT_ERASURE_SQL, root)


def test_no_table_in_use_names_an_erased_patient(spark, tiny_dir):
    cited = landing.claim_rows(spark, tiny_dir).selectExpr("lower(patient_id) id").where("id IS NOT NULL")
    landed = landing.patient_bundles(spark, tiny_dir).selectExpr("inline(entry)").selectExpr("lower(resource.id) id")
    ids = cited.join(landed, "id").distinct().orderBy("id").limit(12)
    asked = [x.id for x in ids.collect()]
    cleaned, receipts = erasure.erase_patients(spark, tiny_dir, ids.selectExpr("upper(id)"))
    assert len(asked) == 12 and all(x.entries_erased and x.lines_unlinked for x in receipts.collect())

    in_use = [landing.patient_bundles(spark, cleaned), landing.claim_rows(spark, cleaned)]
    for layer, table in [("silver", "patients"), ("silver", "claims"), ("gold", "patient_claims_view")]:
        in_use.append(read_latest(spark, lake_path(spark, cleaned, layer, table)))
    for table in in_use:
        texts = [x[0].lower() for x in table.selectExpr("to_json(struct(*))").collect()]
        assert not [i for i in asked if any(i in text for text in texts)]

    assert in_use[1].count() == landing.claim_rows(spark, tiny_dir).count()
    again = erasure.erase_patients(spark, cleaned, ids)[1].collect()
    assert [(x.entries_erased, x.lines_unlinked) for x in again] == [(0, 0)] * 12


def test_only_requested_entries_and_unreadable_files_go(spark):
    entry = lambda kind, i: (None, (kind, i, None, None, None, None))
    rows = [
        ("a", "d", "Bundle", None, [entry("Patient", "P-1"), entry("patient", "p-1"), entry("Patient", "p-10"), entry("Visit", None), (None, None), None], None),
        ("b", "d", "Bundle", None, [entry("Visit", "p-1")], None),
        ("c", "d", "Bundle", None, None, None),
        ("e", "d", None, None, None, '{"id": "P-1"'),
        ("f", "d", None, None, None, '{"id": "p-2", "n": 1'),
        ("g", "d", None, None, None, ""),
    ]
    bundles = spark.createDataFrame(rows, landing.TABLE_SCHEMAS["patient_bundles"])
    requests = spark.createDataFrame([("p-1",), ("absent",)], "patient_id string")
    found = {x.source_file: x.entry for x in erasure.erase_from_bundles(bundles, requests).collect()}
    assert sorted(found) == ["a", "b", "c", "f", "g"]
    assert [e and e.resource and e.resource.id for e in found["a"]] == ["p-10", None, None, None]
    assert found["b"] == [] and found["c"] is None
