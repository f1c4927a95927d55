"""Where tables are stored on a cluster. The rows are made up for the test."""

from __future__ import annotations

import pytest

from clinlake.plans.claims_silver import silver_claims
from clinlake.session import LAKE_DIR_CONF, lake_dir
from clinlake.sources import landing


@pytest.fixture()
def cluster(spark, monkeypatch):
    """The session as a cluster's, with nothing but its warehouse to store tables in."""
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    spark.conf.set(LAKE_DIR_CONF, "")
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    yield spark
    spark.conf.set(LAKE_DIR_CONF, configured or "")


def test_tables_go_to_a_mounted_warehouse(cluster, scratch_dir):
    warehouse = cluster.conf.get("spark.sql.warehouse.dir")
    assert warehouse.startswith("file:") and lake_dir(cluster) == f"{warehouse}/clinlake"
    line = {"source_file": "a.csv", "line_no": 2, "ds": "2026-03-01", "facility_id": "0000001", "period": "2025-07-01 - 2025-07-30"}
    cluster.createDataFrame([line], landing.TABLE_SCHEMAS["claim_rows"]).write.parquet(landing.table_path(scratch_dir, "claim_rows"))
    contracts = "contract string, position int, column_name string, data_type string, nullable boolean"
    cluster.createDataFrame([], contracts).write.parquet(landing.table_path(scratch_dir, "schema_contracts"))
    stored = silver_claims(cluster, scratch_dir)
    assert [r["facility_id"] for r in stored.collect()] == ["0000001"] and stored.inputFiles()[0].startswith(f"{warehouse}/clinlake".replace("file:/", "file:///"))
