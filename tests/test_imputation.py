"""Spend imputation: held-out accuracy on planted data and complete filling of the real lines."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from clinlake.plans import imputation as im
from clinlake.sources.landing import CLAIM_CSV_COLUMNS


def _made_up_lines(spark, n=4000):
    # Made-up claims lines: hospital spend is three times state spend, scaled per claim type.
    rng = random.Random(3)
    factors = {"inpatient": 2.0, "hospice": 0.5, "carrier": 1.0}
    rows = []
    for i in range(n):
        ct = rng.choice(list(factors))
        state_spend = rng.uniform(2000, 20000)
        hosp = 3.0 * state_spend * factors[ct] * math.exp(rng.gauss(0, 0.05))
        hosp_text = "n/a" if i % 10 == 0 else f"{hosp:.2f}"
        rows.append(
            ("f.csv", i + 2, "2026-03-01", f"{i % 50:07d}", "H", "TX", "01/01/2024 - 01/30/2024", ct,
             hosp_text, f"{state_spend:.0f}", "N/A" if i % 7 == 0 else "9000", "1%", None)
        )
    cols = ["source_file", "line_no", "ds", *CLAIM_CSV_COLUMNS]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in cols))


def test_model_learns_planted_relationship(spark):
    features = im.spend_features(_made_up_lines(spark))
    score = im.held_out_score(features)
    assert score.test_rows > 100
    assert score.model_mae < 0.2 * score.baseline_mae


def test_every_missing_line_is_filled(spark, small_dir):
    filled = im.hospital_spend_imputation(spark, small_dir)
    features = im.spend_features(spark.read.parquet(f"{small_dir}/claim_rows.parquet"))
    assert filled.count() == features.where("hospital_missing").count() > 0
    bad = filled.where(F.col("imputed_hospital_spend").isNull() | (F.col("imputed_hospital_spend") <= 0))
    assert bad.count() == 0
    score = im.held_out_score(features)
    assert score.model_mae <= 1.1 * score.baseline_mae
