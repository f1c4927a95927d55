"""Imputation of missing hospital spend with a Spark ML regression.

Lines with a valid hospital spend train a linear model of log spend on log
state spend, log national spend (sentinels become missing, imputed by the
training median, with a missing flag), claim type and state (one-hot). Lines
whose hospital spend is the -1.0 sentinel get the model's prediction. Training
is distributed: the normal equations are one aggregation over the training
lines, and scoring is a map over the lines to fill.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.numbers import is_spend_missing, valid_spend
from clinlake.operators.dedup import dedupe_lines
from clinlake.plans.claims_silver import clean_claim_lines
from clinlake.session import ensure_checkpoint_dir
from clinlake.sources import landing

FEATURE_INPUTS = ["log_state", "log_national"]
CATEGORIES = ["claim_type_key", "state_key"]


def spend_features(lines: DataFrame) -> DataFrame:
    """Cleaned distinct lines with model inputs: normalised categories and log spends (null when unusable)."""
    needed = ["ds", "facility_id", "claim_type", "state", "avg_spndg_per_ep_hospital", "avg_spndg_per_ep_state",
              "avg_spndg_per_ep_national"]
    distinct = dedupe_lines(lines, columns=needed)
    flagged = distinct.withColumn("hospital_missing", is_spend_missing(F.col("avg_spndg_per_ep_hospital")))
    clean = clean_claim_lines(flagged)
    return clean.select(
        "source_file",
        "line_no",
        "ds",
        "facility_id",
        "claim_type",
        "state",
        "avg_spending_state",
        "avg_spending_national",
        F.coalesce(F.lower(F.trim("claim_type")), F.lit("(none)")).alias("claim_type_key"),
        F.coalesce(F.upper(F.trim("state")), F.lit("(none)")).alias("state_key"),
        F.log(valid_spend(F.col("avg_spending_state"))).alias("log_state"),
        F.log(valid_spend(F.col("avg_spending_national"))).alias("log_national"),
        F.log(valid_spend(F.col("avg_spending_hospital"))).alias("label"),
        "hospital_missing",
    ).withColumns(
        {
            "state_missing": F.col("log_state").isNull().cast("double"),
            "national_missing": F.col("log_national").isNull().cast("double"),
        }
    )


def imputation_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Index and one-hot the categories, impute missing log spends, fit a regularised linear model."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES],
                            handleInvalid="keep")
    imputer = Imputer(inputCols=FEATURE_INPUTS, outputCols=[f"{c}_filled" for c in FEATURE_INPUTS], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_filled" for c in FEATURE_INPUTS] + ["state_missing", "national_missing"]
        + [f"{c}_vec" for c in CATEGORIES],
        outputCol="features",
    )
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, model])


@dataclass
class HeldOutScore:
    """Mean absolute error on held-out lines, of the model and of the training median."""

    model_mae: float
    baseline_mae: float
    test_rows: int


def fit_imputer(features: DataFrame) -> PipelineModel:
    return imputation_pipeline().fit(features.where(F.col("label").isNotNull()))


def held_out_score(features: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> HeldOutScore:
    """Fit on a random split of the valid lines and score the rest in spend units."""
    valid = features.where(F.col("label").isNotNull())
    train, test = valid.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
    model = imputation_pipeline().fit(train)
    median = train.agg(F.percentile_approx("label", 0.5, 10_000).alias("m")).collect()[0]["m"]
    scored = model.transform(test).select(
        F.abs(F.exp("prediction") - F.exp("label")).alias("err"),
        F.abs(F.exp(F.lit(float(median))) - F.exp("label")).alias("base"),
    )
    row = scored.agg(F.avg("err").alias("m"), F.avg("base").alias("b"), F.count(F.lit(1)).alias("n")).collect()[0]
    return HeldOutScore(model_mae=row["m"], baseline_mae=row["b"], test_rows=row["n"])


def impute_hospital_spend(lines: DataFrame) -> DataFrame:
    """Lines whose hospital spend is the sentinel, with the model's estimate of it."""
    ensure_checkpoint_dir(lines.sparkSession)
    features = spend_features(lines).checkpoint()
    model = fit_imputer(features)
    missing = features.where(F.col("hospital_missing"))
    scored = model.transform(missing)
    out = scored.select(
        "source_file",
        "line_no",
        "ds",
        "facility_id",
        "claim_type",
        "state",
        "avg_spending_state",
        "avg_spending_national",
        F.exp("prediction").alias("imputed_hospital_spend"),
    )
    return out


def hospital_spend_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct claims line with a missing or unreadable hospital spend, filled by the model."""
    return impute_hospital_spend(landing.claim_rows(spark, root))
