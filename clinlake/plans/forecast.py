"""Forecast of the average hospital spend per state and claim type for the months after the last one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.dates import parse_service_date, period_end
from clinlake.functions.numbers import parse_spend, valid_spend
from clinlake.operators.dedup import dedupe_lines, latest_per_key
from clinlake.sources import landing

HORIZON = 3
# Past months from which the methods are tried out.
TRIALS = 12
# Months after which a month counts half in the recent average.
HALF_LIFE = 3.0
TREND_MONTHS = 12

SERIES = ["state", "claim_type"]


def monthly_spend(lines: DataFrame) -> DataFrame:
    """(state, claim_type, month, spend, n): mean valid hospital spend per month, months numbered from year 0."""
    once = dedupe_lines(lines, columns=["state", "claim_type", "period", "avg_spndg_per_ep_hospital"])
    date = parse_service_date(period_end("period"))
    valid = once.select(
        F.upper(F.trim("state")).alias("state"),
        F.lower(F.trim("claim_type")).alias("claim_type"),
        (F.year(date) * 12 + F.month(date) - 1).alias("month"),
        valid_spend(parse_spend("avg_spndg_per_ep_hospital")).alias("value"),
    )
    return valid.where("month IS NOT NULL AND value IS NOT NULL").groupBy(*SERIES, "month").agg(F.avg("value").alias("spend"), F.count(F.lit(1)).alias("n"))


def _methods(ahead: int, horizon: int) -> dict[str, Column]:
    """Forecasts ``ahead`` months after ``origin``, as aggregates over the months up to it.

    A trend needs a year of months and a positive spend over the whole horizon.
    """
    weight = F.col("n") * F.pow(F.lit(0.5), (F.col("origin") - F.col("month")) / F.lit(HALF_LIFE))
    x = F.col("month") - F.col("origin")
    line = lambda months: F.regr_intercept("spend", x) + F.regr_slope("spend", x) * F.lit(months)
    usable = (F.count(F.lit(1)) >= TREND_MONTHS) & (F.least(line(0), line(horizon)) > 0)
    return {
        "average": F.sum(F.col("spend") * F.col("n")) / F.sum("n"),
        "recent average": F.sum(F.col("spend") * weight) / F.sum(weight),
        "trend": F.when(usable, line(ahead)),
    }


def forecast_spend(history: DataFrame, horizon: int = HORIZON, trials: int = TRIALS) -> DataFrame:
    """(state, claim_type, service_month, forecast, method, typical_error, months) for each series and coming month.

    Each series takes the method that would have erred least over the last ``trials`` months: every forecast uses only the
    months before it, and errors weigh by the month's lines. ``typical_error`` is that mean error, null where
    nothing could be tried; the plain average is taken then. Months without spend are skipped. All series end at
    the last month of the whole history.
    """
    last = history.agg(F.max("month")).first()[0] or 0
    # A month is repeated once for each later origin, of which there are ``trials`` and the last month.
    origins = F.sequence(F.greatest("month", F.lit(last - trials)), F.lit(last))
    seen = history.withColumn("origin", F.explode(origins))
    made = []
    for h in range(1, horizon + 1):
        options = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(m).alias("method"), v.alias("forecast")) for i, (m, v) in enumerate(_methods(h, horizon).items())])
        made.append(options.alias(f"h{h}"))
    by_origin = seen.groupBy(*SERIES, "origin").agg(*made, F.count(F.lit(1)).alias("months"))
    steps = F.array(*[F.struct(F.lit(h).alias("ahead"), F.col(f"h{h}").alias("options")) for h in range(1, horizon + 1)])
    options = by_origin.select(*SERIES, "origin", "months", F.explode(steps).alias("s")).select(
        *SERIES, "origin", "months", (F.col("origin") + F.col("s.ahead")).alias("target"), F.explode("s.options").alias("o")
    ).select(*SERIES, "origin", "months", "target", "o.*").where("forecast IS NOT NULL")

    actual = history.select(*[F.col(c).alias(f"a_{c}") for c in SERIES], F.col("month").alias("target"), "spend", "n")
    same = F.col("state").eqNullSafe(F.col("a_state")) & F.col("claim_type").eqNullSafe(F.col("a_claim_type"))
    tried = options.join(actual.withColumnRenamed("target", "a_target"), same & (F.col("target") == F.col("a_target")), "left")
    error = F.sum(F.abs(F.col("forecast") - F.col("spend")) * F.col("n")) / F.sum(F.when(F.col("spend").isNotNull(), F.col("n")))
    coming = F.when(F.col("origin") == last, F.struct("target", "forecast", "months"))
    judged = tried.groupBy(*SERIES, "place", "method").agg(error.alias("typical_error"), F.collect_list(coming).alias("coming"))
    # A trend that held in earlier months may not be usable now.
    best = latest_per_key(judged.where(F.size("coming") == horizon), SERIES, [F.col("typical_error").asc_nulls_last(), F.col("place")])
    months = best.select(*SERIES, "method", "typical_error", F.explode("coming").alias("c"))
    first_day = F.make_date(F.floor(F.col("c.target") / 12).cast("int"), (F.col("c.target") % 12 + 1).cast("int"), F.lit(1))
    return months.select(*SERIES, first_day.alias("service_month"), F.col("c.forecast").alias("forecast"), "method", "typical_error", F.col("c.months").alias("months"))


def spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast from all landed claims lines."""
    return forecast_spend(monthly_spend(landing.claim_rows(spark, root)))
