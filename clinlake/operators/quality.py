"""Schema and data-quality checks that return report DataFrames.

Checks never stop a job by themselves; ``raise_on_failures`` turns a report into
a failure after it has been produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Result shape shared by the rule checks.
RULE_RESULT_COLUMNS = ["model", "column_name", "rule", "failures", "passed"]


class QualityCheckFailed(AssertionError):
    """At least one quality rule failed."""


def actual_schema(df: DataFrame) -> DataFrame:
    """(column_name, actual) for each top-level column of ``df``; size bounded by its width."""
    spark = df.sparkSession
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return spark.createDataFrame(rows, "column_name string, actual string")


def schema_issues(df: DataFrame, contract: DataFrame) -> DataFrame:
    """Missing columns and type mismatches of ``df`` against declared contract rows.

    ``contract`` has ``contract, column_name, data_type`` (Spark type names).
    Extra columns, order and nullability are ignored.
    """
    found = actual_schema(df)
    joined = contract.join(found, "column_name", "left")
    issue = (
        F.when(F.col("actual").isNull(), F.lit("missing"))
        .when(F.col("actual") != F.col("data_type"), F.lit("type_mismatch"))
    )
    return joined.select(
        "contract",
        "column_name",
        issue.alias("issue"),
        F.col("data_type").alias("expected"),
        F.col("actual"),
    ).where(F.col("issue").isNotNull())


def count_not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is null."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("long").alias("failures"))


def count_unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values that occur more than once."""
    dup = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).cast("long").alias("failures"))


def count_accepted_values_failures(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-null values that are not exactly one of ``accepted``."""
    bad = F.when(~F.col(column).isin(list(accepted)), F.col(column))
    return df.agg(F.count_distinct(bad).cast("long").alias("failures"))


def count_not_empty_failures(df: DataFrame) -> DataFrame:
    """1 when the table has no rows, else 0."""
    return df.agg(F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("long").alias("failures"))


def run_rule(df: DataFrame, model: str, column: str, rule: str, accepted=None) -> DataFrame:
    """One rule on one column as a one-row result in ``RULE_RESULT_COLUMNS`` shape."""
    if rule == "not_empty":
        counted = count_not_empty_failures(df)
    elif rule == "not_null":
        counted = count_not_null_failures(df, column)
    elif rule == "unique":
        counted = count_unique_failures(df, column)
    elif rule == "accepted_values":
        counted = count_accepted_values_failures(df, column, accepted or [])
    else:
        raise ValueError(f"unknown quality rule {rule!r}")
    return counted.select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        F.col("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def run_rules(models: dict[str, DataFrame], rules: Sequence) -> DataFrame:
    """Union of ``run_rule`` over rule rows (``model, column_name, rule, accepted``).

    The rule list is configuration, a handful of rows; each rule becomes one
    aggregate over its model, and all run in one Spark job.
    """
    results = []
    for r in rules:
        model = models[r["model"]]
        results.append(run_rule(model, r["model"], r["column_name"], r["rule"], r["accepted"]))
    if not results:
        raise ValueError("no quality rules given")
    out = results[0]
    for extra in results[1:]:
        out = out.unionByName(extra)
    return out


def raise_on_failures(report_rows) -> None:
    """Raise after reporting when any collected rule result failed."""
    failed = [r for r in report_rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['model']}.{r['column_name']} {r['rule']} ({r['failures']})" for r in failed)
        raise QualityCheckFailed(f"quality rules failed: {names}")


class UnreadableValues(RuntimeError):
    """Landed files hold values that a strict run does not accept."""


def refuse_unaccepted(acceptance: DataFrame, named: int = 10) -> None:
    """Raise when a file of an acceptance report (source_file, accepted, first_position, first_value) is not accepted."""
    refused = acceptance.where(~F.col("accepted"))
    first = refused.orderBy("source_file").limit(named).collect()
    if first:
        faults = "; ".join(f"{r['source_file']} at {r['first_position']}: {r['first_value']!r}" for r in first)
        raise UnreadableValues(f"{refused.count()} files hold unreadable values, first {faults}")
