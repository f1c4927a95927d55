"""Analysis and data-quality jobs over landed claims lines.

Every job reads the whole ``claim_rows`` table. Aggregations are hash
aggregates with a map-side partial step, so a facility or file holding a large
share of the lines is combined in every task before the shuffle. Where lines
are counted once per (file, line), copies are removed first with a partial
dedup; copies of one line are identical, so any of them may stand for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.functions.dates import parse_service_date, period_end
from clinlake.functions.numbers import is_spend_missing, valid_spend
from clinlake.functions.text import MISSING_TOKENS, is_blank, repair_facility_id
from clinlake.operators.dedup import dedupe_lines, latest_per_key
from clinlake.operators.joins import broadcast_if_small
from clinlake.operators.profile import approx_distinct_by_column, profile_columns
from clinlake.operators.ranking import exact_percentiles
from clinlake.plans import duckdb_sql as q
from clinlake.plans.claims_silver import claims_winning_order, clean_claim_lines
from clinlake.session import ensure_checkpoint_dir, lake_path
from clinlake.sources import landing
from clinlake.sources.builds import write_build

# Robust z-score scale for a median absolute deviation and the outlier cut-off.
MAD_SCALE = 1.4826
OUTLIER_SCORE = 3.5


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_claim_lines(landing.claim_rows(spark, root))


def _distinct_clean(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Cleaned lines, one per (file, line), keeping only the landed ``columns`` a job needs."""
    return clean_claim_lines(dedupe_lines(landing.claim_rows(spark, root), columns=columns))


def _state_key():
    return F.upper(F.trim(F.col("state")))


def _claim_type_key():
    return F.lower(F.trim(F.col("claim_type")))


# ---------------------------------------------------------------- latest per facility and type


def claims_latest_per_facility_type(spark: SparkSession, root: str) -> DataFrame:
    """The winning cleaned line per (facility_id, claim_type), both exact text."""
    latest = latest_per_key(_clean(spark, root), ["facility_id", "claim_type"], claims_winning_order())
    return latest.select(
        "facility_id",
        "claim_type",
        "standardized_date",
        "avg_spending_hospital",
        "avg_spending_state",
        "avg_spending_national",
        "source_file",
        "line_no",
    )


CLAIMS_LATEST_PER_FACILITY_TYPE_SQL = f"""
WITH {q.CLEAN_CLAIMS}
SELECT facility_id, claim_type, standardized_date, avg_spending_hospital, avg_spending_state,
       avg_spending_national, source_file, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY facility_id, claim_type ORDER BY standardized_date DESC NULLS LAST,
             ds DESC, source_file DESC, line_no DESC) AS rn FROM clean) WHERE rn = 1
"""


# ---------------------------------------------------------------- spend summaries


def claims_spend_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Valid hospital and state spend per (state, claim type), sentinels never averaged."""
    lines = _distinct_clean(spark, root, "state", "claim_type", "avg_spndg_per_ep_hospital", "avg_spndg_per_ep_state")
    hosp = valid_spend(F.col("avg_spending_hospital"))
    state = valid_spend(F.col("avg_spending_state"))
    return lines.groupBy(_state_key().alias("state"), _claim_type_key().alias("claim_type")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(hosp).alias("valid_rows"),
        F.avg(hosp).alias("avg_hospital_spend"),
        F.avg(state).alias("avg_state_spend"),
    )


CLAIMS_SPEND_BY_STATE_SQL = f"""
WITH {q.DISTINCT_CLEAN_CLAIMS}
SELECT upper(trim(state)) AS state, lower(trim(claim_type)) AS claim_type, count(*) AS row_count,
       count({q.valid('avg_spending_hospital')}) AS valid_rows,
       avg({q.valid('avg_spending_hospital')}) AS avg_hospital_spend,
       avg({q.valid('avg_spending_state')}) AS avg_state_spend
FROM lines GROUP BY 1, 2
"""


def facility_spend_index(spark: SparkSession, root: str) -> DataFrame:
    """Average valid hospital spend over average valid state spend per repaired facility id."""
    lines = _distinct_clean(
        spark, root, "facility_id", "avg_spndg_per_ep_hospital", "avg_spndg_per_ep_state"
    ).withColumn("fid", repair_facility_id(F.col("facility_id")))
    hosp = valid_spend(F.col("avg_spending_hospital"))
    state = valid_spend(F.col("avg_spending_state"))
    agg = (
        lines.where(F.col("fid").isNotNull())
        .groupBy(F.col("fid").alias("facility_id"))
        .agg(F.count(hosp).alias("valid_rows"), F.avg(hosp).alias("avg_hospital_spend"), F.avg(state).alias("avg_state_spend"))
    )
    return agg.withColumn("spend_index", F.try_divide(F.col("avg_hospital_spend"), F.col("avg_state_spend")))


FACILITY_SPEND_INDEX_SQL = f"""
WITH {q.DISTINCT_CLEAN_CLAIMS},
r AS (SELECT *, CASE WHEN regexp_full_match(trim(facility_id), '[0-9]{{1,7}}') THEN lpad(trim(facility_id), 7, '0') END AS fid
      FROM lines)
SELECT fid AS facility_id, count({q.valid('avg_spending_hospital')}) AS valid_rows,
       avg({q.valid('avg_spending_hospital')}) AS avg_hospital_spend,
       avg({q.valid('avg_spending_state')}) AS avg_state_spend,
       avg({q.valid('avg_spending_hospital')}) / avg({q.valid('avg_spending_state')}) AS spend_index
FROM r WHERE fid IS NOT NULL GROUP BY 1
"""


def claims_monthly_spend_trend(spark: SparkSession, root: str) -> DataFrame:
    """Lines and mean valid hospital spend per service month and claim type."""
    lines = _distinct_clean(spark, root, "period", "claim_type", "avg_spndg_per_ep_hospital").where(
        F.col("standardized_date").isNotNull()
    )
    hosp = valid_spend(F.col("avg_spending_hospital"))
    return lines.groupBy(
        F.trunc("standardized_date", "month").alias("service_month"), _claim_type_key().alias("claim_type")
    ).agg(F.count(F.lit(1)).alias("row_count"), F.avg(hosp).alias("avg_hospital_spend"))


CLAIMS_MONTHLY_SPEND_TREND_SQL = f"""
WITH {q.DISTINCT_CLEAN_CLAIMS}
SELECT CAST(date_trunc('month', standardized_date) AS DATE) AS service_month, lower(trim(claim_type)) AS claim_type,
       count(*) AS row_count, avg({q.valid('avg_spending_hospital')}) AS avg_hospital_spend
FROM lines WHERE standardized_date IS NOT NULL GROUP BY 1, 2
"""


def claims_sentinel_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day, the percentage of lines whose spend becomes the sentinel, per spend column."""
    lines = landing.claim_rows(spark, root)

    def pct(col: str):
        return (F.lit(100.0) * F.count_if(is_spend_missing(F.col(col))) / F.count(F.lit(1))).cast("double")

    return lines.groupBy("ds").agg(
        F.count(F.lit(1)).alias("row_count"),
        pct("avg_spndg_per_ep_hospital").alias("hospital_missing_pct"),
        pct("avg_spndg_per_ep_state").alias("state_missing_pct"),
        pct("avg_spndg_per_ep_national").alias("national_missing_pct"),
    )


CLAIMS_SENTINEL_RATES_SQL = f"""
SELECT ds, count(*) AS row_count,
       100.0 * count_if({q.spend_missing('avg_spndg_per_ep_hospital')}) / count(*) AS hospital_missing_pct,
       100.0 * count_if({q.spend_missing('avg_spndg_per_ep_state')}) / count(*) AS state_missing_pct,
       100.0 * count_if({q.spend_missing('avg_spndg_per_ep_national')}) / count(*) AS national_missing_pct
FROM claim_rows GROUP BY ds
"""


def top_facilities_by_rows(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` facility ids with most landed lines, ties by id; ranked 1..k.

    Spark plans the ordered limit as a per-task top-k followed by a final merge,
    so only ``k`` rows per task reach the last step.
    """
    lines = landing.claim_rows(spark, root).where(~is_blank(F.col("facility_id")))
    counted = lines.groupBy("facility_id").agg(F.count(F.lit(1)).alias("row_count"))
    top = counted.orderBy(F.col("row_count").desc(), F.col("facility_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("row_count").desc(), F.col("facility_id").asc())).cast("int")
    )
    return ranked.select("rank", "facility_id", "row_count")


TOP_FACILITIES_BY_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, facility_id) AS INTEGER) AS rank, facility_id,
       count(*) AS row_count
FROM claim_rows WHERE facility_id IS NOT NULL AND trim(facility_id) <> ''
GROUP BY facility_id ORDER BY row_count DESC, facility_id LIMIT 10
"""


def approx_spend_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of valid hospital spend per claim type.

    ``percentile_approx`` keeps a bounded sketch per group and task, so no group
    is gathered whole; with ``accuracy`` 10,000 the rank error is at most 0.01%.
    """
    lines = _distinct_clean(spark, root, "claim_type", "avg_spndg_per_ep_hospital").withColumn(
        "v", valid_spend(F.col("avg_spending_hospital"))
    )
    valid = lines.where(F.col("v").isNotNull())
    agg = valid.groupBy(_claim_type_key().alias("claim_type")).agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("claim_type", "valid_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def facility_spend_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose valid hospital spend has a robust z-score above 3.5 within its claim type.

    Median and median absolute deviation are exact, computed by the range
    operator in ``exact_percentiles``, which never gathers a claim type into one
    task.
    """
    lines = _distinct_clean(spark, root, "facility_id", "claim_type", "avg_spndg_per_ep_hospital").select(
        "source_file",
        "line_no",
        "facility_id",
        _claim_type_key().alias("claim_type"),
        valid_spend(F.col("avg_spending_hospital")).alias("spend"),
    )
    # The valid lines feed three passes and the per-type statistics two; both
    # are stored once (reliable checkpoints) instead of being recomputed.
    ensure_checkpoint_dir(spark)
    valid = lines.where(F.col("spend").isNotNull()).checkpoint()
    medians = exact_percentiles(valid, ["claim_type"], "spend", [0.5]).select(
        "claim_type", F.col("p_0").alias("m")
    ).checkpoint()
    # A few types hold most lines, so the statistics go to the lines, not the lines to their type's task.
    medians = broadcast_if_small(medians)
    with_m = valid.join(medians, valid["claim_type"].eqNullSafe(medians["claim_type"])).drop(medians["claim_type"])
    deviations = with_m.withColumn("dev", F.abs(F.col("spend") - F.col("m")))
    mads = (
        exact_percentiles(deviations, ["claim_type"], "dev", [0.5])
        .select("claim_type", F.col("p_0").alias("mad"))
        .checkpoint()
    )
    mads = broadcast_if_small(mads)
    scored = deviations.join(mads, deviations["claim_type"].eqNullSafe(mads["claim_type"])).drop(mads["claim_type"])
    score = F.try_divide(F.col("dev"), F.lit(MAD_SCALE) * F.col("mad"))
    return scored.where((F.col("mad") > 0) & (score > OUTLIER_SCORE)).select(
        "source_file", "line_no", "facility_id", "claim_type", "spend", score.alias("score")
    )


FACILITY_SPEND_OUTLIERS_SQL = f"""
WITH {q.DISTINCT_CLEAN_CLAIMS},
v AS (SELECT source_file, line_no, facility_id, lower(trim(claim_type)) AS claim_type,
             {q.valid('avg_spending_hospital')} AS spend FROM lines),
valid AS (SELECT * FROM v WHERE spend IS NOT NULL),
m AS (SELECT claim_type, median(spend) AS m FROM valid GROUP BY 1),
d AS (SELECT valid.*, abs(spend - m.m) AS dev FROM valid JOIN m ON valid.claim_type IS NOT DISTINCT FROM m.claim_type),
mad AS (SELECT claim_type, median(dev) AS mad FROM d GROUP BY 1)
SELECT source_file, line_no, facility_id, d.claim_type, spend, dev / (1.4826 * mad.mad) AS score
FROM d JOIN mad ON d.claim_type IS NOT DISTINCT FROM mad.claim_type
WHERE mad.mad > 0 AND dev / (1.4826 * mad.mad) > 3.5
"""


# ---------------------------------------------------------------- facility keys and patients


def _with_facility(spark: SparkSession, root: str) -> DataFrame:
    return landing.claim_rows(spark, root).where(~is_blank(F.col("facility_id")))


def facility_patient_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients (ids compared ignoring case) and lines per exact facility id."""
    return _with_facility(spark, root).groupBy("facility_id").agg(
        F.count_distinct(F.lower(F.col("patient_id"))).alias("patients"),
        F.count(F.lit(1)).alias("row_count"),
    )


FACILITY_PATIENT_REACH_SQL = """
SELECT facility_id, count(DISTINCT lower(patient_id)) AS patients, count(*) AS row_count
FROM claim_rows WHERE facility_id IS NOT NULL AND trim(facility_id) <> '' GROUP BY 1
"""


def approx_facility_patient_reach(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per facility id (1% standard error)."""
    return _with_facility(spark, root).groupBy("facility_id").agg(
        F.approx_count_distinct(F.lower(F.col("patient_id")), rsd).cast("double").alias("approx_patients")
    )


def period_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Distinct period texts whose service end date cannot be read, with their line counts."""
    failed = _clean(spark, root).where(F.col("standardized_date").isNull())
    return failed.groupBy("period").agg(F.count(F.lit(1)).alias("row_count"))


PERIOD_PARSE_FAILURES_SQL = f"""
WITH {q.CLEAN_CLAIMS}
SELECT period, count(*) AS row_count FROM clean WHERE standardized_date IS NULL GROUP BY 1
"""


def facility_id_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Facility ids that are not exactly seven digits, with a proposed repair and line counts."""
    lines = landing.claim_rows(spark, root)
    bad = lines.where(~F.coalesce(F.col("facility_id").rlike(r"^[0-9]{7}$"), F.lit(False)))
    counted = bad.groupBy(F.col("facility_id").alias("raw_facility_id")).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select("raw_facility_id", repair_facility_id(F.col("raw_facility_id")).alias("repaired"), "row_count")


FACILITY_ID_REPAIRS_SQL = """
SELECT facility_id AS raw_facility_id,
       CASE WHEN regexp_full_match(trim(facility_id), '[0-9]{1,7}') THEN lpad(trim(facility_id), 7, '0') END AS repaired,
       count(*) AS row_count
FROM claim_rows WHERE NOT coalesce(regexp_full_match(facility_id, '[0-9]{7}'), false) GROUP BY 1
"""


def facility_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Per facility id: distinct name spellings, the most common one and the line count.

    Two aggregations and no join: names are counted per (id, name), then each id
    keeps the name with the highest count (ties by smallest text).
    """
    per_name = _with_facility(spark, root).groupBy("facility_id", "facility_name").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("facility_name").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("facility_name").alias("name"))))
    return per_name.groupBy("facility_id").agg(
        F.count("facility_name").alias("name_variants"),
        best.getField("name").alias("top_name"),
        F.sum("n").alias("row_count"),
    )


FACILITY_NAME_VARIANTS_SQL = """
WITH n AS (SELECT facility_id, facility_name, count(*) AS c FROM claim_rows
           WHERE facility_id IS NOT NULL AND trim(facility_id) <> '' GROUP BY 1, 2)
SELECT facility_id, count(facility_name) AS name_variants,
       arg_min(facility_name, (-c, facility_name)) FILTER (WHERE facility_name IS NOT NULL) AS top_name,
       CAST(sum(c) AS BIGINT) AS row_count
FROM n GROUP BY 1
"""


# ---------------------------------------------------------------- repeats


def claims_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows, distinct line numbers and rows read more than once."""
    return (
        landing.claim_rows(spark, root)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("line_no").alias("distinct_lines"))
        .withColumn("repeated_rows", F.col("row_count") - F.col("distinct_lines"))
    )


CLAIMS_DUPLICATE_LINES_SQL = """
SELECT source_file, count(*) AS row_count, count(DISTINCT line_no) AS distinct_lines,
       count(*) - count(DISTINCT line_no) AS repeated_rows
FROM claim_rows GROUP BY 1
"""


def claims_content_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: lines, distinct contents (the ten CSV columns, null equal to null) and repeats."""
    content = landing.CLAIM_CSV_COLUMNS
    per_content = landing.claim_rows(spark, root).groupBy("ds", *content).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_content.groupBy("ds")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_contents"))
        .withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_contents"))
    )


CLAIMS_CONTENT_DUPLICATES_SQL = f"""
WITH c AS (SELECT ds, count(*) AS n FROM claim_rows GROUP BY ds, {', '.join(landing.CLAIM_CSV_COLUMNS)})
SELECT ds, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_contents,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows
FROM c GROUP BY ds
"""


# ---------------------------------------------------------------- quarantine


def quarantine_claim_lines(lines: DataFrame) -> DataFrame:
    """One row per failing line and reason; copies of a line appear once."""
    distinct = dedupe_lines(lines, columns=["ds", "facility_id", "period", "avg_spndg_per_ep_hospital"])
    service_date = parse_service_date(period_end(F.col("period")))
    reasons = F.array(
        F.when(is_blank(F.col("facility_id")), F.lit("missing_facility_id")),
        F.when(service_date.isNull(), F.lit("bad_period")),
        F.when(is_spend_missing(F.col("avg_spndg_per_ep_hospital")), F.lit("bad_hospital_spend")),
    )
    return distinct.select("source_file", "line_no", "ds", F.explode(F.array_compact(reasons)).alias("reason"))


def claims_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table of failing claims lines, stored as its own table."""
    bad = quarantine_claim_lines(landing.claim_rows(spark, root))
    path = lake_path(spark, root, "quarantine", "claims")
    return write_build(bad, path)


CLAIMS_QUARANTINE_SQL = f"""
WITH {q.DISTINCT_CLEAN_CLAIMS},
claim_rows_once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS k
                                   FROM claim_rows) WHERE k = 1)
SELECT source_file, line_no, ds, 'missing_facility_id' AS reason FROM lines
  WHERE facility_id IS NULL OR trim(facility_id) = ''
UNION ALL SELECT source_file, line_no, ds, 'bad_period' FROM lines WHERE standardized_date IS NULL
UNION ALL SELECT source_file, line_no, ds, 'bad_hospital_spend' FROM claim_rows_once
  WHERE {q.spend_missing('avg_spndg_per_ep_hospital')}
"""


# ---------------------------------------------------------------- profiles


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Column-by-column profile of the landed claims lines."""
    return profile_columns(landing.claim_rows(spark, root))


def approx_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values in every claims column, in one pass."""
    return approx_distinct_by_column(landing.claim_rows(spark, root))


# Valid hospital spends per claim type, one row per distinct line: the data the
# quantile estimates are checked against.
VALID_SPENDS_BY_TYPE_SQL = f"""
WITH {q.DISTINCT_CLEAN_CLAIMS}
SELECT lower(trim(claim_type)) AS claim_type, {q.valid('avg_spending_hospital')} AS v
FROM lines WHERE {q.valid('avg_spending_hospital')} IS NOT NULL
"""

# Exact distinct non-null values of every claims column.
EXACT_DISTINCT_BY_COLUMN_SQL = (
    "SELECT "
    + ", ".join(f"count(DISTINCT CAST({c} AS VARCHAR)) AS {c}" for c in landing.LINE_ORIGIN_COLUMNS + landing.CLAIM_CSV_COLUMNS)
    + " FROM claim_rows"
)


def _profile_sql() -> str:
    cols = landing.LINE_ORIGIN_COLUMNS + landing.CLAIM_CSV_COLUMNS
    tokens = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
    parts = []
    for i, c in enumerate(cols):
        text = f"CAST({c} AS VARCHAR)"
        missing = f"({text} IS NULL OR {text} IN ({tokens}))"
        if i < 10:
            inferred = (
                f"CASE WHEN count(*) - count_if({missing}) = 0 THEN 'float64' "
                f"WHEN count_if(NOT {missing} AND NOT regexp_full_match({text}, '[+-]?[0-9]+')) = 0 THEN 'int64' "
                f"WHEN count_if(NOT {missing} AND NOT regexp_full_match({text}, '{q.DECIMAL_REGEX}')) = 0 THEN 'float64' "
                "ELSE 'object' END"
            )
        else:
            inferred = "CAST(NULL AS VARCHAR)"
        distinct = f"count(DISTINCT CASE WHEN NOT {missing} THEN {text} END)" if i < 5 else "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) AS row_count, "
            f"CAST(count_if({missing}) AS BIGINT) AS null_count, {inferred} AS inferred_type, {distinct} AS distinct_count FROM claim_rows"
        )
    union = "\nUNION ALL ".join(parts)
    return f"""
WITH p AS ({union}),
r AS (SELECT *, 100.0 * null_count / row_count AS null_pct,
             row_number() OVER (ORDER BY 100.0 * null_count / row_count DESC, position) AS rk FROM p)
SELECT column_name, CAST(position AS INTEGER) AS position, row_count, null_count, null_pct,
       CAST(CASE WHEN rk <= 10 THEN rk END AS INTEGER) AS null_rank, inferred_type, distinct_count
FROM r
"""


PROFILE_TABLE_SQL = _profile_sql()


# ---------------------------------------------------------------- state codes

# Two-letter postal codes of the US states, the District of Columbia and the
# inhabited territories, in alphabetical order.
STATE_CODES = [
    "AK", "AL", "AR", "AS", "AZ", "CA", "CO", "CT", "DC", "DE", "FL", "GA", "GU", "HI", "IA", "ID", "IL", "IN",
    "KS", "KY", "LA", "MA", "MD", "ME", "MI", "MN", "MO", "MP", "MS", "MT", "NC", "ND", "NE", "NH", "NJ", "NM",
    "NV", "NY", "OH", "OK", "OR", "PA", "PR", "RI", "SC", "SD", "TN", "TX", "UT", "VA", "VI", "VT", "WA", "WI",
    "WV", "WY",
]


def claims_state_code_violations(spark: SparkSession, root: str) -> DataFrame:
    """State texts on claims lines that are not a canonical two-letter code, with a repair and line counts.

    ``issue`` is ``missing`` (null or blank), ``needs_normalising`` (a valid
    code once trimmed and upper-cased; ``repaired`` gives it) or
    ``unknown_code``. All lines count, repeats included.
    """
    lines = landing.claim_rows(spark, root)
    canonical = F.col("state").isin(STATE_CODES)
    counted = lines.where(~F.coalesce(canonical, F.lit(False))).groupBy("state").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    fixed = F.upper(F.trim(F.col("state")))
    issue = (
        F.when(is_blank(F.col("state")), F.lit("missing"))
        .when(fixed.isin(STATE_CODES), F.lit("needs_normalising"))
        .otherwise(F.lit("unknown_code"))
    )
    return counted.select(
        "state", F.when(fixed.isin(STATE_CODES), fixed).alias("repaired"), issue.alias("issue"), "row_count"
    )


CLAIMS_STATE_CODE_VIOLATIONS_SQL = f"""
WITH codes AS (SELECT unnest([{", ".join("'" + c + "'" for c in STATE_CODES)}]) AS code)
SELECT state,
       CASE WHEN upper(trim(state)) IN (SELECT code FROM codes) THEN upper(trim(state)) END AS repaired,
       CASE WHEN state IS NULL OR trim(state) = '' THEN 'missing'
            WHEN upper(trim(state)) IN (SELECT code FROM codes) THEN 'needs_normalising'
            ELSE 'unknown_code' END AS issue,
       count(*) AS row_count
FROM claim_rows WHERE state IS NULL OR state NOT IN (SELECT code FROM codes) GROUP BY 1
"""


# A landed claims file whose name (before the extension) ends with this marker
# resends part of its landing day's lines, with new line numbers.
RESEND_MARKER = "_resend"

# Cleaned values that make up a silver claims row's content, lineage aside.
CLAIM_CONTENT_COLUMNS = [
    "facility_name", "state", "period", "claim_type", "avg_spending_hospital", "avg_spending_state",
    "avg_spending_national", "percent_of_spndg_hospital", "patient_id", "end_date_raw", "standardized_date",
]


def is_resend_file(path) -> F.Column:
    """True for files whose name, without its extension, ends with the resend marker."""
    return path.rlike(RESEND_MARKER + r"(\.[^/.]*)?$")


def resend_winner_changes(lines: DataFrame) -> DataFrame:
    """Facilities whose winning silver row a day's resend files replace, one row per (day, facility).

    Silver keeps the latest line per facility id (null one key). Just before a
    day's resend files are merged, the winner is the best line of all earlier
    days and of the day's other files; the resend changes the table where its
    best line beats that. One aggregate (partial before its shuffle) reduces
    the lines to the best resent and best other line per (day, facility); the
    winner over earlier days is a running maximum over those day rows, so a
    facility's window holds at most one row per landing day, however many
    lines it has. The table is scanned once and nothing is joined.
    ``content_changed`` tells whether the new row differs in any cleaned value
    or only in its file and line number.
    """
    # Copies of a line are identical, so the maxima below need no copy removal first.
    clean = clean_claim_lines(lines)
    resend = is_resend_file(F.col("source_file"))
    ranked = F.struct(
        F.struct(*[F.col(c) for c in ["standardized_date", "ds", "source_file", "line_no"]]).alias("rank"),
        F.struct(*[F.col(c) for c in CLAIM_CONTENT_COLUMNS]).alias("content"),
    )
    per_day = clean.groupBy("ds", "facility_id").agg(
        F.max(F.when(resend, ranked)).alias("resent"),
        F.max(F.when(~resend, ranked)).alias("original"),
    )
    earlier = Window.partitionBy("facility_id").orderBy("ds").rowsBetween(Window.unboundedPreceding, -1)
    resend_days = per_day.withColumn("prior", F.max(F.greatest("resent", "original")).over(earlier)).where(
        F.col("resent").isNotNull()
    )
    before = F.greatest(F.col("prior"), F.col("original"))
    return resend_days.withColumn("before", before).where(F.col("before").isNull() | (F.col("resent") > F.col("before"))).select(
        "ds",
        "facility_id",
        F.col("before.rank.source_file").alias("replaced_source_file"),
        F.col("before.rank.line_no").alias("replaced_line_no"),
        F.col("resent.rank.source_file").alias("resend_source_file"),
        F.col("resent.rank.line_no").alias("resend_line_no"),
        (~F.col("before.content").eqNullSafe(F.col("resent.content"))).alias("content_changed"),
    )


def facility_resend_changes(spark: SparkSession, root: str) -> DataFrame:
    """Audit of late corrections: where merging a day's resend files changes the silver claims winner."""
    return resend_winner_changes(landing.claim_rows(spark, root))
