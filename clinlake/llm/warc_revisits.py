"""Not-modified revisits in web archives: give each one the page it stands for.

A crawler that is told "304 Not Modified" stores a revisit record without a body. Its content is
that of the latest earlier full response for the same canonical URL, if the validators agree.
The revisit may bring newer header fields; those that describe the body itself stay as they were.

``records`` has ``record_id``, ``record_type`` (``response`` or ``revisit``), ``url``, ``captured_at``,
``status``, ``headers`` (array of name and value) and ``body``. Full responses are those with status 200.

The as-of join sorts the light columns once, by URL and time over the whole table, so captures of one
URL spread over many tasks. Each stretch of a URL finds its latest response within itself, or else
takes over the one with which earlier stretches ended. Only then are bodies fetched.

A response captured at the same instant is not earlier; of several at one instant, the largest record id
counts. Validators are the entity tag (compared weakly), else the modification date, else the payload
digest; without a common one, or if it differs, a revisit is left without content. Null URLs or times
match nothing. Repeated response ids count once, and repeated revisits give equal rows. An empty table
gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.session import ensure_checkpoint_dir

# Fields a 304 response does not update: they describe the stored body or a single connection.
KEPT_FIELDS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]
HEADERS = "array<struct<name: string, value: string>>"
URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def canonical_url(url: Column) -> Column:
    """Host, path and sorted query: scheme, user, default port, ``www.``, fragment and letter case of the host do not count."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, URL, 1)), r"^www\d*\.|\.?(?::(?:80|443)?)?$", "")
    path = F.regexp_replace(F.regexp_extract(url, URL, 2), r"^$", "/")
    query = F.array_join(F.sort_array(F.array_remove(F.split(F.regexp_extract(url, URL, 3), "&"), "")), "&")
    return F.when(url.rlike(URL), F.concat_ws("?", F.concat(host, path), F.when(query != "", query))).otherwise(F.trim(url))


def header(headers: Column, name: str) -> Column:
    """The first value of a header field, whatever its letter case; null without one."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def _validators(records: DataFrame) -> Column:
    etag = F.regexp_replace(F.trim(header(records["headers"], "etag")), "^W/", "")
    digest = header(records["headers"], "warc-payload-digest")
    return F.struct(etag.alias("etag"), header(records["headers"], "last-modified").alias("modified"), digest.alias("digest"))


def _agree(a: Column, b: Column) -> Column:
    """Equality of the first validator that both have; false without one."""
    return F.coalesce(*[a[name] == b[name] for name in ("etag", "modified", "digest")], F.lit(False))


def earlier_responses(records: DataFrame) -> DataFrame:
    """Every revisit (record_id, url, captured_at, own_headers, validators) with ``response``: the latest earlier one's id and validators, or null."""
    ensure_checkpoint_dir(records.sparkSession)
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    # Revisits carry their own columns along, as their ids may be null or repeated.
    own_columns = [F.when(~full, F.col("url")).alias("url"), F.when(~full, F.coalesce("headers", F.array().cast(HEADERS))).alias("own_headers")]
    events = records.where(full | (F.col("record_type") == "revisit")).select(
        "record_id", canonical_url(records["url"]).alias("page"), "captured_at", _validators(records).alias("validators"), full.alias("full"), *own_columns
    )
    # At one instant revisits come first, so that a response there is not earlier.
    order = ["captured_at", "full", "record_id"]
    events = events.repartitionByRange("page", *order).withColumn("stretch", F.spark_partition_id()).checkpoint()
    response = F.when(F.col("full"), F.struct("captured_at", "record_id", "validators", "page"))
    own = F.last(response, ignorenulls=True).over(Window.partitionBy("page", "stretch").orderBy(*order))
    ends = events.groupBy("page", "stretch").agg(F.max(response).alias("end"))
    before = Window.partitionBy("page").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("page", "stretch", F.last("end", ignorenulls=True).over(before).alias("carried")).where("carried IS NOT NULL")
    found = events.withColumn("own", own).where("NOT full").join(carried, ["page", "stretch"], "left")
    known = F.col("captured_at").isNotNull() & F.col("page").isNotNull()
    found = found.withColumn("response", F.when(known, F.coalesce("own", "carried")))
    columns = ["record_id", "url", "captured_at", "own_headers", "validators"]
    return found.select(*columns, F.when(F.col("response.captured_at").isNotNull(), F.col("response")).alias("response"))


def merged_headers(stored: Column, update: Column) -> Column:
    """Header fields of the stored response, replaced by those of the revisit where that is permitted."""
    new = F.filter(update, lambda h: ~F.lower(h["name"]).isin(KEPT_FIELDS) & ~F.lower(h["name"]).startswith("warc-"))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), new)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, captured_at, outcome, response_id, headers, body.

    ``outcome`` is ``resolved``, ``validators differ`` or ``no earlier response``. Only resolved revisits get
    merged headers and a body; the others keep their own headers.
    """
    found = earlier_responses(records)
    found = found.withColumn("agrees", F.coalesce(_agree(F.col("validators"), F.col("response.validators")), F.lit(False)))
    outcome = F.when(F.col("response").isNull(), "no earlier response").when(F.col("agrees"), "resolved").otherwise("validators differ")
    response_id = F.when(F.col("agrees"), F.col("response.record_id")).alias("response_id")
    # A response is known by its page and time, too, since its id may be null or repeated.
    capture = lambda page, time, record: F.sha2(F.to_json(F.struct(page.alias("page"), F.unix_micros(time).alias("time"), record.alias("id"))), 256)
    used_capture = F.when(F.col("agrees"), capture(F.col("response.page"), F.col("response.captured_at"), F.col("response.record_id"))).alias("capture")
    revisits = found.select("record_id", "url", "captured_at", "own_headers", outcome.alias("outcome"), response_id, used_capture).checkpoint()

    used = revisits.where("capture IS NOT NULL").select("capture").distinct()
    bodies = records.where("record_type = 'response' AND status = 200")
    bodies = bodies.select(
        capture(canonical_url(records["url"]), F.col("captured_at"), F.col("record_id")).alias("capture"), F.coalesce("headers", F.array().cast(HEADERS)).alias("stored"), "body"
    )
    bodies = bodies.join(used, "capture", "left_semi").dropDuplicates(["capture"])
    headers = F.when(F.col("capture").isNull(), F.col("own_headers")).otherwise(merged_headers(F.col("stored"), F.col("own_headers")))
    joined = revisits.join(bodies, "capture", "left")
    return joined.select("record_id", "url", "captured_at", "outcome", "response_id", headers.alias("headers"), "body")
