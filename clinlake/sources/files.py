"""Raw file scans and table sinks.

Scans turn landed CSV and JSON files into the landing-table shapes, so every
downstream job works the same on raw files and on the Parquet landing tables.
Sinks write tables with whole-table overwrite or append semantics.
"""

from __future__ import annotations

import csv
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.functions.text import normalize_header
from clinlake.sources.landing import BUNDLE_SCHEMA, TRIALS_SCHEMA

# Landing folders are ``<root>/<source>/<ds>/...``; the day is the first folder named like a date.
_DS_FROM_PATH = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/"


# Stands for a quoted empty field while a line is parsed, since Spark reads both kinds of empty field as null.
_QUOTED_EMPTY = "\x00"


class HeaderCollisionError(ValueError):
    """Two raw headers clean to the same column name."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Clean every column name in one projection; raise when two names collide."""
    cleaned = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, cleaned):
        if new in seen:
            raise HeaderCollisionError(f"headers {seen[new]!r} and {raw!r} both clean to {new!r}")
        seen[new] = raw
    return df.toDF(*cleaned)


def _relative(path_col, landing_root: str | None):
    if not landing_root:
        return path_col
    prefix = landing_root.rstrip("/") + "/"
    return F.when(path_col.contains(prefix), F.substring_index(path_col, prefix, -1)).otherwise(path_col)


def _parsed(header: str, columns: list[str]):
    """A line as the given columns, read by its own file's ``header``; null for columns the file lacks."""
    own = {c: i for i, c in enumerate(_clean_header(header))}
    schema = ", ".join(f"_{i} string" for i in range(len(own)))
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": _QUOTED_EMPTY}
    fields = F.from_csv(F.col("value"), F.lit(schema), options)

    def text(column: str):
        field = fields[f"_{own[column]}"]
        return F.when(field == _QUOTED_EMPTY, "").otherwise(field)

    return F.struct(*[(text(c) if c in own else F.lit(None).cast("string")).alias(c) for c in columns])


def _clean_header(header: str) -> list[str]:
    """Column names of a header line; raise when two names clean to one."""
    cleaned: dict[str, str] = {}
    for raw in next(csv.reader([header.lstrip("\ufeff")])):
        name = normalize_header(raw)
        if name in cleaned:
            raise HeaderCollisionError(f"headers {cleaned[name]!r} and {raw!r} both clean to {name!r}")
        cleaned[name] = raw
    return list(cleaned)


def scan_csv(spark: SparkSession, paths, landing_root: str | None = None) -> DataFrame:
    """Landed claims CSV files as claims lines: every column text exactly as landed, headers cleaned.

    Adds ``source_file`` (relative to ``landing_root`` when given), ``line_no``
    and ``ds``. Each file is read by its own header, so files may order their
    columns differently or lack some. The header is line 1, and blank lines
    count but give no row. An empty field is null, a quoted empty one empty text. Fields holding line breaks are not supported.

    Line numbers are exact even when a large file is split across tasks: lines
    are counted per file block (from the hidden ``_metadata`` column), the
    blocks of each file get running offsets, and a line's number is its block's
    offset plus its position inside the block, which one task reads in order.
    """
    located = spark.read.text(paths).select(
        "value",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"),
    )
    blocks = located.groupBy("__file", "__block").agg(
        F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"), F.min_by("value", "__row").alias("__line")
    )
    in_file = Window.partitionBy("__file").orderBy("__block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumns(
        {"__offset": F.coalesce(F.sum("__n").over(earlier), F.lit(0)), "__header": F.first("__line").over(in_file)}
    ).drop("__line", "__n")
    # Files share a few header lines, however many there are.
    headers = sorted(r[0] for r in offsets.select("__header").distinct().collect())
    columns = list(dict.fromkeys(c for h in headers for c in _clean_header(h)))
    line = F.struct(*[F.lit(None).cast("string").alias(c) for c in columns])
    for header in headers:
        line = F.when(F.col("__header") == header, _parsed(header, columns)).otherwise(line)
    line_no = (F.col("__offset") + F.col("__row") - F.col("__first") + F.lit(1)).cast("long")
    source_file = _relative(F.col("__file"), landing_root)
    numbered = located.join(offsets, ["__file", "__block"]).withColumn("line_no", line_no)
    return numbered.where((F.col("line_no") > 1) & (F.trim("value") != "")).withColumn("__line", line).select(
        source_file.alias("source_file"),
        "line_no",
        F.regexp_extract(source_file, _DS_FROM_PATH, 1).alias("ds"),
        *[F.col("__line")[c].alias(c) for c in columns],
    )


def scan_json_documents(spark: SparkSession, paths, schema: str, landing_root: str | None = None) -> DataFrame:
    """One row per whole JSON document file, read with an explicit schema.

    A file that is not valid JSON keeps its text in ``_corrupt_record``. Adds
    ``source_file`` and ``ds`` from the path. Spark refuses queries on raw JSON
    that reference nothing but the corrupt-record column, so store the scan as
    a landing table (``write_table``) before querying corrupt files alone.
    """
    docs = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(paths)
    )
    path = _relative(F.col("_metadata.file_path"), landing_root)
    return docs.select(
        path.alias("source_file"),
        F.regexp_extract(path, _DS_FROM_PATH, 1).alias("ds"),
        *docs.columns,
    )


def scan_bundles(spark: SparkSession, paths, landing_root: str | None = None) -> DataFrame:
    """Patient bundle files in the ``patient_bundles`` shape."""
    return scan_json_documents(spark, paths, BUNDLE_SCHEMA, landing_root)


def scan_trials(spark: SparkSession, paths, landing_root: str | None = None) -> DataFrame:
    """Clinical-trial dump files in the ``trial_documents`` shape."""
    return scan_json_documents(spark, paths, TRIALS_SCHEMA, landing_root)


def write_partitioned(df: DataFrame, path: str, partition_by=("year", "month"), fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``, partitioned by ``partition_by``.

    Rows are rebalanced on the partition columns first, so each partition gets
    few files while a skewed partition is still split across tasks. The
    overwrite is static even when the session asks for dynamic partition
    overwrites, so no partition of an earlier write survives.
    """
    cols = list(partition_by)
    writer = df.hint("rebalance", *cols).write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*cols).save(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole unpartitioned table at ``path``."""
    df.write.format(fmt).mode("overwrite").save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Add rows to the table at ``path``, creating it when absent."""
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_stored(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Current contents of a stored table; partition columns are recovered from folders."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table, checked through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def input_listing(spark: SparkSession, paths) -> str:
    """Digest of the full listing of ``paths``: every file's name, size and modification time.

    It changes whenever a file is added, removed or replaced, whatever its date.
    """
    digest = hashlib.sha256()
    for path in paths:
        for entry in sorted(_listed(spark, path)):
            digest.update(repr(entry).encode())
    return digest.hexdigest()


def _listed(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())))
    return found


def is_fresh(spark: SparkSession, target: str, listing: str) -> bool:
    """True when ``target`` was built from inputs with this ``listing``.

    The listing is stored inside the table's folder, so overwriting the table removes it.
    """
    marker = target.rstrip("/") + "/_inputs"
    return table_exists(spark, marker + "/_SUCCESS") and spark.read.text(marker).first()["value"] == listing


def mark_fresh(spark: SparkSession, target: str, listing: str) -> None:
    """Record that ``target`` was built from inputs with this ``listing``, taken before the build."""
    spark.createDataFrame([(listing,)], "value string").coalesce(1).write.mode("overwrite").text(target.rstrip("/") + "/_inputs")


# Checksum of empty content, for files the binary reader returns no row for.
EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"


def _normalized_path(col):
    return F.regexp_replace(col, r"^file:/+", "/")


def list_landing_area(spark: SparkSession, landing_root: str) -> DataFrame:
    """The listing of a landing folder in the ``landed_files`` shape.

    ``path`` is relative to ``landing_root``; ``source`` is the folder that
    holds the day folder, ``ds`` the first folder named like a date,
    ``size_bytes`` the length, ``arrived_at`` the modification time and
    ``content_md5`` the MD5 of the content. File metadata comes from the Hadoop
    file system listing (the same listing Spark's file index makes, and the
    only one that includes zero-byte files); checksums are computed by Spark
    over the non-empty files.
    """
    jvm = spark.sparkContext._jvm
    root_path = jvm.org.apache.hadoop.fs.Path(landing_root)
    fs = root_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    qualified_root = fs.makeQualified(root_path).toString().rstrip("/")
    entries = []
    it = fs.listFiles(root_path, True)
    while it.hasNext():
        status = it.next()
        entries.append((status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())))
    listed = spark.createDataFrame(entries, "full_path string, size_bytes long, mtime_ms long")
    sums = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_root)
        .select(_normalized_path(F.col("path")).alias("key"), F.md5("content").alias("content_md5"))
    )
    joined = listed.withColumn("key", _normalized_path(F.col("full_path"))).join(sums, "key", "left")
    prefix = _normalized_path(F.lit(qualified_root + "/"))
    relative = F.replace(F.col("key"), prefix, F.lit(""))
    ds = F.regexp_extract(relative, _DS_FROM_PATH, 1)
    source = F.regexp_extract(relative, r"(?:^|/)([^/]+)/[0-9]{4}-[0-9]{2}-[0-9]{2}/", 1)
    return joined.select(
        relative.alias("path"),
        F.when(source != "", source).alias("source"),
        F.when(ds != "", ds).alias("ds"),
        "size_bytes",
        F.timestamp_millis("mtime_ms").alias("arrived_at"),
        F.coalesce(F.col("content_md5"), F.when(F.col("size_bytes") == 0, F.lit(EMPTY_MD5))).alias("content_md5"),
    )
