"""Benchmark decontamination: find test passages inside training documents and remove them.

A test item is cut into windows of ``window`` consecutive words; an item with
fewer words is one window. A document word is *hit* when it lies inside any
occurrence of such a window. Words are alphanumeric and lower-cased (A-Z).

The scan works in two steps, both of built-in expressions only:

1. *Probe.* Any occurrence of an ``n``-word window holds a run of ``n/2`` words
   that starts at a multiple of ``n/2 + 1``. So only those runs of a document
   are hashed and looked up in a hash set of all such runs of the test items.
2. *Verify.* Documents with a probe hit have all their windows compared as text.

The hash set is broadcast when its counted rows fit ``max_broadcast_rows``;
a larger one is joined like any table.

Results depend on the text alone: null or empty texts have no words and no
hits, repeated rows give equal results, and no row is dropped by the report.
With no test items nothing is hit. Columns other than those named are ignored
by the report and kept by the removal functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import text as tx
from clinlake.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from clinlake.session import ensure_checkpoint_dir

WINDOW = 10


def _runs(words: Column, length: int, stride: int = 1) -> Column:
    """Slices of ``length`` words that start at every ``stride``-th word."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (length - 1), F.lit(1)), F.lit(stride))
    slices = F.transform(starts, lambda i: F.slice(words, i, length))
    return F.when(F.size(words) >= length, slices).otherwise(F.array().cast("array<array<string>>"))


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """(text_key, positions, item_ids) for every distinct document text that holds a test window.

    ``docs`` has ``text``; ``items`` has ``item_id`` and ``text``. ``text_key`` is
    ``md5(text)``, ``positions`` the hit word positions from 0, ``item_ids`` the
    items with occurring windows.
    """
    tests = items.select("item_id", tx.alnum_words(tx.ascii_lower(F.col("text"))).alias("words"))
    tests = tests.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    lengths = sorted(r.length for r in tests.select("length").distinct().collect())  # at most ``window`` values

    words = F.col("words")
    probes, wanted = [F.array().cast("array<bigint>")], []
    for n in lengths:
        run = (n + 1) // 2
        probes.append(F.transform(_runs(words, run, n - run + 1), lambda w: F.xxhash64(w)))
        hashes = F.transform(_runs(words, run), lambda w: F.xxhash64(w))
        wanted.append(tests.where(F.col("length") == n).select(F.explode(hashes).alias("probe")))
    known = wanted[0] if wanted else tests.select(F.lit(0).cast("bigint").alias("probe")).limit(0)
    for more in wanted[1:]:
        known = known.union(more)

    lowered = tx.alnum_words(tx.ascii_lower(F.col("text")))
    suspects = (
        docs.select(F.xxhash64("text").alias("suspect"), lowered.alias("words"))
        .select("suspect", F.explode(F.concat(*probes)).alias("probe"))
        .join(broadcast_if_small(known.distinct(), max_broadcast_rows), "probe", "left_semi")
        .select("suspect")
        .distinct()
    )

    # Suspects are few: sent to the documents, they spare moving all texts.
    ensure_checkpoint_dir(docs.sparkSession)
    suspects = broadcast_if_small(suspects.checkpoint())

    test_windows = tests.select("item_id", "length", F.explode(_own_windows(words, lengths)).alias("gram")).distinct()
    found = docs.select("text").where(F.col("text").isNotNull()).withColumn("suspect", F.xxhash64("text"))
    found = found.join(suspects, "suspect", "left_semi").select(F.md5("text").alias("text_key"), lowered.alias("words"))
    hits = [
        found.select("text_key", F.posexplode(_windows(words, n)).alias("start", "gram")).withColumn("length", F.lit(n))
        for n in lengths
    ] or [found.select("text_key", F.lit(0).alias("start"), F.lit("").alias("gram"), F.lit(0).alias("length")).limit(0)]
    every = hits[0]
    for more in hits[1:]:
        every = every.union(more)
    return (
        every.join(broadcast_if_small(test_windows, max_broadcast_rows), ["gram", "length"])
        .select("text_key", "start", "length", "item_id")
        .distinct()
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("item_id").alias("item_ids"))
        .select("text_key", F.array_distinct(F.flatten(F.transform("spans", _positions))).alias("positions"), "item_ids")
    )


def _windows(words: Column, length: int) -> Column:
    """Every run of ``length`` words, joined by spaces."""
    return F.transform(_runs(words, length), lambda w: F.array_join(w, " "))


def _own_windows(words: Column, lengths: list[int]) -> Column:
    """The windows of a test item, whose length its ``length`` column names."""
    out = F.array().cast("array<string>")
    for n in lengths:
        out = F.when(F.col("length") == n, _windows(words, n)).otherwise(out)
    return out


def _positions(span: Column) -> Column:
    return F.sequence(span["start"], span["start"] + span["length"] - 1)


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, word and hit-word counts, the items found, and whether any was."""
    # Stored first: beside a grouping in the same stage, a text with very many copies could not be split over tasks.
    found = find_passages(docs, items, window).checkpoint()
    none = F.array().cast("array<string>")
    return (
        docs.select("doc_id", F.size(tx.alnum_words(F.col("text"))).cast("long").alias("n_words"), F.md5("text").alias("text_key"))
        .join(found, "text_key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce(F.array_size("positions"), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.sort_array(F.col("item_ids").cast("array<string>")), none).alias("item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no test window; all columns are kept."""
    found = find_passages(docs, items, window).select("text_key")
    return docs.join(found, F.md5(docs["text"]) == found["text_key"], "left_anti")


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, with hit words cut out of ``text``; what stands between words stays."""
    found = find_passages(docs, items, window).select("text_key", "positions")
    # The input row travels as one column, so that its columns may have any names.
    rows = docs.select("text", F.md5("text").alias("text_key"), F.struct("*").alias("row"))
    pieces = F.struct(F.split("text", tx.ALNUM).alias("gaps"), tx.alnum_words(F.col("text")).alias("words"), "positions")
    clean = tx.let(pieces, lambda p: _cut(p["gaps"], p["words"], p["positions"]))
    text = F.when(F.col("positions").isNull(), F.col("text")).otherwise(clean).alias("text")
    return rows.join(found, "text_key", "left").select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _cut(gaps: Column, words: Column, positions: Column) -> Column:
    """gaps[0] + words[0] + gaps[1] + ... without the words at ``positions``; there is one gap more than words."""
    word = lambda i: F.when(F.array_contains(positions, i), "").otherwise(F.coalesce(F.get(words, i), F.lit("")))
    return F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, word(i))), "")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the stored ``benchmark`` items, and which items."""
    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return contamination_report(tx.documents(spark, root), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
