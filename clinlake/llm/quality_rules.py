"""Quality rules: fixed limits on document statistics, then gradient-boosted trees over them.

A document fails outright when it has fewer than ``MIN_WORDS`` words or when more than
``MAX_REPEATED`` per cent of its words lie in repeated three-word windows. What passes is
judged by trees fitted to quality labels. The score can only fall as a text gets more
repetitive or fuller of symbols, however the labelled rows happen to lie.

The trees are fitted to at most ``max_sample`` labelled documents, drawn by a hash of the
id; every document is then scored in the task that reads it, without a shuffle.

Null and empty texts have no words and fail. Repeated rows give equal results. Without
labelled documents of both kinds, all that passes the limits is kept. An empty table gives
an empty result. Other columns are ignored by the report and kept by the filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import boosting
from clinlake.llm import text as tx

MIN_WORDS = 50
MAX_REPEATED = 50
MAX_SAMPLE = 20_000
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
LETTERS = bytes(range(65, 91))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Shares the trees see, and the direction in which each may move the score.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "distinct_word_share": 0,
    "capital_share": 0,
    "mark_share": 0,
    "most_common_share": -1,
}


def _statistics(text: str, hashes: tx.WordHashes) -> tuple[list[int], list[float]]:
    """The counts of ``COUNTS`` and the features of ``FEATURES`` for one text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    hashed = hashes.of(words)
    _, place, times = np.unique(tx.window_hashes(hashed, 3), return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 3, np.int64)
    repeated = np.flatnonzero(times[place] > 1)
    for shift in range(3):
        edges[repeated + shift] = 1
    inked = len(data.translate(None, SPACES))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    capitals = len(data) - len(data.translate(None, LETTERS))
    marks = data.count(b"!") + data.count(b"?")
    counts = [len(words), len(text) - (len(data) - inked), symbols, len(lines) - len(set(lines)), int(edges.sum())]
    own, own_times = np.unique(hashed, return_counts=True)
    n = max(1, len(words))
    features = [
        np.log1p(len(words)),
        counts[1] / n,
        symbols / n,
        counts[3] / max(1, len(lines)),
        counts[4] / n,
        len(own) / n,
        capitals / max(1, inked),
        marks / n,
        own_times.max(initial=0) / n,
    ]
    return counts, features


def _measured(docs: DataFrame, judge=None, passed: list[str] | None = None) -> DataFrame:
    """Columns ``passed`` of ``docs`` with counts, and with a score from ``judge`` or else the features themselves."""
    passed = passed or ["doc_id"]
    last = "score double" if judge else "features array<double>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = tx.WordHashes()
        for batch in tx.small_batches(batches):
            found = [_statistics(text.as_py() or "", hashes) for text in batch.column("_text")]
            features = np.array([f for _, f in found], float).reshape(-1, len(FEATURES))
            columns = [batch.column(i) for i in range(len(passed))]
            columns += [pa.array([c[i] for c, _ in found], pa.int64()) for i in range(len(COUNTS))]
            columns.append(pa.array(judge.score(features)) if judge else pa.array(list(features), pa.list_(pa.float64())))
            yield pa.RecordBatch.from_arrays(columns, names=[*passed, *COUNTS, last.split()[0]])

    columns = docs.select(*[docs[c] for c in passed], docs["text"].alias("_text"))
    types = [f"`{c}` {columns.schema[c].dataType.simpleString()}" for c in passed]
    return columns.mapInArrow(measure, ", ".join([*types, *[f"{c} bigint" for c in COUNTS], last]))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def fit_quality(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> boosting.Trees:
    """Trees fitted to at most ``max_sample`` labelled documents that pass the fixed limits.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good documents.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_sample)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
    rows = _measured(chosen, passed=["doc_id", "quality"]).where(~base_failed()).select("doc_id", "features", "quality").collect()
    rows.sort()
    features = np.array([r.features for r in rows], float).reshape(-1, len(FEATURES))
    return boosting.fit(features, np.array([r.quality for r in rows]), np.array(list(FEATURES.values())))


def quality_report(docs: DataFrame, judge: boosting.Trees) -> DataFrame:
    """(doc_id, counts, score, base_failed, kept) per document."""
    report = _measured(docs, judge).withColumn("base_failed", base_failed())
    return report.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0.5))


def keep_good(docs: DataFrame, judge: boosting.Trees) -> DataFrame:
    """The documents that pass both the limits and the trees, with all their columns."""
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "text")
    kept = _measured(row, judge, passed=["doc"]).where(~base_failed() & (F.col("score") >= 0.5))
    return kept.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def stored_labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every stored document, with trees fitted to the stored labels."""
    docs = tx.documents(spark, root)
    return quality_report(docs, fit_quality(docs, stored_labels(spark, root))).select("doc_id", *COUNTS, "base_failed", "kept", "score")
