"""Line deduplication within an edit bound: drop lines that equal, but for one edit, an earlier line.

Lines are compared over the whole corpus, in the order of document id and place. An edit inserts,
deletes or changes one character. Every line is expanded into its *deletion variants*, the line
without each of its characters, as hashed keys:

- lines that give the same variant by a deletion at the same place differ in one character at most;
- a variant that equals another line whole is one insertion away from it.

So a line needs no comparison but with the earliest line of each variant, which is then verified.
No pairs are listed within a group, and a line that stands everywhere costs one row per task.

A line of n characters has n variants, many times the corpus in all. Two steps come first, and
neither loses a pair. Equal lines are reduced to the earliest. And as one edit leaves all but
one part of a line as it was, only lines that share all but one of 2 parts, and then of
16 parts, with a different line are expanded.

Lines under ``min_chars`` characters are never dropped, not even equal ones: blank lines between
paragraphs, closing brackets, list marks and short headings repeat everywhere, and a text without
them loses its structure. Longer lines are compared with them all the same. With 0, every line may be dropped. Null and empty texts have no lines to drop.
Documents that repeat an id are ordered by a hash of their texts, and rows that repeat both get equal
results. A null id comes last. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import text as tx
from clinlake.operators.joins import broadcast_if_small
from clinlake.session import ensure_checkpoint_dir

MIN_CHARS = 20
COARSE_PARTS = 2
FINE_PARTS = 16
LAST_ID = 2**63 - 1
BASE = 0x9E3779B97F4A7C15
PLACE = "id bigint, text_key bigint, line int"


@functools.lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2^64, for texts under 2^bits characters."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(1 << bits, x, np.uint64)]) for x in (BASE, pow(BASE, -1, 1 << 64)))


class _Hashed:
    """A text from which any stretch's hash is read in constant time."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        power, self.inverse = _powers(max(12, len(codes).bit_length()))
        self.sums = np.r_[np.uint64(0), np.cumsum(tx.mix(codes.astype(np.uint64) + np.uint64(1)) * power[: len(codes)])]
        breaks = np.flatnonzero(codes == 10)
        self.begins, self.ends = np.r_[0, breaks + 1], np.r_[breaks, len(codes)]

    def stretch(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[begin]) * self.inverse[begin]

    def all_but_one_part(self, begin: np.ndarray, end: np.ndarray, parts: int) -> np.ndarray:
        """A row of keys per line: its hash without each part, cut as a line of its own length and as one a character longer than its partner."""
        factor, part, keys = tx.odd_numbers(4, seed=6), np.arange(parts), []
        begin, end = begin[:, None], end[:, None]
        for length in (end - begin, end - begin - 1):
            head = self.stretch(begin, begin + part * length // parts)
            tail = self.stretch(end - (length - (part + 1) * length // parts), end)
            kind = part.astype(np.uint64) * factor[2] + length.astype(np.uint64) * factor[3]
            keys.append(tx.mix(head * factor[0] + tail * factor[1] + kind))
        return np.concatenate(keys, axis=1)


def _lists(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as a column of lists."""
    ends = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(rows).view(np.int64).ravel()))


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(id, text_key, line, long, whole, keys) for every line that may be dropped (``long``) or be within one edit of such a line."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.small_batches(batches):
            counts, lines, longs, wholes, found = [], [], [np.empty(0, bool)], [np.empty(0, np.uint64)], [np.empty((0, 2 * COARSE_PARTS), np.uint64)]
            for text in batch.column(2):
                hashed = _Hashed(text.as_py())
                chosen = np.flatnonzero(hashed.ends - hashed.begins >= min_chars - 1)
                begin, end = hashed.begins[chosen], hashed.ends[chosen]
                counts.append(len(chosen))
                lines.append(chosen)
                longs.append(end - begin >= min_chars)
                wholes.append(tx.mix(hashed.stretch(begin, end) + (end - begin).astype(np.uint64)))
                found.append(hashed.all_but_one_part(begin, end, COARSE_PARTS))
            at = pa.array(np.repeat(np.arange(batch.num_rows), counts))
            line = pa.array(np.concatenate([*lines, np.empty(0, np.int64)]), pa.int32())
            whole = pa.array(np.concatenate(wholes).view(np.int64))
            columns = [batch.column(0).take(at), batch.column(1).take(at), line, pa.array(np.concatenate(longs)), whole, _lists(np.concatenate(found))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text_key", "line", "long", "whole", "keys"])

    return docs.where("text IS NOT NULL").mapInArrow(keys, f"{PLACE}, long boolean, whole bigint, keys array<bigint>")


def _sharing(lines: DataFrame) -> DataFrame:
    """The ``lines`` (place, keys) that share a key with another of them. Places travel as hashes, which are a third as long."""
    keys = lines.select(F.xxhash64("place").alias("place_key"), F.explode(F.array_distinct("keys")).alias("key"))
    shared = keys.join(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key").select("place_key").distinct()
    shared = broadcast_if_small(shared.checkpoint())
    return lines.join(shared, F.xxhash64("place") == F.col("place_key"), "left_semi")


def _expanded(lines: DataFrame, parts: int | None) -> DataFrame:
    """(place, line_text, keys): keys without each of ``parts`` parts, or else (place, key, role) for all deletion variants."""
    factor = tx.odd_numbers(3, seed=7)

    def variants(text: str) -> tuple[np.ndarray, np.ndarray]:
        hashed, n = _Hashed(text), len(text)
        at, total = np.arange(n), hashed.sums[n]
        without = hashed.sums[at] + (total - hashed.sums[at + 1]) * hashed.inverse[1]
        changed = tx.mix(without + at.astype(np.uint64) * factor[0] + np.uint64(n) * factor[1:2])
        longer = np.unique(tx.mix(without * factor[2]))
        keys = np.r_[changed, tx.mix(total[None] * factor[2]), longer]
        return keys.view(np.int64), np.repeat([0, 1, 2], [n, 1, len(longer)])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.small_batches(batches, 200):
            texts = [text.as_py() for text in batch.column(1)]
            if parts:
                keys = [_Hashed(t).all_but_one_part(np.array([0]), np.array([len(t)]), parts) for t in texts]
                columns = [batch.column(0), batch.column(1), _lists(np.concatenate(keys))]
                yield pa.RecordBatch.from_arrays(columns, names=["place", "line_text", "keys"])
            else:
                found = [variants(t) for t in texts]
                at = pa.array(np.repeat(np.arange(len(texts)), [len(keys) for keys, _ in found]))
                keys, roles = (np.concatenate(x) for x in zip(*found))
                columns = [batch.column(0).take(at), pa.array(keys), pa.array(roles, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["place", "key", "role"])

    place = f"place struct<{PLACE.replace(' ', ': ').replace(',:', ',')}>"
    return lines.select("place", "line_text").mapInArrow(expand, f"{place}, line_text string, keys array<bigint>" if parts else f"{place}, key bigint, role int")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(place, earlier) for every line to drop: an equal line, or one within one edit, that stands earlier.

    ``docs`` has ``id``, ``text_key`` and ``text``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    place = F.struct("id", "text_key", "line")
    keyed = _line_keys(docs, min_chars).select(place.alias("place"), "long", "whole", "keys").checkpoint()
    firsts = keyed.groupBy("whole").agg(F.min("place").alias("earlier"), F.count(F.lit(1)).alias("n"))
    equal = keyed.select("place", "long", "whole").join(firsts.where("n > 1"), "whole").where("earlier < place").select("place", "earlier", "long")

    later = broadcast_if_small(equal.select("place").distinct().checkpoint())
    asked = _sharing(keyed.join(later, "place", "left_anti").select("place", "keys").distinct())
    asked = asked.groupBy("place.id", "place.text_key").agg(F.collect_set("place.line").alias("lines"))
    texts = docs.join(broadcast_if_small(asked.checkpoint(), 500_000), ["id", "text_key"]).dropDuplicates(["id", "text_key"])
    one = lambda every, n: F.struct(n.alias("line"), F.get(every, n).alias("line_text"))
    chosen = tx.let(F.split("text", "\n"), lambda every: F.transform("lines", lambda n: one(every, n)))
    texts = texts.select("id", "text_key", F.inline(chosen)).select(place.alias("place"), "line_text")
    fine = _expanded(texts, FINE_PARTS).checkpoint()
    close = _sharing(fine).select("place", "line_text").checkpoint()

    keys = _expanded(close, None)
    earliest = keys.groupBy("key").agg(
        F.min(F.when(F.col("role") < 2, F.col("place"))).alias("first"), F.min(F.when(F.col("role") == 2, F.col("place"))).alias("longer")
    )
    # A whole line is compared with longer ones, and every other variant with the line it may come from.
    pairs = keys.join(earliest, "key").select("place", F.when(F.col("role") == 1, F.col("longer")).otherwise(F.col("first")).alias("earlier"))
    pairs = pairs.where("earlier < place").distinct()
    other = close.select(F.col("place").alias("earlier"), F.col("line_text").alias("earlier_text"))
    edited = pairs.join(close, "place").join(other, "earlier").where((F.length("line_text") >= min_chars) & (F.levenshtein("line_text", "earlier_text", 1) >= 0))
    # What holds for the first of some equal lines holds for all of them, which are dropped anyway.
    return equal.where("long").drop("long").union(edited.groupBy("place").agg(F.min("earlier").alias("earlier")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_text) per document."""
    keyed = docs.select(F.coalesce(docs["doc_id"].cast("bigint"), F.lit(LAST_ID)).alias("id"), F.xxhash64("text").alias("text_key"), "text")
    dropped = repeated_lines(keyed, min_chars).groupBy("place.id", "place.text_key").agg(F.collect_set("place.line").alias("dropped"))
    joined = keyed.join(broadcast_if_small(dropped.checkpoint(), 500_000), ["id", "text_key"], "left")
    left = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    kept = tx.let(F.split("text", "\n"), lambda lines: F.transform(left(lines), lambda i: F.get(lines, i)))
    return joined.select(
        F.when(F.col("id") != LAST_ID, F.col("id")).alias("doc_id"),
        F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents without lines that an earlier one holds, but for one edit at most."""
    return drop_repeated_lines(tx.documents(spark, root))
