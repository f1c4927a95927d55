"""MinHash near-duplicate detection with tensored banding.

Documents are linked when the Jaccard similarity of their sets of word shingles is at
least ``percent`` per cent. Each document gets two small collections of ``half_keys``
half keys, each made of ``hashes`` minhash values. Every pair of a half key from the one
collection and one from the other is a table key, so ``2 * half_keys * hashes`` minhash
values give ``half_keys ** 2`` table keys of ``2 * hashes`` values. A pair at similarity s
shares no key with probability under ``2 * (1 - s ** hashes) ** half_keys``: 0.007 % at 0.8
with the defaults, and far less above it.

Equal sets are one node of the link graph, so copies are never compared. Documents that
share a key are compared with its ``PIVOTS`` members that have the most company over all
keys: all members of a small group, and those near the centre of a large one. So a group
of n near copies costs a multiple of n comparisons, not n squared.

Members of one key that still stand in different components may be linked all the same.
All links among them are found by a prefix filter: with shingles ordered from rare to common,
two linked sets share one of the first ``size - ceil(size * percent / 100) + 1`` of each.
Members of the component that holds most sets with a shingle do not ask each other. All
comparisons use the full sets.

Results depend on ids and texts alone. A text with fewer words than a shingle is one
shingle; a null or empty one has none and is linked with nothing. Documents that repeat
an id are nodes of their own. An empty table gives an empty result. Other columns are
ignored by the report and kept by the filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.llm import text as tx
from clinlake.operators.components import component_roots
from clinlake.operators.joins import broadcast_if_small
from clinlake.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
PERCENT = 80
HALF_KEYS = 10
HASHES = 2
PIVOTS = 4
# Shingles are counted by their first bits to tell rare from common ones.
COUNTED_BITS = 18
# Shingles of compared partners that may be broadcast, 8 bytes each.
MAX_BROADCAST_SHINGLES = 4_000_000
# Shingles hashed at once, which bounds the memory a very long text takes.
BLOCK = 8192


def _shingles(words: list[bytes], width: int, hashes: tx.WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit shingle hashes; one for a text shorter than a shingle."""
    return np.unique(tx.window_hashes(hashes.of(words), min(width, len(words)))) if words else np.empty(0, np.uint64)


def _half_keys(shingles: np.ndarray, half_keys: int, hashes: int) -> np.ndarray:
    """Both collections of half keys, one after the other."""
    factors = tx.odd_numbers(2 * half_keys * hashes, seed=1)[:, None]
    lowest = np.min([(shingles[i : i + BLOCK] * factors).min(axis=1) for i in range(0, len(shingles), BLOCK)], axis=0)
    return tx.mix((tx.mix(lowest).reshape(-1, hashes) * tx.odd_numbers(hashes, seed=2)).sum(axis=1, dtype=np.uint64))


def sketches(docs: DataFrame, shingle_words: int, half_keys: int = HALF_KEYS, hashes: int = HASHES) -> DataFrame:
    """(doc_id, text_key, n_shingles, node, halves) per document; ``node`` identifies its shingle set, null if empty."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tx.WordHashes()
        for batch in tx.small_batches(batches):
            sizes, nodes, halves = [], [], []
            for text in batch.column(2):
                shingles = _shingles(tx.spaced_words(text.as_py(), lower=True), shingle_words, words)
                sizes.append(len(shingles))
                nodes.append(np.int64(xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63) if len(shingles) else None)
                halves.append(_half_keys(shingles, half_keys, hashes).view(np.int64) if len(shingles) else None)
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(halves, pa.list_(pa.int64()))], names=["doc_id", "text_key", "n_shingles", "node", "halves"]
            )

    schema = "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, halves array<bigint>"
    columns = docs.select(docs["doc_id"].cast("bigint"), F.xxhash64("text").alias("text_key"), "text")
    return columns.mapInArrow(sketch, schema)


def _shared_keys(nodes: DataFrame, half_keys: int) -> DataFrame:
    """(key, node, size, members) for every table key that two or more nodes share."""
    first = F.posexplode(F.slice("halves", 1, half_keys)).alias("i", "first")
    second = F.posexplode(F.slice("halves", half_keys + 1, half_keys)).alias("j", "second")
    keys = nodes.select("node", "size", "halves", first).select("node", "size", "i", "first", second)
    keys = keys.select(F.xxhash64("i", "j", "first", "second").alias("key"), "node", "size")
    return keys.join(keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "key")


def _once(pairs: DataFrame) -> DataFrame:
    """(a, b) for pairs (node, other), each pair once in either direction; ``b`` is one of the ``other``."""
    both = [F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")]
    once = pairs.groupBy(*both).agg(F.min("other").alias("b"))
    return once.select(F.when(F.col("b") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("a"), "b")


def _pivot_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """(a, b): nodes with the pivots of each of their keys, but for sets whose sizes alone rule a link out."""
    company = shared.groupBy("node").agg(F.sum("members").alias("company"))
    order = Window.partitionBy("key").orderBy(F.desc("company"), "node")
    ranked = shared.join(company, "node").withColumn("rank", F.row_number().over(order))
    pivots = ranked.where(F.col("rank") <= PIVOTS).select("key", F.col("node").alias("other"), F.col("size").alias("other_size"))
    alike = 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")
    return _once(shared.select("key", "node", "size").join(pivots, "key").where((F.col("node") != F.col("other")) & alike))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough."""
    pairs = pairs.checkpoint()
    left, right = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    right = right.join(pairs.select("b").distinct(), "b", "left_semi")
    if (right.agg(F.sum(F.size("b_set"))).first()[0] or 0) <= MAX_BROADCAST_SHINGLES:
        # The chosen partners are few: sent out once, they spare moving a set for every pair.
        right = F.broadcast(right)
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    both = both.select("a", "b", common.alias("common"), (F.size("a_set") + F.size("b_set")).alias("sizes"))
    return both.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def _apart(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """(node, root) for nodes that share a key with a node of another component and may not have been compared with it."""
    # Every pair of a smaller key has a pivot in it.
    large = shared.where(F.col("members") > PIVOTS + 1).select("key", "node")
    rooted = large.join(roots, "node", "left").select("key", "node", F.coalesce("component", "node").alias("root"))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return rooted.join(mixed, "key", "left_semi").select("node", "root").distinct()


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, node, root, size, place): of each set (node, root, shingles), the rarest shingles, one of which any linked set has among its own."""
    shift = 64 - COUNTED_BITS
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(F.shiftrightunsigned("shingle", shift).alias("bits"))
    counted = counted.agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[counted["bits"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.small_batches(batches, 200):
            found = []
            for shingles in batch.column(2):
                shingles = shingles.values.to_numpy().view(np.uint64)
                order = np.lexsort((shingles, counts[shingles >> np.uint64(shift)]))
                found.append(shingles[order[: len(shingles) + percent * len(shingles) // -100 + 1]])
            lengths = [len(x) for x in found]
            at = pa.array(np.repeat(np.arange(len(found)), lengths))
            size = pc.list_value_length(batch.column(2)).cast(pa.int64()).take(at)
            place = pa.array(np.concatenate([np.arange(n) for n in lengths]))
            columns = [pa.array(np.concatenate(found).view(np.int64)), batch.column(0).take(at), batch.column(1).take(at), size, place]
            yield pa.RecordBatch.from_arrays(columns, names=["shingle", "node", "root", "size", "place"])

    return sets.select("node", "root", "shingles").mapInArrow(rarest, "shingle bigint, node bigint, root bigint, size bigint, place bigint")


def _pairs_apart(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): every pair of ``sets`` (node, root, shingles) with different roots that may be linked."""
    rare = _rare_shingles(sets, percent).checkpoint()
    holders = rare.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
    holders = holders.agg(F.max_by("root", "n").alias("most"), F.count(F.lit(1)).alias("roots")).where("roots > 1")
    held = rare.join(holders.drop("roots"), "shingle").checkpoint()
    asking = held.where("root != most").select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("root", "size", "place")], F.col("node").alias("other"))
    # The first shingle that two sets share leaves them no more in common than what follows it in either.
    left = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    enough = (100 + percent) * left >= percent * (F.col("size") + F.col("other_size"))
    return _once(held.join(asking, "shingle").where((F.col("root") != F.col("other_root")) & enough))


def _shingle_sets(docs: DataFrame, sketched: DataFrame, shared: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) for the nodes in ``shared``, from one document each."""
    wanted = sketched.join(shared.select("node").distinct(), "node", "left_semi")
    wanted = wanted.groupBy("node").agg(F.min("text_key").alias("text_key")).select("text_key").distinct().checkpoint()

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tx.WordHashes()
        for batch in tx.small_batches(batches):
            found = [_shingles(tx.spaced_words(t.as_py(), lower=True), shingle_words, words) for t in batch.column(0)]
            nodes = [np.int64(xxhash.xxh3_64_intdigest(x.tobytes()) - 2**63) for x in found]
            sets = pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), sets], names=["node", "shingles"])

    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    texts = texts.join(broadcast_if_small(wanted), "text_key", "left_semi").dropDuplicates(["text_key"]).select("text")
    return texts.mapInArrow(shingles, "node bigint, shingles array<bigint>").dropDuplicates(["node"]).checkpoint()


def _components(docs: DataFrame, sketched: DataFrame, shingle_words: int, percent: int, half_keys: int) -> DataFrame:
    """(node, component) for all nodes that links connect to others."""
    nodes = sketched.where("node IS NOT NULL").select("node", F.col("n_shingles").alias("size"), "halves").distinct()
    shared = _shared_keys(nodes, half_keys).checkpoint()
    sets = _shingle_sets(docs, sketched, shared, shingle_words)
    roots = component_roots(_linked(_pivot_pairs(shared, percent), sets, percent))
    apart = _apart(shared, roots).checkpoint()
    if apart.isEmpty():
        return roots
    # Each component is known already and stands for its links; only new links can join two of them.
    return component_roots(roots.toDF("a", "b").union(_linked(_pairs_apart(sets.join(apart, "node"), percent), sets, percent)))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, half_keys: int = HALF_KEYS, hashes: int = HASHES
) -> DataFrame:
    """(doc_id, text_key, n_shingles, group, component_id) for every document.

    ``group`` is shared by all documents connected through links and null for empty
    ones; ``component_id`` is the smallest id in the group, or the document's own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketched = sketches(docs, shingle_words, half_keys, hashes).checkpoint()
    roots = _components(docs, sketched, shingle_words, percent, half_keys)
    grouped = sketched.drop("halves").join(roots, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "text_key", "n_shingles", "group", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of every group, the one with the smallest id; documents without words all stay.

    Of rows that repeat both id and text, one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, percent).where(F.col("group").isNotNull()).checkpoint()
    row = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), "doc_id", "text_key")
    kept = groups.groupBy("group").agg(F.min(row).alias("kept")).select("kept.doc_id", "kept.text_key")
    times = groups.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("rows"))
    marks = times.join(kept.withColumn("stays", F.lit(True)), times["doc_id"].eqNullSafe(kept["doc_id"]) & (times["text_key"] == kept["text_key"]), "left")
    marks = marks.select(F.struct(times["doc_id"], times["text_key"]).alias("odd"), "rows", F.coalesce("stays", F.lit(False)).alias("stays"))
    odd = marks.where("NOT stays OR rows > 1").checkpoint()
    # The input row travels as one column, so that its columns may have any names.
    rows = docs.select(F.struct(docs["doc_id"].cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key")).alias("key"), F.struct("*").alias("row"))
    same = F.col("key").eqNullSafe(F.col("odd"))
    untouched = rows.join(broadcast_if_small(odd), same, "left_anti")
    repeated = rows.join(odd.where("stays"), same, "left_semi").dropDuplicates(["key"])
    return untouched.union(repeated).select("row.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of stored documents whose two-word shingles overlap by 80 % or more."""
    return near_duplicate_groups(tx.documents(spark, root), shingle_words=2).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
