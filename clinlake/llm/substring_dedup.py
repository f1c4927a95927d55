"""Substring deduplication: cut passages that also stand in an earlier document.

A word is removed when it lies in a window of ``window`` words whose word sequence also
starts in a document with a smaller id. Windows are judged on the input, not on what is left.

Most windows occur once, so moving them all would waste a shuffle larger than the input.
A count-min sketch finds the few that may be repeated:

1. Documents are dealt into chunks of bounded size. Each chunk makes a partial sketch: the
   cells its windows fall on in two hash rows, with counts of documents.
2. The sketches are merged by cell range, a range per task. A merged count is never below
   the true one, so a window seen in two documents has counts of two or more in both rows.
   Each chunk is told which of its own cells reached two.
3. Only windows with both counts at two or more are then grouped exactly, by a 128-bit
   hash, with one row per window and chunk. So a passage that a third of the corpus shares
   has at most as many rows as there are chunks.

The sketch is as wide as the corpus has bytes, so few single windows pass at any size, and
no part of it is broadcast or sent to the driver. Exact copies of a text are found by hash
first and take no part.

Null and empty texts have no words. Rows that repeat an id do not count as earlier than each
other. A null id counts as later than all others. An empty table gives an empty result.
Other columns are ignored.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute  # loads pa.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.llm import text as tx
from clinlake.operators.joins import broadcast_if_small
from clinlake.session import ensure_checkpoint_dir

WINDOW = 13
# Bytes of text in a chunk, and of text whose windows one cell range holds.
CHUNK_BYTES = 8 << 20
RANGE_BYTES = 64 << 20
# Chunks grow with the corpus up to this size, which keeps the number of partial sketches in check.
LARGEST_CHUNK = 256 << 20
LAST_ID = 2**63 - 1
SPACES = r"[\x20\x09-\x0D]+"


def _pack(cells: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as compressed differences."""
    steps = np.diff(cells, prepend=cells.dtype.type(0)).astype("<u4")
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T)
    return len(cells).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * n, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel(), dtype=np.uint32)


def _within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _cells(windows: np.ndarray, row: int, bits: int) -> np.ndarray:
    """Cell of each window hash in one row of the sketch."""
    return (windows if row == 0 else tx.mix(windows + np.uint64(row))) >> np.uint64(64 - bits)


class _Chunk:
    """The windows of one chunk's documents."""

    def __init__(self, table: pa.Table, window: int):
        self.ids = table["id"].to_numpy()
        self.words = [tx.spaced_words(t.as_py()) for t in table["text"]]
        self._hashed, self._window = [tx.hashes_of(words) for words in self.words], window
        every, lengths = self._window_hashes(0)
        #: Where each document's windows end among all windows, and the id of the document that each stands in.
        self.ends, self.owner = np.cumsum(lengths), np.repeat(self.ids, lengths)
        self._order = np.argsort(every)
        every, owner = every[self._order], self.owner[self._order]
        self._begins = np.flatnonzero(np.diff(every, prepend=~every[:1]))
        #: Distinct windows in order, and the smallest and largest id that holds each.
        self.windows = every[self._begins]
        self.first = np.minimum.reduceat(owner, self._begins) if len(owner) else owner
        self.last = np.maximum.reduceat(owner, self._begins) if len(owner) else owner

    def _window_hashes(self, seed: int) -> tuple[np.ndarray, list[int]]:
        by_doc = [tx.window_hashes(hashed, self._window, seed) for hashed in self._hashed]
        return np.concatenate([*by_doc, np.empty(0, np.uint64)]), [len(x) for x in by_doc]

    def second(self) -> np.ndarray:
        """Second hashes of the distinct windows."""
        return self._window_hashes(1)[0][self._order[self._begins]]

    def in_place(self, values: np.ndarray) -> np.ndarray:
        """One value per distinct window, repeated for all windows as they stand in the documents."""
        placed = np.empty(len(self._order), values.dtype)
        placed[self._order] = np.repeat(values, np.diff(self._begins, append=len(self._order)))
        return placed


def _partial_sketch(window: int, bits: int, range_bits: int):
    def sketch(table: pa.Table) -> pa.Table:
        chunk, out = _Chunk(table, window), []
        for row in range(2):
            # A cell is listed once for one document and twice for more.
            cells = np.sort(np.concatenate([_cells(chunk.windows, row, bits), _cells(chunk.windows[chunk.first < chunk.last], row, bits)]))
            low = bits - range_bits
            ranges, begins = np.unique(cells >> np.uint64(low), return_index=True)
            for part, own in zip(ranges.tolist(), np.split(cells, begins[1:])):
                own = (own & np.uint64((1 << low) - 1)).astype(np.uint32)
                out.append((table["chunk"][0].as_py(), row, part, _pack(own)))
        names = ["chunk", "sketch_row", "part", "cells"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.binary()]
        return pa.table([pa.array([x[i] for x in out], kind) for i, kind in enumerate(types)], names)

    return sketch


def _merge(table: pa.Table) -> pa.Table:
    """All partial sketches of one cell range to, for each chunk, its cells counted twice or more."""
    parts = [_unpack(x.as_py()) for x in table["cells"]]
    cells = np.sort(np.concatenate(parts))
    repeated = np.unique(cells[1:][cells[1:] == cells[:-1]])
    kept = [_pack(np.unique(part[_within(part, repeated)])) for part in parts]
    return table.set_column(table.column_names.index("cells"), "cells", pa.array(kept, pa.binary()))


def _candidates(window: int, bits: int, range_bits: int):
    def candidates(docs: pa.Table, merged: pa.Table) -> pa.Table:
        chunk = _Chunk(docs, window) if len(docs) else None
        chosen = np.ones(len(chunk.windows) if chunk else 0, bool)
        for row in range(2) if chunk else ():
            own = merged.filter(pa.compute.equal(merged["sketch_row"], row))
            high = [np.uint64(part.as_py() << (bits - range_bits)) | _unpack(x.as_py()) for part, x in zip(own["part"], own["cells"])]
            repeated = np.sort(np.concatenate([*high, np.empty(0, np.uint64)]))
            chosen &= _within(_cells(chunk.windows, row, bits), repeated)
        data = [x[chosen].view(np.int64) for x in (chunk.windows, chunk.second(), chunk.first)] if chunk else [[], [], []]
        number = docs["chunk"][0].as_py() if chunk else 0
        columns = [np.full(len(data[0]), number, np.int64), *data]
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["chunk", "hash", "second", "first"])

    return candidates


def _cut(window: int):
    def cut(docs: pa.Table, firsts: pa.Table) -> pa.Table:
        rows = []
        if len(docs):
            chunk = _Chunk(docs, window)
            at = np.searchsorted(chunk.windows, firsts["hash"].to_numpy().view(np.uint64))
            np.minimum.at(chunk.first, at, firsts["first"].to_numpy())
            hits = np.split(chunk.in_place(chunk.first) < chunk.owner, chunk.ends[:-1])
            for doc_id, words, hit in zip(chunk.ids, chunk.words, hits):
                starts, removed, kept = np.flatnonzero(hit), 0, words
                if len(starts):
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[starts] += 1
                    edges[starts + window] -= 1
                    stays = np.cumsum(edges[:-1]) == 0
                    removed, kept = len(words) - int(stays.sum()), itertools.compress(words, stays.tolist())
                rows.append((None if doc_id == LAST_ID else int(doc_id), len(words), removed, b" ".join(kept).decode("utf-8", "replace")))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)], ["doc_id", "n_words", "n_removed", "kept_text"])

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, chunk_bytes: int = CHUNK_BYTES, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) per document; kept words are joined by one space."""
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.coalesce(docs["doc_id"].cast("bigint"), F.lit(LAST_ID)).alias("id"), "text")
    keyed = keyed.withColumns({"key": F.xxhash64("text"), "other": F.xxhash64(F.lit(1), "text")})
    same = keyed.groupBy("key", "other").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    copies = keyed.select("key", "other", "id").join(same, ["key", "other"]).where("id > owner").select("key", "other", "id").distinct()
    copies = broadcast_if_small(copies.checkpoint())

    # A copy's windows all start in an earlier document.
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACES), "")
    copied = keyed.join(copies, ["key", "other", "id"], "left_semi").select("id", words.alias("words"), F.size(words).cast("long").alias("n_words"))
    covered = F.col("n_words") >= window
    copied = copied.select(
        F.when(F.col("id") != LAST_ID, F.col("id")).alias("doc_id"),
        "n_words",
        F.when(covered, F.col("n_words")).otherwise(0).alias("n_removed"),
        F.when(covered, "").otherwise(F.array_join("words", " ")).alias("kept_text"),
    )

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    chunk_bytes = max(chunk_bytes, min(LARGEST_CHUNK, size // 2000))
    range_bits = math.ceil(math.log2(max(1, size / range_bytes)))
    bits = max(math.ceil(math.log2(size)), range_bits + 8)
    number = F.pmod(F.xxhash64("id", "key"), F.lit(size // chunk_bytes + 1)).alias("chunk")
    chunks = keyed.join(copies, ["key", "other", "id"], "left_anti").select(number, "id", "text")

    sketch_type = "chunk bigint, sketch_row int, part bigint, cells binary"
    partial = chunks.groupBy("chunk").applyInArrow(_partial_sketch(window, bits, range_bits), sketch_type)
    merged = partial.groupBy("sketch_row", "part").applyInArrow(_merge, sketch_type)
    repeated = (
        chunks.groupBy("chunk")
        .cogroup(merged.groupBy("chunk"))
        .applyInArrow(_candidates(window, bits, range_bits), "chunk bigint, hash bigint, second bigint, first bigint")
    )
    by_window = F.min("first").over(Window.partitionBy("hash", "second"))
    earlier = repeated.withColumn("earliest", by_window).where("earliest < first")
    earlier = earlier.select("chunk", "hash", F.col("earliest").alias("first"))
    result = (
        chunks.groupBy("chunk")
        .cogroup(earlier.groupBy("chunk"))
        .applyInArrow(_cut(window), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
    )
    return result.union(copied)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents without passages of 13 words or more that an earlier document holds."""
    kept = F.sha2(F.col("kept_text"), 256).alias("kept_sha256")
    return remove_repeated_passages(tx.documents(spark, root)).select("doc_id", "n_words", "n_removed", kept)
