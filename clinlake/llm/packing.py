"""Token-ID output: documents as packed matrices of token ids.

Texts are encoded and cut into pieces of at most ``row_length`` tokens; a document
is split only when it is longer, and nothing is truncated. Pieces are packed into
rows by best-fit decreasing: longest first, each into the fullest row that still
has room. A segment tree over free capacities finds that row in logarithmic time.

Packing happens in the task that reads the documents, a bounded pool of tokens at a
time, so there is no shuffle and memory does not grow with the table. A packed pool is
given out as several small matrices, because file writers and readers hold many output
rows at once.

Each output row is one matrix:

- ``ids``: token ids, row by row, as little-endian unsigned integers of ``id_bytes``
  bytes; free places hold the end token.
- ``positions``: each token's position in its piece, same layout, 4 bytes: it restarts
  at 0 where a new piece begins, so attention and position codes never run across pieces.
- ``cu_seqlens``: cumulative piece lengths over the flattened matrix, from 0 to
  ``n_rows * row_length``; free space at a row's end counts as a piece of its own.
- ``doc_ids`` and ``offsets``: the document of every piece and where in that document the
  piece begins; for free space the offset is -1.

Every document ends with the end token, so a null or empty text is kept as one token.
Null and repeated ids are packed like others. An empty table gives no matrix. Other
columns are ignored.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clinlake.llm import text as tx

ROW_LENGTH = 2048
# Tokens gathered before they are packed; more give fuller rows and take more memory.
POOL_TOKENS = 1 << 21
# Tokens of one matrix, unless a single row is longer.
MATRIX_TOKENS = 1 << 15
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = (
    "n_rows int, row_length int, id_bytes int, ids binary, positions binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, offsets array<bigint>"
)


class FreeRows:
    """Open rows by free capacity; ``take`` finds the smallest capacity that fits, through a segment tree of counts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self._add(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """(row, free capacity) of the tightest fit, removed from the open rows; None when none fits."""
        node = need + self.leaves
        if not self.counts[node]:
            # Up to the first right sibling with rows, then down to its leftmost one.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.rows[capacity].pop(), capacity


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indexes of the pieces in every row; each length is between 1 and ``capacity``."""
    rows: list[list[int]] = []
    free = FreeRows(capacity)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        row, room = free.take(length) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > length:
            free.put(row, room - length)
    return rows


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def _matrices(docs: list[tuple[int | None, np.ndarray]], row_length: int, end: int) -> Iterator[pa.RecordBatch]:
    """The packed rows of ``docs``, in matrices of at most ``MATRIX_TOKENS`` tokens."""
    pieces = [(d, at) for d, (_, ids) in enumerate(docs) for at in range(0, len(ids), row_length)]
    lengths = np.array([min(row_length, len(docs[d][1]) - at) for d, at in pieces])
    rows = best_fit_decreasing(lengths, row_length)
    height = max(MATRIX_TOKENS // row_length, 1)
    for first in range(0, len(rows), height):
        yield _matrix(docs, pieces, lengths, rows[first : first + height], row_length, end)


def _matrix(
    docs: list[tuple[int | None, np.ndarray]], pieces: list[tuple[int, int]], lengths: np.ndarray, rows: list[list[int]], row_length: int, end: int
) -> pa.RecordBatch:
    id_type = np.dtype("<u2" if end < 1 << 16 else "<u4")
    ids = np.full((len(rows), row_length), end, id_type)
    positions = np.empty((len(rows), row_length), "<u4")
    counting = np.arange(row_length, dtype="<u4")
    ends, doc_ids, offsets = [0], [], []
    for r, members in enumerate(rows):
        used = 0
        for piece in members:
            (d, at), n = pieces[piece], int(lengths[piece])
            ids[r, used : used + n] = docs[d][1][at : at + n]
            positions[r, used : used + n] = counting[:n]
            used += n
            ends.append(r * row_length + used)
            doc_ids.append(docs[d][0])
            offsets.append(at)
        if used < row_length:
            positions[r, used:] = counting[: row_length - used]
            ends.append((r + 1) * row_length)
            doc_ids.append(None)
            offsets.append(-1)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([len(rows)], pa.int32()),
            pa.array([row_length], pa.int32()),
            pa.array([id_type.itemsize], pa.int32()),
            pa.array([ids.tobytes()], pa.binary()),
            pa.array([positions.tobytes()], pa.binary()),
            pa.array([ends], pa.list_(pa.int32())),
            pa.array([doc_ids], pa.list_(pa.int64())),
            pa.array([offsets], pa.list_(pa.int64())),
        ],
        names=["n_rows", "row_length", "id_bytes", "ids", "positions", "cu_seqlens", "doc_ids", "offsets"],
    )


def pack_tokens(
    docs: DataFrame, ranks_path: str | None = None, row_length: int = ROW_LENGTH, pool_tokens: int = POOL_TOKENS
) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as packed id matrices.

    ``ranks_path`` is a tokenizer's rank file, by default ``byte_bpe_50k.tiktoken`` in the
    folder that ``TOKENIZER_DIR`` names. It is read here and sent to the tasks (under 1 MB).
    The end token is the first id after the file's.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        end = encoding.max_token_value + 1
        pool, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoding.encode_ordinary(text.as_py() or "")
                ids.append(end)
                pool.append((doc_id.as_py(), np.array(ids, np.uint32)))
                tokens += len(ids)
                if tokens >= pool_tokens:
                    yield from _matrices(pool, row_length, end)
                    pool, tokens = [], 0
        if pool:
            yield from _matrices(pool, row_length, end)

    return docs.select(docs["doc_id"].cast("bigint"), "text").mapInArrow(pack, SCHEMA)


def unpack(row) -> list[tuple[int | None, int, np.ndarray]]:
    """(doc_id, offset, ids) of every document piece in one output row."""
    ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
    spans = zip(row["doc_ids"], row["offsets"], row["cu_seqlens"], row["cu_seqlens"][1:])
    return [(doc, at, ids[begin:end]) for doc, at, begin, end in spans if at >= 0]


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents as packed token-id matrices."""
    return pack_tokens(tx.documents(spark, root))
