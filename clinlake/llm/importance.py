"""Importance resampling: draw the documents that look most like a target corpus.

Texts are bags of features, the runs of one to three consecutive alphanumeric words, hashed by CRC-32
into buckets. A bucket's gain is the log ratio of its smoothed shares in the target and in the corpus,
in thousandths. A document weighs the sum of its features' gains. Adding Gumbel noise, hashed from its
id, and taking the highest scores draws documents without replacement in proportion to their importance.

The vocabulary has a head and a tail. CRC states of the most frequent words, and of all pairs of the most
frequent among them, are worked out once and sent to every task. The states of other words are
computed where they occur. A state is continued by further words with table lookups for whole batches, which
gives exactly the CRC of the joined text. All features count towards exact totals of their bucket.

A null or empty text has no features and weight 0. A null id is hashed as an empty one. Repeated rows count
each, and stand or fall together in ``resample``. An empty table gives an empty result. Other columns
are ignored by scores and kept by ``resample``.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import text as tx
from clinlake.operators.joins import broadcast_if_small
from clinlake.operators.ranking import global_row_number
from clinlake.session import ensure_checkpoint_dir

BUCKETS = 10_000
SEED = 42
# Share of eligible documents that is drawn, and the words that make a document eligible.
PERCENT = 5
LEAST_WORDS = 20
# Words with at least one in so many occurrences form the head, so it holds no more words than that. The
# most frequent of them also form pairs.
HEAD_WORDS = 50_000
PAIR_WORDS = 255
# Words of up to this many bytes are continued by table lookups.
TABLED_BYTES = 63
# Words that a task works on at once.
BLOCK_WORDS = 200_000


def _crc_tables() -> np.ndarray:
    """[n, k, b]: what byte ``b`` at place ``k`` of a CRC state becomes after ``n`` more bytes; the bytes themselves are added by XOR."""
    rows = [[[zlib.crc32(bytes(n), b << 8 * k) ^ zlib.crc32(bytes(n)) for b in range(256)] for k in range(4)] for n in range(TABLED_BYTES + 2)]
    return np.array(rows, np.uint32)


class _Features:
    """CRC-32 values of word runs. Words are packed numbers: CRC in the low 32 bits, then length, then rank in the head."""

    def __init__(self, head: list[bytes]):
        self.tables = _crc_tables().ravel()
        space = np.full(TABLED_BYTES + 1, zlib.crc32(b" "), np.uint32)
        self.spaces = self._moved(space, np.arange(TABLED_BYTES + 1))
        paired = [word for word in head if len(word) <= TABLED_BYTES][:PAIR_WORDS]
        self.head = {word: self.packed(word) for word in head} | {word: self.packed(word, rank) for rank, word in enumerate(paired, 1)}
        first = np.zeros(PAIR_WORDS + 1, np.uint64)
        first[1 : len(paired) + 1] = [self.head[word] for word in paired]
        self.pairs = self._continued(np.repeat(first, PAIR_WORDS + 1).astype(np.uint32), np.tile(first, PAIR_WORDS + 1))

    @staticmethod
    def packed(word: bytes, rank: int = 0) -> int:
        return zlib.crc32(word) | min(len(word), TABLED_BYTES + 1) << 32 | rank << 48

    def _moved(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """States after ``lengths`` zero bytes, without what the zero bytes themselves add."""
        at = lengths.astype(np.int64) << 10
        result = self.tables[at + (states & 255)]
        for k in range(1, 4):
            result ^= self.tables[at + (k << 8) + (states >> np.uint32(8 * k) & 255)]
        return result

    def _continued(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """States after a space and one more word; words too long for the tables give no right result."""
        lengths = np.minimum((words >> np.uint64(32) & np.uint64(0xFFFF)).astype(np.int64), TABLED_BYTES)
        return self._moved(states, lengths + 1) ^ self.spaces[lengths] ^ words.astype(np.uint32)

    def _next(self, states: np.ndarray, at: np.ndarray, words: np.ndarray, raw: list[bytes]) -> np.ndarray:
        """States continued by the words at places ``at``, long ones included."""
        result = self._continued(states, words[at])
        for i in np.flatnonzero(words[at] >> np.uint64(32) & np.uint64(0xFFFF) > TABLED_BYTES):
            result[i] = zlib.crc32(b" " + raw[at[i]], int(states[i]))
        return result

    def of(self, texts: list[list[bytes]], tail: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """(text number, CRC) of every feature in the word lists ``texts``."""
        raw = [word for words in texts for word in words]
        words = np.fromiter(map(tail.__getitem__, raw), np.uint64, len(raw))
        text = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
        single = words.astype(np.uint32)
        first = np.flatnonzero(text[1:] == text[:-1])
        rank = (words >> np.uint64(48)).astype(np.int64)
        double = self.pairs[rank[first] * (PAIR_WORDS + 1) + rank[first + 1]]
        rest = np.flatnonzero((rank[first] == 0) | (rank[first + 1] == 0))
        double[rest] = self._next(single[first[rest]], first[rest] + 1, words, raw)
        more = np.flatnonzero(text[first] == text[np.minimum(first + 2, len(raw) - 1)])
        more = more[first[more] + 2 < len(raw)]
        triple = self._next(double[more], first[more] + 2, words, raw)
        return np.concatenate([text, text[first], text[first[more]]]), np.concatenate([single, double, triple])


class _Tail(dict):
    """Packed words known to a task: the head, and those met since."""

    def __init__(self, head: dict[bytes, int]):
        super().__init__(head)
        self.known = head

    def __missing__(self, word: bytes) -> int:
        value = self[word] = _Features.packed(word)
        return value

    def trimmed(self) -> _Tail:
        return _Tail(self.known) if len(self) > len(self.known) + tx.REMEMBERED_WORDS else self


def _word_blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The texts' words, some texts at a time."""
    block, held = [], 0
    for text in texts:
        block.append(tx.alnum_words_of(text.as_py()))
        held += len(block[-1])
        if held >= BLOCK_WORDS:
            yield block
            block, held = [], 0
    if block:
        yield block


def frequent_words(docs: DataFrame, most: int = HEAD_WORDS) -> list[bytes]:
    """Words that make up at least one in ``most`` of all words, the most frequent first."""
    ensure_checkpoint_dir(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        part = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(tx.alnum_words_of(text.as_py()))
                if len(counts) > tx.REMEMBERED_WORDS:
                    yield part()
                    counts.clear()
        yield part()

    words = docs.select("text").mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = words.agg(F.sum("n")).first()[0] or 0
    head = words.where(F.col("n") * most >= total).collect()
    return [bytes(row.word) for row in sorted(head, key=lambda row: (-row.n, row.word))]


def bucket_totals(docs: DataFrame, head: list[bytes], buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts = _Features(head), np.zeros(buckets, np.int64)
        tail = _Tail(features.head)
        for batch in batches:
            for block in _word_blocks(batch.column(0)):
                counts += np.bincount(features.of(block, tail)[1] % buckets, minlength=buckets)
                tail = tail.trimmed()
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(totals, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of each bucket's smoothed shares."""
    in_target, in_corpus, buckets = int(target.sum()), int(corpus.sum()), len(corpus)
    ratio = lambda s, t: float((t + 1) * (in_corpus + buckets)) / float((s + 1) * (in_target + buckets))
    return np.array([math.floor(1000 * math.log(ratio(int(s), int(t)))) for s, t in zip(corpus, target)], np.int64)


def _noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in whole thousandths, hashed from the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def importance_scores(docs: DataFrame, target: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, text_key, n_words, n_features, weight, score) of every document against the texts of ``target``."""
    head = frequent_words(docs)
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(target, head))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features(head)
        tail = _Tail(features.head)
        for batch in tx.small_batches(batches):
            n_words, n_features, weights = [], [], []
            for block in _word_blocks(batch.column(2)):
                text, crc = features.of(block, tail)
                n_words += map(len, block)
                n_features.append(np.bincount(text, minlength=len(block)))
                weights.append(np.bincount(text, gains[crc % len(gains)], minlength=len(block)).astype(np.int64))
                tail = tail.trimmed()
            weight = np.concatenate(weights) if weights else np.empty(0, np.int64)
            noise = np.array([_noise(i, seed) for i in batch.column(0).to_pylist()], np.int64)
            columns = [pa.array(n_words, pa.int64()), pa.array(np.concatenate(n_features) if n_features else [], pa.int64()), pa.array(weight), pa.array(weight + noise)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["doc_id", "text_key", "n_words", "n_features", "weight", "score"])

    schema = "doc_id bigint, text_key bigint, n_words bigint, n_features bigint, weight bigint, score bigint"
    columns = docs.select(docs["doc_id"].cast("bigint"), F.xxhash64("text").alias("text_key"), "text")
    return columns.mapInArrow(scored, schema)


def draw(scores: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``scores`` with ``rank``: 1, 2, ... for the highest-scoring ``percent`` per cent of documents with enough words, else null.

    Ties go to the smaller id.
    """
    ensure_checkpoint_dir(scores.sparkSession)
    scores = scores.checkpoint().withColumn("place", -F.col("score"))
    long_enough = F.col("n_words") >= least_words
    ranked = global_row_number(scores.where(long_enough), ["place", "doc_id"], "rank")
    drawn = scores.where(long_enough).count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scores.where(~long_enough).withColumn("rank", F.lit(None).cast("bigint"))).drop("place")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The documents drawn for their likeness to ``target``, with all their columns."""
    drawn = draw(importance_scores(docs, target, seed), percent).where("rank IS NOT NULL")
    drawn = drawn.select(F.struct("doc_id", "text_key").alias("drawn")).distinct()
    rows = docs.select(F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key")).alias("key"), F.struct("*").alias("row"))
    return rows.join(broadcast_if_small(drawn), F.col("key").eqNullSafe(F.col("drawn")), "left_semi").select("row.*")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document's likeness to the stored benchmark, and its rank if it is drawn."""
    target = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return draw(importance_scores(tx.documents(spark, root), target)).select("doc_id", "n_features", "weight", "score", "rank")
