"""Phrases whose words belong together, mined per language from a prefix-free parse.

Texts are parsed into chunks that begin at words chosen by content: wherever the hash of
``OVERLAP`` tokens is a multiple of ``CHUNK_TOKENS``. A chunk reaches ``OVERLAP`` tokens into the next, so
every phrase of up to ``OVERLAP + 1`` words lies whole in the chunk in which it begins, and counts there
alone. Equal passages give equal chunks. The distinct ones form a dictionary with their frequencies,
and phrases are counted once per distinct chunk, times its frequency.

Three passes over the dictionary find the frequent phrases. The first two count words and pairs, then
longer phrases made of frequent pairs, by hash. Hashes that are frequent enough set bits in a filter
of ``FILTER_BITS`` bits, which is all that is sent to tasks. The last pass counts the phrases that pass the filter as texts.
Hashes that coincide only let more phrases through, so counts are exact and none is lost. A corpus with
some hundred million frequent phrases or more is counted faster with more bits.

A phrase is cut in two where its parts' own frequencies explain it best: it scores twice its frequency over
the sum of theirs, in millionths. Phrases that mostly occur inside a longer frequent one are dropped.

Null and empty texts have no words. A null language is ``und``. Repeated rows count each. An empty table
gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.llm import text as tx
from clinlake.session import ensure_checkpoint_dir

LONGEST = 4
OVERLAP = LONGEST - 1
CHUNK_TOKENS = 32
LEAST_COUNT = 30
# A phrase is dropped when a longer one has at least this share of its occurrences.
INSIDE_PERCENT = 80
PHRASES = 2000
FILTER_BITS = 1 << 26
# Low bits of a hash that phrases are counted by, before they are counted as texts.
HASH_BITS = 40
# Text, in bytes, whose tokens a task holds at once.
BLOCK_BYTES = 12_000_000

# Pieces of text end at these characters; all are read as the first.
STOPS = b".,;:!?\n\x0b\x0c\r"
STOP = STOPS[:1]
TOKEN_BYTES = bytes(STOP[0] if b in STOPS else b + 32 if 65 <= b <= 90 else b for b in range(256))


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """(lang, chunk, own, words, n): distinct chunks of all texts and how often each occurs.

    ``chunk`` holds tokens joined by spaces, the first ``own`` of which, ``words`` of them words, are its own.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = tx.WordHashes()
        for batch in tx.small_batches(batches):
            langs, chunks, own, words = [], [], [], []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(TOKEN_BYTES)
                tokens = data.replace(STOP, b" " + STOP + b" ").split()
                hashed = hashes.of(tokens)
                starts = np.flatnonzero(tx.window_hashes(hashed, OVERLAP) % np.uint64(CHUNK_TOKENS) == 0)
                starts = [0, *starts[starts > 0].tolist(), len(tokens)]
                before = np.concatenate([[0], np.cumsum(hashed != np.uint64(hashes[STOP]))])
                for start, end in zip(starts, starts[1:]):
                    if before[end] > before[start]:
                        langs.append(lang)
                        chunks.append(b" ".join(tokens[start : end + OVERLAP]))
                        own.append(end - start)
                        words.append(before[end] - before[start])
            columns = [pa.array(langs, pa.string()), pa.array(chunks, pa.binary()), pa.array(own, pa.int64()), pa.array(words, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "chunk", "own", "words"])

    parsed = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(parse, "lang string, chunk binary, own bigint, words bigint")
    return parsed.groupBy("lang", "chunk", "own", "words").agg(F.count(F.lit(1)).alias("n"))


def _binary(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """The stretches of ``data`` between neighbouring ``offsets``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


class _Tokens:
    """The tokens of some chunks in one text, a stop after each chunk."""

    def __init__(self, rows: pa.Table, hashes: tx.WordHashes):
        chunks = rows["chunk"].to_pylist()
        text = (b" " + STOP + b" ").join(chunks) + b" "
        self.text = np.frombuffer(text, np.uint8)
        self.ends = np.flatnonzero(self.text == ord(" "))
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        sizes = np.array([chunk.count(b" ") + 2 for chunk in chunks])
        sizes[-1] -= 1
        self.row = np.repeat(np.arange(len(chunks)), sizes)
        place = np.arange(len(self.ends)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # Distinct tokens are hashed once; each is read with the space after it.
        tokens = _binary(np.append(self.starts, len(text)), text).dictionary_encode()
        self.hashed = hashes.of([token[:-1] for token in tokens.dictionary.to_pylist()])[tokens.indices.to_numpy()]
        self.word = self.hashed != np.uint64(hashes[STOP])
        self.own = place < rows["own"].to_numpy()[self.row]
        self.langs = rows["lang"].combine_chunks()
        langs = self.langs.to_pylist()
        known = {lang: xxhash.xxh3_64_intdigest(lang) for lang in set(langs)}
        self.lang = np.array([known[lang] for lang in langs], np.uint64)
        self.count = rows["n"].to_numpy()

    def phrases(self, length: int, own: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """(places, hashes) of the phrases of ``length`` words; without ``own`` also of those that count in the next chunk."""
        whole = (self.own if own else self.word)[: max(len(self.ends) - length + 1, 0)].copy()
        for i in range(length):
            whole &= self.word[i : i + len(whole)]
        at = np.flatnonzero(whole)
        language = self.lang[self.row[at]] * np.uint64(2 * length + 1)
        return at, tx.mix(tx.window_hashes(self.hashed, length)[at] + language) if len(at) else np.empty(0, np.uint64)

    def texts(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` tokens that begin at the places ``at``."""
        starts = self.starts[at]
        sizes = self.ends[at + length - 1] - starts
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return _binary(offsets, self.text[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)])


def _token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tokens]:
    hashes, held, size = tx.WordHashes(), [], 0
    for batch in tx.small_batches(batches):
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield _Tokens(pa.Table.from_batches(held), hashes)
            held, size = [], 0
    if any(batch.num_rows for batch in held):
        yield _Tokens(pa.Table.from_batches(held), hashes)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys, their summed counts, a place of each in ``keys``)."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[len(keys) > 0], ordered[1:] != ordered[:-1]]))
    return ordered[first], np.add.reduceat(counts[order], first) if len(first) else counts, order[first]


def _summed_hashes(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct keys, their summed counts) for keys of ``HASH_BITS`` bits."""
    if counts.max(initial=0) >> (64 - HASH_BITS):
        return _summed(keys, counts)[:2]
    # A count fits beside its key in one number, and plain numbers sort fastest.
    ordered = np.sort(keys << np.uint64(64 - HASH_BITS) | counts.astype(np.uint64))
    keys, counts = ordered >> np.uint64(64 - HASH_BITS), (ordered & np.uint64(2 ** (64 - HASH_BITS) - 1)).view(np.int64)
    first = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class _Filter:
    """Bits set by hashes. It passes every hash that was added, and few others while most bits are unset."""

    def __init__(self, bits: int):
        self.mask, self.held = bits - 1, np.zeros(bits // 64, np.int64)

    def add(self, keys: DataFrame) -> None:
        at = F.shiftright(F.col("key").bitwiseAND(F.lit(self.mask)), 6).alias("at")
        bits = keys.groupBy(at).agg(F.bit_or(F.expr("shiftleft(1L, CAST(key & 63 AS INT))")).alias("held")).toArrow()
        self.held[bits["at"].to_numpy()] |= bits["held"].to_numpy()

    def passing(self, keys: np.ndarray) -> np.ndarray:
        held = self.held.view(np.uint64)[(keys & np.uint64(self.mask)) >> np.uint64(6)]
        return held >> (keys & np.uint64(63)) & np.uint64(1) == 1


def _frequent_hashes(chunks: DataFrame, lengths: range, pairs: _Filter | None, least_count: int) -> DataFrame:
    """(key): hashes of phrases that occur ``least_count`` times or more; with ``pairs``, of those made of passing pairs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _token_blocks(batches):
            keys, counts = [], []
            paired = np.ones(len(block.ends), bool)
            if pairs:
                at, found = block.phrases(2, own=False)
                paired[:] = False
                paired[at[pairs.passing(found)]] = True
            for length in lengths:
                at, found = block.phrases(length)
                whole = np.all([paired[at + i] for i in range(length - 1)], axis=0) if length > 1 else slice(None)
                keys.append(found[whole])
                counts.append(block.count[block.row[at[whole]]])
            found, total = _summed_hashes(np.concatenate(keys) & np.uint64(2**HASH_BITS - 1), np.concatenate(counts))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(total)], names=["key", "n"])

    rows = chunks.mapInArrow(counted, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    return rows.where(F.col("n") >= least_count).select("key")


def frequent_phrases(chunks: DataFrame, least_count: int = LEAST_COUNT, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(lang, phrase, length, n): words and phrases of up to ``LONGEST`` words that occur ``least_count`` times or more."""
    frequent = _Filter(filter_bits)
    frequent.add(_frequent_hashes(chunks, range(1, 3), None, least_count))
    frequent.add(_frequent_hashes(chunks, range(3, LONGEST + 1), frequent, least_count))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _token_blocks(batches):
            for length in range(1, LONGEST + 1):
                at, found = block.phrases(length)
                passing = frequent.passing(found)
                at, found = at[passing], found[passing]
                _, total, place = _summed(found, block.count[block.row[at]])
                first = at[place]
                langs = block.langs.take(pa.array(block.row[first]))
                columns = [langs, block.texts(first, length), pa.array(np.full(len(first), length)), pa.array(total)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "length", "n"])

    rows = chunks.mapInArrow(counted, "lang string, phrase binary, length bigint, n bigint")
    rows = rows.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    return rows.withColumn("phrase", F.col("phrase").cast("string"))


def scored_phrases(frequent: DataFrame) -> DataFrame:
    """(lang, phrase, length, a, l, r, score) of frequent phrases at their lowest-scoring cut, but for those mostly inside a longer one."""
    phrases = frequent.where("length > 1").withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.select("lang", "phrase", "a", "length", "words", F.explode(F.sequence(F.lit(1), (F.col("length") - 1).cast("int"))).alias("k"))
    cuts = cuts.select("lang", "phrase", "length", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("length").cast("int")).alias("rest"))
    counts = lambda text, n: frequent.select("lang", F.col("phrase").alias(text), F.col("n").alias(n))
    cuts = cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"])
    # Integral division of decimals is exact where products pass 64 bits.
    score = F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 div (CAST(l AS DECIMAL(20,0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "length", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(n).alias("n")) for n in range(2, LONGEST) for i in range(1, LONGEST - n + 2)])
    inner = phrases.where("length > 2").select("lang", "length", "a", "words", F.explode(spans).alias("span"))
    inner = inner.where("span.n < length AND span.i + span.n <= length + 1").select("lang", part(F.col("span.i"), F.col("span.n")).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(inner, ["lang", "phrase"], "left")
    mostly = F.expr(f"CAST(longer AS DECIMAL(20,0)) * 100 >= CAST(a AS DECIMAL(20,0)) * {INSIDE_PERCENT}")
    return kept.where(~F.coalesce(mostly, F.lit(False))).select("lang", "phrase", "length", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, phrases: int = PHRASES, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best ``phrases`` phrases of each language.

    ``a``, ``l`` and ``r`` count the phrase and its two parts, ``n`` all words of the language.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chunks = chunk_dictionary(docs).checkpoint()
    words = chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("n")).alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    scored = scored_phrases(frequent_phrases(chunks, least_count, filter_bits).checkpoint())
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= phrases)
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that belong together most in each language of the stored documents."""
    return collocations(tx.documents(spark, root))
