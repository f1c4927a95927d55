"""Word splitting shared by the corpus operators, as Column expressions and for use inside tasks.

Two kinds of words are used. *Alphanumeric* words are runs of digits, letters
a-z and any character beyond ASCII, after A-Z is lower-cased; *spaced* words are
runs of anything but ASCII white space. Only A-Z is ever lower-cased, so results
do not depend on a locale.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What separates alphanumeric words, before and after lower-casing.
NOT_ALNUM = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ALNUM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Byte table: A-Z to a-z, other ASCII but a-z and 0-9 to a space.
ALNUM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# Distinct words a task remembers hashes of before it starts afresh.
REMEMBERED_WORDS = 200_000


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def alnum_words(text: Column) -> Column:
    """Array of alphanumeric words as they stand in ``text``; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_ALNUM), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often a lambda inside ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running_starts(lengths: Column, block: int = 500) -> Column:
    """Sum of all lengths before each one, for an array of integers.

    An array that grows by one is copied each time, so sums are taken within blocks, and over the blocks.
    """

    def sums(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def over(values: Column) -> Column:
        firsts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(block))).otherwise(F.array().cast("array<int>"))
        blocks = F.transform(firsts, lambda i: F.slice(values, i, block))
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, n: total + n))
        starts = F.slice(sums(totals, F.lit(0)), F.lit(1), F.size(totals))
        return F.flatten(F.zip_with(blocks, starts, lambda b, start: F.slice(sums(b, start), F.lit(1), F.size(b))))

    return let(lengths, over)


def spaced_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Spaced words as UTF-8 bytes; ``bytes`` methods know ASCII white space and A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def alnum_words_of(text: str | None) -> list[bytes]:
    """Lower-cased alphanumeric words as UTF-8 bytes."""
    return (text or "").encode("utf-8", "surrogatepass").translate(ALNUM_BYTES).split()


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so what a task makes of a batch stays small, too."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def hashes_of(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, for texts whose words are too varied to remember."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class WordHashes(dict):
    """64-bit hashes of words, remembered within a task because words repeat."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@functools.lru_cache(maxsize=64)
def odd_numbers(count: int, seed: int) -> np.ndarray:
    """Fixed random odd 64-bit factors."""
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def window_hashes(words: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """64-bit hash of every run of ``width`` consecutive word hashes; empty when there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(odd_numbers(width, seed)):
        total += words[i : i + n] * factor
    return mix(total)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection), so that any bits of the result serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
