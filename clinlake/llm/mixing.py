"""Mixing sources to target weights by Poisson replication.

Every source gets a mean repetition rate that brings it to its target share of
the mix. A document's number of copies is a Poisson draw with that mean, found
by inverting the distribution at a uniform number hashed from the document and a
seed. So copies can be drawn anywhere in parallel, and a repeated task draws the
same ones. The copies are then shuffled globally by another hash.

Only built-in expressions are used, and a document is moved once, by the final
shuffle, which spreads every source evenly.

A null source is a source of its own. Documents with equal id and text draw
equal numbers. Null ids and texts are drawn like others. A source without a
target weight, or with weight 0, is not in the mix. An empty table gives an
empty mix. All columns are kept; one named ``copy`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import text as tx
from clinlake.operators.joins import broadcast_if_small

SEED = 20
# Exponent on a source's share: 1 keeps natural shares, 0 makes all sources equal.
TEMPERATURE = 0.5
# Larger rates are drawn as sums of several Poisson numbers, each with at most this mean.
LARGEST_MEAN = 100.0


def temperature_weights(docs: DataFrame, exponent: float = TEMPERATURE) -> DataFrame:
    """(source, weight): every source's document count to the power ``exponent``."""
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, total: int | None = None) -> DataFrame:
    """(source, rate): mean copies per document, so that shares follow ``weights``.

    The mix holds ``total`` documents on average, by default as many as ``docs``.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    wanted = weights.select(F.col("source").alias("weighed"), "weight").where("weight > 0")
    known = counts.join(wanted, counts["source"].eqNullSafe(F.col("weighed"))).select("source", "n", "weight")
    weight = known.agg(F.sum("weight")).first()[0] or 1.0
    size = counts.agg(F.sum("n")).first()[0] if total is None else total
    return known.select("source", (F.col("weight") / F.lit(weight) * F.lit(size) / F.col("n")).alias("rate"))


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) with 53 random bits."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0**-53)


def _distribution(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson number, up to where the rest is below 2^-53."""
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("below"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["below"], F.array(F.element_at(state["below"], -1) + p)).alias("below"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["below"])


def poisson_mix(docs: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` replicated at the rate of their source and shuffled; ``copy`` numbers a document's copies from 1."""
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    tables = rates.select(F.col("source").alias("rated"), draws.alias("draws"), _distribution(F.col("rate") / draws).alias("below"))
    # The input row travels as one column, so that its columns may have any names.
    rows = docs.select(F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"), "source", F.struct(*[docs[c] for c in docs.columns if c != "copy"]).alias("row"))
    drawn = rows.join(broadcast_if_small(tables), F.col("source").eqNullSafe(F.col("rated")))
    one = lambda draw: F.size(F.filter("below", lambda p: p <= _uniform(F.col("key"), draw)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda total, draw: total + one(draw))
    return (
        drawn.select("key", "row", copies.alias("copies"))
        .where("copies > 0")
        .select("key", "row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64("key", "copy", F.lit(seed + 1)))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("row.*", "copy")
    )


def temperature_mix(docs: DataFrame, exponent: float = TEMPERATURE, seed: int = SEED) -> DataFrame:
    """One epoch's worth of documents, with small sources raised and large ones lowered."""
    return poisson_mix(docs, repetition_rates(docs, temperature_weights(docs, exponent)), seed)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents mixed to tempered source shares, in shuffled order."""
    return temperature_mix(tx.documents(spark, root))
