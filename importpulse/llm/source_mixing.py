"""Mixing sources to target weights by Poisson replication.

A source's mean repetition rate is its target share of the mixture over its
present size. Each document is repeated by a Poisson number with that mean: its
hash, a fixed uniform number, is looked up in the distribution. Documents are
thus drawn independently, in one pass and the same way in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from importpulse.llm.common import read, small

SEED = 20
# Sources are weighted by the square root of their size, which lifts small ones.
TEMPERATURE = 0.5
# Largest mean drawn at once: exp(-mean) is 0 in floating point from about 745 on.
LARGEST_MEAN = 500


def uniform(*columns: str | Column) -> Column:
    """A number in [0, 1) from the hash of `columns`."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def poisson(u: Column, mean: Column) -> Column:
    """The smallest k whose cumulative Poisson probability exceeds `u`, up to a negligible tail."""
    most = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    # The state carries `u`: named inside the steps, its expression would be computed again in each.
    start = F.struct(F.lit(0).alias("k"), F.exp(-mean).alias("p"), F.exp(-mean).alias("total"), u.alias("u"))

    def onward(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        further = F.struct(k.alias("k"), p.alias("p"), (state["total"] + p).alias("total"), state["u"].alias("u"))
        return F.when(state["total"] > state["u"], state).otherwise(further)

    return F.aggregate(F.sequence(F.lit(1), most), start, onward, lambda state: state["k"])


def repetitions(mean: Column, seed: int, *columns: str | Column) -> Column:
    """A Poisson number with `mean`, fixed by the hash of `columns`.

    A large mean is split into equal parts that are drawn independently; their
    sum has the same distribution.
    """
    parts = F.ceil(mean / LARGEST_MEAN).cast("int")
    draws = F.transform(F.sequence(F.lit(1), parts), lambda part: poisson(uniform(F.lit(seed), *columns, part), mean / parts))
    return F.when(mean <= LARGEST_MEAN, poisson(uniform(F.lit(seed), *columns), mean)).otherwise(F.aggregate(draws, F.lit(0), lambda total, n: total + n))


def size_weights(docs: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """(source, weight): each source's number of documents to the power `temperature`."""
    return docs.groupBy("source").agg(F.pow(F.count("*").cast("double"), F.lit(temperature)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = SEED) -> DataFrame:
    """`docs` repeated to the shares of `weights` (source, weight), in random order.

    The mixture is about as large as `docs`. Each row gets its `copy` number,
    from 1. A null source is a source of its own; a source without a weight or
    with one that isn't positive is left out.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    goals = sizes.join(weights.where("weight > 0").select(F.col("source").alias("goal"), "weight"), F.col("source").eqNullSafe(F.col("goal")))
    total = goals.agg(F.sum("weight").alias("weights"), F.sum("n").alias("rows")).first()
    rate = F.col("weight") / F.lit(total.weights or 1.0) * F.lit(total.rows or 0) / F.col("n")
    rates = small(goals.select("goal", rate.alias("rate")), 100_000)
    times = repetitions(F.col("rate"), seed, "row.doc_id", F.coalesce(F.length("row.text"), F.lit(0)))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))  # so that no column clashes
    repeated = (
        rows.join(rates, F.col("row.source").eqNullSafe(F.col("goal")))
        .select("row", times.alias("times"))
        .where("times > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy"))
    )
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return repeated.repartition(partitions, "place").sortWithinPartitions("place").select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "copy"), "copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in `folder`, mixed by the square roots of their sources' sizes."""
    docs = read(spark, folder, "documents")
    return mix_sources(docs, size_weights(docs))
