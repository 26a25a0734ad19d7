"""Mix sources to target weights by Poisson replication.

Every source gets a mean repetition rate, target share over own share. Each
document is repeated as often as a Poisson variable with that mean says, which
is found by inverting the distribution at a number hashed from the document's
id. The draw needs no state and no order, so a lost task repeats it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Means above this are drawn as a sum of equal parts, so that a distribution
# table stays short whatever the mean.
LARGEST_MEAN = 8.0
TABLE_LENGTH = 48
# A table of source rates is broadcast up to this many rows (about 40 MB).
BROADCAST_ROWS = 100_000
SALTS = 32


def uniform(seed: int, *key: Column | str) -> Column:
    """A number from [0, 1) that depends on the seed and key only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) * F.lit(2.0**-53)


def repetition_rates(docs: DataFrame, weights: DataFrame | None, source: str = "source", flatten: float = 0.5) -> DataFrame:
    """The mean repetition rate of each source, by number of documents.

    ``weights`` has ``source`` and ``weight``; shares are weights over their sum
    among the sources present. Sources that it lacks, or with a weight that is
    null or not above zero, get rate 0. Without ``weights``, a source's weight
    is its size to the power ``flatten``. A null source is a source of its own.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("docs"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("docs", F.lit(flatten)))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
        sizes = sizes.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    sizes = sizes.checkpoint()
    docs_in_all, weight_of_all = sizes.agg(F.sum("docs"), F.sum("weight")).first()
    if not weight_of_all:
        return sizes.select("source", F.lit(0.0).alias("rate"))
    return sizes.select("source", (F.col("weight") / weight_of_all * docs_in_all / F.col("docs")).alias("rate"))


def poisson_table(mean: Column) -> Column:
    """The distribution function of a Poisson variable at 0, 1, 2, ..."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def extend(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TABLE_LENGTH)), start, extend, lambda state: state["sums"])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    copy: str = "copy",
) -> DataFrame:
    """Repeat documents so that sources reach their weights, in shuffled order.

    Adds ``copy``, from 1 (a column of that name is replaced). The expected
    number of rows is that of ``docs``. Texts may be null or empty; rows that
    repeat an id are repeated alike. Rows go to a partition, and to a place in
    it, by hash, so written files are a global shuffle of the mixture.
    """
    rates = repetition_rates(docs, weights, source).checkpoint()
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    rates = rates.select(
        F.col("source").alias("__source"), parts.alias("__parts"), poisson_table(F.col("rate") / parts).alias("__table")
    )
    if rates.count() <= BROADCAST_ROWS:
        rated = docs.join(F.broadcast(rates), F.col(source).eqNullSafe(F.col("__source")))
    else:
        salted = rates.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        dealt = docs.withColumn("__own", F.pmod(F.xxhash64(doc_id), F.lit(SALTS)).cast("int"))
        same = F.col(source).eqNullSafe(F.col("__source")) & (F.col("__own") == F.col("__salt"))
        rated = dealt.join(salted, same).drop("__own", "__salt")
    draws = F.transform(
        F.sequence(F.lit(1), F.col("__parts")),
        lambda part: F.size(F.filter("__table", lambda p: p <= uniform(seed, doc_id, part))),
    )
    times = F.aggregate(draws, F.lit(0), lambda a, b: a + b)
    copies = rated.withColumn("__times", times).where("__times > 0")
    copies = copies.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("__times"))))
    placed = copies.withColumn("__place", F.xxhash64(F.lit(seed + 1), doc_id, copy))
    return (
        placed.drop("__source", "__parts", "__table", "__times")
        .repartition("__place")
        .sortWithinPartitions("__place")
        .drop("__place")
    )
