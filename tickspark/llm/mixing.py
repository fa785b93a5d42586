"""Mix the sources of a corpus to target weights by repeating documents at random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sources whose repetition rates may be broadcast (about 1 MB); with more, the rates are joined by a shuffle.
BROADCAST_SOURCES = 10_000
#: Rates above this are drawn as a sum of several smaller ones, whose probabilities don't underflow.
LARGEST_RATE = 64.0


def _cumulative(rate: Column) -> Column:
    """P(N <= 0), P(N <= 1), ... of a Poisson count, as far as doubles tell them from 1."""
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))
    longest = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    return F.aggregate(F.sequence(F.lit(1), longest), start, lambda held, k: F.struct(
        (held.p * rate / k).alias("p"),
        F.concat(held.sums, F.array(F.element_at(held.sums, -1) + held.p * rate / k)).alias("sums")),
        lambda held: held.sums)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5) -> DataFrame:
    """Mean number of copies per document for each source: source, rate.

    A source's size is the number of characters of its texts. Sources get
    shares in proportion to ``weights`` or, without weights, to their size to
    the power ``smoothing``: 1 keeps the mixture, 0 evens it out. A source that
    ``weights`` leaves out gets no share. The rates keep the corpus size.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(smoothing))
    else:
        weight = F.coalesce(*[F.when(F.col("source") == name, F.lit(float(share))) for name, share in weights.items()],
                            F.lit(0.0))
    sizes = sizes.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0))
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    return sizes.crossJoin(F.broadcast(total)).select("source", F.when(
        F.col("weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")
    ).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5,
                seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, in random order.

    Each document (doc_id, text, source) is copied a Poisson number of times
    whose mean is its source's repetition rate. The number inverts the Poisson
    distribution at a hash of seed, id and text, so a repeated run draws the
    same copies. All columns are kept; ``copy`` (from 1) is added, replacing a
    column of that name. A null source is a source of its own; sources without
    any text are left out; repeated rows draw the same number, and an empty
    table stays empty.
    """
    rates = repetition_rates(docs, weights, smoothing)
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_RATE)).cast("int")
    rates = rates.where("rate > 0").select(F.col("source").alias("rated_source"), parts.alias("parts"),
                                           _cumulative(F.col("rate") / parts).alias("cumulative")).cache()
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # 53 random bits give a number from 0 up to, but not including, 1.
    uniform = lambda part: F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text", part), 11) / F.lit(2.0 ** 53)
    copies = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda total, part: total + F.size(
        F.filter("cumulative", lambda below: below <= uniform(part))))
    # The whole row travels as one column, so its column names clash with none of these.
    rows = docs.select(F.struct(*[name for name in docs.columns if name != "copy"]).alias("row"), "doc_id", "text", "source")
    drawn = (rows.join(rates, F.col("source").eqNullSafe(F.col("rated_source")))
             .withColumn("copies", copies).where("copies > 0")
             .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (drawn.withColumn("place", F.rand(seed)).repartition(partitions, "place")
            .sortWithinPartitions("place").select("row.*", "copy"))
