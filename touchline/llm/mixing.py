"""Mixing sources to target weights by Poisson replication.

Every document is repeated a random number of times. The number follows a
Poisson distribution whose mean is the rate at which its source has to be
repeated to reach its target share. It comes from a hash of the document's id,
so a rerun, or a run over other partitions, gives the same mix. Copies are then
shuffled globally by another hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import documents, staged

SEED = 20
# Shares follow size ** EXPONENT when no weights are given: 1 keeps the present shares, 0 makes all equal.
EXPONENT = 0.5
# A larger mean is drawn as a sum of equal parts, so that exp(-mean) stays exact and tables short.
MAX_MEAN = 16.0
# The chance of more than this many copies at MAX_MEAN is below 2 ** -53, the step of a uniform draw.
MAX_DRAW = 64


def _uniform(*key: Column) -> Column:
    """A number in [0, 1) from a hash of the key."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") * F.lit(2.0 ** -53)


def source_rates(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """(source, rate, parts, steps): how often each source is repeated on average, with its Poisson table.

    weights has (source, weight); sources it leaves out, or gives no positive
    weight, get rate 0. The size of a source is the UTF-8 bytes of its texts,
    and the mix is expected to be as large as docs. steps holds P(draw <= k)
    for k = 0, 1, ..., for a mean of rate / parts.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("size", F.lit(EXPONENT)))
    else:
        given = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
        wanted = sizes.join(given, sizes["source"].eqNullSafe(given["of"]), "left").select(
            "source", "size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    total = wanted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rates = wanted.join(total).select("source", F.coalesce(
        F.try_divide(F.col("weight") * F.col("all_size"), F.col("all_weight") * F.col("size")), F.lit(0.0)).alias("rate"))
    rates = rates.withColumn("parts", F.greatest(F.ceil(F.col("rate") / MAX_MEAN), F.lit(1)).cast("int"))
    mean = F.col("rate") / F.col("parts")
    chances = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_DRAW)), F.array(F.exp(-mean)),
        lambda so_far, k: F.concat(so_far, F.array(F.element_at(so_far, -1) * mean / k)))
    sums = F.aggregate(F.col("chances"), F.array().cast("array<double>"), lambda so_far, chance: F.concat(
        so_far, F.array(F.coalesce(F.try_element_at(so_far, F.lit(-1)), F.lit(0.0)) + chance)))
    return rates.withColumn("chances", chances).select("source", "rate", "parts", sums.alias("steps"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """The columns of docs with mix_copy (1, 2, ...) and mix_order, in shuffled order.

    Rows are dealt over partitions by a hash and sorted by mix_order within
    them, which is a global shuffle. Rows with the same doc_id are repeated
    equally often; a row without doc_id is drawn by its text. A NULL source is
    a source of its own. Columns of docs named mix_copy or mix_order are
    replaced. An empty table gives an empty mix.
    """
    rates = staged(spark, source_rates(docs, weights), "source_rates").select(
        F.col("source").alias("_mix_source"), F.struct("parts", "steps").alias("_mix_table"))
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.coalesce("text", F.lit(""))))
    table = F.col("_mix_table")
    draws = F.transform(F.sequence(F.lit(1), table["parts"]), lambda part: F.size(
        F.filter(table["steps"], lambda step: step <= _uniform(F.col("_mix_key"), part, F.lit(seed)))))
    copies = F.aggregate(draws, F.lit(0), lambda total, drawn: total + drawn)
    order = F.xxhash64(F.xxhash64("_mix_key"), F.col("mix_copy"), F.lit(seed + 1))
    known = [c for c in docs.columns if c not in ("mix_copy", "mix_order")]
    return (docs.select(*known).join(rates, F.col("source").eqNullSafe(F.col("_mix_source")))
            .withColumn("_mix_key", F.xxhash64(key)).withColumn("_mix_count", copies).where("_mix_count > 0")
            .select(*known, "_mix_key", F.explode(F.sequence(F.lit(1), F.col("_mix_count"))).alias("mix_copy"))
            .withColumn("mix_order", order).drop("_mix_key")
            .repartition("mix_order").sortWithinPartitions("mix_order"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    return mix_sources(spark, documents(spark, base))
