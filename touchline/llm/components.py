"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import staged


def _smallest(links: DataFrame) -> DataFrame:
    """For each upper node, the smallest node it is linked to."""
    return links.groupBy("upper").agg(F.min("lower").alias("least"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b); root is the smallest node of its component.

    Alternates two steps until the links are stars around the roots. First each
    node hands its larger neighbours to its smallest one, then each hands over
    its smaller neighbours. The number of rounds grows with the logarithm of the
    longest path. Each round is written to the shared work folder.
    """
    stars = staged(spark, links.where("a != b").select(
        F.greatest("a", "b").alias("upper"), F.least("a", "b").alias("lower")).distinct(), "links")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("upper", "lower"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("upper").alias("node"), F.col("lower").alias("root")).unionByName(
                stars.select(F.col("lower").alias("node"), F.col("lower").alias("root")).distinct())
        seen = state
        both = stars.select("upper", "lower").union(stars.select("lower", "upper"))
        larger = (both.join(_smallest(both), "upper").where("lower > upper")
                  .select(F.col("lower").alias("upper"), F.least("least", "upper").alias("lower")))
        # A node that is the smallest of its neighbourhood keeps its links to the larger ones.
        larger = larger.distinct()
        least = _smallest(larger)
        smaller = (larger.join(least, "upper").where("lower != least").select(F.col("lower").alias("upper"),
                                                                             F.col("least").alias("lower"))
                   .union(least.select("upper", "least")).distinct())
        stars = staged(spark, smaller, "links")
