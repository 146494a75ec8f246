"""Points-table aggregation shared by every standings job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STANDINGS_COLUMNS = ("matches_played", "wins", "draws", "losses", "points",
                     "goals_scored", "goals_conceded", "goal_difference")


def points_table(sides: DataFrame, keys: Sequence[str], scored: str = "gf", conceded: str = "ga",
                 result: str = "result", win: int = 3, draw: int = 1) -> DataFrame:
    """Aggregate side rows into a points table per ``keys``.

    Counts come from ``count_if`` (0 when none); goal sums skip NULLs and are
    NULL when every value is; the difference is one sum minus the other. The
    hash aggregate combines partial counts map-side, so a team present in a
    large share of the rows costs no more than any other.
    """
    r = F.col(result)
    agg = (sides.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("matches_played"),
                F.count_if(r == "W").alias("wins"),
                F.count_if(r == "D").alias("draws"),
                F.count_if(r == "L").alias("losses"),
                F.sum(scored).cast("bigint").alias("goals_scored"),
                F.sum(conceded).cast("bigint").alias("goals_conceded")))
    return agg.select(
        *keys, "matches_played", "wins", "draws", "losses",
        (F.col("wins") * win + F.col("draws") * draw).cast("bigint").alias("points"),
        "goals_scored", "goals_conceded",
        (F.col("goals_scored") - F.col("goals_conceded")).alias("goal_difference"))
