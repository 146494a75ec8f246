"""Reshape a match row into one row per side.

Both sides come from one scan: each match row yields an array of a home and
an away struct that ``inline`` turns into rows, so no union re-reads the
table and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import match_outcome, result_points

# Paired per-side statistics: output name -> (home column, away column).
SIDE_STATS = {
    "possession": ("home_possession", "away_possession"),
    "shots_on_target": ("home_sot", "away_sot"),
    "shots": ("home_total_shots", "away_total_shots"),
    "saves": ("home_saves", "away_saves"),
    "yellow_cards": ("home_cards_yellow", "away_cards_yellow"),
    "red_cards": ("home_cards_red", "away_cards_red"),
    "fouls": ("home_fouls", "away_fouls"),
    "corners": ("home_corners", "away_corners"),
    "crosses": ("home_crosses", "away_crosses"),
    "interceptions": ("home_interceptions", "away_interceptions"),
    "offsides": ("home_offsides", "away_offsides"),
    "formation": ("home_formation", "away_formation"),
    "opponent_formation": ("away_formation", "home_formation"),
    "manager": ("home_manager", "away_manager"),
    "captain": ("home_captain", "away_captain"),
}


def _side(home: bool, keep: Sequence[str], stats: Sequence[str]) -> Column:
    own, other = ("home", "away") if home else ("away", "home")
    fields = [F.col(c).alias(c) for c in keep]
    fields += [
        F.lit(own).alias("venue"),
        F.col(f"{own}_team").alias("team"),
        F.col(f"{other}_team").alias("opponent"),
        F.col(f"{own}_score").cast("bigint").alias("gf"),
        F.col(f"{other}_score").cast("bigint").alias("ga"),
    ]
    for name in stats:
        h, a = SIDE_STATS[name]
        fields.append(F.col(h if home else a).alias(name))
    return F.struct(*fields)


def side_rows(matches: DataFrame, keep: Sequence[str] = (), stats: Sequence[str] = ()) -> DataFrame:
    """Two rows per match: home (team = home_team, gf = home_score) and away.

    Output columns: ``keep`` copied, then venue, team, opponent, gf, ga, the
    chosen per-side ``stats``, result (W/D/L of gf versus ga) and points.
    """
    both = F.array(_side(True, keep, stats), _side(False, keep, stats))
    return (matches.select(F.inline(both))
            .withColumn("result", match_outcome("gf", "ga"))
            .withColumn("points", result_points("result")))


def silver_side_rows(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The silver team-match reshape of every delivered row, with the ``keep`` columns copied.

    A side is kept when its own score is recorded; goals_conceded may be
    NULL, and then the result is 'D'. Shoot-outs, whose scores are both
    NULL, give no rows.
    """
    sides = matches.select(F.inline(F.array(
        F.struct(*keep, F.col("date"), F.col("round"), F.col("home_team").alias("team"),
                 F.col("away_team").alias("opponent"), F.lit("home").alias("venue"),
                 F.col("home_score").cast("bigint").alias("goals_scored"),
                 F.col("away_score").cast("bigint").alias("goals_conceded")),
        F.struct(*keep, F.col("date"), F.col("round"), F.col("away_team").alias("team"),
                 F.col("home_team").alias("opponent"), F.lit("away").alias("venue"),
                 F.col("away_score").cast("bigint").alias("goals_scored"),
                 F.col("home_score").cast("bigint").alias("goals_conceded")),
    )))
    return (sides.where(F.col("goals_scored").isNotNull())
            .withColumn("result", match_outcome("goals_scored", "goals_conceded")))
