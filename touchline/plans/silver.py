"""Silver layer: the team-match table and the player table.

Both are row-wise reshapes of bronze with no shuffle: a narrow scan, a
projection and a filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.sides import silver_side_rows

TEAM_MATCH_COLUMNS = ("date", "round", "team", "opponent", "venue", "goals_scored", "goals_conceded", "result")

# The eighteen known player columns; the counts become bigint.
PLAYER_TEXT_COLUMNS = ("player", "team", "team_country", "position", "age", "club")
PLAYER_COUNT_COLUMNS = ("games", "minutes", "goals", "assists", "goals_assists", "cards_yellow",
                        "cards_red", "shots", "shots_on_target", "fouls", "fouled", "offsides")
PLAYER_COLUMNS = PLAYER_TEXT_COLUMNS + PLAYER_COUNT_COLUMNS


def silver_team_matches(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per side of every delivered match row whose own score is known.

    Every delivered row counts (repeats and versions included), as the
    bronze table is treated as one snapshot. Output is a bag. ``keep`` names
    columns to copy in front.
    """
    return silver_side_rows(matches.select(*keep, "date", "round", "home_team", "away_team",
                                           "home_score", "away_score"), keep).select(*keep, *TEAM_MATCH_COLUMNS)


def silver_players(players: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Player rows whose goals are recorded, with the eighteen known columns.

    Goalkeepers and other NULLs stay; ``goals_assists`` is copied, never
    recomputed. ``keep`` names columns to copy in front.
    """
    return (players.where(F.col("goals").isNotNull())
            .select(*keep, *[F.col(c) for c in PLAYER_TEXT_COLUMNS],
                    *[F.col(c).cast("bigint").alias(c) for c in PLAYER_COUNT_COLUMNS]))


SILVER_PLAYERS_SQL = """
SELECT player, team, team_country, position, age, club,
       CAST(games AS BIGINT) AS games, CAST(minutes AS BIGINT) AS minutes, CAST(goals AS BIGINT) AS goals,
       CAST(assists AS BIGINT) AS assists, CAST(goals_assists AS BIGINT) AS goals_assists,
       CAST(cards_yellow AS BIGINT) AS cards_yellow, CAST(cards_red AS BIGINT) AS cards_red,
       CAST(shots AS BIGINT) AS shots, CAST(shots_on_target AS BIGINT) AS shots_on_target,
       CAST(fouls AS BIGINT) AS fouls, CAST(fouled AS BIGINT) AS fouled, CAST(offsides AS BIGINT) AS offsides
FROM raw_players WHERE goals IS NOT NULL
"""
