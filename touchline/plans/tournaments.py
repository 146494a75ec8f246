"""How a competition went: its groups, their tables, and how far each team came.

The match file doesn't name the groups. They are found from who played whom.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import parse_score
from touchline.operators.sides import side_rows
from touchline.operators.standings import STANDINGS_COLUMNS, points_table
from touchline.operators.versions import latest_versions, played
from touchline.session import fresh_work_dir

GROUP_STAGE = "Group stage"
ROUNDS = (GROUP_STAGE, "Round of 32", "Round of 16", "Quarter-finals", "Semi-finals", "Third-place match", "Final")
# The winner's place in the rounds that decide one; the loser comes next.
DECIDED_PLACES = {"Final": 1, "Third-place match": 3}


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """The rows written as Parquet, which takes far less room than a checkpoint of rows."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def linked_teams(meetings: DataFrame) -> DataFrame:
    """(competition, team, group_team): the first name among all teams that a team is linked to by matches.

    Every step hands each team the first name known to its opponents, until
    nothing changes. Groups in which most teams meet take two or three steps.
    """
    work = fresh_work_dir(meetings.sparkSession, "groups")
    links = _stored(meetings.select("competition", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"))))).distinct(), f"{work}/links")
    groups = _stored(links.groupBy("competition", "team").agg(F.least("team", F.min("opponent")).alias("group_team")), f"{work}/start")
    for n in count():
        known = groups.select("competition", F.col("team").alias("opponent"), F.col("group_team").alias("theirs"))
        told = links.join(known, ["competition", "opponent"]).groupBy("competition", "team").agg(F.min("theirs").alias("theirs"))
        step = _stored(groups.join(told, ["competition", "team"]).select(
            "competition", "team", F.least("group_team", "theirs").alias("group_team"),
            (F.col("theirs") < F.col("group_team")).alias("changed")), f"{work}/step_{n:04d}")
        if step.where("changed").isEmpty():
            return groups
        groups = step.drop("changed")


def group_tables(matches: DataFrame) -> DataFrame:
    """The ranked points table of every group; teams without a played match have zeros.

    The group matches are stored once, as both the groups and the tables come from them.
    """
    columns = ("competition", "home_team", "away_team", "home_score", "away_score")
    meetings = _stored(latest_versions(matches, ("round", *columns))
                       .where((F.col("round") == GROUP_STAGE) & (F.col("home_team") != F.col("away_team"))).select(*columns),
                       f"{fresh_work_dir(matches.sparkSession, 'group_matches')}/meetings")
    table = points_table(side_rows(played(meetings), keep=["competition"]), ["competition", "team"])
    rows = (linked_teams(meetings).join(table, ["competition", "team"], "left")
            .select("competition", "team", "group_team",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in STANDINGS_COLUMNS]))
    rank = Window.partitionBy("competition", "group_team").orderBy(F.desc("points"), F.desc("goal_difference"), "team")
    return rows.select("competition", "team", "group_team", F.row_number().over(rank).alias("position"), *STANDINGS_COLUMNS)


def tournament_places(matches: DataFrame) -> DataFrame:
    """Each team's last round in each competition, and places one to four where a match decided them.

    A match without goals in its score columns is decided by the penalties in
    its score text. A level or unplayed match decides no place.
    """
    latest = latest_versions(matches, ("competition", "round", "home_team", "away_team", "home_score", "away_score", "score"))
    text = parse_score("score")
    home, away = F.col("home_score"), F.col("away_score")
    lead = (F.when(home.isNotNull() & away.isNotNull(), home - away)
            .when(home.isNull() & away.isNull() & text["shootout"], text["home_pens"] - text["away_pens"]))

    def side(team: str, ahead: Column) -> Column:
        best = F.coalesce(*[F.when(F.col("round") == name, place) for name, place in DECIDED_PLACES.items()])
        place = F.when(ahead > 0, best).when(ahead < 0, best + 1)
        return F.struct(F.col(team).alias("team"), F.col("reached"), place.alias("place"))

    reached = F.array_position(F.array(*[F.lit(r) for r in ROUNDS]), F.col("round"))
    sides = (latest.withColumn("reached", F.nullif(reached, F.lit(0))).withColumn("lead", lead)
             .select("competition", F.inline(F.array(side("home_team", F.col("lead")), side("away_team", -F.col("lead")))))
             .where(F.col("team").isNotNull()))
    return (sides.groupBy("competition", "team").agg(F.max("reached").alias("reached"), F.min("place").alias("place"))
            .select("competition", "team",
                    F.get(F.array(*[F.lit(r) for r in ROUNDS]), F.col("reached").cast("int") - 1).alias("furthest_round"),
                    F.col("place").cast("int").alias("place")))


# ------------------------------------------------- reference SQL (DuckDB)

_LATEST = """
WITH RECURSIVE l AS (
  SELECT match_id, any_value(competition) AS competition, any_value(round) AS round, any_value(home_team) AS home_team,
         any_value(away_team) AS away_team, any_value(home_score) AS hs, any_value(away_score) AS aws,
         trim(any_value(score)) AS score
  FROM (SELECT * FROM raw_matches QUALIFY rank() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1)
  GROUP BY match_id)
"""

GROUP_TABLES_SQL = _LATEST + """,
  g AS (SELECT * FROM l WHERE round = 'Group stage' AND home_team <> away_team),
  s AS (SELECT competition, home_team AS team, away_team AS opponent, hs AS gf, aws AS ga FROM g
        UNION ALL SELECT competition, away_team, home_team, aws, hs FROM g),
  reach AS (SELECT DISTINCT competition, team, team AS other FROM s
            UNION SELECT r.competition, r.team, s.opponent FROM reach AS r
                  JOIN s ON s.competition = r.competition AND s.team = r.other),
  named AS (SELECT competition, team, min(other) AS group_team FROM reach GROUP BY competition, team),
  t AS (SELECT competition, team, count(*) FILTER (gf + ga IS NOT NULL) AS matches_played,
               count(*) FILTER (gf > ga) AS wins, count(*) FILTER (gf = ga) AS draws, count(*) FILTER (gf < ga) AS losses,
               coalesce(sum(gf) FILTER (ga IS NOT NULL), 0)::BIGINT AS goals_scored,
               coalesce(sum(ga) FILTER (gf IS NOT NULL), 0)::BIGINT AS goals_conceded
        FROM s GROUP BY competition, team)
SELECT competition, team, group_team,
       row_number() OVER (PARTITION BY competition, group_team
                          ORDER BY 3 * wins + draws DESC, goals_scored - goals_conceded DESC, team) AS position,
       matches_played, wins, draws, losses, 3 * wins + draws AS points, goals_scored, goals_conceded,
       goals_scored - goals_conceded AS goal_difference
FROM named JOIN t USING (competition, team)
"""

TOURNAMENT_PLACES_SQL = _LATEST + r""",
  p AS (SELECT *, regexp_extract(score, '^\((\d+)\)\d+[–-]\d+\((\d+)\)$', ['h', 'a']) AS pens FROM l),
  d AS (SELECT *, CASE WHEN hs IS NOT NULL AND aws IS NOT NULL THEN sign(hs - aws)
                       WHEN hs IS NULL AND aws IS NULL
                       THEN sign(try_cast(pens.h AS BIGINT) - try_cast(pens.a AS BIGINT)) END AS won FROM p),
  s AS (SELECT competition, round, home_team AS team, won FROM d UNION ALL SELECT competition, round, away_team, -won FROM d),
  r AS (SELECT * FROM (VALUES (1, 'Group stage'), (2, 'Round of 32'), (3, 'Round of 16'), (4, 'Quarter-finals'),
                              (5, 'Semi-finals'), (6, 'Third-place match'), (7, 'Final')) AS v(step, round))
SELECT competition, team, max_by(s.round, step) AS furthest_round,
       min(CASE WHEN s.round = 'Final' AND won = 1 THEN 1 WHEN s.round = 'Final' AND won = -1 THEN 2
                WHEN s.round = 'Third-place match' AND won = 1 THEN 3
                WHEN s.round = 'Third-place match' AND won = -1 THEN 4 END) AS place
FROM s LEFT JOIN r ON s.round = r.round WHERE team IS NOT NULL GROUP BY competition, team
"""
