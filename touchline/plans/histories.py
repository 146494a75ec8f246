"""Matches seen over time: what was known when, form before a match, runs and chains of wins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.sides import side_rows
from touchline.operators.versions import latest_versions, played
from touchline.session import ensure_checkpoint_dir

HISTORY_COLUMNS = ("match_id", "valid_from", "valid_to", "competition", "date", "round", "home_team", "away_team", "score",
                   "home_score", "away_score")


# ------------------------------------------------------------ past states

def match_history(matches: DataFrame) -> DataFrame:
    """Every content that a match has had, with all its columns and the time for which it held.

    Versions in a row with equal contents are one span; repeated rows are
    such versions too. ``valid_to`` is NULL for what holds now. One shuffle
    brings a match's versions together; they pass through in order of
    arrival and are never held at once.
    """
    content = F.struct(*[c for c in matches.columns if c not in ("match_id", "loaded_at")])
    by_time = Window.partitionBy("match_id").orderBy("loaded_at")
    before = F.lag(F.struct(content.alias("c"))).over(by_time)
    spans = (matches.withColumn("_before", before)
             .where(F.col("_before").isNull() | ~F.col("_before.c").eqNullSafe(content)).drop("_before"))
    return spans.withColumnRenamed("loaded_at", "valid_from").withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy("match_id").orderBy("valid_from")))


def matches_as_of(history: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The match table as it stood at a moment: the latest content of every match delivered by then."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


# ------------------------------------------------------------------- form

FORM = ("matches", "points", "goal_difference", "last_date")


def form_at_kickoff(matches: DataFrame) -> DataFrame:
    """Each match with both teams' matches, points, goal difference and last match day before it.

    Only matches of the same competition that kicked off earlier count.
    Kick-offs are numbered within a team's competition, and sums reach up to
    the number before, so matches at the same time don't see each other and
    no match is joined with earlier ones.
    """
    latest = latest_versions(matches, ("competition", "date", "start_time", "home_team", "away_team", "home_score",
                                       "away_score")).where(F.col("date").isNotNull())
    sides = side_rows(latest, keep=["match_id", "competition", "date", "start_time"])
    was_played = F.col("gf").isNotNull() & F.col("ga").isNotNull()
    team = Window.partitionBy("competition", "team")
    earlier = team.orderBy("kickoff").rangeBetween(Window.unboundedPreceding, -1)
    form = (sides.withColumn("kickoff", F.dense_rank().over(team.orderBy("date", F.asc_nulls_first("start_time"))))
            .select("match_id", "competition", "date", "venue", "team", F.when(F.col("team").isNotNull(), F.struct(
                F.count(F.when(was_played, 1)).over(earlier).alias("matches"),
                F.coalesce(F.sum(F.when(was_played, F.col("points"))).over(earlier), F.lit(0)).cast("bigint").alias("points"),
                F.coalesce(F.sum(F.col("gf") - F.col("ga")).over(earlier), F.lit(0)).cast("bigint").alias("goal_difference"),
                F.max(F.when(was_played, F.col("date"))).over(earlier).alias("last_date"))).alias("form")))
    both = form.groupBy("match_id").agg(
        F.max(F.struct("competition", "date")).alias("m"),
        *[F.max(F.when(F.col("venue") == side, F.struct("team", "form"))).alias(side) for side in ("home", "away")])
    return both.select("match_id", "m.*", F.col("home.team").alias("home_team"), F.col("away.team").alias("away_team"),
                       *[F.col(f"{side}.form.{c}").alias(f"{side}_{c}") for side in ("home", "away") for c in FORM])


# ------------------------------------------------------------------- runs

def decided_sides(matches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both sides of each match between two named teams whose scores are known."""
    latest = latest_versions(matches, (*keep, "home_team", "away_team", "home_score", "away_score"))
    return side_rows(played(latest).where(F.col("home_team") != F.col("away_team")), keep=["match_id", *keep])


def longest_unbeaten_runs(matches: DataFrame) -> DataFrame:
    """Each team's longest series of matches without a defeat; the earliest of equally long ones.

    Matches between the same two defeats form a run. Defeats are counted per
    team and month first, so that a team with a large share of all matches
    is worked on month by month and not in one task.
    """
    sides = decided_sides(matches, ("date", "start_time")).where(F.col("date").isNotNull()).select(
        "team", F.substring("date", 1, 7).alias("month"), "date", "start_time", "match_id", "result")
    lost = (F.col("result") == "L").cast("int")
    earlier = Window.partitionBy("team").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (sides.groupBy("team", "month").agg(F.sum(lost).alias("lost"))
              .select("team", "month", F.coalesce(F.sum("lost").over(earlier), F.lit(0)).alias("lost_before")))
    in_month = (Window.partitionBy("team", "month").orderBy("date", F.asc_nulls_first("start_time"), "match_id")
                .rowsBetween(Window.unboundedPreceding, 0))
    runs = (sides.join(months, ["team", "month"]).withColumn("run", F.col("lost_before") + F.sum(lost).over(in_month))
            .where(F.col("result") != "L").groupBy("team", "run")
            .agg(F.count("*").alias("matches"), F.count_if(F.col("result") == "W").alias("wins"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    best = F.min(F.struct(-F.col("matches"), "run", "matches", "wins", "first_date", "last_date"))
    return runs.groupBy("team").agg(best.alias("b")).select("team", "b.matches", "b.wins", "b.first_date", "b.last_date")


def win_chains(matches: DataFrame) -> DataFrame:
    """The fewest wins that link each team to the one with most wins, and whom it beat first on that way.

    A search outward from the leader: each step finds the teams that beat one
    found in the step before. Only distinct pairs of winner and loser are
    kept for it.
    """
    ensure_checkpoint_dir(matches.sparkSession)
    sides = decided_sides(matches)
    pairs = (sides.groupBy("team", F.when(F.col("result") == "W", F.col("opponent")).alias("beaten"))
             .agg(F.count("*").alias("n")).checkpoint())
    beat = pairs.where(F.col("beaten").isNotNull())
    leader = (pairs.groupBy("team").agg(F.sum(F.when(F.col("beaten").isNotNull(), F.col("n")).otherwise(0)).alias("wins"))
              .orderBy(F.desc("wins"), "team").limit(1))
    none = F.lit(None).cast("string")
    found = newest = leader.select("team", F.lit(0).cast("bigint").alias("wins_needed"), none.alias("beaten_team")).checkpoint()
    step = 0
    while not newest.isEmpty():
        step += 1
        newest = (beat.join(newest.select(F.col("team").alias("beaten")), "beaten").groupBy("team")
                  .agg(F.min("beaten").alias("beaten_team")).join(found.select("team"), "team", "left_anti")
                  .select("team", F.lit(step).cast("bigint").alias("wins_needed"), "beaten_team").checkpoint())
        found = found.unionByName(newest)
    return pairs.select("team").distinct().join(found, "team", "left")


# ------------------------------------------------- reference SQL (DuckDB)

_LATEST = """
WITH RECURSIVE l AS (
  SELECT match_id, any_value(competition) AS competition, any_value(date) AS date, any_value(start_time) AS start_time,
         any_value(home_team) AS home_team, any_value(away_team) AS away_team, any_value(home_score) AS hs,
         any_value(away_score) AS aws
  FROM (SELECT * FROM raw_matches QUALIFY rank() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1)
  GROUP BY match_id),
s AS (SELECT match_id, competition, date, coalesce(start_time, '') AS start_time, home_team AS team, away_team AS opponent,
             hs AS gf, aws AS ga FROM l
      UNION ALL SELECT match_id, competition, date, coalesce(start_time, ''), away_team, home_team, aws, hs FROM l)
"""


def _form_sql(side: str) -> str:
    past = f"""FROM s WHERE s.competition = l.competition AND s.team = l.{side}_team AND gf IS NOT NULL AND ga IS NOT NULL
      AND (s.date, s.start_time) < (l.date, coalesce(l.start_time, ''))"""
    return f"""
  CASE WHEN {side}_team IS NOT NULL THEN (SELECT count(*) {past}) END AS {side}_matches,
  CASE WHEN {side}_team IS NOT NULL THEN (SELECT 3 * count(*) FILTER (gf > ga) + count(*) FILTER (gf = ga) {past}) END
    AS {side}_points,
  CASE WHEN {side}_team IS NOT NULL THEN (SELECT coalesce(sum(gf - ga), 0)::BIGINT {past}) END AS {side}_goal_difference,
  CASE WHEN {side}_team IS NOT NULL THEN (SELECT max(s.date) {past}) END AS {side}_last_date"""


FORM_AT_KICKOFF_SQL = f"""{_LATEST}
SELECT match_id, competition, date, home_team, away_team, {_form_sql("home")}, {_form_sql("away")}
FROM l WHERE date IS NOT NULL
"""

MATCH_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM raw_matches),
  c AS (SELECT *, to_json(v)::JSON AS whole, json_merge_patch(to_json(v), '{"loaded_at": null}')::VARCHAR AS content FROM v),
  s AS (SELECT *, lag(content) OVER (PARTITION BY match_id ORDER BY loaded_at) AS earlier FROM c)
SELECT match_id, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY match_id ORDER BY loaded_at) AS valid_to,
       competition, date, round, home_team, away_team, score, home_score, away_score
FROM s WHERE earlier IS NULL OR earlier <> content
"""

LONGEST_UNBEATEN_RUNS_SQL = _LATEST + """,
  d AS (SELECT * FROM s WHERE gf IS NOT NULL AND ga IS NOT NULL AND date IS NOT NULL AND team <> opponent),
  n AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY date, start_time, match_id)
                  - row_number() OVER (PARTITION BY team, gf >= ga ORDER BY date, start_time, match_id) AS island FROM d),
  r AS (SELECT team, count(*) AS matches, count(*) FILTER (gf > ga) AS wins, min(date) AS first_date, max(date) AS last_date,
               min((date, start_time, match_id)) AS start
        FROM n WHERE gf >= ga GROUP BY team, island)
SELECT team, matches, wins, first_date, last_date FROM r
QUALIFY row_number() OVER (PARTITION BY team ORDER BY matches DESC, start) = 1
"""

WIN_CHAINS_SQL = _LATEST + """,
  d AS (SELECT * FROM s WHERE gf IS NOT NULL AND ga IS NOT NULL AND team <> opponent),
  leader AS (SELECT team FROM d GROUP BY team ORDER BY count(*) FILTER (gf > ga) DESC, team LIMIT 1),
  w AS (SELECT DISTINCT team, opponent FROM d WHERE gf > ga),
  reach AS (SELECT team, 0 AS steps FROM leader
            UNION SELECT w.team, steps + 1 FROM reach JOIN w ON w.opponent = reach.team WHERE steps < 20),
  best AS (SELECT team, min(steps) AS steps FROM reach GROUP BY team)
SELECT t.team, any_value(b.steps)::BIGINT AS wins_needed, min(w.opponent) AS beaten_team
FROM (SELECT DISTINCT team FROM d) AS t LEFT JOIN best AS b ON b.team = t.team
LEFT JOIN (w JOIN best AS o ON o.team = w.opponent) ON w.team = t.team AND o.steps = b.steps - 1 GROUP BY t.team
"""
