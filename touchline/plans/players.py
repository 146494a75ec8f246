"""Player analytics across competitions.

Player files are delivered once per competition with occasional exact
repeats, so most jobs first collapse identical rows. Aggregations run in
stages from fine to coarse keys (e.g. player-team-competition, then
player-team), each with map-side partial aggregation, so a team or player
holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import round_half_up, safe_divide, weighted_score
from touchline.functions.text import age_years, birth_date
from touchline.operators.ranking import top_per_group
from touchline.operators.versions import played_latest

PLAYER_FILE_COLUMNS = ("player", "team", "team_country", "position", "age", "club", "games", "minutes", "goals",
                       "assists", "goals_assists", "cards_yellow", "cards_red", "shots", "shots_on_target",
                       "fouls", "fouled", "offsides", "competition", "loaded_at")


def distinct_player_rows(players: DataFrame) -> DataFrame:
    """The player file with exact repeated rows collapsed."""
    return players.dropDuplicates()


def player_per90(players: DataFrame, min_minutes: int = 270) -> DataFrame:
    """Goals and assists per ninety minutes per (player, team) across all
    competitions, for players with at least ``min_minutes`` minutes.
    """
    p = distinct_player_rows(players)
    per_comp = (p.groupBy("player", "team", "competition")
                .agg(F.sum("games").alias("g"), F.sum("minutes").alias("m"),
                     F.sum("goals").alias("gl"), F.sum("assists").alias("a")))
    tot = (per_comp.groupBy("player", "team")
           .agg(F.count("competition").alias("competitions"), F.sum("g").cast("bigint").alias("games"),
                F.sum("m").cast("bigint").alias("minutes"), F.sum("gl").cast("bigint").alias("goals"),
                F.sum("a").cast("bigint").alias("assists"))
           .where(F.col("minutes") >= min_minutes))
    return tot.select("player", "team", "competitions", "games", "minutes", "goals", "assists",
                      safe_divide(F.col("goals") * 90, "minutes").alias("goals_per90"),
                      safe_divide(F.col("assists") * 90, "minutes").alias("assists_per90"))


def club_contributions(players: DataFrame) -> DataFrame:
    """Goals and assists of players from each club, across competitions."""
    p = distinct_player_rows(players).where(F.col("club").isNotNull())
    per_player = (p.groupBy("club", "player", "team")
                  .agg(F.sum("goals").alias("g"), F.sum("assists").alias("a")))
    return (per_player.groupBy("club")
            .agg(F.count(F.lit(1)).alias("players"), F.sum("g").cast("bigint").alias("goals"),
                 F.sum("a").cast("bigint").alias("assists")))


def squad_age_profile(players: DataFrame) -> DataFrame:
    """Average, youngest and oldest age in whole years per team and competition."""
    p = distinct_player_rows(players).withColumn("years", age_years("age")).where(F.col("years").isNotNull())
    return (p.groupBy("competition", "team")
            .agg(F.count(F.lit(1)).alias("players"), F.avg("years").alias("avg_age_years"),
                 F.min("years").alias("youngest"), F.max("years").alias("oldest")))


def position_goals(players: DataFrame) -> DataFrame:
    """Goals and shots per playing position; a row listing two positions
    counts for each (parts trimmed and upper-cased, so 'gk' is 'GK').
    """
    p = distinct_player_rows(players).where(F.col("position").isNotNull())
    parts = F.array_distinct(F.filter(F.transform(F.split("position", ","), lambda x: F.upper(F.trim(x))),
                                      lambda x: x != ""))
    rows = p.select(F.explode(parts).alias("position"), "goals", "shots")
    return (rows.groupBy("position")
            .agg(F.count(F.lit(1)).alias("player_rows"), F.sum("goals").cast("bigint").alias("goals"),
                 F.sum("shots").cast("bigint").alias("shots"))
            .withColumn("goals_per_player_row", safe_divide("goals", "player_rows")))


def top3_scorers_per_team(players: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` leading scorers of every team across all competitions."""
    p = distinct_player_rows(players)
    per_player = (p.groupBy("team", "player")
                  .agg(F.sum("goals").cast("bigint").alias("goals"), F.sum("assists").cast("bigint").alias("assists"))
                  .where(F.col("goals").isNotNull()))
    top = top_per_group(per_player, ["team"], [("goals", True), ("assists", True), "player"], k)
    return top.select("team", "pos", "player", "goals", "assists")


def approx_distinct_players(players: DataFrame, log_size: int = 14) -> DataFrame:
    """Approximate distinct player names per team by HyperLogLog sketches.

    Small teams are counted exactly. Sketches are merged map-side, so the cost
    per team is fixed however many rows it has; 2 ** ``log_size`` is a
    sketch's number of registers.
    """
    return (players.groupBy("team")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("player", log_size)).cast("double").alias("approx_players")))


def duplicate_player_names(players: DataFrame) -> DataFrame:
    """Names that stand for two or more distinct rows within one team and
    competition: players sharing a name, which the source cannot tell apart.
    """
    p = distinct_player_rows(players)
    return (p.groupBy("competition", "team", "player")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") >= 2))


def player_rating_trend(players: DataFrame) -> DataFrame:
    """Each player's weighted score per game (3 per goal, 2 per assist, 0.5
    per shot on target, per game, two decimals) in every competition, next
    to the score of the player's previous competition and the change.

    Players are exact (player, team) pairs; competitions are ordered by when
    their player file landed (earliest loaded_at), then by name. Rows come
    from the distinct player rows summed per competition, so the window per
    player sorts one row per competition.
    """
    p = distinct_player_rows(players)
    per_comp = (p.groupBy("player", "team", "competition")
                .agg(F.sum("games").alias("games"), F.sum("goals").alias("goals"),
                     F.sum("assists").alias("assists"), F.sum("shots_on_target").alias("shots_on_target"),
                     F.min("loaded_at").alias("landed_at")))
    score = round_half_up(F.try_divide(weighted_score({"goals": 3, "assists": 2, "shots_on_target": 0.5}),
                                       F.col("games").cast("double")), 2)
    rated = per_comp.select("player", "team", "competition", "landed_at", F.col("games").cast("bigint").alias("games"),
                            score.alias("score_per_game"))
    order = Window.partitionBy("player", "team").orderBy(F.col("landed_at").asc_nulls_last(),
                                                         F.col("competition").asc_nulls_last())
    prev = F.lag("score_per_game").over(order)
    return rated.select("player", "team", "competition", "games", "score_per_game",
                        prev.alias("previous_score"), (F.col("score_per_game") - prev).alias("change"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_goal_quantiles(matches: DataFrame, players: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of goals per played
    match (current versions) and of goals per player row.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error
    is at most n / ``accuracy``.
    """
    match_goals = (played_latest(matches, ("home_score", "away_score"))
                   .select(F.lit("match_goals").alias("measure"),
                           (F.col("home_score") + F.col("away_score")).alias("x")))
    player_goals = (players.where(F.col("goals").isNotNull())
                    .select(F.lit("player_goals").alias("measure"), F.col("goals").cast("double").alias("x")))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    summary = (match_goals.unionByName(player_goals).groupBy("measure")
               .agg(F.percentile_approx("x", qs, accuracy).alias("_v")))
    return summary.select("measure", F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))))


def player_identity_links(players: DataFrame, max_gap_days: int = 366) -> DataFrame:
    """Number the people behind each name of a team across competitions.

    The source has no player id. Rows of one name and team are put in order of
    the date of birth that their age stands for, and a gap of more than
    ``max_gap_days`` starts another person. Ages may be stated for another day
    than the file's, so dates within a year are taken as one. ``ambiguous``
    marks people who stand in one competition with different rows and are
    probably several. A row without a readable age has no person.
    """
    rows = players.select("player", "team", "competition", "club", "age", birth_date("age", "loaded_at").alias("born")).distinct()
    name = ("player", "team")
    by_birth = Window.partitionBy(*name).orderBy("born")
    gap = F.datediff("born", F.lag("born").over(by_birth))
    known = rows.where(F.col("born").isNotNull()).withColumn("starts", F.when(F.coalesce(gap > max_gap_days, F.lit(True)), 1).otherwise(0))
    linked = known.withColumn("person", F.sum("starts").over(by_birth).cast("int"))
    one = Window.partitionBy(*name, "person")
    competitions = F.size(F.collect_set("competition").over(one))
    linked = linked.select("player", "team", "competition", "club", "age", "born", "person", competitions.alias("n_competitions"),
                           (F.count(F.lit(1)).over(one) > competitions).alias("ambiguous"))
    return linked.unionByName(rows.where(F.col("born").isNull()), allowMissingColumns=True)


# ----------------------------------------------------------- reference SQL

_DISTINCT_PLAYERS_SQL = "(SELECT DISTINCT * FROM raw_players)"

PLAYER_PER90_SQL = f"""
SELECT player, team, COUNT(DISTINCT competition) AS competitions, CAST(SUM(games) AS BIGINT) AS games,
       CAST(SUM(minutes) AS BIGINT) AS minutes, CAST(SUM(goals) AS BIGINT) AS goals,
       CAST(SUM(assists) AS BIGINT) AS assists,
       CAST(SUM(goals) AS BIGINT) * 90 / CAST(SUM(minutes) AS BIGINT) AS goals_per90,
       CAST(SUM(assists) AS BIGINT) * 90 / CAST(SUM(minutes) AS BIGINT) AS assists_per90
FROM {_DISTINCT_PLAYERS_SQL} GROUP BY player, team HAVING SUM(minutes) >= 270
"""

CLUB_CONTRIBUTIONS_SQL = f"""
SELECT club, COUNT(DISTINCT (player, team)) AS players, CAST(SUM(goals) AS BIGINT) AS goals,
       CAST(SUM(assists) AS BIGINT) AS assists
FROM {_DISTINCT_PLAYERS_SQL} WHERE club IS NOT NULL GROUP BY club
"""

SQUAD_AGE_PROFILE_SQL = f"""
WITH a AS (
  SELECT competition, team, CAST(split_part(age, '-', 1) AS INTEGER) AS y
  FROM {_DISTINCT_PLAYERS_SQL} WHERE regexp_full_match(age, '[0-9]+-[0-9]+')
)
SELECT competition, team, COUNT(*) AS players, AVG(y) AS avg_age_years, MIN(y) AS youngest, MAX(y) AS oldest
FROM a GROUP BY competition, team
"""

POSITION_GOALS_SQL = f"""
WITH p AS (
  SELECT DISTINCT r.*, UPPER(TRIM(part, ' ')) AS pos
  FROM (SELECT *, row_number() OVER () AS rid FROM {_DISTINCT_PLAYERS_SQL}) r,
       UNNEST(string_split(r.position, ',')) AS t(part)
  WHERE r.position IS NOT NULL
)
SELECT pos AS position, COUNT(*) AS player_rows, CAST(SUM(goals) AS BIGINT) AS goals,
       CAST(SUM(shots) AS BIGINT) AS shots, CAST(SUM(goals) AS DOUBLE) / COUNT(*) AS goals_per_player_row
FROM p WHERE pos <> '' GROUP BY pos
"""

TOP3_SCORERS_PER_TEAM_SQL = f"""
WITH s AS (
  SELECT team, player, CAST(SUM(goals) AS BIGINT) AS goals, CAST(SUM(assists) AS BIGINT) AS assists
  FROM {_DISTINCT_PLAYERS_SQL} GROUP BY team, player HAVING SUM(goals) IS NOT NULL
)
SELECT team, pos, player, goals, assists FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY team ORDER BY goals DESC, assists DESC NULLS LAST, player)
                 AS INTEGER) AS pos
  FROM s
) WHERE pos <= 3
"""

PLAYER_RATING_TREND_SQL = f"""
WITH c AS (
  SELECT player, team, competition, CAST(SUM(games) AS BIGINT) AS games, SUM(goals) AS g, SUM(assists) AS a,
         SUM(shots_on_target) AS s, MIN(loaded_at) AS landed_at
  FROM {_DISTINCT_PLAYERS_SQL} GROUP BY player, team, competition
), r AS (
  SELECT *, ROUND((3 * g + 2 * a + 0.5 * s) / NULLIF(CAST(games AS DOUBLE), 0) * 100) / 100 AS score_per_game FROM c
)
SELECT player, team, competition, games, score_per_game,
       LAG(score_per_game) OVER w AS previous_score, score_per_game - LAG(score_per_game) OVER w AS change
FROM r WINDOW w AS (PARTITION BY player, team ORDER BY landed_at ASC NULLS LAST, competition ASC NULLS LAST)
"""

DUPLICATE_PLAYER_NAMES_SQL = f"""
SELECT competition, team, player, COUNT(*) AS n_rows
FROM {_DISTINCT_PLAYERS_SQL} GROUP BY competition, team, player HAVING COUNT(*) >= 2
"""
