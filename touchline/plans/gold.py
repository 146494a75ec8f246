"""Gold models: the points table, scorer rankings, team attacking and
efficiency totals, discipline, comeback matches and the player rating.

Each takes a silver (or bronze) DataFrame and returns a DataFrame; the
reference SQL beside each states the same result for DuckDB over the raw
tables and is used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import pct, round_half_up, safe_divide, weighted_score
from touchline.operators.ranking import top_k, top_k_numbered
from touchline.operators.standings import points_table


def outfield(players: DataFrame, excluded: str = "GK") -> DataFrame:
    """Players whose position is known and not exactly ``excluded``."""
    return players.where(F.col("position").isNotNull() & (F.col("position") != excluded))


# ---------------------------------------------------------------- standings

STANDINGS_ORDER = [("points", True), ("goal_difference", True), ("team", False)]


def team_standings(team_matches: DataFrame, win: int = 3, draw: int = 1) -> DataFrame:
    """Points table per team over every silver team-match row.

    All rounds count together, knockout wins too; a NULL team is one row.
    The rows are a set; reports present them in ``STANDINGS_ORDER`` (points,
    then goal difference, descending, then team), so the model itself pays
    for no global sort.
    """
    return points_table(team_matches, ["team"], scored="goals_scored", conceded="goals_conceded",
                        win=win, draw=draw)


TEAM_STANDINGS_SQL = """
WITH m AS (
  SELECT home_team AS team, home_score AS gs, away_score AS gc FROM raw_matches WHERE home_score IS NOT NULL
  UNION ALL
  SELECT away_team, away_score, home_score FROM raw_matches WHERE away_score IS NOT NULL
), r AS (
  SELECT *, CASE WHEN gs > gc THEN 'W' WHEN gs < gc THEN 'L' ELSE 'D' END AS result FROM m
)
SELECT team, COUNT(*) AS matches_played,
       COUNT(*) FILTER (WHERE result = 'W') AS wins,
       COUNT(*) FILTER (WHERE result = 'D') AS draws,
       COUNT(*) FILTER (WHERE result = 'L') AS losses,
       3 * COUNT(*) FILTER (WHERE result = 'W') + COUNT(*) FILTER (WHERE result = 'D') AS points,
       CAST(SUM(CAST(gs AS BIGINT)) AS BIGINT) AS goals_scored,
       CAST(SUM(CAST(gc AS BIGINT)) AS BIGINT) AS goals_conceded,
       CAST(SUM(CAST(gs AS BIGINT)) - SUM(CAST(gc AS BIGINT)) AS BIGINT) AS goal_difference
FROM r GROUP BY team
"""


# ------------------------------------------------------------ scorer lists

SCORER_COLUMNS = ["player", "team", "position", "club", "age", "games", "minutes", "goals", "assists",
                  "goal_contributions", "shots", "shots_on_target", "conversion_rate_pct"]


def _scorer_rows(players: DataFrame) -> DataFrame:
    return players.select(
        "player", "team", "position", "club", "age", "games", "minutes", "goals", "assists",
        F.col("goals_assists").alias("goal_contributions"), "shots", "shots_on_target",
        pct("goals", "shots").alias("conversion_rate_pct"))


def _tie_breaks(leading: list[tuple[str, bool]]) -> list[tuple[str, bool]]:
    used = {name for name, _ in leading}
    rest = [(c, False) for c in ["player", "team"] + SCORER_COLUMNS if c not in used]
    return leading + list(dict.fromkeys(rest))


GOLDEN_BOOT_ORDER = _tie_breaks([("goals", True), ("assists", True), ("minutes", False)])
TOP_SCORERS_ORDER = _tie_breaks([("goals", True), ("assists", True)])


def golden_boot_race(players: DataFrame, k: int = 15) -> DataFrame:
    """The first ``k`` outfield scorers by goals, assists and fewest minutes,
    ranked 1..k (ties get different ranks), with shot conversion.
    """
    candidates = _scorer_rows(outfield(players).where(F.col("goals") > 0))
    return top_k_numbered(candidates, GOLDEN_BOOT_ORDER, k, name="rank", dtype="bigint")


def top_scorers(players: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` outfield players by goals, then assists; players
    without goals may appear. No rank column.
    """
    return top_k(_scorer_rows(outfield(players)), TOP_SCORERS_ORDER, k)


_PCT_SQL = "ROUND((CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0)) * 100 * 10) / 10"

_SCORER_SELECT_SQL = f"""
  SELECT player, team, position, club, age, CAST(games AS BIGINT) AS games, CAST(minutes AS BIGINT) AS minutes,
         CAST(goals AS BIGINT) AS goals, CAST(assists AS BIGINT) AS assists,
         CAST(goals_assists AS BIGINT) AS goal_contributions, CAST(shots AS BIGINT) AS shots,
         CAST(shots_on_target AS BIGINT) AS shots_on_target,
         {_PCT_SQL.format(a='goals', b='shots')} AS conversion_rate_pct
  FROM raw_players WHERE goals IS NOT NULL AND position IS NOT NULL AND position <> 'GK'
"""

_SCORER_TIES_SQL = ("player ASC NULLS LAST, team ASC NULLS LAST, position ASC NULLS LAST, club ASC NULLS LAST, "
                    "age ASC NULLS LAST, games ASC NULLS LAST, minutes ASC NULLS LAST, goals ASC NULLS LAST, "
                    "assists ASC NULLS LAST, goal_contributions ASC NULLS LAST, shots ASC NULLS LAST, "
                    "shots_on_target ASC NULLS LAST, conversion_rate_pct ASC NULLS LAST")

GOLDEN_BOOT_RACE_SQL = f"""
WITH c AS ({_SCORER_SELECT_SQL} AND goals > 0),
o AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY goals DESC NULLS LAST, assists DESC NULLS LAST, minutes ASC NULLS LAST,
                               {_SCORER_TIES_SQL}) AS rn
  FROM c
)
SELECT CAST(rn AS BIGINT) AS rank, player, team, position, club, age, games, minutes, goals, assists,
       goal_contributions, shots, shots_on_target, conversion_rate_pct
FROM o WHERE rn <= 15
"""

TOP_SCORERS_SQL = f"""
SELECT * FROM ({_SCORER_SELECT_SQL})
ORDER BY goals DESC NULLS LAST, assists DESC NULLS LAST, {_SCORER_TIES_SQL}
LIMIT 20
"""


# --------------------------------------------------------- team shooting


def _team_shooting_totals(players: DataFrame) -> DataFrame:
    """Outfield sums of goals, assists, shots and shots on target per team."""
    return (outfield(players).groupBy("team")
            .agg(F.sum("goals").cast("bigint").alias("total_goals"),
                 F.sum("assists").cast("bigint").alias("total_assists"),
                 F.sum("shots").cast("bigint").alias("total_shots"),
                 F.sum("shots_on_target").cast("bigint").alias("total_shots_on_target")))


ATTACKERS_ORDER = [("total_goals", True), ("team", False)]
EFFICIENCY_ORDER = [("shot_conversion_pct", True), ("team", False)]
DISCIPLINE_ORDER = [("yellow_cards", True), ("team", False)]
COMEBACK_ORDER = [("date", False), ("comeback_team", False), ("losing_team", False)]


def top_attackers(players: DataFrame) -> DataFrame:
    """Outfield attacking totals per team with conversion and accuracy rates
    taken from the totals. Presentation order: ``ATTACKERS_ORDER``.
    """
    return attacking_rates(_team_shooting_totals(players))


def attacking_rates(totals: DataFrame) -> DataFrame:
    """Attacking totals with their rates, from outfield totals per team."""
    return totals.select("team", "total_goals", "total_assists", "total_shots", "total_shots_on_target",
                         pct("total_goals", "total_shots").alias("conversion_rate_pct"),
                         pct("total_shots_on_target", "total_shots").alias("shot_accuracy_pct"))


def most_efficient_teams(players: DataFrame, shots_above: int = 5) -> DataFrame:
    """Shot conversion per team with more than ``shots_above`` outfield shots.
    Presentation order: ``EFFICIENCY_ORDER`` (the rounded conversion rate,
    then team).
    """
    return shot_efficiency(_team_shooting_totals(players), shots_above)


def shot_efficiency(totals: DataFrame, shots_above: int = 5) -> DataFrame:
    """Shot conversion from outfield totals per team, for teams with more than ``shots_above`` shots."""
    return totals.where(F.col("total_shots") > shots_above).select(
        "team", "total_goals", "total_shots", F.col("total_shots_on_target").alias("shots_on_target"),
        pct("total_goals", "total_shots").alias("shot_conversion_pct"),
        pct("total_shots_on_target", "total_shots").alias("shot_accuracy_pct"),
        pct("total_goals", "total_shots_on_target").alias("goals_per_shot_on_target_pct"))


_TEAM_TOTALS_SQL = """
  SELECT team, CAST(SUM(goals) AS BIGINT) AS g, CAST(SUM(assists) AS BIGINT) AS a,
         CAST(SUM(shots) AS BIGINT) AS s, CAST(SUM(shots_on_target) AS BIGINT) AS t
  FROM raw_players WHERE goals IS NOT NULL AND position IS NOT NULL AND position <> 'GK'
  GROUP BY team
"""

TOP_ATTACKERS_SQL = f"""
SELECT team, g AS total_goals, a AS total_assists, s AS total_shots, t AS total_shots_on_target,
       {_PCT_SQL.format(a='g', b='s')} AS conversion_rate_pct,
       {_PCT_SQL.format(a='t', b='s')} AS shot_accuracy_pct
FROM ({_TEAM_TOTALS_SQL})
"""

MOST_EFFICIENT_TEAMS_SQL = f"""
SELECT team, g AS total_goals, s AS total_shots, t AS shots_on_target,
       {_PCT_SQL.format(a='g', b='s')} AS shot_conversion_pct,
       {_PCT_SQL.format(a='t', b='s')} AS shot_accuracy_pct,
       {_PCT_SQL.format(a='g', b='t')} AS goals_per_shot_on_target_pct
FROM ({_TEAM_TOTALS_SQL}) WHERE s > 5
"""


# -------------------------------------------------------------- discipline


def discipline_table(players: DataFrame) -> DataFrame:
    """Cards, fouls, mean fouls per player row and distinct players per team,
    goalkeepers included. Presentation order: ``DISCIPLINE_ORDER``.

    The distinct player count is computed in two partial aggregations, first
    per (team, player) and then per team, so a team holding a large share of
    the rows is spread over many tasks in the first step.
    """
    per_player = (players.groupBy("team", "player")
                  .agg(F.sum("cards_yellow").alias("y"), F.sum("cards_red").alias("r"),
                       F.sum("fouls").alias("f"), F.count("fouls").alias("nf")))
    return discipline_by_team(per_player)


def discipline_by_team(per_player: DataFrame) -> DataFrame:
    """The discipline table from each player's yellow (y) and red (r) cards, fouls (f) and rows with fouls (nf)."""
    per_team = (per_player.groupBy("team")
                .agg(F.sum("y").cast("bigint").alias("yellow_cards"),
                     F.sum("r").cast("bigint").alias("red_cards"),
                     F.sum("f").cast("bigint").alias("total_fouls"),
                     F.sum("nf").alias("_nf"),
                     F.count("player").alias("players_used")))
    return per_team.select("team", "yellow_cards", "red_cards", "total_fouls",
                           round_half_up(safe_divide("total_fouls", "_nf"), 1).alias("avg_fouls_per_player"),
                           "players_used")


DISCIPLINE_TABLE_SQL = """
SELECT team, CAST(SUM(cards_yellow) AS BIGINT) AS yellow_cards, CAST(SUM(cards_red) AS BIGINT) AS red_cards,
       CAST(SUM(fouls) AS BIGINT) AS total_fouls, ROUND(AVG(fouls) * 10) / 10 AS avg_fouls_per_player,
       COUNT(DISTINCT player) AS players_used
FROM raw_players WHERE goals IS NOT NULL GROUP BY team
"""


# --------------------------------------------------------------- comebacks


def comeback_matches(matches: DataFrame) -> DataFrame:
    """Won matches in which the losing side still scored.

    Every delivered row counts. The data has no goal times, so 'comeback'
    means only that the loser scored, not that the winner trailed.
    Presentation order: ``COMEBACK_ORDER`` (date, then both teams); the
    comeback report shows the newest first.
    """
    h, a = F.col("home_score"), F.col("away_score")
    home_won = h > a
    rows = (matches.where(h.isNotNull() & a.isNotNull() & (h != a) & (F.least(h, a) > 0))
            .select("date", "round",
                    F.when(home_won, F.col("home_team")).otherwise(F.col("away_team")).alias("comeback_team"),
                    F.when(home_won, F.col("away_team")).otherwise(F.col("home_team")).alias("losing_team"),
                    F.greatest(h, a).cast("bigint").alias("winner_goals"),
                    F.least(h, a).cast("bigint").alias("loser_goals")))
    return rows


COMEBACK_MATCHES_SQL = """
SELECT date, round,
       CASE WHEN home_score > away_score THEN home_team ELSE away_team END AS comeback_team,
       CASE WHEN home_score > away_score THEN away_team ELSE home_team END AS losing_team,
       CAST(GREATEST(home_score, away_score) AS BIGINT) AS winner_goals,
       CAST(LEAST(home_score, away_score) AS BIGINT) AS loser_goals
FROM raw_matches
WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_score <> away_score
  AND LEAST(home_score, away_score) > 0
"""


# ------------------------------------------------------- player of tournament

RATING_WEIGHTS = {"goals": 3, "assists": 2, "shots_on_target": 0.5}
RATING_COLUMNS = ["player", "team", "position", "club", "age", "games", "minutes", "goals", "assists",
                  "goal_contributions", "shots_on_target", "performance_score"]
RATING_ORDER = [("performance_score", True)] + [(c, False) for c in RATING_COLUMNS if c != "performance_score"]


def performance_score(weights: dict[str, float] | None = None) -> Column:
    """The weighted score per game, rounded to two decimals."""
    return round_half_up(safe_divide(weighted_score(weights or RATING_WEIGHTS), "games"), 2)


def player_of_tournament(players: DataFrame, weights: dict[str, float] | None = None,
                         min_games: int = 2, k: int = 20) -> DataFrame:
    """The first ``k`` outfield players with at least ``min_games`` games by
    weighted score per game (3 per goal, 2 per assist, 0.5 per shot on
    target), rounded to two decimals; a NULL term gives a NULL score, last.
    """
    rows = outfield(players).where(F.col("games") >= min_games).select(
        "player", "team", "position", "club", "age", "games", "minutes", "goals", "assists",
        F.col("goals_assists").alias("goal_contributions"), "shots_on_target",
        performance_score(weights).alias("performance_score"))
    return top_k(rows, RATING_ORDER, k)


PLAYER_OF_TOURNAMENT_SQL = """
WITH c AS (
  SELECT player, team, position, club, age, CAST(games AS BIGINT) AS games, CAST(minutes AS BIGINT) AS minutes,
         CAST(goals AS BIGINT) AS goals, CAST(assists AS BIGINT) AS assists,
         CAST(goals_assists AS BIGINT) AS goal_contributions, CAST(shots_on_target AS BIGINT) AS shots_on_target,
         ROUND((3 * CAST(goals AS BIGINT) + 2 * CAST(assists AS BIGINT) + 0.5::DOUBLE * CAST(shots_on_target AS BIGINT))
               / CAST(games AS DOUBLE) * 100) / 100 AS performance_score
  FROM raw_players
  WHERE goals IS NOT NULL AND position IS NOT NULL AND position <> 'GK' AND games >= 2
)
SELECT * FROM c
ORDER BY performance_score DESC NULLS LAST, player ASC NULLS LAST, team ASC NULLS LAST, position ASC NULLS LAST,
         club ASC NULLS LAST, age ASC NULLS LAST, games ASC NULLS LAST, minutes ASC NULLS LAST, goals ASC NULLS LAST,
         assists ASC NULLS LAST, goal_contributions ASC NULLS LAST, shots_on_target ASC NULLS LAST
LIMIT 20
"""
