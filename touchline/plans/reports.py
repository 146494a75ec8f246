"""Reports: the gold models with display labels, optional team and round
filters, chart series and previews.

Filters that the dashboard applies after a top-k cut stay after the cut, so a
team outside the first k gives no rows and positions stay global. Report
counts are 32-bit integers; ranks, rates and scores keep their types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import report_int
from touchline.operators.ranking import sort_columns, top_k, top_k_numbered, where_equal
from touchline.plans import gold


def team_options(team_matches: DataFrame) -> DataFrame:
    """Team filter choices: the distinct teams of the points table, ascending."""
    return team_matches.select("team").distinct().orderBy(F.col("team").asc_nulls_last())


def round_options(matches: DataFrame) -> DataFrame:
    """Round filter choices: distinct non-NULL rounds in text order."""
    return (matches.where(F.col("round").isNotNull()).select("round").distinct()
            .orderBy("round"))


def standings_report(standings: DataFrame, team: str | None = None) -> DataFrame:
    """The points table with display labels, optionally one team."""
    rows = where_equal(standings, team=team)
    labels = [("matches_played", "Played"), ("wins", "Wins"), ("draws", "Draws"), ("losses", "Losses"),
              ("points", "Points"), ("goals_scored", "GF"), ("goals_conceded", "GA"), ("goal_difference", "GD")]
    return (rows.select(F.col("team").alias("Team"), *[report_int(c).alias(label) for c, label in labels])
            .orderBy(*sort_columns([("Points", True), ("GD", True), ("Team", False)])))


def scorer_report(race: DataFrame, team: str | None = None, k: int = 10) -> DataFrame:
    """First ``k`` rows of the golden boot ranking, then the team filter."""
    rows = where_equal(race.where(F.col("rank") <= k), team=team)
    return (rows.select(F.col("rank").alias("Rank"), F.col("player").alias("Player"), F.col("team").alias("Team"),
                        report_int("goals").alias("Goals"), report_int("assists").alias("Assists"),
                        report_int("goal_contributions").alias("Contributions"),
                        F.col("conversion_rate_pct").alias("Conv_pct"))
            .orderBy("Rank"))


def efficiency_report(efficiency: DataFrame, team: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` teams with the best rounded conversion, then the team filter."""
    cut = top_k_numbered(efficiency, [("shot_conversion_pct", True), ("team", False)], k)
    rows = where_equal(cut, team=team)
    return (rows.select("pos", F.col("team").alias("Team"), report_int("total_goals").alias("Goals"),
                        report_int("total_shots").alias("Shots"),
                        F.col("shot_conversion_pct").alias("Conv_pct"),
                        F.col("shot_accuracy_pct").alias("Accuracy_pct"))
            .orderBy("pos"))


def comeback_report(comebacks: DataFrame, team: str | None = None, round_name: str | None = None) -> DataFrame:
    """Comeback matches newest first; the team filter matches the winner only."""
    rows = where_equal(comebacks, comeback_team=team, round=round_name)
    return (rows.select(F.col("date").alias("Date"), F.col("round").alias("Round"),
                        F.col("comeback_team").alias("Comeback_Team"), F.col("losing_team").alias("Losing_Team"),
                        report_int("winner_goals").alias("Winner_Goals"),
                        report_int("loser_goals").alias("Loser_Goals"))
            .orderBy(*sort_columns([("Date", True), ("Comeback_Team", False), ("Losing_Team", False)])))


def player_report(players: DataFrame, team: str | None = None, k: int = 10) -> DataFrame:
    """First ``k`` rated players with labels, then the team filter."""
    cut = top_k_numbered(gold.player_of_tournament(players, k=k), gold.RATING_ORDER, k)
    rows = where_equal(cut, team=team)
    return (rows.select("pos", F.col("player").alias("Player"), F.col("team").alias("Team"),
                        F.col("position").alias("Position"), report_int("goals").alias("Goals"),
                        report_int("assists").alias("Assists"),
                        report_int("goal_contributions").alias("Contributions"),
                        F.col("performance_score").alias("Score"))
            .orderBy("pos"))


def discipline_report(discipline: DataFrame, team: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` teams with most yellow cards, then the team filter."""
    cut = top_k_numbered(discipline, [("yellow_cards", True), ("team", False)], k)
    rows = where_equal(cut, team=team)
    return (rows.select("pos", F.col("team").alias("Team"), report_int("yellow_cards").alias("Yellow_Cards"),
                        report_int("red_cards").alias("Red_Cards"), report_int("total_fouls").alias("Total_Fouls"))
            .orderBy("pos"))


def scorer_series(report: DataFrame, n: int = 5) -> DataFrame:
    """Chart data: Rank, Player and Goals of the first ``n`` scorer report rows."""
    return top_k(report, [("Rank", False)], n).select("Rank", "Player", "Goals")


def efficiency_series(report: DataFrame, n: int = 8) -> DataFrame:
    """Chart data: pos, Team and Conv_pct of the first ``n`` efficiency rows."""
    return top_k(report, [("pos", False)], n).select("pos", "Team", "Conv_pct")


def discipline_series(report: DataFrame, n: int = 8) -> DataFrame:
    """Chart data: pos, Team and Yellow_Cards of the first ``n`` discipline rows."""
    return top_k(report, [("pos", False)], n).select("pos", "Team", "Yellow_Cards")


def match_preview(team_matches: DataFrame, n: int = 5) -> DataFrame:
    """Five silver team-match rows, ordered on all shown columns to be repeatable."""
    cols = ["team", "opponent", "goals_scored", "goals_conceded", "result"]
    return top_k(team_matches.select(*cols), cols, n)


def scorer_preview(players: DataFrame, n: int = 5) -> DataFrame:
    """The five top scorers of the silver player table, goalkeepers included."""
    rows = players.select("player", "team", "goals", "assists")
    return top_k(rows, [("goals", True), "player", "team", "assists"], n)


# ----------------------------------------------------------- reference SQL

_SILVER_SIDES_SQL = """
  SELECT home_team AS team, away_team AS opponent, CAST(home_score AS BIGINT) AS gs, CAST(away_score AS BIGINT) AS gc
  FROM raw_matches WHERE home_score IS NOT NULL
  UNION ALL
  SELECT away_team, home_team, CAST(away_score AS BIGINT), CAST(home_score AS BIGINT)
  FROM raw_matches WHERE away_score IS NOT NULL
"""

TEAM_OPTIONS_SQL = f"SELECT DISTINCT team FROM ({_SILVER_SIDES_SQL})"

ROUND_OPTIONS_SQL = "SELECT DISTINCT round FROM raw_matches WHERE round IS NOT NULL"

STANDINGS_REPORT_SQL = f"""
SELECT team AS "Team", CAST(matches_played AS INTEGER) AS "Played", CAST(wins AS INTEGER) AS "Wins",
       CAST(draws AS INTEGER) AS "Draws", CAST(losses AS INTEGER) AS "Losses", CAST(points AS INTEGER) AS "Points",
       CAST(goals_scored AS INTEGER) AS "GF", CAST(goals_conceded AS INTEGER) AS "GA",
       CAST(goal_difference AS INTEGER) AS "GD"
FROM ({gold.TEAM_STANDINGS_SQL})
"""

SCORER_REPORT_SQL = f"""
SELECT rank AS "Rank", player AS "Player", team AS "Team", CAST(goals AS INTEGER) AS "Goals",
       CAST(assists AS INTEGER) AS "Assists", CAST(goal_contributions AS INTEGER) AS "Contributions",
       conversion_rate_pct AS "Conv_pct"
FROM ({gold.GOLDEN_BOOT_RACE_SQL}) WHERE rank <= 10
"""

EFFICIENCY_REPORT_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY shot_conversion_pct DESC NULLS LAST, team ASC) AS INTEGER) AS pos,
         team AS "Team", CAST(total_goals AS INTEGER) AS "Goals", CAST(total_shots AS INTEGER) AS "Shots",
         shot_conversion_pct AS "Conv_pct", shot_accuracy_pct AS "Accuracy_pct"
  FROM ({gold.MOST_EFFICIENT_TEAMS_SQL})
) WHERE pos <= 10
"""

COMEBACK_REPORT_SQL = f"""
SELECT date AS "Date", round AS "Round", comeback_team AS "Comeback_Team", losing_team AS "Losing_Team",
       CAST(winner_goals AS INTEGER) AS "Winner_Goals", CAST(loser_goals AS INTEGER) AS "Loser_Goals"
FROM ({gold.COMEBACK_MATCHES_SQL})
"""

PLAYER_REPORT_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY performance_score DESC NULLS LAST, player ASC NULLS LAST,
           team ASC NULLS LAST, position ASC NULLS LAST, club ASC NULLS LAST, age ASC NULLS LAST,
           games ASC NULLS LAST, minutes ASC NULLS LAST, goals ASC NULLS LAST, assists ASC NULLS LAST,
           goal_contributions ASC NULLS LAST, shots_on_target ASC NULLS LAST) AS INTEGER) AS pos,
         player AS "Player", team AS "Team", position AS "Position", CAST(goals AS INTEGER) AS "Goals",
         CAST(assists AS INTEGER) AS "Assists", CAST(goal_contributions AS INTEGER) AS "Contributions",
         performance_score AS "Score"
  FROM ({gold.PLAYER_OF_TOURNAMENT_SQL})
) WHERE pos <= 10
"""

DISCIPLINE_REPORT_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY yellow_cards DESC NULLS LAST, team ASC) AS INTEGER) AS pos,
         team AS "Team", CAST(yellow_cards AS INTEGER) AS "Yellow_Cards", CAST(red_cards AS INTEGER) AS "Red_Cards",
         CAST(total_fouls AS INTEGER) AS "Total_Fouls"
  FROM ({gold.DISCIPLINE_TABLE_SQL})
) WHERE pos <= 10
"""

SCORER_SERIES_SQL = f'SELECT "Rank", "Player", "Goals" FROM ({SCORER_REPORT_SQL}) WHERE "Rank" <= 5'

EFFICIENCY_SERIES_SQL = f'SELECT pos, "Team", "Conv_pct" FROM ({EFFICIENCY_REPORT_SQL}) WHERE pos <= 8'

DISCIPLINE_SERIES_SQL = f'SELECT pos, "Team", "Yellow_Cards" FROM ({DISCIPLINE_REPORT_SQL}) WHERE pos <= 8'

MATCH_PREVIEW_SQL = f"""
SELECT team, opponent, gs AS goals_scored, gc AS goals_conceded,
       CASE WHEN gs > gc THEN 'W' WHEN gs < gc THEN 'L' ELSE 'D' END AS result
FROM ({_SILVER_SIDES_SQL})
ORDER BY team ASC NULLS LAST, opponent ASC NULLS LAST, goals_scored ASC NULLS LAST,
         goals_conceded ASC NULLS LAST, result ASC NULLS LAST
LIMIT 5
"""

SCORER_PREVIEW_SQL = """
SELECT player, team, CAST(goals AS BIGINT) AS goals, CAST(assists AS BIGINT) AS assists
FROM raw_players WHERE goals IS NOT NULL
ORDER BY goals DESC NULLS LAST, player ASC NULLS LAST, team ASC NULLS LAST, assists ASC NULLS LAST
LIMIT 5
"""
