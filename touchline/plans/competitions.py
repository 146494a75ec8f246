"""Version-aware competition analytics.

All of these read the current version of each match (its latest delivery,
see ``touchline.operators.versions``), so corrections replace earlier
versions and repeated deliveries count once. Played matches have both
scores. Side-level results come from one scan reshaped into home and away
rows; every aggregate is a partial-then-final hash aggregate, and the only
windows run over pre-aggregated or top-k-limited rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import safe_divide
from touchline.functions.text import attendance_number, calendar_date, kickoff_utc, parse_score
from touchline.operators.ranking import top_k_numbered, top_per_group
from touchline.operators.sides import side_rows
from touchline.operators.standings import points_table
from touchline.operators.versions import latest_versions, played_latest


def _sum_or_null(c) -> F.Column:
    return F.sum(c).cast("bigint")


def _both_sides_sum(home: str, away: str) -> F.Column:
    """Sum of a paired statistic over both sides, NULLs skipped, NULL if all are."""
    h, a = F.col(home), F.col(away)
    present = F.count(h) + F.count(a)
    return F.when(present > 0, F.sum(F.coalesce(h, F.lit(0)) + F.coalesce(a, F.lit(0)))).cast("bigint")


# ------------------------------------------------------------ match versions

VERSION_COLUMNS = ("competition", "date", "round", "home_team", "away_team", "score", "home_score", "away_score")


def latest_match_versions(matches: DataFrame) -> DataFrame:
    """One row per match_id: its latest delivery and how many distinct
    deliveries (loaded_at values) it had.
    """
    return latest_versions(matches, VERSION_COLUMNS, with_version_count=True).select(
        "match_id", "loaded_at", *VERSION_COLUMNS, "n_versions")


# ----------------------------------------------------------------- tables

def standings_by_competition(matches: DataFrame) -> DataFrame:
    """Points table per competition and team over played current versions."""
    sides = side_rows(played_latest(matches, ("competition", "home_team", "away_team")), keep=["competition"])
    return points_table(sides, ["competition", "team"])


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every unordered pair of teams that met in a played match.

    team_a is the name that sorts first by code points; venue is ignored.
    """
    h, a = F.col("home_team"), F.col("away_team")
    m = played_latest(matches, ("home_team", "away_team")).where(h.isNotNull() & a.isNotNull() & (h != a))
    a_home = h < a
    a_goals = F.when(a_home, F.col("home_score")).otherwise(F.col("away_score")).cast("bigint")
    b_goals = F.when(a_home, F.col("away_score")).otherwise(F.col("home_score")).cast("bigint")
    pairs = m.select(F.least(h, a).alias("team_a"), F.greatest(h, a).alias("team_b"),
                     a_goals.alias("ag"), b_goals.alias("bg"))
    return (pairs.groupBy("team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(F.col("ag") > F.col("bg")).alias("a_wins"),
                 F.count_if(F.col("ag") < F.col("bg")).alias("b_wins"),
                 F.count_if(F.col("ag") == F.col("bg")).alias("draws"),
                 F.sum("ag").cast("bigint").alias("a_goals"),
                 F.sum("bg").cast("bigint").alias("b_goals")))


def team_form_last5(matches: DataFrame, n: int = 5) -> DataFrame:
    """Each team's last ``n`` results as a W/D/L string, oldest first, with
    the points they earned and the date of the latest.

    Side rows are ordered by date, start time (unknown first) and match_id.
    The per-team cut is a ``row_number() <= n`` window, which Spark plans with
    a partial group limit before the shuffle.
    """
    m = played_latest(matches, ("date", "start_time", "home_team", "away_team"))
    sides = side_rows(m, keep=["match_id", "date", "start_time"])
    # Newest first: date and start time descending with NULLs last mirror the
    # ascending order with NULLs first.
    keys = [("date", True), ("start_time", True), ("match_id", True)]
    last = top_per_group(sides, ["team"], keys, n, name="pos")
    ordered = F.sort_array(F.collect_list(F.struct("pos", "result", "date")), asc=False)
    return (last.groupBy("team")
            .agg(ordered.alias("_rows"), F.sum("points").cast("bigint").alias("points_last5"))
            .select("team",
                    F.array_join(F.transform("_rows", lambda x: x["result"]), "").alias("form"),
                    "points_last5",
                    F.element_at("_rows", -1)["date"].alias("last_date")))


def cumulative_points(matches: DataFrame) -> DataFrame:
    """Points per team and match date with the running total up to that date.

    Side rows are first reduced to one row per (team, date), so the running
    sum's window sorts at most one row per calendar day of a team. Side rows
    without a date have no place on the date axis and are left out.
    """
    m = played_latest(matches, ("date", "home_team", "away_team"))
    daily = (side_rows(m, keep=["date"]).where(F.col("date").isNotNull())
             .groupBy("team", "date")
             .agg(F.count(F.lit(1)).alias("matches"), F.sum("points").cast("bigint").alias("points")))
    running = Window.partitionBy("team").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_points", F.sum("points").over(running).cast("bigint"))


# ---------------------------------------------------------- match statistics

def attendance_by_venue(matches: DataFrame) -> DataFrame:
    """Crowd figures per venue from the attendance text of current versions."""
    m = latest_versions(matches, ("venue", "attendance"))
    crowds = (m.where(F.col("venue").isNotNull())
              .select("venue", attendance_number("attendance").alias("crowd"))
              .where(F.col("crowd").isNotNull()))
    return (crowds.groupBy("venue")
            .agg(F.count(F.lit(1)).alias("matches"), F.sum("crowd").cast("bigint").alias("total_attendance"),
                 F.max("crowd").alias("max_attendance"))
            .select("venue", "matches", "total_attendance",
                    safe_divide("total_attendance", "matches").alias("avg_attendance"), "max_attendance"))


def referee_discipline(matches: DataFrame) -> DataFrame:
    """Cards and fouls per referee over played current versions."""
    cols = ("referee", "home_cards_yellow", "away_cards_yellow", "home_cards_red", "away_cards_red",
            "home_fouls", "away_fouls")
    m = played_latest(matches, cols).where(F.col("referee").isNotNull())
    return (m.groupBy("referee")
            .agg(F.count(F.lit(1)).alias("matches"),
                 _both_sides_sum("home_cards_yellow", "away_cards_yellow").alias("yellow_cards"),
                 _both_sides_sum("home_cards_red", "away_cards_red").alias("red_cards"),
                 _both_sides_sum("home_fouls", "away_fouls").alias("fouls"))
            .withColumn("yellow_per_match", safe_divide("yellow_cards", "matches")))


def referee_home_bias(matches: DataFrame) -> DataFrame:
    """Results and cards by side per referee over played current versions,
    to spot referees whose matches lean to one side. Card sums skip NULLs
    and are NULL when all are.
    """
    h, a = F.col("home_score"), F.col("away_score")
    cols = ("referee", "home_cards_yellow", "away_cards_yellow", "home_cards_red", "away_cards_red")
    m = played_latest(matches, cols).where(F.col("referee").isNotNull())
    return (m.groupBy("referee")
            .agg(F.count(F.lit(1)).alias("matches"), F.count_if(h > a).alias("home_wins"),
                 F.count_if(h == a).alias("draws"), F.count_if(h < a).alias("away_wins"),
                 F.sum("home_cards_yellow").cast("bigint").alias("home_yellow_cards"),
                 F.sum("away_cards_yellow").cast("bigint").alias("away_yellow_cards"),
                 F.sum("home_cards_red").cast("bigint").alias("home_red_cards"),
                 F.sum("away_cards_red").cast("bigint").alias("away_red_cards"))
            .withColumn("home_win_share", safe_divide("home_wins", "matches")))


_STAT_SOURCES = ("home_possession", "away_possession", "home_sot", "away_sot", "home_total_shots",
                 "away_total_shots", "home_corners", "away_corners", "home_fouls", "away_fouls",
                 "home_cards_yellow", "away_cards_yellow", "home_cards_red", "away_cards_red",
                 "home_offsides", "away_offsides")


def team_match_stat_totals(matches: DataFrame) -> DataFrame:
    """Per-team totals and mean possession over home and away appearances."""
    m = played_latest(matches, ("home_team", "away_team", *_STAT_SOURCES))
    sides = side_rows(m, stats=["possession", "shots", "shots_on_target", "corners", "fouls",
                                "yellow_cards", "red_cards", "offsides"])
    return (sides.groupBy("team")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.avg("possession").alias("avg_possession"),
                 *[_sum_or_null(c).alias(c) for c in ("shots", "shots_on_target", "corners", "fouls",
                                                      "yellow_cards", "red_cards", "offsides")]))


def possession_bands(matches: DataFrame, width: int = 10) -> DataFrame:
    """Results by band of own possession (56 falls in band 50)."""
    m = played_latest(matches, ("home_team", "away_team", "home_possession", "away_possession"))
    sides = side_rows(m, stats=["possession"]).where(F.col("possession").isNotNull())
    banded = sides.withColumn("band", (F.floor(F.col("possession") / width) * width).cast("bigint"))
    r = F.col("result")
    return (banded.groupBy("band")
            .agg(F.count(F.lit(1)).alias("side_rows"), F.count_if(r == "W").alias("wins"),
                 F.count_if(r == "D").alias("draws"), F.count_if(r == "L").alias("losses"))
            .withColumn("win_rate", safe_divide("wins", "side_rows")))


def _record(sides: DataFrame, key: str) -> DataFrame:
    r = F.col("result")
    return (sides.groupBy(key)
            .agg(F.count(F.lit(1)).alias("matches"), F.count_if(r == "W").alias("wins"),
                 F.count_if(r == "D").alias("draws"), F.count_if(r == "L").alias("losses"),
                 F.sum("gf").cast("bigint").alias("goals_for"), F.sum("ga").cast("bigint").alias("goals_against"),
                 F.sum("points").cast("bigint").alias("points")))


def formation_records(matches: DataFrame) -> DataFrame:
    """Record of each formation a side lined up in."""
    m = played_latest(matches, ("home_team", "away_team", "home_formation", "away_formation"))
    sides = side_rows(m, stats=["formation"]).where(F.col("formation").isNotNull())
    rec = _record(sides, "formation")
    return rec.select("formation", "matches", "wins", "draws", "losses", "goals_for", "goals_against",
                      safe_divide("points", "matches").alias("points_per_match"))


def formation_matchups(matches: DataFrame) -> DataFrame:
    """Record of each formation against each opposing formation (both known)
    over played current versions: matches, results and points per match of
    the first formation.
    """
    m = played_latest(matches, ("home_team", "away_team", "home_formation", "away_formation"))
    sides = side_rows(m, stats=["formation", "opponent_formation"])
    known = sides.where(F.col("formation").isNotNull() & F.col("opponent_formation").isNotNull())
    r = F.col("result")
    return (known.groupBy("formation", "opponent_formation")
            .agg(F.count(F.lit(1)).alias("matches"), F.count_if(r == "W").alias("wins"),
                 F.count_if(r == "D").alias("draws"), F.count_if(r == "L").alias("losses"),
                 F.sum("points").alias("_pts"))
            .select("formation", "opponent_formation", "matches", "wins", "draws", "losses",
                    safe_divide("_pts", "matches").alias("points_per_match")))


def manager_records(matches: DataFrame) -> DataFrame:
    """Win, draw and loss record, points and teams managed per manager.

    Distinct teams are counted in two partial aggregations, per (manager,
    team) then per manager, so no task holds a manager's rows at once.
    """
    m = played_latest(matches, ("home_team", "away_team", "home_manager", "away_manager"))
    sides = side_rows(m, stats=["manager"]).where(F.col("manager").isNotNull())
    r = F.col("result")
    per_team = (sides.groupBy("manager", "team")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(r == "W").alias("w"),
                     F.count_if(r == "D").alias("d"), F.count_if(r == "L").alias("l"),
                     F.sum("points").alias("p")))
    return (per_team.groupBy("manager")
            .agg(F.sum("n").cast("bigint").alias("matches"), F.sum("w").cast("bigint").alias("wins"),
                 F.sum("d").cast("bigint").alias("draws"), F.sum("l").cast("bigint").alias("losses"),
                 F.sum("p").cast("bigint").alias("points"), F.count("team").alias("teams")))


def captain_records(matches: DataFrame) -> DataFrame:
    """Win, draw and loss record, points and goals of each captain (exact
    text, NULL skipped) over played current versions.
    """
    m = played_latest(matches, ("home_team", "away_team", "home_captain", "away_captain"))
    sides = side_rows(m, stats=["captain"]).where(F.col("captain").isNotNull())
    return _record(sides, "captain").select("captain", "matches", "wins", "draws", "losses", "points",
                                            "goals_for", "goals_against")


def clean_sheets(matches: DataFrame) -> DataFrame:
    """Matches without conceding per team."""
    sides = side_rows(played_latest(matches, ("home_team", "away_team")))
    return (sides.groupBy("team")
            .agg(F.count(F.lit(1)).alias("matches"), F.count_if(F.col("ga") == 0).alias("clean_sheets"))
            .withColumn("clean_sheet_rate", safe_divide("clean_sheets", "matches")))


def biggest_wins(matches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` widest winning margins, numbered 1..k."""
    h, a = F.col("home_score"), F.col("away_score")
    m = played_latest(matches, ("competition", "date", "home_team", "away_team")).where(h != a)
    home_won = h > a
    rows = m.select(
        "match_id", "date", "competition",
        F.when(home_won, F.col("home_team")).otherwise(F.col("away_team")).alias("winner"),
        F.when(home_won, F.col("away_team")).otherwise(F.col("home_team")).alias("loser"),
        F.greatest(h, a).cast("bigint").alias("winner_goals"),
        F.least(h, a).cast("bigint").alias("loser_goals"),
        F.abs(h - a).cast("bigint").alias("margin"),
        (h + a).alias("_total"))
    top = top_k_numbered(rows, [("margin", True), ("_total", True), "date", "match_id"], k)
    return top.select("pos", "match_id", "date", "competition", "winner", "loser", "winner_goals",
                      "loser_goals", "margin")


def goals_per_round(matches: DataFrame) -> DataFrame:
    """Goals per match in each round."""
    m = played_latest(matches, ("round",)).where(F.col("round").isNotNull())
    return (m.groupBy("round")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.sum(F.col("home_score") + F.col("away_score")).cast("bigint").alias("goals"))
            .withColumn("avg_goals", safe_divide("goals", "matches")))


def home_advantage(matches: DataFrame) -> DataFrame:
    """Share of home wins, draws and away wins per competition."""
    h, a = F.col("home_score"), F.col("away_score")
    return (played_latest(matches, ("competition",)).groupBy("competition")
            .agg(F.count(F.lit(1)).alias("matches"), F.count_if(h > a).alias("home_wins"),
                 F.count_if(h == a).alias("draws"), F.count_if(h < a).alias("away_wins"))
            .withColumn("home_win_share", safe_divide("home_wins", "matches")))


def venue_home_advantage(matches: DataFrame) -> DataFrame:
    """Home wins, draws and away wins per venue over played current
    versions, to tell grounds where the home side thrives from neutral ones.
    """
    h, a = F.col("home_score"), F.col("away_score")
    m = played_latest(matches, ("venue", "home_score", "away_score")).where(F.col("venue").isNotNull())
    return (m.groupBy("venue")
            .agg(F.count(F.lit(1)).alias("matches"), F.count_if(h > a).alias("home_wins"),
                 F.count_if(h == a).alias("draws"), F.count_if(h < a).alias("away_wins"))
            .withColumn("home_win_share", safe_divide("home_wins", "matches")))


def competition_goal_rollup(matches: DataFrame) -> DataFrame:
    """Played matches and goals by year and round, with year subtotals
    (level 1) and a grand total (level 2). A NULL round at level 0 is its
    own group, told apart from subtotals by the grouping level.
    """
    m = played_latest(matches, ("date", "round", "home_score", "away_score"))
    dated = (m.withColumn("year", F.year(calendar_date("date")).cast("int"))
             .where(F.col("year").isNotNull()))
    gid = F.grouping_id("year", "round")
    return (dated.rollup("year", "round")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.sum(F.col("home_score") + F.col("away_score")).cast("bigint").alias("goals"),
                 gid.alias("_gid"))
            .select(F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int").alias("level"),
                    "year", "round", "matches", "goals"))


# -------------------------------------------------------- delivery timing

def late_arrivals(matches: DataFrame, max_hours: float = 168.0) -> DataFrame:
    """Matches whose first result landed more than ``max_hours`` after kick-off.

    Kick-off is date plus start time in UTC (midnight when unknown); rows
    whose date cannot be read are ignored. The first result is the earliest
    delivery with a score text.
    """
    rows = (matches.where(F.col("score").isNotNull())
            .select("match_id", "loaded_at", "competition",
                    kickoff_utc("date", "start_time").alias("kickoff"))
            .where(F.col("kickoff").isNotNull()))
    first = (rows.groupBy("match_id")
             .agg(F.min(F.struct("loaded_at", "competition", "kickoff")).alias("_f"))
             .select("match_id", F.col("_f.competition").alias("competition"),
                     F.col("_f.kickoff").alias("kickoff"), F.col("_f.loaded_at").alias("first_result_at")))
    delay = (F.unix_micros("first_result_at") - F.unix_micros("kickoff")) / F.lit(3_600_000_000.0)
    return first.withColumn("delay_hours", delay).where(F.col("delay_hours") > max_hours)


# ------------------------------------------------------------- shoot-outs

def shootout_standings(matches: DataFrame) -> DataFrame:
    """Points table over current versions that keeps penalty shoot-outs as
    draws, with shoot-out wins and losses counted apart.
    """
    m = latest_versions(matches, ("home_team", "away_team", "score", "home_score", "away_score"))
    s = parse_score("score")
    normal = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    shoot = ~normal & s["shootout"]
    kept = (m.where(normal | shoot)
            .select("home_team", "away_team",
                    F.when(normal, F.col("home_score").cast("bigint")).otherwise(s["home_goals"]).alias("home_score"),
                    F.when(normal, F.col("away_score").cast("bigint")).otherwise(s["away_goals"]).alias("away_score"),
                    F.when(shoot, s["home_pens"]).alias("home_pens"),
                    F.when(shoot, s["away_pens"]).alias("away_pens")))
    sides = kept.select(F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_score").alias("gf"),
                 F.col("away_score").alias("ga"), F.col("home_pens").alias("pf"), F.col("away_pens").alias("pa")),
        F.struct(F.col("away_team").alias("team"), F.col("away_score").alias("gf"),
                 F.col("home_score").alias("ga"), F.col("away_pens").alias("pf"), F.col("home_pens").alias("pa")))))
    gf, ga = F.col("gf"), F.col("ga")
    # A shoot-out is a draw whatever its text says about the goals.
    shootout = F.col("pf").isNotNull()
    return (sides.groupBy("team")
            .agg(F.count(F.lit(1)).alias("matches_played"), F.count_if(~shootout & (gf > ga)).alias("wins"),
                 F.count_if(shootout | (gf == ga)).alias("draws"), F.count_if(~shootout & (gf < ga)).alias("losses"),
                 F.count_if(F.col("pf") > F.col("pa")).alias("shootout_wins"),
                 F.count_if(F.col("pf") < F.col("pa")).alias("shootout_losses"),
                 F.sum("gf").cast("bigint").alias("goals_scored"), F.sum("ga").cast("bigint").alias("goals_conceded"))
            .select("team", "matches_played", "wins", "draws", "losses", "shootout_wins", "shootout_losses",
                    (F.col("wins") * 3 + F.col("draws")).cast("bigint").alias("points"),
                    "goals_scored", "goals_conceded"))


# ----------------------------------------------------------- reference SQL

_LATEST_SQL = """
  SELECT * FROM raw_matches
  QUALIFY ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
"""

_PLAYED_SQL = f"SELECT * FROM ({_LATEST_SQL}) WHERE home_score IS NOT NULL AND away_score IS NOT NULL"

_SIDES_SQL = f"""
  SELECT match_id, competition, date, start_time, home_team AS team, away_team AS opponent,
         CAST(home_score AS BIGINT) AS gf, CAST(away_score AS BIGINT) AS ga,
         home_possession AS possession, home_sot AS sot, home_total_shots AS shots, home_corners AS corners,
         home_fouls AS fouls, home_cards_yellow AS yc, home_cards_red AS rc, home_offsides AS offsides,
         home_formation AS formation, home_manager AS manager
  FROM ({_PLAYED_SQL})
  UNION ALL
  SELECT match_id, competition, date, start_time, away_team, home_team,
         CAST(away_score AS BIGINT), CAST(home_score AS BIGINT),
         away_possession, away_sot, away_total_shots, away_corners, away_fouls, away_cards_yellow,
         away_cards_red, away_offsides, away_formation, away_manager
  FROM ({_PLAYED_SQL})
"""

_RESULT_SQL = f"""
  SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf < ga THEN 'L' ELSE 'D' END AS result,
         CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts
  FROM ({_SIDES_SQL})
"""

LATEST_MATCH_VERSIONS_SQL = """
WITH d AS (
  SELECT DISTINCT match_id, loaded_at, competition, date, round, home_team, away_team, score, home_score, away_score
  FROM raw_matches
)
SELECT match_id, loaded_at, competition, date, round, home_team, away_team, score, home_score, away_score,
       COUNT(*) OVER (PARTITION BY match_id) AS n_versions
FROM d QUALIFY ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
"""

CURRENT_MATCHES_SQL = f"""
SELECT match_id, loaded_at, competition, date, round, home_team, away_team, home_score, away_score
FROM ({_LATEST_SQL})
"""

CURRENT_STANDINGS_SQL = f"""
SELECT team, COUNT(*) AS matches_played,
       COUNT(*) FILTER (WHERE result = 'W') AS wins, COUNT(*) FILTER (WHERE result = 'D') AS draws,
       COUNT(*) FILTER (WHERE result = 'L') AS losses, CAST(SUM(pts) AS BIGINT) AS points,
       CAST(SUM(gf) AS BIGINT) AS goals_scored, CAST(SUM(ga) AS BIGINT) AS goals_conceded,
       CAST(SUM(gf) - SUM(ga) AS BIGINT) AS goal_difference
FROM ({_RESULT_SQL}) GROUP BY team
"""

DAILY_GOALS_SQL = f"""
SELECT date, COUNT(*) AS matches, CAST(SUM(home_score + away_score) AS BIGINT) AS goals,
       COUNT(*) FILTER (WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                          AND TRY_STRPTIME(date || ' ' || COALESCE(start_time, '00:00'), '%Y-%m-%d %H:%M') IS NOT NULL
                          AND epoch_us(CAST(loaded_at AS TIMESTAMP))
                              - epoch_us(TRY_STRPTIME(date || ' ' || COALESCE(start_time, '00:00'), '%Y-%m-%d %H:%M'))
                              > 168 * 3600000000) AS late_matches
FROM ({_PLAYED_SQL}) GROUP BY date
"""

STANDINGS_BY_COMPETITION_SQL = f"""
SELECT competition, team, COUNT(*) AS matches_played,
       COUNT(*) FILTER (WHERE result = 'W') AS wins, COUNT(*) FILTER (WHERE result = 'D') AS draws,
       COUNT(*) FILTER (WHERE result = 'L') AS losses, CAST(SUM(pts) AS BIGINT) AS points,
       CAST(SUM(gf) AS BIGINT) AS goals_scored, CAST(SUM(ga) AS BIGINT) AS goals_conceded,
       CAST(SUM(gf) - SUM(ga) AS BIGINT) AS goal_difference
FROM ({_RESULT_SQL}) GROUP BY competition, team
"""

HEAD_TO_HEAD_SQL = f"""
WITH p AS (
  SELECT LEAST(home_team, away_team) AS team_a, GREATEST(home_team, away_team) AS team_b,
         CAST(CASE WHEN home_team < away_team THEN home_score ELSE away_score END AS BIGINT) AS ag,
         CAST(CASE WHEN home_team < away_team THEN away_score ELSE home_score END AS BIGINT) AS bg
  FROM ({_PLAYED_SQL})
  WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND home_team <> away_team
)
SELECT team_a, team_b, COUNT(*) AS matches, COUNT(*) FILTER (WHERE ag > bg) AS a_wins,
       COUNT(*) FILTER (WHERE ag < bg) AS b_wins, COUNT(*) FILTER (WHERE ag = bg) AS draws,
       CAST(SUM(ag) AS BIGINT) AS a_goals, CAST(SUM(bg) AS BIGINT) AS b_goals
FROM p GROUP BY team_a, team_b
"""

TEAM_FORM_LAST5_SQL = f"""
WITH r AS (
  SELECT team, result, pts, date,
         ROW_NUMBER() OVER (PARTITION BY team ORDER BY date DESC NULLS LAST, start_time DESC NULLS LAST,
                            match_id DESC) AS pos
  FROM ({_RESULT_SQL})
)
SELECT team, STRING_AGG(result, '' ORDER BY pos DESC) AS form, CAST(SUM(pts) AS BIGINT) AS points_last5,
       MAX(CASE WHEN pos = 1 THEN date END) AS last_date
FROM r WHERE pos <= 5 GROUP BY team
"""

CUMULATIVE_POINTS_SQL = f"""
WITH d AS (
  SELECT team, date, COUNT(*) AS matches, CAST(SUM(pts) AS BIGINT) AS points
  FROM ({_RESULT_SQL}) WHERE date IS NOT NULL GROUP BY team, date
)
SELECT team, date, matches, points,
       CAST(SUM(points) OVER (PARTITION BY team ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS cumulative_points
FROM d
"""

ATTENDANCE_BY_VENUE_SQL = f"""
WITH a AS (
  SELECT venue, TRY_CAST(REPLACE(attendance, ',', '') AS BIGINT) AS crowd
  FROM ({_LATEST_SQL})
  WHERE venue IS NOT NULL AND regexp_full_match(REPLACE(attendance, ',', ''), '[0-9]+')
)
SELECT venue, COUNT(*) AS matches, CAST(SUM(crowd) AS BIGINT) AS total_attendance,
       CAST(SUM(crowd) AS DOUBLE) / COUNT(*) AS avg_attendance, MAX(crowd) AS max_attendance
FROM a GROUP BY venue
"""

REFEREE_DISCIPLINE_SQL = f"""
WITH s AS (
  SELECT referee, home_cards_yellow AS y, home_cards_red AS r, home_fouls AS f, match_id, 1 AS h FROM ({_PLAYED_SQL})
  WHERE referee IS NOT NULL
  UNION ALL
  SELECT referee, away_cards_yellow, away_cards_red, away_fouls, match_id, 0 FROM ({_PLAYED_SQL})
  WHERE referee IS NOT NULL
)
SELECT referee, COUNT(*) FILTER (WHERE h = 1) AS matches, CAST(SUM(y) AS BIGINT) AS yellow_cards,
       CAST(SUM(r) AS BIGINT) AS red_cards, CAST(SUM(f) AS BIGINT) AS fouls,
       CAST(SUM(y) AS DOUBLE) / COUNT(*) FILTER (WHERE h = 1) AS yellow_per_match
FROM s GROUP BY referee
"""

REFEREE_HOME_BIAS_SQL = f"""
SELECT referee, COUNT(*) AS matches, COUNT(*) FILTER (WHERE home_score > away_score) AS home_wins,
       COUNT(*) FILTER (WHERE home_score = away_score) AS draws,
       COUNT(*) FILTER (WHERE home_score < away_score) AS away_wins,
       CAST(SUM(home_cards_yellow) AS BIGINT) AS home_yellow_cards,
       CAST(SUM(away_cards_yellow) AS BIGINT) AS away_yellow_cards,
       CAST(SUM(home_cards_red) AS BIGINT) AS home_red_cards, CAST(SUM(away_cards_red) AS BIGINT) AS away_red_cards,
       CAST(COUNT(*) FILTER (WHERE home_score > away_score) AS DOUBLE) / COUNT(*) AS home_win_share
FROM ({_PLAYED_SQL}) WHERE referee IS NOT NULL GROUP BY referee
"""

TEAM_MATCH_STAT_TOTALS_SQL = f"""
SELECT team, COUNT(*) AS matches, AVG(possession) AS avg_possession, CAST(SUM(shots) AS BIGINT) AS shots,
       CAST(SUM(sot) AS BIGINT) AS shots_on_target, CAST(SUM(corners) AS BIGINT) AS corners,
       CAST(SUM(fouls) AS BIGINT) AS fouls, CAST(SUM(yc) AS BIGINT) AS yellow_cards,
       CAST(SUM(rc) AS BIGINT) AS red_cards, CAST(SUM(offsides) AS BIGINT) AS offsides
FROM ({_SIDES_SQL}) GROUP BY team
"""

POSSESSION_BANDS_SQL = f"""
SELECT CAST(FLOOR(possession / 10) * 10 AS BIGINT) AS band, COUNT(*) AS side_rows,
       COUNT(*) FILTER (WHERE result = 'W') AS wins, COUNT(*) FILTER (WHERE result = 'D') AS draws,
       COUNT(*) FILTER (WHERE result = 'L') AS losses,
       CAST(COUNT(*) FILTER (WHERE result = 'W') AS DOUBLE) / COUNT(*) AS win_rate
FROM ({_RESULT_SQL}) WHERE possession IS NOT NULL GROUP BY 1
"""

FORMATION_RECORDS_SQL = f"""
SELECT formation, COUNT(*) AS matches, COUNT(*) FILTER (WHERE result = 'W') AS wins,
       COUNT(*) FILTER (WHERE result = 'D') AS draws, COUNT(*) FILTER (WHERE result = 'L') AS losses,
       CAST(SUM(gf) AS BIGINT) AS goals_for, CAST(SUM(ga) AS BIGINT) AS goals_against,
       CAST(SUM(pts) AS DOUBLE) / COUNT(*) AS points_per_match
FROM ({_RESULT_SQL}) WHERE formation IS NOT NULL GROUP BY formation
"""

FORMATION_MATCHUPS_SQL = f"""
WITH s AS (
  SELECT home_formation AS f, away_formation AS o, CAST(home_score AS BIGINT) AS gf, CAST(away_score AS BIGINT) AS ga
  FROM ({_PLAYED_SQL})
  UNION ALL
  SELECT away_formation, home_formation, CAST(away_score AS BIGINT), CAST(home_score AS BIGINT) FROM ({_PLAYED_SQL})
)
SELECT f AS formation, o AS opponent_formation, COUNT(*) AS matches, COUNT(*) FILTER (WHERE gf > ga) AS wins,
       COUNT(*) FILTER (WHERE gf = ga) AS draws, COUNT(*) FILTER (WHERE gf < ga) AS losses,
       CAST(3 * COUNT(*) FILTER (WHERE gf > ga) + COUNT(*) FILTER (WHERE gf = ga) AS DOUBLE) / COUNT(*)
         AS points_per_match
FROM s WHERE f IS NOT NULL AND o IS NOT NULL GROUP BY f, o
"""

MANAGER_RECORDS_SQL = f"""
SELECT manager, COUNT(*) AS matches, COUNT(*) FILTER (WHERE result = 'W') AS wins,
       COUNT(*) FILTER (WHERE result = 'D') AS draws, COUNT(*) FILTER (WHERE result = 'L') AS losses,
       CAST(SUM(pts) AS BIGINT) AS points, COUNT(DISTINCT team) AS teams
FROM ({_RESULT_SQL}) WHERE manager IS NOT NULL GROUP BY manager
"""

CAPTAIN_RECORDS_SQL = f"""
WITH s AS (
  SELECT home_captain AS captain, CAST(home_score AS BIGINT) AS gf, CAST(away_score AS BIGINT) AS ga
  FROM ({_PLAYED_SQL})
  UNION ALL
  SELECT away_captain, CAST(away_score AS BIGINT), CAST(home_score AS BIGINT) FROM ({_PLAYED_SQL})
)
SELECT captain, COUNT(*) AS matches, COUNT(*) FILTER (WHERE gf > ga) AS wins,
       COUNT(*) FILTER (WHERE gf = ga) AS draws, COUNT(*) FILTER (WHERE gf < ga) AS losses,
       CAST(3 * COUNT(*) FILTER (WHERE gf > ga) + COUNT(*) FILTER (WHERE gf = ga) AS BIGINT) AS points,
       CAST(SUM(gf) AS BIGINT) AS goals_for, CAST(SUM(ga) AS BIGINT) AS goals_against
FROM s WHERE captain IS NOT NULL GROUP BY captain
"""

CLEAN_SHEETS_SQL = f"""
SELECT team, COUNT(*) AS matches, COUNT(*) FILTER (WHERE ga = 0) AS clean_sheets,
       CAST(COUNT(*) FILTER (WHERE ga = 0) AS DOUBLE) / COUNT(*) AS clean_sheet_rate
FROM ({_SIDES_SQL}) GROUP BY team
"""

BIGGEST_WINS_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY ABS(home_score - away_score) DESC, home_score + away_score DESC,
                                 date ASC NULLS LAST, match_id ASC) AS INTEGER) AS pos,
         match_id, date, competition,
         CASE WHEN home_score > away_score THEN home_team ELSE away_team END AS winner,
         CASE WHEN home_score > away_score THEN away_team ELSE home_team END AS loser,
         CAST(GREATEST(home_score, away_score) AS BIGINT) AS winner_goals,
         CAST(LEAST(home_score, away_score) AS BIGINT) AS loser_goals,
         CAST(ABS(home_score - away_score) AS BIGINT) AS margin
  FROM ({_PLAYED_SQL}) WHERE home_score <> away_score
) WHERE pos <= 10
"""

GOALS_PER_ROUND_SQL = f"""
SELECT round, COUNT(*) AS matches, CAST(SUM(home_score + away_score) AS BIGINT) AS goals,
       SUM(home_score + away_score) / COUNT(*) AS avg_goals
FROM ({_PLAYED_SQL}) WHERE round IS NOT NULL GROUP BY round
"""

HOME_ADVANTAGE_SQL = f"""
SELECT competition, COUNT(*) AS matches, COUNT(*) FILTER (WHERE home_score > away_score) AS home_wins,
       COUNT(*) FILTER (WHERE home_score = away_score) AS draws,
       COUNT(*) FILTER (WHERE home_score < away_score) AS away_wins,
       CAST(COUNT(*) FILTER (WHERE home_score > away_score) AS DOUBLE) / COUNT(*) AS home_win_share
FROM ({_PLAYED_SQL}) GROUP BY competition
"""

VENUE_HOME_ADVANTAGE_SQL = f"""
SELECT venue, COUNT(*) AS matches, COUNT(*) FILTER (WHERE home_score > away_score) AS home_wins,
       COUNT(*) FILTER (WHERE home_score = away_score) AS draws,
       COUNT(*) FILTER (WHERE home_score < away_score) AS away_wins,
       CAST(COUNT(*) FILTER (WHERE home_score > away_score) AS DOUBLE) / COUNT(*) AS home_win_share
FROM ({_PLAYED_SQL}) WHERE venue IS NOT NULL GROUP BY venue
"""

COMPETITION_GOAL_ROLLUP_SQL = f"""
WITH d AS (
  SELECT CAST(year(TRY_STRPTIME(date, '%Y-%m-%d')) AS INTEGER) AS year, round, home_score + away_score AS g
  FROM ({_PLAYED_SQL})
  WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL
)
SELECT CAST(CASE GROUPING(year, round) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       year, round, COUNT(*) AS matches, CAST(SUM(g) AS BIGINT) AS goals
FROM d GROUP BY ROLLUP (year, round)
"""

LATE_ARRIVALS_SQL = """
WITH k AS (
  SELECT match_id, loaded_at, competition,
         CAST(TRY_STRPTIME(date || ' ' || COALESCE(start_time, '00:00'), '%Y-%m-%d %H:%M') AS TIMESTAMP) AS kickoff
  FROM raw_matches
  WHERE score IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL
), f AS (
  SELECT match_id, competition, kickoff, CAST(loaded_at AS TIMESTAMP) AS first_result_at
  FROM k WHERE kickoff IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY loaded_at, competition, kickoff) = 1
)
SELECT match_id, competition, kickoff, first_result_at,
       (epoch_us(first_result_at) - epoch_us(kickoff)) / 3600000000.0 AS delay_hours
FROM f WHERE (epoch_us(first_result_at) - epoch_us(kickoff)) / 3600000000.0 > 168
"""

SHOOTOUT_STANDINGS_SQL = f"""
WITH l AS (
  SELECT home_team, away_team, home_score, away_score, TRIM(score, ' ') AS s FROM ({_LATEST_SQL})
), k AS (
  SELECT home_team, away_team,
         CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL THEN CAST(home_score AS BIGINT)
              ELSE TRY_CAST(regexp_extract(s, '^\\(([0-9]+)\\)([0-9]+)[–-]([0-9]+)\\(([0-9]+)\\)$', 2) AS BIGINT) END AS hs,
         CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL THEN CAST(away_score AS BIGINT)
              ELSE TRY_CAST(regexp_extract(s, '^\\(([0-9]+)\\)([0-9]+)[–-]([0-9]+)\\(([0-9]+)\\)$', 3) AS BIGINT) END AS aws,
         CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL THEN NULL
              ELSE TRY_CAST(regexp_extract(s, '^\\(([0-9]+)\\)([0-9]+)[–-]([0-9]+)\\(([0-9]+)\\)$', 1) AS BIGINT) END AS hp,
         CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL THEN NULL
              ELSE TRY_CAST(regexp_extract(s, '^\\(([0-9]+)\\)([0-9]+)[–-]([0-9]+)\\(([0-9]+)\\)$', 4) AS BIGINT) END AS ap
  FROM l
  WHERE (home_score IS NOT NULL AND away_score IS NOT NULL)
     OR regexp_full_match(s, '\\(([0-9]+)\\)([0-9]+)[–-]([0-9]+)\\(([0-9]+)\\)')
), s AS (
  SELECT home_team AS team, hs AS gf, aws AS ga, hp AS pf, ap AS pa FROM k
  UNION ALL
  SELECT away_team, aws, hs, ap, hp FROM k
)
SELECT team, COUNT(*) AS matches_played, COUNT(*) FILTER (WHERE pf IS NULL AND gf > ga) AS wins,
       COUNT(*) FILTER (WHERE pf IS NOT NULL OR gf = ga) AS draws,
       COUNT(*) FILTER (WHERE pf IS NULL AND gf < ga) AS losses,
       COUNT(*) FILTER (WHERE pf > pa) AS shootout_wins, COUNT(*) FILTER (WHERE pf < pa) AS shootout_losses,
       3 * COUNT(*) FILTER (WHERE pf IS NULL AND gf > ga) + COUNT(*) FILTER (WHERE pf IS NOT NULL OR gf = ga) AS points,
       CAST(SUM(gf) AS BIGINT) AS goals_scored, CAST(SUM(ga) AS BIGINT) AS goals_conceded
FROM s GROUP BY team
"""
