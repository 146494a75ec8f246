"""Cross-table reconciliation: team files against match results and against
their players, the wide team file unpivoted, and team-name spellings.

Both sides of each comparison are first aggregated to the same
(competition, team) grain, so the join moves one row per team and
competition; adaptive execution broadcasts a side only when its measured
size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import canonical_name
from touchline.operators.versions import latest_versions

MIRROR_SUFFIX = "_against"


def team_file_rows(teams: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (competition, team) of the team file; rows equal in those
    two columns are copies, so each column's value is the group's value. On
    numeric columns the per-column max is a hash aggregate combined map-side.
    """
    return teams.groupBy("competition", "team").agg(*[F.max(c).alias(c) for c in columns])


def team_totals_reconciliation(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Each team file's goals against the goals its team scored in the
    current match versions of the same competition (0 when none).
    """
    t = team_file_rows(teams, ["goals"]).withColumnRenamed("goals", "team_file_goals")
    m = latest_versions(matches, ("competition", "home_team", "away_team", "home_score", "away_score"))
    sides = m.select("competition", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_score").alias("g")),
        F.struct(F.col("away_team").alias("team"), F.col("away_score").alias("g")))))
    scored = (sides.where(F.col("g").isNotNull()).groupBy("competition", "team")
              .agg(F.sum("g").cast("bigint").alias("match_goals")))
    joined = t.join(scored, ["competition", "team"], "left")
    goals = F.coalesce(F.col("match_goals"), F.lit(0)).cast("bigint")
    return joined.select("competition", "team", F.col("team_file_goals").cast("bigint").alias("team_file_goals"),
                         goals.alias("match_goals"),
                         (F.col("team_file_goals") - goals).cast("bigint").alias("difference"))


def player_team_reconciliation(teams: DataFrame, players: DataFrame) -> DataFrame:
    """Each team file's goals, assists and shots against the sums of its
    players in the same competition; the goal gap is mostly own goals.
    """
    t = team_file_rows(teams, ["goals", "assists", "shots"])
    p = (players.dropDuplicates().groupBy("competition", "team")
         .agg(F.sum("goals").cast("bigint").alias("player_goals"),
              F.sum("assists").cast("bigint").alias("player_assists"),
              F.sum("shots").cast("bigint").alias("player_shots")))
    j = t.join(p, ["competition", "team"], "left")
    return j.select("competition", "team", F.col("goals").cast("bigint").alias("team_goals"), "player_goals",
                    F.col("assists").cast("bigint").alias("team_assists"), "player_assists",
                    F.col("shots").cast("bigint").alias("team_shots"), "player_shots",
                    (F.col("goals") - F.col("player_goals")).cast("bigint").alias("goal_gap"))


def mirrored_metrics(columns: list[str]) -> list[str]:
    """Metric columns that have an ``_against`` mirror, in file order.

    A metric may itself end in ``_against`` (``on_goals_against`` is
    mirrored by ``on_goals_against_against``), so the rule is only that the
    mirror exists.
    """
    present = set(columns)
    return [c for c in columns if f"{c}{MIRROR_SUFFIX}" in present]


def team_metrics_unpivot(teams: DataFrame) -> DataFrame:
    """One row per competition, team and mirrored metric, with the value for
    and against the team as doubles (NULL kept).
    """
    metrics = mirrored_metrics(teams.columns)
    rows = team_file_rows(teams, [c for m in metrics for c in (m, f"{m}{MIRROR_SUFFIX}")])
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value_for"),
                               F.col(f"{m}{MIRROR_SUFFIX}").cast("double").alias("value_against"))
                      for m in metrics])
    return rows.select("competition", "team", F.inline(pairs))


def team_name_variants(matches: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Team names spelled in more than one way across the three tables.

    Rows per exact spelling are counted first (partial aggregation), so the
    Unicode key is computed once per distinct spelling, not per row.
    """
    names = (matches.select(F.inline(F.array(F.struct(F.col("home_team").alias("spelling")),
                                             F.struct(F.col("away_team").alias("spelling")))))
             .unionByName(players.select(F.col("team").alias("spelling")))
             .unionByName(teams.select(F.col("team").alias("spelling")))
             .where(F.col("spelling").isNotNull()))
    counted = (names.groupBy("spelling").agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("canonical", canonical_name("spelling")))
    spellings = counted.groupBy("canonical").agg(F.collect_list(F.struct("spelling", "rows")).alias("found"))
    return spellings.where(F.size("found") >= 2).select("canonical", F.inline("found"))


# ----------------------------------------------------------- reference SQL

_LATEST_SQL = """
  SELECT * FROM raw_matches QUALIFY ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
"""

TEAM_TOTALS_RECONCILIATION_SQL = f"""
WITH t AS (SELECT DISTINCT competition, team, goals FROM raw_teams),
s AS (
  SELECT competition, home_team AS team, home_score AS g FROM ({_LATEST_SQL})
  UNION ALL SELECT competition, away_team, away_score FROM ({_LATEST_SQL})
),
m AS (SELECT competition, team, CAST(SUM(g) AS BIGINT) AS mg FROM s WHERE g IS NOT NULL GROUP BY competition, team)
SELECT t.competition, t.team, CAST(t.goals AS BIGINT) AS team_file_goals, COALESCE(m.mg, 0) AS match_goals,
       CAST(t.goals - COALESCE(m.mg, 0) AS BIGINT) AS difference
FROM t LEFT JOIN m ON t.competition = m.competition AND t.team = m.team
"""

PLAYER_TEAM_RECONCILIATION_SQL = """
WITH t AS (SELECT DISTINCT competition, team, goals, assists, shots FROM raw_teams),
p AS (
  SELECT competition, team, CAST(SUM(goals) AS BIGINT) AS pg, CAST(SUM(assists) AS BIGINT) AS pa,
         CAST(SUM(shots) AS BIGINT) AS ps
  FROM (SELECT DISTINCT * FROM raw_players) GROUP BY competition, team
)
SELECT t.competition, t.team, CAST(t.goals AS BIGINT) AS team_goals, p.pg AS player_goals,
       CAST(t.assists AS BIGINT) AS team_assists, p.pa AS player_assists,
       CAST(t.shots AS BIGINT) AS team_shots, p.ps AS player_shots, CAST(t.goals - p.pg AS BIGINT) AS goal_gap
FROM t LEFT JOIN p ON t.competition = p.competition AND t.team = p.team
"""

TEAM_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT home_team AS s FROM raw_matches UNION ALL SELECT away_team FROM raw_matches
  UNION ALL SELECT team FROM raw_players UNION ALL SELECT team FROM raw_teams
), c AS (
  SELECT s AS spelling, COUNT(*) AS rows, lower(trim(nfc_normalize(s))) AS canonical
  FROM n WHERE s IS NOT NULL GROUP BY s
)
SELECT canonical, spelling, rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING COUNT(*) >= 2)
"""
