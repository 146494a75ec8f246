"""Runnable jobs: each reads the raw tables under a base folder and returns
the result DataFrame of one model, report, check or analysis.

Every function takes ``(spark, base)`` where ``base`` holds the raw Parquet
tables (``raw_matches``, ``raw_players``, ``raw_teams``, ``raw_events``, ``landed_lines``,
``landed_files``).
They are thin: the work lives in ``touchline.plans`` and
``touchline.streaming`` as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import (checks, competitions, events, file_updates, forecasts, gold, histories, models, pipeline, player_search,
                             players, ratings, reconcile, reports, silver, tournaments)
from touchline.session import fresh_work_dir
from touchline.streaming import matches as streams
from touchline.streaming import score_alerts as alerts
from touchline.sources import landed_csv, landed_files, tables


def _silver_matches(spark: SparkSession, base: str) -> DataFrame:
    return silver.silver_team_matches(tables.raw_matches(spark, base))


def _silver_players(spark: SparkSession, base: str) -> DataFrame:
    return silver.silver_players(tables.raw_players(spark, base))


# ------------------------------------------------------------------ silver

def silver_team_matches(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Replace the silver team-match table: one row per side of every delivered match row with its own score.

    Like every job that writes, it keeps its tables under ``root``, or in a
    new folder of the shared work area.
    """
    return pipeline.replace_table(spark, "silver_team_matches", _silver_matches(spark, base),
                                  root or fresh_work_dir(spark, "silver"))


def silver_players(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Replace the silver player table: player rows with recorded goals, eighteen known columns."""
    return pipeline.replace_table(spark, "silver_players", _silver_players(spark, base),
                                  root or fresh_work_dir(spark, "silver"))


# -------------------------------------------------------------------- gold

def team_standings(spark: SparkSession, base: str) -> DataFrame:
    """Points table per team over every delivered match row."""
    return gold.team_standings(_silver_matches(spark, base))


def golden_boot_race(spark: SparkSession, base: str) -> DataFrame:
    """Top fifteen outfield scorers, ranked."""
    return gold.golden_boot_race(_silver_players(spark, base))


def top_scorers(spark: SparkSession, base: str) -> DataFrame:
    """Twenty outfield players with most goals, then assists."""
    return gold.top_scorers(_silver_players(spark, base))


def top_attackers(spark: SparkSession, base: str) -> DataFrame:
    """Outfield attacking totals and rates per team."""
    return gold.top_attackers(_silver_players(spark, base))


def most_efficient_teams(spark: SparkSession, base: str) -> DataFrame:
    """Shot conversion per team with more than five outfield shots."""
    return gold.most_efficient_teams(_silver_players(spark, base))


def discipline_table(spark: SparkSession, base: str) -> DataFrame:
    """Cards, fouls and players used per team."""
    return gold.discipline_table(_silver_players(spark, base))


def comeback_matches(spark: SparkSession, base: str) -> DataFrame:
    """Won matches in which the loser scored, over every delivered row."""
    return gold.comeback_matches(tables.raw_matches(spark, base))


def player_of_tournament(spark: SparkSession, base: str) -> DataFrame:
    """Twenty best outfield players by weighted score per game."""
    return gold.player_of_tournament(_silver_players(spark, base))


# ----------------------------------------------------------------- reports

def team_options(spark: SparkSession, base: str) -> DataFrame:
    """Team filter choices: the teams of the points table."""
    return reports.team_options(_silver_matches(spark, base))


def round_options(spark: SparkSession, base: str) -> DataFrame:
    """Round filter choices: distinct non-NULL rounds."""
    return reports.round_options(tables.raw_matches(spark, base))


def standings_report(spark: SparkSession, base: str, team: str | None = None) -> DataFrame:
    """Labelled points table, optionally one team."""
    return reports.standings_report(team_standings(spark, base), team=team)


def scorer_report(spark: SparkSession, base: str, team: str | None = None, k: int = 10) -> DataFrame:
    """First k golden boot rows with labels, team filter after the cut."""
    return reports.scorer_report(golden_boot_race(spark, base), team=team, k=k)


def efficiency_report(spark: SparkSession, base: str, team: str | None = None, k: int = 10) -> DataFrame:
    """k teams with the best shot conversion, team filter after the cut."""
    return reports.efficiency_report(most_efficient_teams(spark, base), team=team, k=k)


def comeback_report(spark: SparkSession, base: str, team: str | None = None,
                    round_name: str | None = None) -> DataFrame:
    """Comeback matches newest first, optional winner and round filters."""
    return reports.comeback_report(comeback_matches(spark, base), team=team, round_name=round_name)


def player_report(spark: SparkSession, base: str, team: str | None = None, k: int = 10) -> DataFrame:
    """First k rated players with labels, team filter after the cut."""
    return reports.player_report(_silver_players(spark, base), team=team, k=k)


def discipline_report(spark: SparkSession, base: str, team: str | None = None, k: int = 10) -> DataFrame:
    """k teams with most yellow cards, team filter after the cut."""
    return reports.discipline_report(discipline_table(spark, base), team=team, k=k)


def scorer_series(spark: SparkSession, base: str, team: str | None = None, n: int = 5) -> DataFrame:
    """Chart data of the scorer report."""
    return reports.scorer_series(scorer_report(spark, base, team=team), n=n)


def efficiency_series(spark: SparkSession, base: str, team: str | None = None, n: int = 8) -> DataFrame:
    """Chart data of the efficiency report."""
    return reports.efficiency_series(efficiency_report(spark, base, team=team), n=n)


def discipline_series(spark: SparkSession, base: str, team: str | None = None, n: int = 8) -> DataFrame:
    """Chart data of the discipline report."""
    return reports.discipline_series(discipline_report(spark, base, team=team), n=n)


def match_preview(spark: SparkSession, base: str) -> DataFrame:
    """Five rows of the silver team-match table."""
    return reports.match_preview(_silver_matches(spark, base))


def scorer_preview(spark: SparkSession, base: str) -> DataFrame:
    """Five top scorers of the silver player table."""
    return reports.scorer_preview(_silver_players(spark, base))


# ------------------------------------------------- version-aware analytics

def latest_match_versions(spark: SparkSession, base: str) -> DataFrame:
    """One row per match_id: its latest delivery and how many distinct ones there were."""
    return competitions.latest_match_versions(tables.raw_matches(spark, base))


def standings_by_competition(spark: SparkSession, base: str) -> DataFrame:
    """Points table per competition and team over played current versions."""
    return competitions.standings_by_competition(tables.raw_matches(spark, base))


def head_to_head(spark: SparkSession, base: str) -> DataFrame:
    """Record of every unordered pair of teams that met in a played match."""
    return competitions.head_to_head(tables.raw_matches(spark, base))


def team_form_last5(spark: SparkSession, base: str) -> DataFrame:
    """Each team's last ``n`` results as a W/D/L string, oldest first, with the points they earned."""
    return competitions.team_form_last5(tables.raw_matches(spark, base))


def cumulative_points(spark: SparkSession, base: str) -> DataFrame:
    """Points per team and match date with the running total up to that date."""
    return competitions.cumulative_points(tables.raw_matches(spark, base))


def attendance_by_venue(spark: SparkSession, base: str) -> DataFrame:
    """Crowd figures per venue from the attendance text of current versions."""
    return competitions.attendance_by_venue(tables.raw_matches(spark, base))


def referee_discipline(spark: SparkSession, base: str) -> DataFrame:
    """Cards and fouls per referee over played current versions."""
    return competitions.referee_discipline(tables.raw_matches(spark, base))


def referee_home_bias(spark: SparkSession, base: str) -> DataFrame:
    """Results and cards by side per referee over played current versions."""
    return competitions.referee_home_bias(tables.raw_matches(spark, base))


def team_match_stat_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-team totals and mean possession over home and away appearances."""
    return competitions.team_match_stat_totals(tables.raw_matches(spark, base))


def possession_bands(spark: SparkSession, base: str) -> DataFrame:
    """Results by band of own possession (56 falls in band 50)."""
    return competitions.possession_bands(tables.raw_matches(spark, base))


def formation_records(spark: SparkSession, base: str) -> DataFrame:
    """Record of each formation a side lined up in."""
    return competitions.formation_records(tables.raw_matches(spark, base))


def formation_matchups(spark: SparkSession, base: str) -> DataFrame:
    """Record of each formation against each opposing formation."""
    return competitions.formation_matchups(tables.raw_matches(spark, base))


def manager_records(spark: SparkSession, base: str) -> DataFrame:
    """Win, draw and loss record, points and teams managed per manager."""
    return competitions.manager_records(tables.raw_matches(spark, base))


def captain_records(spark: SparkSession, base: str) -> DataFrame:
    """Win, draw and loss record, points and goals of each captain."""
    return competitions.captain_records(tables.raw_matches(spark, base))


def clean_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Matches without conceding per team."""
    return competitions.clean_sheets(tables.raw_matches(spark, base))


def biggest_wins(spark: SparkSession, base: str) -> DataFrame:
    """The ``k`` widest winning margins, numbered 1..k."""
    return competitions.biggest_wins(tables.raw_matches(spark, base))


def goals_per_round(spark: SparkSession, base: str) -> DataFrame:
    """Goals per match in each round."""
    return competitions.goals_per_round(tables.raw_matches(spark, base))


def home_advantage(spark: SparkSession, base: str) -> DataFrame:
    """Share of home wins, draws and away wins per competition."""
    return competitions.home_advantage(tables.raw_matches(spark, base))


def competition_goal_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Played matches and goals by year and round, with year subtotals and a grand total."""
    return competitions.competition_goal_rollup(tables.raw_matches(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Matches whose first result landed more than ``max_hours`` after kick-off."""
    return competitions.late_arrivals(tables.raw_matches(spark, base))


def venue_home_advantage(spark: SparkSession, base: str) -> DataFrame:
    """Home wins, draws and away wins per venue over played current versions."""
    return competitions.venue_home_advantage(tables.raw_matches(spark, base))


def shootout_standings(spark: SparkSession, base: str) -> DataFrame:
    """Points table over current versions that keeps penalty shoot-outs as draws."""
    return competitions.shootout_standings(tables.raw_matches(spark, base))


def group_tables(spark: SparkSession, base: str) -> DataFrame:
    """Each competition's groups, found from who played whom, with their tables."""
    return tournaments.group_tables(tables.raw_matches(spark, base))


def tournament_places(spark: SparkSession, base: str) -> DataFrame:
    """How far each team came in each competition, and places one to four."""
    return tournaments.tournament_places(tables.raw_matches(spark, base))


# ------------------------------------------------------------------ events

def conceded_first_wins(spark: SparkSession, base: str) -> DataFrame:
    """Matches whose winner conceded the first goal."""
    return events.conceded_first_wins(tables.raw_events(spark, base), tables.raw_matches(spark, base))


def substitution_impact(spark: SparkSession, base: str) -> DataFrame:
    """Lead before each substitution and goals of both sides after it."""
    return events.substitution_impact(tables.raw_events(spark, base), tables.raw_matches(spark, base))


def win_share_by_lead(spark: SparkSession, base: str) -> DataFrame:
    """How often the home side wins from each lead at each minute."""
    return events.win_share_by_lead(tables.raw_events(spark, base))


# ------------------------------------------------------------------ checks

MATCH_REQUIRED_COLUMNS = ("date", "round", "home_team", "away_team")


def layer_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the three bronze and two silver tables."""
    m, t, p = tables.raw_matches(spark, base), tables.raw_teams(spark, base), tables.raw_players(spark, base)
    return checks.layer_row_counts({
        "bronze_matches": m, "bronze_teams": t, "bronze_players": p,
        "silver_team_matches": silver.silver_team_matches(m), "silver_players": silver.silver_players(p)})


def check_unique_match_id(spark: SparkSession, base: str) -> DataFrame:
    """Match ids delivered in more than one row, with how often."""
    return checks.check_unique(tables.raw_matches(spark, base), "match_id")


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Each delivered row and required match column holding NULL."""
    return checks.check_not_null(tables.raw_matches(spark, base), MATCH_REQUIRED_COLUMNS,
                                 ["match_id", "loaded_at"])


def parse_score_text(spark: SparkSession, base: str) -> DataFrame:
    """Delivered score texts parsed into goals and shoot-out penalties."""
    return checks.parse_score_text(tables.raw_matches(spark, base))


def score_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries whose score text disagrees with the score columns."""
    return checks.score_consistency_check(tables.raw_matches(spark, base))


# ----------------------------------------------------------------- players

def player_per90(spark: SparkSession, base: str) -> DataFrame:
    """Goals and assists per ninety minutes, players with 270 minutes or more."""
    return players.player_per90(tables.raw_players(spark, base))


def club_contributions(spark: SparkSession, base: str) -> DataFrame:
    """Goals and assists of players from each club."""
    return players.club_contributions(tables.raw_players(spark, base))


def squad_age_profile(spark: SparkSession, base: str) -> DataFrame:
    """Average, youngest and oldest age per team and competition."""
    return players.squad_age_profile(tables.raw_players(spark, base))


def position_goals(spark: SparkSession, base: str) -> DataFrame:
    """Goals and shots per playing position."""
    return players.position_goals(tables.raw_players(spark, base))


def top3_scorers_per_team(spark: SparkSession, base: str) -> DataFrame:
    """Three leading scorers of every team."""
    return players.top3_scorers_per_team(tables.raw_players(spark, base))


def player_rating_trend(spark: SparkSession, base: str) -> DataFrame:
    """Each player's weighted score per game per competition, with the change."""
    return players.player_rating_trend(tables.raw_players(spark, base))


def player_identity_links(spark: SparkSession, base: str) -> DataFrame:
    """Which player rows of different competitions are probably the same person."""
    return players.player_identity_links(tables.raw_players(spark, base))


def approx_distinct_players(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct player names per team."""
    return players.approx_distinct_players(tables.raw_players(spark, base))


def duplicate_player_names(spark: SparkSession, base: str) -> DataFrame:
    """Player names standing for more than one row in a team and competition."""
    return players.duplicate_player_names(tables.raw_players(spark, base))


def approx_goal_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate goal quantiles per played match and per player row."""
    return players.approx_goal_quantiles(tables.raw_matches(spark, base), tables.raw_players(spark, base))


# ---------------------------------------------------------- reconciliation

def team_totals_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Team-file goals against goals in current match versions."""
    return reconcile.team_totals_reconciliation(tables.raw_teams(spark, base), tables.raw_matches(spark, base))


def player_team_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Team-file goals, assists and shots against the sums of its players."""
    return reconcile.player_team_reconciliation(tables.raw_teams(spark, base), tables.raw_players(spark, base))


def team_metrics_unpivot(spark: SparkSession, base: str) -> DataFrame:
    """The wide team file as one row per team, competition and metric."""
    return reconcile.team_metrics_unpivot(tables.raw_teams(spark, base))


def team_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Team names spelled in more than one way across the tables."""
    return reconcile.team_name_variants(tables.raw_matches(spark, base), tables.raw_players(spark, base),
                                        tables.raw_teams(spark, base))


# ------------------------------------------------------- writing pipelines

def full_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Rebuild bronze, silver and gold from the raw tables into a new folder
    of the shared work area; report each written table's row count.
    """
    return pipeline.full_refresh(spark, tables.raw_matches(spark, base), tables.raw_teams(spark, base),
                                 tables.raw_players(spark, base), root or fresh_work_dir(spark, "full_refresh"))


def quarantine_bad_matches(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Split deliveries into clean and quarantined tables; return the
    quarantined rows with the first rule each breaks.
    """
    return pipeline.quarantine_load(spark, tables.raw_matches(spark, base),
                                    root or fresh_work_dir(spark, "quarantine"))


def match_upsert_merge(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Upsert deliveries day by day into a current-matches table; return it."""
    return pipeline.match_upsert_merge(spark, tables.raw_matches(spark, base),
                                       root or fresh_work_dir(spark, "current_matches"))


def normalize_headers(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned header names of every delivered file, with collisions flagged."""
    return landed_csv.normalize_headers(tables.landed_lines(spark, base))


def schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Columns that appeared or disappeared from one delivered file to the next."""
    return landed_files.schema_drift(tables.landed_files(spark, base))


def snapshot_changes(spark: SparkSession, base: str) -> DataFrame:
    """Matches added, removed or changed by each delivered match file."""
    return landed_files.snapshot_changes(tables.landed_files(spark, base), pipeline.FILE_COLUMNS[landed_files.MATCHES])


def gold_delta_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Take in what each delivered file changes, keep the gold tables current, and list the teams it changed."""
    return file_updates.gold_delta_refresh(spark, tables.landed_files(spark, base), root or fresh_work_dir(spark, "gold_by_file"))


def csv_to_gold_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load the newest delivered files into bronze, silver and gold; return each team's results and discipline."""
    return pipeline.landed_files_refresh(spark, tables.landed_files(spark, base),
                                         root or fresh_work_dir(spark, "landed_files"))


def csv_ingest_bronze(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Parse delivered CSV files into the typed bronze match table, setting
    bad files and lines aside; return the bronze rows as stored.
    """
    return pipeline.landed_bronze_load(spark, tables.landed_lines(spark, base), root or fresh_work_dir(spark, "landed"))


# --------------------------------------------------------------- streaming

def streaming_match_ingest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stream deliveries into validated bronze and quarantine tables; return bronze."""
    return streams.streaming_match_ingest(spark, tables.table_path(base, tables.RAW_MATCHES),
                                          root or fresh_work_dir(spark, "stream_ingest"))


def streaming_standings(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Keep a points table over current match versions from the delivery stream."""
    return streams.streaming_standings(spark, tables.table_path(base, tables.RAW_MATCHES),
                                       root or fresh_work_dir(spark, "stream_standings"))


def daily_goals_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Keep goals and played matches per match day from the delivery stream."""
    return streams.daily_goals_stream(spark, tables.table_path(base, tables.RAW_MATCHES),
                                      root or fresh_work_dir(spark, "stream_daily_goals"))


def live_scoreboard(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Keep every match's score and red cards from the stream of its events."""
    return streams.live_scoreboard(spark, tables.table_path(base, tables.RAW_EVENTS),
                                   root or fresh_work_dir(spark, "stream_scoreboard"))


def score_alerts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Delivered scores that disagree with the match's events, from the streams of both."""
    return alerts.score_alerts(spark, tables.table_path(base, tables.RAW_MATCHES), tables.table_path(base, tables.RAW_EVENTS),
                               root or fresh_work_dir(spark, "stream_alerts"))


# ------------------------------------------------------ ratings and models

def title_odds(spark: SparkSession, base: str) -> DataFrame:
    """Each knockout team's chance of the title, from playing out the rounds after the group stage."""
    return forecasts.title_odds(tables.raw_matches(spark, base))


def pagerank_teams(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of teams over the loser-to-winner graph of played matches."""
    return ratings.pagerank_teams(spark, tables.raw_matches(spark, base))


def team_strength_model(spark: SparkSession, base: str) -> DataFrame:
    """Attack and defence strength per team from a multiplicative goals model."""
    return ratings.team_strength_model(spark, tables.raw_matches(spark, base))


def match_outcome_model(spark: SparkSession, base: str) -> DataFrame:
    """Home win, draw and away win probabilities from both teams' earlier form."""
    return models.match_outcome_model(tables.raw_matches(spark, base))


def player_role_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Playing roles of players from k-means on per-ninety rates."""
    return models.player_role_clusters(tables.raw_players(spark, base))


# ---------------------------------------------------------------- histories

def match_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write every content that a match has had with the time for which it held; return its main columns."""
    history = pipeline.replace_table(spark, "match_history", histories.match_history(tables.raw_matches(spark, base)),
                                     root or fresh_work_dir(spark, "history"))
    return history.select(*histories.HISTORY_COLUMNS)


def form_at_kickoff(spark: SparkSession, base: str) -> DataFrame:
    """How both teams stood in the competition when each match kicked off."""
    return histories.form_at_kickoff(tables.raw_matches(spark, base))


def longest_unbeaten_runs(spark: SparkSession, base: str) -> DataFrame:
    """Each team's longest series of matches without a defeat."""
    return histories.longest_unbeaten_runs(tables.raw_matches(spark, base))


def win_chains(spark: SparkSession, base: str) -> DataFrame:
    """The fewest wins that link each team to the one with most wins."""
    return histories.win_chains(tables.raw_matches(spark, base))


def goals_while_on_pitch(spark: SparkSession, base: str) -> DataFrame:
    """Goals for and against their team while substitutes were playing."""
    return events.goals_while_on_pitch(tables.raw_events(spark, base), tables.raw_matches(spark, base))


# ---------------------------------------------------------- player searches

def best_player_front(spark: SparkSession, base: str) -> DataFrame:
    """Players of each competition whom nobody beats on all measures."""
    return player_search.best_player_front(tables.raw_players(spark, base))


def misspelled_players(spark: SparkSession, base: str) -> DataFrame:
    """Player names so alike that one may be a misspelling of the other."""
    return player_search.misspelled_players(tables.raw_players(spark, base))
