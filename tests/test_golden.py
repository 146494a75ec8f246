"""Golden tests on small invented inputs, expected values worked out by hand.

The rows exercise home and away wins with and without a loser's goal, a
draw, a shoot-out (both scores missing), each score missing alone, a NULL
round, ties settled by minutes, a scoring goalkeeper, NULL fouls, a goal
without a shot, a NULL position, the rounding trap 11.5 / 20, NULL goals,
NULL assists, a repeated player name and a team without shots.
"""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from touchline.operators.ranking import presented
from touchline.plans import gold, reports, silver

MATCH_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()), T.StructField("round", T.StringType()),
    T.StructField("home_team", T.StringType()), T.StructField("away_team", T.StringType()),
    T.StructField("home_score", T.DoubleType()), T.StructField("away_score", T.DoubleType()),
])

MATCH_ROWS = [
    ("2030-06-01", "Group", "Avon", "Brae", 2.0, 0.0),
    ("2030-06-02", "Group", "Côte d'Or", "Dun–Esk", 1.0, 3.0),
    ("2030-06-03", "Group", "Avon", "Côte d'Or", 0.0, 0.0),
    ("2030-06-03", "Group", "Brae", "Dun–Esk", 2.0, 1.0),
    ("2030-06-05", "Semi", "Avon", "Dun–Esk", None, None),
    ("2030-06-06", "Semi", "Brae", "Côte d'Or", 1.0, None),
    ("2030-06-07", None, "Avon", "Fen", None, 2.0),
    ("2030-06-08", "Final", "Dun–Esk", "Avon", 0.0, 1.0),
]

PLAYER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("player", "team", "team_country", "position", "age", "club")]
    + [T.StructField("games", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ("minutes", "goals", "assists", "goals_assists", "cards_yellow",
                                                  "cards_red", "shots", "shots_on_target", "fouls", "fouled",
                                                  "offsides")])

N = None
PLAYER_ROWS = [
    ("X1", "Avon", "Avon", "FW", "27", "C1", 4, 360, 3, 1, 4, 1, 0, 10, 6, 3, 5, 2),
    ("X2", "Brae", "Brae", "FW,MF", "24", "C2", 4, 300, 3, 1, 4, 0, 0, 14, 4, 1, 4, 1),
    ("X3", "Avon", "Avon", "GK", "31", "C1", 4, 360, 1, 0, 1, 1, 0, 1, 1, 0, 1, 0),
    ("X4", "Avon", "Avon", "DF", "29", N, 2, 90, 0, 0, 0, 2, 1, 0, 0, N, 0, 0),
    ("X5", "Brae", "Brae", "MF", "22", "C3", 1, 10, 1, 0, 1, 0, 0, 0, 0, 2, 0, 0),
    ("X6", "Brae", "Brae", N, "25", "C2", 3, 200, 5, 0, 5, 1, 0, 9, 7, 4, 1, 0),
    ("X7", "Fen", "Fen", "FW", "20", "C4", 20, 900, 3, 1, 4, 0, 0, 5, 1, 1, 2, 3),
    ("X8", "Fen", "Fen", "MF", "33", "C4", 0, N, N, N, N, N, N, N, N, N, N, N),
    ("X9", "Dun–Esk", "Dunesk", "FW", "26", "C5", 3, 250, 3, N, N, 0, 0, 6, 0, 2, 2, 1),
    ("X1", "Avon", "Avon", "DF", "19", "C6", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ("X10", "Côte d'Or", "Côte d'Or", "MF", "28", "C6", 2, 120, 0, 1, 1, 0, 0, 0, 0, 1, 0, 0),
    ("X11", "Brae", "Brae", "FW", "21", "C3", 1, N, 1, 0, 1, 0, 0, 2, 1, 2, 0, 0),
]


def _floats(row):
    return tuple(float(v) if isinstance(v, int) and i >= 7 else v for i, v in enumerate(row))


@pytest.fixture(scope="module")
def matches(spark):
    return spark.createDataFrame(MATCH_ROWS, MATCH_SCHEMA)


@pytest.fixture(scope="module")
def players(spark):
    return silver.silver_players(spark.createDataFrame([_floats(r) for r in PLAYER_ROWS], PLAYER_SCHEMA))


def test_silver_team_matches_keeps_each_scored_side(matches):
    rows = silver.silver_team_matches(matches).collect()
    assert len(rows) == 12
    brae_vs_cote = [r for r in rows if r.team == "Brae" and r.opponent == "Côte d'Or"]
    assert [(r.goals_scored, r.goals_conceded, r.result) for r in brae_vs_cote] == [(1, None, "D")]


def test_team_standings_golden(matches):
    got = [tuple(r) for r in presented(gold.team_standings(silver.silver_team_matches(matches)), gold.STANDINGS_ORDER).collect()]
    assert got == [
        ("Avon", 3, 2, 1, 0, 7, 3, 0, 3),
        ("Brae", 3, 1, 1, 1, 4, 3, 3, 0),
        ("Dun–Esk", 3, 1, 0, 2, 3, 4, 4, 0),
        ("Côte d'Or", 2, 0, 1, 1, 1, 1, 3, -2),
        ("Fen", 1, 0, 1, 0, 1, 2, None, None),
    ]


def test_comeback_matches_golden(matches):
    got = [tuple(r) for r in presented(gold.comeback_matches(matches), gold.COMEBACK_ORDER).collect()]
    assert got == [("2030-06-02", "Group", "Dun–Esk", "Côte d'Or", 3, 1),
                   ("2030-06-03", "Group", "Brae", "Dun–Esk", 2, 1)]


def test_round_options_in_text_order(matches):
    assert [r[0] for r in reports.round_options(matches).collect()] == ["Final", "Group", "Semi"]


def test_silver_players_drops_only_null_goals(players):
    assert players.count() == 11


def test_golden_boot_race_golden(players):
    got = [(r["rank"], r.player, r.conversion_rate_pct) for r in gold.golden_boot_race(players).collect()]
    assert got == [(1, "X2", 21.4), (2, "X1", 30.0), (3, "X7", 60.0), (4, "X9", 50.0), (5, "X5", None),
                   (6, "X11", 50.0)]


def test_top_scorers_golden(players):
    got = [(r.player, r.goals, r.assists) for r in gold.top_scorers(players).collect()]
    assert got == [("X1", 3, 1), ("X2", 3, 1), ("X7", 3, 1), ("X9", 3, None), ("X11", 1, 0), ("X5", 1, 0),
                   ("X10", 0, 1), ("X1", 0, 0), ("X4", 0, 0)]


def test_top_attackers_golden(players):
    got = [tuple(r) for r in presented(gold.top_attackers(players), gold.ATTACKERS_ORDER).collect()]
    assert got == [
        ("Brae", 5, 1, 16, 5, 31.3, 31.3),
        ("Avon", 3, 1, 10, 6, 30.0, 60.0),
        ("Dun–Esk", 3, None, 6, 0, 50.0, 0.0),
        ("Fen", 3, 1, 5, 1, 60.0, 20.0),
        ("Côte d'Or", 0, 1, 0, 0, None, None),
    ]


def test_most_efficient_teams_golden(players):
    got = [tuple(r) for r in presented(gold.most_efficient_teams(players), gold.EFFICIENCY_ORDER).collect()]
    assert got == [
        ("Dun–Esk", 3, 6, 0, 50.0, 0.0, None),
        ("Brae", 5, 16, 5, 31.3, 31.3, 100.0),
        ("Avon", 3, 10, 6, 30.0, 60.0, 50.0),
    ]


def test_discipline_table_golden(players):
    got = [tuple(r) for r in presented(gold.discipline_table(players), gold.DISCIPLINE_ORDER).collect()]
    assert got == [
        ("Avon", 4, 1, 3, 1.0, 3),
        ("Brae", 1, 0, 9, 2.3, 4),
        ("Côte d'Or", 0, 0, 1, 1.0, 1),
        ("Dun–Esk", 0, 0, 2, 2.0, 1),
        ("Fen", 0, 0, 1, 1.0, 1),
    ]


def test_player_of_tournament_golden(players):
    got = [(r.player, r.performance_score) for r in gold.player_of_tournament(players).collect()]
    assert got == [("X1", 3.5), ("X2", 3.25), ("X10", 1.0), ("X7", 0.57), ("X4", 0.0), ("X9", None)]


def test_scorer_report_filters_after_the_cut(players):
    race = gold.golden_boot_race(players)
    assert reports.scorer_report(race, team="Fen", k=2).count() == 0
    avon = reports.scorer_report(race, team="Avon", k=2).collect()
    assert [(r.Rank, r.Player) for r in avon] == [(2, "X1")]
    assert reports.scorer_report(race, team="Nowhere").count() == 0


def test_reports_unfiltered_and_filtered(players, matches):
    eff = reports.efficiency_report(gold.most_efficient_teams(players))
    assert [r.Team for r in eff.collect()] == ["Dun–Esk", "Brae", "Avon"]
    assert [r.pos for r in reports.efficiency_report(gold.most_efficient_teams(players), team="Avon").collect()] == [3]
    comebacks = gold.comeback_matches(matches)
    assert [r.Date for r in reports.comeback_report(comebacks).collect()] == ["2030-06-03", "2030-06-02"]
    assert reports.comeback_report(comebacks, team="Côte d'Or").count() == 0
    assert reports.comeback_report(comebacks, team="Brae", round_name="Group").count() == 1
    disc = reports.discipline_series(reports.discipline_report(gold.discipline_table(players)), n=2)
    assert [tuple(r) for r in disc.collect()] == [(1, "Avon", 4), (2, "Brae", 1)]
