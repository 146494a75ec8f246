"""Player searches, match history and forecasts on rows whose answer is known."""

from __future__ import annotations

import datetime as dt
import math

from touchline import jobs
from touchline.plans import forecasts, histories, tournaments
from touchline.sources import tables


def test_past_state_of_the_match_table(spark, odd_dir):
    matches = tables.raw_matches(spark, odd_dir)
    times = sorted(r[0] for r in matches.select("loaded_at").collect())
    moment = times[len(times) // 2]
    history = histories.match_history(matches)
    columns = [c for c in matches.columns if c != "loaded_at"]
    delivered = matches.where(matches.loaded_at <= moment)
    newest = delivered.groupBy("match_id").agg({"loaded_at": "max"}).toDF("match_id", "loaded_at")
    want = delivered.join(newest, ["match_id", "loaded_at"]).select(columns).distinct()
    got = histories.matches_as_of(history, moment).select(columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()
    assert histories.matches_as_of(history, dt.datetime(1999, 1, 1)).isEmpty()


def test_title_chances(spark, mid_dir):
    odds = jobs.title_odds(spark, mid_dir).collect()
    by_competition: dict[str, dict[str, float]] = {}
    for r in odds:
        assert r.title_chance <= r.final_chance <= 1
        by_competition.setdefault(r.competition, {})[r.team] = r.title_chance
    assert all(abs(sum(c.values()) - 1) < 1e-9 for c in by_competition.values())
    assert {tuple(r) for r in odds} == {tuple(r) for r in jobs.title_odds(spark, mid_dir).collect()}  # a rerun repeats them
    places = tournaments.tournament_places(tables.raw_matches(spark, mid_dir))
    champions = {r.competition: r.team for r in places.where("place = 1").collect()}
    known = [(c, by_competition[c]) for c in champions if champions[c] in by_competition.get(c, {})]
    loss = sum(-math.log(max(odds[champions[c]], 1e-4)) for c, odds in known) / len(known)
    even = sum(math.log(len(odds)) for _, odds in known) / len(known)
    assert len(known) > 50 and loss < even, (loss, even)


def test_bracket_of_three(spark):
    columns = ("match_id long, loaded_at timestamp, competition string, date string, round string, home_team string, away_team string, "
               "home_score double, away_score double")
    day = dt.datetime(2031, 6, 1)
    rows = [(i, day, "Cup", "2031-06-01", "Group stage", "Best", team, 9.0, 0.0) for i, team in enumerate(["B", "C", "D"] * 4)]
    rows += [(90, day, "Cup", "2031-06-09", "Semi-finals", "Best", "B", None, None), (91, day, "Cup", "2031-06-09", "Semi-finals", "C", "D", None, None),
             (92, day, "Cup", "2031-06-12", "Final", "Best", "C", None, None), (93, day, "Other", None, "Final", "New", "Newer", None, None)]
    odds = {(r.competition, r.team): r for r in forecasts.title_odds(spark.createDataFrame(rows, columns), usual_matches=4.0).collect()}
    assert odds["Cup", "Best"].title_chance > 0.9
    assert odds["Cup", "C"].final_chance + odds["Cup", "D"].final_chance == 1
    assert 0.4 < odds["Other", "New"].title_chance < 0.6 and odds["Other", "New"].final_chance == 1
    assert len(odds) == 6
