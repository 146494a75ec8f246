"""Groups found from who played whom. The matches are made up for the test."""

from __future__ import annotations

import datetime as dt

from touchline.plans.tournaments import group_tables, linked_teams


def test_groups_reach_along_chains_and_stay_in_their_competition(spark):
    chain = [("Cup", f"team {i}", f"team {i + 1}") for i in (5, 3, 1, 2, 4)]
    apart = [("Cup", "x", "y"), ("Cup", "y", "x"), ("Other Cup", "team 6", "y")]
    meetings = spark.createDataFrame(chain + apart, "competition string, home_team string, away_team string")
    found = {(r.competition, r.team): r.group_team for r in linked_teams(meetings).collect()}
    assert found == {("Cup", f"team {i}"): "team 1" for i in range(1, 7)} | {
        ("Cup", "x"): "x", ("Cup", "y"): "x", ("Other Cup", "team 6"): "team 6", ("Other Cup", "y"): "team 6"}
    assert linked_teams(meetings.limit(0)).isEmpty()


def test_group_matches_are_picked_out_once(spark, tmp_path):
    columns = "match_id long, loaded_at timestamp, competition string, round string, home_team string, away_team string, home_score double, away_score double"
    day = dt.datetime(2031, 6, 1)
    rows = [(1, day, "Cup", "Group stage", "a", "b", 2.0, 0.0), (2, day, "Cup", "Group stage", "b", "c", None, None),
            (3, day, "Cup", "Final", "a", "z", 1.0, 0.0)]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "matches"))
    table = group_tables(spark.read.parquet(str(tmp_path / "matches")))
    assert {(r.team, r.group_team, r.position, r.points) for r in table.collect()} == {("a", "a", 1, 3), ("c", "a", 2, 0), ("b", "a", 3, 0)}
    assert not [f for f in table.inputFiles() if str(tmp_path) in f]
