"""Writing jobs: the full refresh, the quarantine split and the day-by-day
upsert of current matches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from conftest import assert_same_rows, duck, rows_of_spark
from touchline import jobs
from touchline.plans import checks, competitions, pipeline, silver
from touchline.sources import tables
from touchline.sources.catalog import LayerStore


def test_full_refresh_is_repeatable(spark, small_dir):
    root = tempfile.mkdtemp(prefix="touchline-refresh-")
    m, t, p = (tables.raw_matches(spark, small_dir), tables.raw_teams(spark, small_dir),
               tables.raw_players(spark, small_dir))
    first = rows_of_spark(pipeline.full_refresh(spark, m, t, p, root))
    standings_first = rows_of_spark(LayerStore(spark, root).read("team_standings"))
    second = rows_of_spark(pipeline.full_refresh(spark, m, t, p, root))
    assert first == second
    assert len(first) == 13
    assert rows_of_spark(LayerStore(spark, root).read("team_standings")) == standings_first
    counts = dict(first)
    assert counts["bronze_matches"] == m.count()
    assert counts["golden_boot_race"] == 15
    # Every count equals the row count of the same job run straight from the raw tables.
    for name in pipeline.SILVER + pipeline.GOLD:
        assert counts[name] == getattr(jobs, name)(spark, small_dir).count(), name
    # Views are registered under their names.
    assert spark.table("player_of_tournament").count() == counts["player_of_tournament"]


def test_failed_run_leaves_previous_tables_current(spark, small_dir):
    root = tempfile.mkdtemp(prefix="touchline-fail-")
    m, t, p = (tables.raw_matches(spark, small_dir), tables.raw_teams(spark, small_dir),
               tables.raw_players(spark, small_dir))
    pipeline.full_refresh(spark, m, t, p, root)
    before = LayerStore(spark, root).current_paths()
    broken = p.drop("goals")  # a player file without its goals column fails in silver
    try:
        pipeline.full_refresh(spark, m, t, broken, root)
    except Exception:
        pass
    assert LayerStore(spark, root).current_paths() == before


def test_quarantine_load_writes_both_tables(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="touchline-quarantine-")
    bad = pipeline.quarantine_load(spark, tables.raw_matches(spark, odd_dir), root)
    con = duck(odd_dir)
    assert_same_rows(bad, con, checks.QUARANTINE_BAD_MATCHES_SQL)
    assert_same_rows(LayerStore(spark, root).read("clean_matches"), con, checks.ACCEPTED_MATCHES_SQL)


def test_upsert_merge_by_day_restart_and_reapply(spark, odd_dir):
    raw = tables.raw_matches(spark, odd_dir)
    con = duck(odd_dir)
    current = pipeline.CurrentMatches(spark, tempfile.mkdtemp(prefix="touchline-merge-"))
    assert current.apply(raw, days=3) == 3  # stopped after three days
    third = current.commits()[-1]["last_day"]
    assert current.apply(raw, days=1) == 1  # resumes with the day after it
    assert current.commits()[-1]["last_day"] > third
    assert current.apply(raw) > 1
    assert_same_rows(current.table(), con, competitions.CURRENT_MATCHES_SQL)
    before = rows_of_spark(current.table())
    assert current.apply(raw) == 0  # only the last day again
    assert rows_of_spark(current.table()) == before


def _deliveries(spark, *rows):
    """Made-up deliveries of match 1: (loaded_at, home score)."""
    made = [(1, dt.datetime.fromisoformat(at), "Cup", "2030-01-01", "Final", "Avon", "Brae", score, 0.0) for at, score in rows]
    return spark.createDataFrame(made, "match_id long, loaded_at timestamp, competition string, date string, round string, "
                                       "home_team string, away_team string, home_score double, away_score double")


def test_upsert_merge_takes_a_correction_of_the_same_day(spark):
    current = pipeline.CurrentMatches(spark, tempfile.mkdtemp(prefix="touchline-merge-"))
    morning, evening = ("2030-01-02 09:00:00", 1.0), ("2030-01-02 20:00:00", 2.0)
    current.apply(_deliveries(spark, morning))
    current.apply(_deliveries(spark, morning, evening))
    assert [r.home_score for r in current.table().collect()] == [2.0]


def test_upsert_merge_stores_a_whole_table_now_and_then(spark, monkeypatch):
    monkeypatch.setattr(pipeline, "MERGE_EVERY", 2)
    current = pipeline.CurrentMatches(spark, tempfile.mkdtemp(prefix="touchline-merge-"))
    for day in range(1, 5):
        current.apply(_deliveries(spark, (f"2030-01-0{day} 09:00:00", float(day))))
        assert [r.home_score for r in current.table().collect()] == [float(day)]
    assert any(c["whole"] for c in current.commits())


def test_silver_tables_are_replaced_under_one_root(spark, small_dir, odd_dir):
    root = tempfile.mkdtemp(prefix="touchline-silver-")
    jobs.silver_team_matches(spark, small_dir, root)
    expected = rows_of_spark(jobs.silver_team_matches(spark, odd_dir, root))
    assert rows_of_spark(LayerStore(spark, root).read("silver_team_matches")) == expected
    assert rows_of_spark(silver.silver_team_matches(tables.raw_matches(spark, odd_dir))) == expected


def test_silver_team_matches_rows(spark):
    made = spark.createDataFrame([("2030-01-01", "Final", "Avon", "Brae", 2.0, 1.0), ("2030-01-02", "Final", "Avon", None, 1.0, 1.0),
                                  ("2030-01-03", None, "Fen", "Gow", None, 3.0), ("2030-01-04", "Final", "Fen", "Gow", None, None)],
                                 "date string, round string, home_team string, away_team string, home_score double, away_score double")
    assert rows_of_spark(silver.silver_team_matches(made)) == sorted([
        ("2030-01-01", "Final", "Avon", "Brae", "home", 2, 1, "W"), ("2030-01-01", "Final", "Brae", "Avon", "away", 1, 2, "L"),
        ("2030-01-02", "Final", "Avon", None, "home", 1, 1, "D"), ("2030-01-02", "Final", None, "Avon", "away", 1, 1, "D"),
        ("2030-01-03", None, "Gow", "Fen", "away", 3, None, "D")], key=lambda r: tuple((x is None, "" if x is None else str(x)) for x in r))


def test_csv_files_to_gold(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="touchline-csv-")
    paths = {}
    for name, read in (("matches", tables.raw_matches), ("teams", tables.raw_teams), ("players", tables.raw_players)):
        paths[name] = os.path.join(folder, name)
        (read(spark, small_dir).drop("notes").write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(paths[name]))
    root = os.path.join(folder, "store")
    assert pipeline.csv_to_gold_refresh(spark, **paths, root=root).count() == len(pipeline.REFRESH_TABLES)
    assert rows_of_spark(LayerStore(spark, root).read("team_standings")) == rows_of_spark(jobs.team_standings(spark, small_dir))
