"""Plan shapes: one scan for the side reshape, aggregates instead of windows
for current versions, map-side top-k, a partial group limit for per-team
top-k, pruned Parquet reads and no Python in the hot paths."""

from __future__ import annotations

import pytest

from touchline import jobs
from touchline.plans import silver
from touchline.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_silver_reshape_scans_once(spark, small_dir):
    p = optimized(silver.silver_team_matches(tables.raw_matches(spark, small_dir)))
    assert p.count("Relation") == 1
    assert "Union" not in p


def test_current_versions_aggregate_without_window(spark, small_dir):
    p = plan(jobs.latest_match_versions(spark, small_dir))
    assert "HashAggregate" in p or "ObjectHashAggregate" in p or "SortAggregate" in p
    assert "Window" not in p


def test_top_k_is_map_side(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(jobs.top_scorers(spark, small_dir))


def test_per_team_top_k_uses_group_limit(spark, small_dir):
    assert "WindowGroupLimit" in plan(jobs.top3_scorers_per_team(spark, small_dir))


def test_scan_reads_only_needed_columns(spark, small_dir):
    p = plan(jobs.comeback_matches(spark, small_dir))
    read = p[p.index("ReadSchema"):].split("\n")[0]
    assert "referee" not in read and "notes" not in read and "home_score" in read


@pytest.mark.parametrize("name", ["team_standings", "standings_by_competition", "head_to_head", "discipline_table",
                                  "player_per90", "team_totals_reconciliation", "parse_score_text"])
def test_no_python_in_plan(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_rank_window_sits_above_the_top_k(spark, small_dir):
    p = plan(jobs.golden_boot_race(spark, small_dir))
    assert "TakeOrderedAndProject" in p
    assert p.index("Window") < p.index("TakeOrderedAndProject")  # the window is the parent


def test_name_variants_run_python_once_per_spelling(spark, small_dir):
    found = optimized(jobs.team_name_variants(spark, small_dir))
    assert found.count("ArrowEvalPython") == 1
    assert found.index("ArrowEvalPython") < found.index("Aggregate [spelling")  # operators above come first
