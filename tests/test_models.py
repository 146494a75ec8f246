"""Approximate aggregates against exact answers, ratings against a
brute-force solve, and the outcome model against a majority-class baseline
on held-out later matches."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
from pyspark.sql import functions as F

from touchline.plans import models, players
from touchline.sources import tables


def test_approx_distinct_players_within_bounds(spark, mid_dir):
    raw = tables.raw_players(spark, mid_dir)
    approx = {r.team: r.approx_players for r in players.approx_distinct_players(raw).collect()}
    exact = {r.team: r.n for r in raw.groupBy("team").agg(F.countDistinct("player").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for team, n in exact.items():
        if n < 100:
            assert abs(approx[team] - n) <= 1
    within = sum(abs(approx[t] - n) <= 0.05 * n for t, n in exact.items())
    assert within >= 0.95 * len(exact)


def test_approx_distinct_players_of_small_teams(spark):
    # Made-up squads of 60 to 99 names.
    squads = spark.range(2000).select(F.concat(F.lit("team "), "id").alias("team"), F.explode(
        F.sequence(F.lit(1), 60 + F.col("id") % 40)).alias("n"), (60 + F.col("id") % 40).alias("size"))
    named = squads.select("team", "size", F.concat("team", F.lit(" player "), "n").alias("player"))
    sizes = named.select("team", "size").distinct()
    wrong = players.approx_distinct_players(named).join(sizes, "team").where(F.abs(F.col("approx_players") - F.col("size")) > 1)
    assert wrong.count() == 0


def test_approx_goal_quantiles_rank_error(spark, mid_dir):
    raw_m, raw_p = tables.raw_matches(spark, mid_dir), tables.raw_players(spark, mid_dir)
    got = {(r.measure, r.q): r.value for r in players.approx_goal_quantiles(raw_m, raw_p).collect()}
    con = duckdb.connect()
    goals = np.sort(con.execute(f"""SELECT goals FROM '{os.path.join(mid_dir, "raw_players.parquet")}'
                                   WHERE goals IS NOT NULL""").fetchnumpy()["goals"])
    n = len(goals)
    for q in players.QUANTILES:
        v = got[("player_goals", q)]
        lo, hi = np.searchsorted(goals, v, "left"), np.searchsorted(goals, v, "right")
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert {m for m, _ in got} == {"match_goals", "player_goals"}
    matches = np.sort(con.execute(f"""
        SELECT home_score + away_score AS g FROM '{os.path.join(mid_dir, "raw_matches.parquet")}'
        QUALIFY ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
                AND home_score IS NOT NULL AND away_score IS NOT NULL""").fetchnumpy()["g"])
    n = len(matches)
    for q in players.QUANTILES:
        v = got[("match_goals", q)]
        lo, hi = np.searchsorted(matches, v, "left"), np.searchsorted(matches, v, "right")
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_match_outcome_model_beats_majority_baseline(spark, mid_dir):
    out = models.match_outcome_model(tables.raw_matches(spark, mid_dir)).where("held_out")
    acc = out.agg(F.avg((F.col("predicted") == F.col("actual")).cast("double"))).collect()[0][0]
    majority = out.groupBy("actual").count().agg(F.max("count")).collect()[0][0] / out.count()
    assert acc > majority
    chance = F.coalesce(*[F.when(F.col("actual") == o, F.col(f"p_{o}")) for o in models.OUTCOMES])
    shares = [r["count"] / out.count() for r in out.groupBy("actual").count().collect()]
    # Even the held-out matches' own class frequencies do clearly worse.
    assert out.agg(F.avg(-F.log(chance))).first()[0] < 0.97 * -sum(s * np.log(s) for s in shares)
    probs = out.select((F.col("p_home_win") + F.col("p_draw") + F.col("p_away_win")).alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in probs)


def test_player_role_clusters_cover_every_qualified_player(spark, small_dir):
    raw = tables.raw_players(spark, small_dir)
    clusters = models.player_role_clusters(raw, k=3)
    assert clusters.count() == models.player_rates(raw).count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2}


def test_player_roles_do_not_depend_on_partitions(spark, mid_dir):
    raw = tables.raw_players(spark, mid_dir)
    roles = [{(r.player, r.team): (r.cluster, r.role) for r in models.player_role_clusters(rows).collect()}
             for rows in (raw, raw.repartition(7, "goals"), raw.orderBy(F.desc("player")))]
    assert roles[0] == roles[1] == roles[2]
    assert len(set(roles[0].values())) == 4


def test_player_roles_of_few_or_no_players(spark, small_dir):
    raw = tables.raw_players(spark, small_dir)
    assert models.player_role_clusters(raw.limit(0)).count() == 0
    one = raw.where("minutes > 270 AND goals IS NOT NULL").limit(1)
    assert models.player_role_clusters(one).count() == 1
