"""Properties that hold for any input: table laws, invariance under
repartitioning, filtered reports as subsets, and version collapsing that
does not depend on delivery order. Random match rows come from hypothesis."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import rows_of_spark
from touchline import jobs
from touchline.operators.sides import side_rows
from touchline.operators.standings import points_table
from touchline.operators.versions import latest_versions
from touchline.plans import competitions, gold, reports, silver
from touchline.sources import tables

SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("loaded_at", T.TimestampType()),
    T.StructField("competition", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("round", T.StringType()), T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()), T.StructField("home_score", T.DoubleType()),
    T.StructField("away_score", T.DoubleType()),
])

teams = st.sampled_from(["Avon", "Brae", "Côte d'Or", "Dun–Esk", "avon", "Avon ", None])
scores = st.one_of(st.none(), st.integers(0, 6).map(float))
versions = st.tuples(st.integers(1, 12), st.integers(0, 5), st.sampled_from(["C1", "C2"]), teams, teams,
                     scores, scores)


def _rows(draw):
    out = []
    for mid, v, comp, h, a, hs, as_ in draw:
        # Later versions of one match land later; equal (match_id, loaded_at) rows are copies.
        stamp = dt.datetime(2031, 1, 1) + dt.timedelta(hours=v)
        out.append((mid, stamp, comp, "2031-01-01", "Group", h, a, hs, as_))
    first = {}
    for r in out:
        first.setdefault((r[0], r[1]), r)
    return [first[(r[0], r[1])] for r in out]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(versions, min_size=1, max_size=40))
def test_standings_laws_and_order_independence(spark, draw):
    rows = _rows(draw)
    df = spark.createDataFrame(rows, SCHEMA)
    table = gold.team_standings(silver.silver_team_matches(df)).collect()
    assert all(r.matches_played == r.wins + r.draws + r.losses for r in table)
    assert all(r.points == 3 * r.wins + r.draws for r in table)
    by_comp = competitions.standings_by_competition(df).groupBy("competition").agg(
        F.sum("wins").alias("w"), F.sum("losses").alias("l"), F.sum("goal_difference").alias("gd")).collect()
    assert all(r.w == r.l and r.gd == 0 for r in by_comp)
    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(3)
    assert rows_of_spark(latest_versions(shuffled)) == rows_of_spark(latest_versions(df))


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    raw = tables.raw_matches(spark, small_dir)
    one = rows_of_spark(competitions.standings_by_competition(raw.coalesce(1)))
    many = rows_of_spark(competitions.standings_by_competition(raw.repartition(7, "home_team")))
    assert one == many
    sides = side_rows(raw.select("home_team", "away_team", "home_score", "away_score").repartition(5))
    assert rows_of_spark(points_table(sides.where(F.col("gf").isNotNull()), ["team"])) == rows_of_spark(
        points_table(side_rows(raw.select("home_team", "away_team", "home_score", "away_score"))
                     .where(F.col("gf").isNotNull()), ["team"]))


def test_filtered_reports_are_subsets(spark, small_dir):
    full = rows_of_spark(jobs.standings_report(spark, small_dir))
    some_team = full[0][0]
    one = rows_of_spark(jobs.standings_report(spark, small_dir, team=some_team))
    assert one and set(one) <= set(full)
    comebacks = rows_of_spark(jobs.comeback_report(spark, small_dir))
    rnd = comebacks[0][1]
    filtered = rows_of_spark(reports.comeback_report(gold.comeback_matches(tables.raw_matches(spark, small_dir)),
                                                     round_name=rnd))
    assert filtered and set(filtered) <= set(comebacks) and all(r[1] == rnd for r in filtered)
