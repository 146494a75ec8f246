"""Learned models with Spark MLlib: a match-outcome classifier fitted on
pre-match form, and playing-role clusters of players.

Features are built with DataFrame aggregates and windows over pre-aggregated
rows; fitting and scoring are MLlib's distributed estimators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import calendar_date
from touchline.operators.sides import side_rows
from touchline.operators.versions import played_latest
from touchline.plans.players import distinct_player_rows
from touchline.session import ensure_checkpoint_dir

OUTCOMES = ("home_win", "draw", "away_win")
FORM_FEATURES = ("prior_matches", "prior_ppg", "prior_gd_pg", "prior_gf_pg")


# Matches of no goals and no points added to every record, so that a few early results count for little.
EMPTY_MATCHES = 10


def _per_game(c: str) -> F.Column:
    return F.col(c) / (F.col("prior_matches") + EMPTY_MATCHES)


def pre_match_form(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matches, form): played current versions with a readable date, and
    each team's record over its matches on earlier dates.

    Side rows are reduced to one row per (team, date) before the running
    sums, so each team's window sorts at most one row per match day.
    """
    m = (played_latest(matches, ("date", "round", "home_team", "away_team"))
         .withColumn("day", calendar_date("date"))
         .where(F.col("day").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()))
    daily = (side_rows(m, keep=["day"]).groupBy("team", "day")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("points").alias("pts"),
                  F.sum(F.col("gf") - F.col("ga")).alias("gd"), F.sum("gf").alias("gf")))
    before = Window.partitionBy("team").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    form = daily.select(
        "team", "day",
        F.coalesce(F.sum("n").over(before), F.lit(0)).cast("double").alias("prior_matches"),
        F.coalesce(F.sum("pts").over(before), F.lit(0)).cast("double").alias("_pts"),
        F.coalesce(F.sum("gd").over(before), F.lit(0)).cast("double").alias("_gd"),
        F.coalesce(F.sum("gf").over(before), F.lit(0)).cast("double").alias("_gf"))
    form = form.select("team", "day", "prior_matches", _per_game("_pts").alias("prior_ppg"),
                       _per_game("_gd").alias("prior_gd_pg"), _per_game("_gf").alias("prior_gf_pg"))
    return m, form


def match_features(matches: DataFrame) -> DataFrame:
    """One row per played match: both sides' pre-match form, whether it was a
    knockout match (these hardly ever end level, as shoot-outs have no score)
    and the result label (0 home win, 1 draw, 2 away win)."""
    m, form = pre_match_form(matches)

    def side(prefix: str) -> DataFrame:
        return form.select(F.col("team").alias(f"{prefix}_team"), "day",
                           *[F.col(c).alias(f"{prefix}_{c}") for c in FORM_FEATURES])

    label = (F.when(F.col("home_score") > F.col("away_score"), 0.0)
             .when(F.col("home_score") == F.col("away_score"), 1.0).otherwise(2.0))
    return (m.join(side("home"), ["home_team", "day"]).join(side("away"), ["away_team", "day"])
            .withColumns({"knockout": F.coalesce(F.col("round") != "Group stage", F.lit(False)).cast("double"), "label": label}))


def match_outcome_model(matches: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Predict each played match's result for the home side from both teams'
    earlier matches.

    A multinomial logistic regression is fitted on the matches before a date
    cut (the latest ``test_share`` of match days are held out) and scores
    every match. Output: match_id, date, teams, the three probabilities, the
    predicted and actual outcome, and whether the match was held out.
    """
    ensure_checkpoint_dir(matches.sparkSession)
    # The features feed a quantile pass, the scaler fit, the optimiser's passes
    # and scoring; checkpointing them once keeps those passes off the raw scan.
    days = match_features(matches).withColumn("day_num", F.unix_date("day").cast("double")).checkpoint(eager=True)
    cut = days.approxQuantile("day_num", [1.0 - test_share], 0.0001)[0]
    days = days.withColumn("held_out", F.col("day_num") > F.lit(cut))
    cols = [f"{p}_{c}" for p in ("home", "away") for c in FORM_FEATURES] + ["knockout"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw_features"),
                            StandardScaler(inputCol="raw_features", outputCol="features"),
                            LogisticRegression(family="multinomial", maxIter=50, regParam=0.001)])
    model = pipe.fit(days.where(~F.col("held_out")))
    scored = model.transform(days).withColumn("p", vector_to_array("probability"))
    name = F.array(*[F.lit(o) for o in OUTCOMES])
    return scored.select("match_id", "date", "home_team", "away_team",
                         F.col("p")[0].alias("p_home_win"), F.col("p")[1].alias("p_draw"),
                         F.col("p")[2].alias("p_away_win"),
                         F.element_at(name, F.col("prediction").cast("int") + 1).alias("predicted"),
                         F.element_at(name, F.col("label").cast("int") + 1).alias("actual"), "held_out")


ROWS_PER_PARTITION = 500_000
ROLE_FEATURES = ("goals_per90", "assists_per90", "shots_per90", "fouls_per90", "cards_per90")


def player_rates(players: DataFrame, min_minutes: int = 270) -> DataFrame:
    """Per-ninety rates per (player, team) across competitions, for players
    with at least ``min_minutes`` minutes (repeated rows counted once)."""
    p = distinct_player_rows(players)
    per_comp = (p.groupBy("player", "team", "competition")
                .agg(*[F.sum(c).alias(c) for c in ("minutes", "goals", "assists", "shots", "fouls")],
                     F.sum(F.coalesce(F.col("cards_yellow"), F.lit(0)) + F.coalesce(F.col("cards_red"), F.lit(0)))
                     .alias("cards")))
    tot = (per_comp.groupBy("player", "team")
           .agg(*[F.sum(c).alias(c) for c in ("minutes", "goals", "assists", "shots", "fouls", "cards")])
           .where(F.col("minutes") >= min_minutes))
    return tot.select("player", "team", F.col("minutes").cast("bigint").alias("minutes"),
                      *[(F.coalesce(F.col(c), F.lit(0.0)) * 90.0 / F.col("minutes")).alias(f"{c}_per90")
                        for c in ("goals", "assists", "shots", "fouls", "cards")])


def player_role_clusters(players: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Group players into ``k`` playing roles by k-means on standardised
    per-ninety rates. Each cluster is named after the rate its centre
    stands out on most (in standard deviations).

    The random start of k-means draws from each partition in its row order.
    Rows are therefore dealt and sorted by player and team first, so the same
    players get the same roles however they were stored. With fewer than
    ``k`` different players all share one cluster without a role.
    """
    ensure_checkpoint_dir(players.sparkSession)
    found = player_rates(players).checkpoint(eager=True)
    if found.select(*ROLE_FEATURES).distinct().limit(k).count() < k:
        return found.select("player", "team", "minutes", *ROLE_FEATURES, F.lit(0).alias("cluster"), F.lit("").alias("role"))
    rates = (found.repartition(8 + found.count() // ROWS_PER_PARTITION, "player", "team").sortWithinPartitions("player", "team")
             .checkpoint(eager=True))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=list(ROLE_FEATURES), outputCol="raw_features"),
                            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
                            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")])
    model = pipe.fit(rates)
    centres = model.stages[-1].clusterCenters()  # k small vectors: bounded by k x features
    labels = [max(zip(c, ROLE_FEATURES))[1].removesuffix("_per90") + " profile" for c in centres]
    return model.transform(rates).select("player", "team", "minutes", *ROLE_FEATURES, "cluster",
                                         F.get(F.array(*[F.lit(name) for name in labels]), F.col("cluster")).alias("role"))
