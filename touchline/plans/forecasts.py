"""Title chances at the end of the group stage, from playing out the knockout rounds many times.

Only matches before the first knockout day tell how strong a team is; what
came later is not looked at, so past forecasts can be judged by how things went.

Spark brings a competition's knockout teams together in one small row. Its
draws come from a generator seeded by the competition's name, so they don't
depend on how rows are spread, and a rerun repeats them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.sides import side_rows
from touchline.operators.versions import latest_versions, played
from touchline.plans.tournaments import GROUP_STAGE, ROUNDS

KNOCKOUT_ROUNDS = tuple(r for r in ROUNDS if r not in (GROUP_STAGE, "Third-place match"))
USUAL_GOALS = 1.3  # a side's goals a match, for competitions without group results
ODDS_SCHEMA = ("competition string, team string, first_round string, title_chance double, final_chance double, "
               "wins_expected double")


def team_rates(sides: DataFrame, entrants: DataFrame, usual_matches: float) -> DataFrame:
    """(competition, team, attack, leak): goals scored and conceded a match before the knockout, relative to the mean.

    All earlier matches of a team count, those of other competitions too, as
    three group matches say little about it. ``usual_matches`` matches of
    mean strength are added to every team's. Matches are summed per team and
    day, and each entrant looks back over these sums.
    """
    days = sides.groupBy("team", "date").agg(F.count("*").alias("n"), F.sum("gf").alias("scored"), F.sum("ga").alias("conceded"))
    none = F.lit(0).cast("bigint")
    looking_back = entrants.select("competition", "team", "mean", F.col("start").alias("date"), *[none.alias(c) for c in ("n", "scored", "conceded")])
    # An entrant's row stands before the matches of its own day.
    earlier = Window.partitionBy("team").orderBy("date", F.col("competition").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = days.unionByName(looking_back, allowMissingColumns=True).select(
        "competition", "team", "mean", *[F.sum(c).over(earlier).alias(c) for c in ("n", "scored", "conceded")])

    def rate(goals: str):
        return (F.col(goals) / F.col("mean") + usual_matches) / (F.col("n") + usual_matches)

    return rows.where(F.col("competition").isNotNull()).select("competition", "team", rate("scored").alias("attack"),
                                                               rate("conceded").alias("leak"))


def first_pairings(matches: DataFrame) -> DataFrame:
    """Both sides of every match of each competition's first knockout round, with their place in the bracket."""
    step = F.array_position(F.array(*[F.lit(r) for r in KNOCKOUT_ROUNDS]), F.col("round"))
    knockout = (matches.withColumn("step", step)
                .where((F.col("step") > 0) & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()))
    first = knockout.groupBy("competition").agg(F.min("step").alias("step"), F.min("date").alias("start"))
    return knockout.join(first, ["competition", "step"]).select(
        "competition", "round", "start", F.inline(F.array(*[
            F.struct(F.struct("match_id", F.lit(i).alias("side")).alias("place"), F.col(team).alias("team"))
            for i, team in enumerate(("home_team", "away_team"))])))


def play_out(attack: np.ndarray, leak: np.ndarray, mean: float, n_draws: int, seed: int) -> tuple[np.ndarray, ...]:
    """Each bracket place's share of titles, share of finals and mean number of wins over ``n_draws`` draws.

    Neighbours meet, then their winners. Goals are Poisson distributed, and a
    level match goes to either side by chance. A place without a neighbour
    goes through.
    """
    rng = np.random.default_rng(seed)
    left = np.tile(np.arange(len(attack)), (n_draws, 1))
    wins, finals = np.zeros(len(attack)), np.full(len(attack), float(len(attack) <= 2))
    while left.shape[1] > 1:
        if left.shape[1] == 2:
            finals = np.bincount(left.ravel(), minlength=len(attack)) / n_draws
        one, other = left[:, :-1:2], left[:, 1::2]
        lead = rng.poisson(mean * attack[one] * leak[other]) - rng.poisson(mean * attack[other] * leak[one])
        ahead = np.where((lead > 0) | ((lead == 0) & (rng.random(lead.shape) < 0.5)), one, other)
        wins += np.bincount(ahead.ravel(), minlength=len(attack)) / n_draws
        left = np.hstack([ahead, left[:, -1:]]) if left.shape[1] % 2 else ahead
    return np.bincount(left.ravel(), minlength=len(attack)) / n_draws, finals, wins


def title_odds(matches: DataFrame, n_draws: int = 2000, usual_matches: float = 40.0, seed: int = 0) -> DataFrame:
    """Each knockout team's chance of the title and of the final, and the wins to expect of it.

    One row per team in a competition's first knockout round; title chances
    add up to 1 per competition. The bracket follows match ids: winners of
    neighbouring matches meet. Teams without earlier results count as average.
    Competitions without a knockout match give no rows.
    """
    latest = latest_versions(matches).where(F.col("competition").isNotNull())
    sides = side_rows(played(latest), keep=["competition", "date", "round"]).where(F.col("team").isNotNull() & F.col("date").isNotNull())
    means = sides.where(F.col("round") == GROUP_STAGE).groupBy("competition").agg(F.greatest(F.avg("gf"), F.lit(0.1)).alias("mean"))
    places = first_pairings(latest).join(means, "competition", "left").fillna(USUAL_GOALS, "mean")
    entrants = places.select("competition", "team", "mean", "start").distinct()
    brackets = (places.join(team_rates(sides, entrants, usual_matches), ["competition", "team"]).groupBy("competition").agg(
        F.first("round").alias("round"), F.first("mean").alias("mean"),
        F.sort_array(F.collect_list(F.struct("place", "team", "attack", "leak"))).alias("sides")))
    rows = brackets.select("competition", "round", "mean", F.col("sides.team").alias("team"), F.col("sides.attack").alias("attack"),
                           F.col("sides.leak").alias("leak"), F.xxhash64("competition", F.lit(seed)).alias("seed"))

    def odds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for c in batch.itertuples():
                title, final, wins = play_out(np.asarray(c.attack), np.asarray(c.leak), c.mean, n_draws, c.seed % 2**63)
                yield pd.DataFrame({"competition": c.competition, "team": c.team, "first_round": c.round,
                                    "title_chance": title, "final_chance": final, "wins_expected": wins})

    # A team listed in two matches of the round has two places in the bracket.
    return rows.mapInPandas(odds, ODDS_SCHEMA).groupBy("competition", "team", "first_round").agg(
        *[F.sum(c).alias(c) for c in ("title_chance", "final_chance", "wins_expected")])
