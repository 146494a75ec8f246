"""Gold results kept current as files land, from what each file changes.

A delivered file is a full snapshot of its competition, so applying it takes
back what the file before it had given and adds what the new one gives. Both
are known as small sums per team and player, stored when a file is applied.
No earlier file is parsed again, and no gold result is rebuilt from all rows:

- results and discipline are sums, kept per team and per player of a team;
- ranked lists keep each file's own leaders, since a leader of all files leads
  its own file too;
- comeback matches are rows of one file each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.ranking import sort_columns
from touchline.operators.standings import STANDINGS_COLUMNS
from touchline.plans import gold, silver
from touchline.plans.pipeline import FILE_COLUMNS, MATCH_SCORE_COLUMNS, MATCH_TEXT_COLUMNS
from touchline.sources import landed_files
from touchline.sources.catalog import LayerStore, new_run_id, path_exists

RESULT_SUMS = ("matches_played", "wins", "draws", "losses", "goals_scored", "goals_conceded", "n_goals_conceded")
DISCIPLINE = ("cards_yellow", "cards_red", "fouls")
SHOOTING = ("goals", "assists", "shots", "shots_on_target")
PLAYER_SUMS = ("n_rows", "n_outfield", *[f"{n}{c}" for c in DISCIPLINE + SHOOTING for n in ("", "n_")])
CHANGED = ("matches_played", "points", "goals_scored", "goals_conceded", "yellow_cards", "players_used")
BEFORE_ALL = -1


def _summed(column: str, counted: Column | None = None) -> list[Column]:
    """A column's sum, 0 if it has no values, and its number of values, so that both can be taken back."""
    value = F.col(column) if counted is None else F.when(counted, F.col(column))
    return [F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(column), F.count(value).alias(f"n_{column}")]


def _known(column: str) -> Column:
    """The sum, or NULL if no value went into it."""
    return F.when(F.col(f"n_{column}") > 0, F.col(column))


def result_sums(team_matches: DataFrame) -> DataFrame:
    result = F.col("result")
    return team_matches.groupBy("file_name", "team").agg(
        F.count("*").alias("matches_played"), F.count_if(result == "W").alias("wins"),
        F.count_if(result == "D").alias("draws"), F.count_if(result == "L").alias("losses"),
        F.sum("goals_scored").alias("goals_scored"), *_summed("goals_conceded"))


def player_sums(players: DataFrame) -> DataFrame:
    outfield = F.col("position").isNotNull() & (F.col("position") != "GK")
    return players.groupBy("file_name", "team", "player").agg(
        F.count("*").alias("n_rows"), F.count_if(outfield).alias("n_outfield"),
        *[c for name in DISCIPLINE for c in _summed(name)], *[c for name in SHOOTING for c in _summed(name, outfield)])


def leading_players(players: DataFrame) -> DataFrame:
    """The rows of each file that could stand in one of the ranked player lists."""
    rated = players.withColumns({"goal_contributions": F.col("goals_assists"), "conversion_rate_pct": gold.pct("goals", "shots"),
                                 "performance_score": gold.performance_score()})
    lists = ((gold.GOLDEN_BOOT_ORDER, 15, F.col("goals") > 0), (gold.TOP_SCORERS_ORDER, 20, F.lit(True)),
             (gold.RATING_ORDER, 20, F.col("games") >= 2))
    kept = None
    for order, k, admitted in lists:
        rank = F.row_number().over(Window.partitionBy("file_name").orderBy(*sort_columns(order)))
        rows = gold.outfield(rated).where(admitted).withColumn("_rank", rank).where(F.col("_rank") <= k)
        # Repeated rows are told apart, so that a row in two lists is kept once and a repeated one as often as given.
        numbered = rows.groupBy("file_name", *silver.PLAYER_COLUMNS).agg(F.count("*").alias("copies"))
        kept = numbered if kept is None else kept.unionByName(numbered)
    return (kept.groupBy("file_name", *silver.PLAYER_COLUMNS).agg(F.max("copies").cast("int").alias("copies"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "_copy"))


class GoldByFile:
    """Bronze, silver and gold tables under ``root``, brought up to date file by file.

    Files are applied in the order in which they landed, ``files_per_commit``
    of them before the tables are published again; a run that stops resumes
    after the last published file. The outcome doesn't depend on that number.
    A commit takes some 20 jobs, however few its files, so a backlog is taken
    in with few commits.
    A file that was applied before changes nothing. Rejected files and
    records are set aside with their reasons.
    """

    def __init__(self, spark: SparkSession, root: str, files_per_commit: int = 10_000):
        self.spark = spark
        self.store = LayerStore(spark, root)
        self.files_per_commit = files_per_commit
        # Where each published run keeps its tables, read once and added to at every commit.
        published = self.store.manifest().orderBy("run_id").collect() if path_exists(spark, self.store.manifest_path) else []
        self.paths = [(r["table_name"], r["run_id"], r["path"]) for r in published]
        self.schemas: dict[str, T.StructType] = {}

    def started(self) -> bool:
        return bool(self.paths)

    def _runs(self, name: str, run_ids: set[str] | None = None) -> DataFrame:
        """A table that only grows, whole or as far as the given runs wrote it."""
        return self._read(name, *[path for table, run_id, path in self.paths
                                  if table == name and (run_ids is None or run_id in run_ids)])

    def _newest(self, name: str) -> DataFrame:
        return self._read(name, [path for table, _, path in self.paths if table == name][-1])

    def _read(self, name: str, *paths: str) -> DataFrame:
        if name not in self.schemas:
            self.schemas[name] = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def applied_files(self) -> DataFrame:
        """Every applied file in order (``step``), with the reason if it was rejected."""
        return self._runs("applied_files")

    def active_files(self) -> DataFrame:
        """The accepted file applied last, per competition and kind."""
        return (self.applied_files().where(F.col("reason").isNull()).groupBy("competition", "kind")
                .agg(F.max(F.struct("step", "file_name", "run_id")).alias("_f")).select("competition", "kind", "_f.*"))

    def table(self, name: str) -> DataFrame:
        """A published gold table, or the bronze or silver rows of the active files."""
        if name.startswith(("bronze_", "silver_", "leading_")):
            return self._runs(name).join(self.active_files().select("file_name"), "file_name", "left_semi")
        return self._newest(name)

    def changes(self) -> DataFrame:
        """What every applied file changed, per team."""
        return self._runs("team_changes")

    def apply(self, files: DataFrame) -> int:
        """Apply all files that are new and return how many there were."""
        n_applied = 0
        while names := self._next_files(files):
            self._apply(files, names)
            n_applied += len(names)
        return n_applied

    def _next_files(self, files: DataFrame) -> list[str]:
        new = files.where(F.col("kind").isin(*FILE_COLUMNS)).select("file_name", "landed_at")
        if self.started():
            new = new.join(self.applied_files().select("file_name"), "file_name", "left_anti")
        return [r["file_name"] for r in new.orderBy("landed_at", "file_name").limit(self.files_per_commit).collect()]

    def _moves(self, accepted: list, run_id: str) -> tuple[DataFrame, set[str]]:
        """Which file's sums to add (1) or take back (-1) at which step, and the runs that stored them."""
        counted, runs = {}, {run_id}
        if self.started():
            keys = self.spark.createDataFrame([(f["competition"], f["kind"]) for f in accepted] or [("", "")],
                                              "competition string, kind string").distinct()
            for old in self.active_files().join(F.broadcast(keys), ["competition", "kind"]).collect():
                counted[old["competition"], old["kind"]] = old["file_name"]
                runs.add(old["run_id"])
        moves = []
        for f in accepted:
            before = counted.get((f["competition"], f["kind"]))
            moves += [(f["file_name"], f["step"], 1)] + ([(before, f["step"], -1)] if before else [])
            counted[f["competition"], f["kind"]] = f["file_name"]
        return F.broadcast(self.spark.createDataFrame(moves, "file_name string, step long, sign int")), runs

    def _apply(self, files: DataFrame, names: list[str]) -> None:
        spark, store, run_id = self.spark, self.store, new_run_id()
        written: dict[str, tuple[str, int]] = {}

        def stored(tables: dict[str, DataFrame]) -> list[DataFrame]:
            written.update(store.write_all(tables, run_id))
            self.schemas.update({name: rows.schema for name, rows in tables.items()})
            return [self._read(name, written[name][0]) for name in tables]

        first = not self.started()
        start = 0 if first else self.applied_files().agg(F.max("step")).first()[0] + 1
        steps = F.broadcast(spark.createDataFrame([(n, start + i) for i, n in enumerate(names)], "file_name string, step long"))
        # A table of files is small for the work it takes to read them, so they are dealt out first.
        files = files.join(steps, "file_name", "left_semi").repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "file_name")
        applied, = stored({"applied_files": landed_files.file_faults(files, FILE_COLUMNS).join(steps, "file_name")
                          .withColumn("run_id", F.lit(run_id))})
        accepted = applied.where(F.col("reason").isNull()).orderBy("step").collect()
        moves, runs = self._moves(accepted, run_id)
        records, = stored({"file_records": landed_files.file_records(
            files.join(F.broadcast(applied.where(F.col("reason").isNull()).select("file_name")), "file_name", "left_semi"))})

        def bronze(kind: str, texts: tuple[str, ...], numbers: tuple[str, ...] = ()) -> DataFrame:
            return landed_files.typed_records(records.where(F.col("kind") == kind), texts, numbers)

        matches, _, players, _ = stored({
            "bronze_matches": bronze(landed_files.MATCHES, MATCH_TEXT_COLUMNS, MATCH_SCORE_COLUMNS),
            "bronze_teams": bronze(landed_files.TEAMS, ("team",)),
            "bronze_players": bronze(landed_files.PLAYERS, silver.PLAYER_TEXT_COLUMNS, silver.PLAYER_COUNT_COLUMNS),
            "rejected_records": records.where(F.col("reason").isNotNull()).drop("record")})
        team_matches, silver_players = stored({"silver_team_matches": silver.silver_team_matches(matches, ["file_name"]),
                                               "silver_players": silver.silver_players(players, ["file_name"])})
        stored({"result_sums": result_sums(team_matches), "player_sums": player_sums(silver_players),
                "leading_players": leading_players(silver_players)})

        def moved(name: str, keys: list[str], sums: tuple[str, ...]) -> DataFrame:
            """The totals before these files and what each step adds to them."""
            new = self._read(name, written[name][0])
            old_runs = runs - {run_id}
            parts = new.unionByName(self._runs(name, old_runs)) if old_runs else new
            steps = parts.join(moves, "file_name").select(*keys, "step", *[(F.col(c) * F.col("sign")).alias(c) for c in sums])
            if not first:
                steps = steps.unionByName(self._newest(f"{name}_total").withColumn("step", F.lit(BEFORE_ALL).cast("bigint")))
            return steps.groupBy(*keys, "step").agg(*[F.sum(c).alias(c) for c in sums])

        def total(steps: DataFrame, keys: list[str], sums: tuple[str, ...], rows: str) -> DataFrame:
            return steps.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).where(F.col(rows) > 0)

        results, by_player = stored({"result_steps": moved("result_sums", ["team"], RESULT_SUMS),
                                     "player_steps": moved("player_sums", ["team", "player"], PLAYER_SUMS)})
        result_total, player_total, _ = stored({
            "result_sums_total": total(results, ["team"], RESULT_SUMS, "matches_played"),
            "player_sums_total": total(by_player, ["team", "player"], PLAYER_SUMS, "n_rows"),
            "team_changes": team_changes(results, by_player).join(steps, "step").drop("step")})

        active = applied.where(F.col("reason").isNull()).select("competition", "kind", "step", "file_name")
        if not first:
            active = active.unionByName(self.active_files().select(*active.columns))
        active = active.groupBy("competition", "kind").agg(F.max_by("file_name", "step").alias("file_name")).select("file_name")

        def current(name: str) -> DataFrame:
            rows = self._read(name, written[name][0])
            return (rows if first else rows.unionByName(self._runs(name))).join(active, "file_name", "left_semi")

        leaders, shooting = current("leading_players"), shooting_totals(player_total)
        stored({"team_standings": standings(result_total), "top_attackers": gold.attacking_rates(shooting),
                "most_efficient_teams": gold.shot_efficiency(shooting), "discipline_table": discipline(player_total),
                "golden_boot_race": gold.golden_boot_race(leaders), "top_scorers": gold.top_scorers(leaders),
                "player_of_tournament": gold.player_of_tournament(leaders),
                "comeback_matches": gold.comeback_matches(current("bronze_matches"))})
        store.commit(run_id, [(name, *entry) for name, entry in written.items()])
        self.paths += [(name, run_id, path) for name, (path, _) in written.items()]


def standings(totals: DataFrame) -> DataFrame:
    rows = totals.withColumns({"points": F.col("wins") * 3 + F.col("draws"), "goals_conceded": _known("goals_conceded")})
    return rows.withColumn("goal_difference", F.col("goals_scored") - F.col("goals_conceded")).select("team", *STANDINGS_COLUMNS)


def shooting_totals(totals: DataFrame) -> DataFrame:
    sums = totals.groupBy("team").agg(F.sum("n_outfield").alias("n_outfield"), *[
        F.sum(c).alias(c) for name in SHOOTING for c in (name, f"n_{name}")]).where(F.col("n_outfield") > 0)
    return sums.select("team", *[_known(c).alias(f"total_{c}") for c in SHOOTING])


def discipline(totals: DataFrame) -> DataFrame:
    return gold.discipline_by_team(totals.select(
        "team", "player", _known("cards_yellow").alias("y"), _known("cards_red").alias("r"), _known("fouls").alias("f"),
        F.col("n_fouls").alias("nf")))


def team_changes(results: DataFrame, by_player: DataFrame) -> DataFrame:
    """(step, team, change, numbers): each team whose results or discipline differ after a step.

    Both inputs hold what each step adds, the totals before them as their
    first step. Running sums give every team's numbers after each step.
    """
    def so_far(*keys: str):
        return Window.partitionBy(*keys).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)

    there = (F.sum("n_rows").over(so_far("team", "player")) > 0).cast("int")
    before = F.coalesce(F.lag("there").over(Window.partitionBy("team", "player").orderBy("step")), F.lit(0))
    used = (by_player.select("team", "player", "step", "n_rows", "cards_yellow", "n_cards_yellow", there.alias("there"))
            .withColumn("players", F.when(F.col("player").isNotNull(), F.col("there") - before).otherwise(0)))
    none = F.lit(0).cast("bigint")
    discipline_sums = ("n_rows", "cards_yellow", "n_cards_yellow", "players")
    both = (results.select("team", "step", *RESULT_SUMS, *[none.alias(c) for c in discipline_sums])
            .unionByName(used.select("team", "step", *[none.alias(c) for c in RESULT_SUMS], *discipline_sums)))
    sums = RESULT_SUMS + discipline_sums
    state = (both.groupBy("team", "step").agg(*[F.sum(c).alias(c) for c in sums])
             .select("team", "step", *[F.sum(c).over(so_far("team")).alias(c) for c in sums]))
    played, listed = F.col("matches_played") > 0, F.col("n_rows") > 0
    numbers = F.when(played | listed, F.struct(
        F.when(played, F.col("matches_played")).alias("matches_played"),
        F.when(played, F.col("wins") * 3 + F.col("draws")).alias("points"),
        F.when(played, F.col("goals_scored")).alias("goals_scored"), _known("goals_conceded").alias("goals_conceded"),
        _known("cards_yellow").alias("yellow_cards"), F.when(listed, F.col("players")).alias("players_used")))
    rows = state.select("team", "step", numbers.alias("now")).withColumn(
        "before", F.lag("now").over(Window.partitionBy("team").orderBy("step")))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed"))
    return (rows.where((F.col("step") != BEFORE_ALL) & ~F.col("now").eqNullSafe(F.col("before")))
            .select("step", "team", change.alias("change"), *[F.col(f"now.{c}").alias(c) for c in CHANGED]))


def gold_delta_refresh(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Bring the tables under ``root`` up to date with all new files; return what every file changed, per team."""
    updater = GoldByFile(spark, root)
    updater.apply(files)
    return updater.changes().select("file_name", "team", "change", *CHANGED)
