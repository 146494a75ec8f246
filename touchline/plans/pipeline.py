"""Layer builds that write: the full refresh of bronze, silver and gold, the
quarantine split of deliveries, and the day-by-day upsert of current matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.plans import checks, gold, silver
from touchline.sources import csv_files, landed_csv, landed_files
from touchline.sources.catalog import LayerStore, new_run_id, path_exists

BRONZE = ("bronze_matches", "bronze_teams", "bronze_players")
SILVER = ("silver_team_matches", "silver_players")
GOLD = ("team_standings", "golden_boot_race", "top_scorers", "top_attackers", "most_efficient_teams",
        "discipline_table", "comeback_matches", "player_of_tournament")
REFRESH_TABLES = BRONZE + SILVER + GOLD

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                             T.StructField("n_rows", T.LongType(), False)])


def full_refresh(spark: SparkSession, matches: DataFrame, teams: DataFrame, players: DataFrame,
                 root: str, also: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild bronze, silver and gold under ``root`` in one run.

    Bronze copies the raw tables as given; silver is built from the written
    bronze, gold from the written silver, so each layer reads the stored one
    below it. All thirteen tables become current together when the run
    commits, and are then registered as views under their names. Returns
    each table's row count, observed while it was written. Running it again
    on the same input gives the same tables and counts. Tables in ``also`` are
    written with bronze and published in the same commit.
    """
    store = LayerStore(spark, root)
    run_id = new_run_id()
    written: dict[str, tuple[str, int]] = {}

    def layer(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        # Tables of one layer are independent: write them as concurrent jobs.
        done = store.write_all(tables, run_id)
        written.update(done)
        return {name: spark.read.parquet(path) for name, (path, _) in done.items()}

    bronze = layer({"bronze_matches": matches, "bronze_teams": teams, "bronze_players": players} | (also or {}))
    bm, bp = bronze["bronze_matches"], bronze["bronze_players"]
    silver_tables = layer({"silver_team_matches": silver.silver_team_matches(bm),
                           "silver_players": silver.silver_players(bp)})
    stm, sp = silver_tables["silver_team_matches"], silver_tables["silver_players"]
    layer({"team_standings": gold.team_standings(stm), "golden_boot_race": gold.golden_boot_race(sp),
           "top_scorers": gold.top_scorers(sp), "top_attackers": gold.top_attackers(sp),
           "most_efficient_teams": gold.most_efficient_teams(sp), "discipline_table": gold.discipline_table(sp),
           "comeback_matches": gold.comeback_matches(bm), "player_of_tournament": gold.player_of_tournament(sp)})
    entries = [(name, *written[name]) for name in (*REFRESH_TABLES, *(also or {}))]
    store.commit(run_id, entries)
    store.register_views(REFRESH_TABLES)
    return spark.createDataFrame([(name, n) for name, _, n in entries], COUNT_SCHEMA)


def replace_table(spark: SparkSession, name: str, rows: DataFrame, root: str) -> DataFrame:
    """Replace the named table under ``root`` with the rows and return it as stored."""
    store, run_id = LayerStore(spark, root), new_run_id()
    path, n_rows = store.write(name, rows, run_id)
    store.commit(run_id, [(name, path, n_rows)])
    return store.read(name)


def csv_to_gold_refresh(spark: SparkSession, matches: str, teams: str, players: str, root: str) -> DataFrame:
    """From the paths of delivered match, team and player CSV files to published gold tables, like full_refresh."""
    return full_refresh(spark, *(csv_files.read_delivered_csv(spark, path) for path in (matches, teams, players)), root)


# What the silver tables read from each kind of delivered file.
MATCH_TEXT_COLUMNS = ("date", "round", "home_team", "away_team")
MATCH_SCORE_COLUMNS = ("home_score", "away_score")
FILE_COLUMNS = {landed_files.MATCHES: MATCH_TEXT_COLUMNS + MATCH_SCORE_COLUMNS,
                landed_files.PLAYERS: silver.PLAYER_COLUMNS, landed_files.TEAMS: ("team",)}


def landed_files_refresh(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """From delivered files kept whole to published gold tables; return each team's results and discipline.

    Per competition and kind, the accepted file that landed last is loaded.
    Its records are parsed once into a staged table, from which bronze is
    built. Rejected files, and rejected records of the loaded files, are
    published as ``rejected_files`` and ``rejected_records`` with their reasons.
    """
    store = LayerStore(spark, root)
    faults = spark.read.parquet(store.write("file_faults", landed_files.file_faults(files, FILE_COLUMNS), new_run_id())[0])
    loaded = files.join(landed_files.newest_files(faults), "file_name", "left_semi")
    records = spark.read.parquet(store.write("file_records", landed_files.file_records(loaded), new_run_id())[0])

    def bronze(kind: str, texts: tuple[str, ...], numbers: tuple[str, ...] = ()) -> DataFrame:
        return landed_files.typed_records(records.where(F.col("kind") == kind), texts, numbers)

    full_refresh(
        spark, bronze(landed_files.MATCHES, MATCH_TEXT_COLUMNS, MATCH_SCORE_COLUMNS), bronze(landed_files.TEAMS, ("team",)),
        bronze(landed_files.PLAYERS, silver.PLAYER_TEXT_COLUMNS, silver.PLAYER_COUNT_COLUMNS), root,
        also={"rejected_files": faults.where(F.col("reason").isNotNull()),
              "rejected_records": records.where(F.col("reason").isNotNull()).drop("record")})
    results = store.read("team_standings").select("team", "matches_played", "points", "goals_scored", "goals_conceded")
    discipline = store.read("discipline_table").select(F.col("team").alias("_team"), "yellow_cards", "players_used")
    # A team in both tables has one row, also the nameless one.
    both = results.join(discipline, F.col("team").eqNullSafe(F.col("_team")), "full")
    return both.select(F.coalesce("team", "_team").alias("team"), *results.columns[1:], "yellow_cards", "players_used")


def quarantine_load(spark: SparkSession, matches: DataFrame, root: str) -> DataFrame:
    """Split distinct deliveries into a clean match table and a quarantine
    table (with the first broken rule), publish both together, and return
    the quarantine table as stored.
    """
    store = LayerStore(spark, root)
    run_id = new_run_id()
    # Validated once into a stored table, which both parts then read.
    validated = spark.read.parquet(store.write("validated_matches", checks.validate_matches(matches), run_id)[0])
    clean = (validated.where(F.col("reason").isNull())
             .select("match_id", "loaded_at", *checks.MATCH_RECORD_COLUMNS))
    bad = validated.where(F.col("reason").isNotNull()).select("match_id", "loaded_at", "reason")
    done = store.write_all({"clean_matches": clean, "quarantined_matches": bad}, run_id)
    store.commit(run_id, [(name, *done[name]) for name in ("clean_matches", "quarantined_matches")])
    return spark.read.parquet(done["quarantined_matches"][0])


def landed_bronze_load(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Parse delivered CSV lines and replace the bronze match table, the
    rejected-file table (file and reason) and the rejected-line table (file,
    line and reason) under ``root`` together; return bronze as stored.
    """
    store = LayerStore(spark, root)
    run_id = new_run_id()
    # Lines are parsed once into a stored table, from which good and bad ones are taken.
    checked = spark.read.parquet(store.write("checked_lines", landed_csv.checked_matches(lines), run_id)[0])
    rows, bad_lines = landed_csv.split_checked(checked)
    names = ("bronze_matches", "rejected_files", "rejected_lines")
    done = store.write_all(dict(zip(names, (rows, landed_csv.rejected_files(lines), bad_lines))), run_id)
    store.commit(run_id, [(name, *done[name]) for name in names])
    return spark.read.parquet(done["bronze_matches"][0])


# ------------------------------------------------------------ upsert merge

CURRENT_COLUMNS = ("competition", "date", "round", "home_team", "away_team", "home_score", "away_score")
MERGE_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("last_day", T.DateType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("whole", T.BooleanType(), False),
])
# Commits after which the changes are merged into one whole table again.
MERGE_EVERY = 50


def utc_day(ts: str) -> F.Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def _newest_per_match(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("match_id")
            .agg(F.max(F.struct("loaded_at", *CURRENT_COLUMNS)).alias("_v"))
            .select("match_id", "_v.*"))


class CurrentMatches:
    """A current-matches table keyed by match_id, upserted by days of loaded_at.

    Days are applied in order. A run stores the newest row per match of the
    days it takes as one set of changes, and the table is the newest row per
    match over all of them. As the newest row wins, taking several days
    together gives what one after the other would. A log records the last
    applied day. Every run starts with that day again, so
    rows that landed later on it are not missed; applying a day twice
    changes nothing, as the newest row wins. A stopped run leaves no half of
    a commit behind and resumes at the logged day. Now and then the stored
    days are merged into one whole table; older folders are left in place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/log"

    def commits(self) -> list:
        """The log's rows, oldest first."""
        if not path_exists(self.spark, self.log_path):
            return []
        return self.spark.read.schema(MERGE_LOG_SCHEMA).parquet(self.log_path).orderBy("version").collect()

    def _write(self, rows: DataFrame, last_day, version: int, whole: bool) -> None:
        path = f"{self.root}/state/{new_run_id()}"
        rows.write.parquet(path)
        (self.spark.createDataFrame([(version, last_day, path, whole)], MERGE_LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.log_path))

    def table(self) -> DataFrame:
        done = self.commits()
        if not done:
            raise ValueError(f"nothing applied yet under {self.root}")
        start = max((i for i, c in enumerate(done) if c["whole"]), default=0)
        stored = [self.spark.read.parquet(c["path"]).select("match_id", "loaded_at", *CURRENT_COLUMNS)
                  for c in done[start:]]
        return stored[0] if len(stored) == 1 else _newest_per_match(reduce(DataFrame.union, stored))

    def apply(self, deliveries: DataFrame, days: int | None = None) -> int:
        """Apply the pending days of ``deliveries``, oldest first, and return how many there were.

        ``days`` bounds how many new days this run takes. The last logged day
        is applied again in any case and not counted.
        """
        done = self.commits()
        last_day = done[-1]["last_day"] if done else None
        rows = deliveries.select("match_id", "loaded_at", *CURRENT_COLUMNS).withColumn("_day", utc_day("loaded_at"))
        if done:
            rows = rows.where(F.col("_day") >= F.lit(last_day))
        new = rows.select("_day").distinct() if last_day is None else rows.where(
            F.col("_day") > F.lit(last_day)).select("_day").distinct()
        found = (new.orderBy("_day").limit(days) if days else new).agg(F.count("*").alias("n"), F.max("_day").alias("to")).first()
        last_day = found["to"] or last_day
        if last_day is None:
            return 0
        newest = _newest_per_match(rows.where(F.col("_day") <= F.lit(last_day)))
        version = done[-1]["version"] + 1 if done else 1
        self._write(newest, last_day, version, whole=False)
        if version % MERGE_EVERY == 0:
            self._write(self.table(), last_day, version + 1, whole=True)
        return found["n"]


def match_upsert_merge(spark: SparkSession, matches: DataFrame, root: str) -> DataFrame:
    """Upsert all deliveries by day into the current-matches table under ``root`` and return the table as stored."""
    current = CurrentMatches(spark, root)
    current.apply(matches)
    return current.table()
