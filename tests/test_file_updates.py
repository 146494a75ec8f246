"""Gold tables kept current file by file: the same as a full refresh, and a true list of changes."""

from __future__ import annotations

import csv
import io
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from conftest import rows_of_spark
from touchline.functions.text import clean_header_text
from touchline.plans import pipeline
from touchline.plans.file_updates import GoldByFile
from touchline.sources import landed_files, tables
from touchline.sources.catalog import LayerStore


def whole(text: str | None) -> int | None:
    try:
        return None if text is None or float(text) != float(text) else int(float(text))
    except ValueError:
        return None


def team_numbers(active: dict) -> dict:
    """Each team's numbers over the records of the files that count."""
    played, points, scored, conceded = Counter(), Counter(), Counter(), defaultdict(list)
    cards, names = defaultdict(list), defaultdict(set)
    for (_, kind), records in active.items():
        for r in records:
            if kind == "matches":
                goals = {s: whole(r[f"{s}_score"]) for s in ("home", "away")}
                for own, other in (("home", "away"), ("away", "home")):
                    if goals[own] is not None:
                        team = r[f"{own}_team"]
                        played[team] += 1
                        scored[team] += goals[own]
                        conceded[team] += [goals[other]] if goals[other] is not None else []
                        points[team] += 1 if goals[other] is None or goals[own] == goals[other] else 3 * (goals[own] > goals[other])
            elif kind == "players" and whole(r["goals"]) is not None:
                names[r["team"]].add(r["player"])
                cards[r["team"]] += [whole(r["cards_yellow"])] if whole(r["cards_yellow"]) is not None else []
    return {team: (*((played[team], points[team], scored[team], sum(conceded[team]) if conceded[team] else None)
                     if team in played else (None,) * 4),
                   sum(cards[team]) if cards[team] else None, len(names[team] - {None}) if team in names else None)
            for team in played.keys() | names.keys()}


def test_updates_equal_a_full_refresh(spark, odd_dir, tmp_path):
    files = tables.landed_files(spark, odd_dir)
    chosen = [r[0] for r in files.groupBy("competition").agg(F.count("*").alias("n")).orderBy("competition").limit(4).collect()]
    files = files.where(F.col("competition").isin(chosen)).persist()
    delivered = files.orderBy("landed_at", "file_name").collect()
    half = [f.file_name for f in delivered[:len(delivered) // 2]]

    want, active, before = [], {}, {}
    for f in delivered:
        header, *records = csv.reader(io.StringIO(f.content.removeprefix("﻿"), newline=""))
        names = [clean_header_text(h) for h in header]
        if len(set(names)) == len(names) and set(pipeline.FILE_COLUMNS[f.kind]) <= set(names):
            active[f.competition, f.kind] = [dict(zip(names, (v or None for v in r))) for r in records if len(r) == len(names)]
        now = team_numbers(active)
        for team in now.keys() | before.keys():
            if now.get(team) != before.get(team):
                change = "added" if team not in before else "changed" if team in now else "removed"
                want.append((f.file_name, team, change, *now.get(team, (None,) * 6)))
        before = now

    root = str(tmp_path / "by_file")
    assert GoldByFile(spark, root, files_per_commit=len(half)).apply(files.where(F.col("file_name").isin(half))) == len(half)
    resumed = GoldByFile(spark, root)
    assert resumed.apply(files) == len(delivered) - len(half)
    assert GoldByFile(spark, root).apply(files) == 0
    assert Counter(tuple(r) for r in resumed.changes().select("file_name", "team", "change", "matches_played", "points",
                   "goals_scored", "goals_conceded", "yellow_cards", "players_used").collect()) == Counter(want)

    pipeline.landed_files_refresh(spark, files, str(tmp_path / "full"))
    full = LayerStore(spark, str(tmp_path / "full"))
    for name in pipeline.GOLD:
        assert rows_of_spark(resumed.table(name)) == rows_of_spark(full.read(name)), name
    for name in pipeline.BRONZE + pipeline.SILVER:
        assert resumed.table(name).count() == full.read(name).count(), name


def made_up_files(spark, n_files: int, n_records: int):
    """Match files of a competition that is made up for the test."""
    names = [*pipeline.MATCH_TEXT_COLUMNS, *pipeline.MATCH_SCORE_COLUMNS]
    record = ",".join("1" if name in pipeline.MATCH_SCORE_COLUMNS else name for name in names)
    content = "\n".join([",".join(names), *[record] * n_records])
    return spark.range(n_files).select(
        F.format_string("%04d.csv", "id").alias("file_name"), F.lit("cup").alias("competition"), F.lit("matches").alias("kind"),
        F.timestamp_seconds("id").alias("landed_at"), F.lit(content).alias("content"))


def test_a_backlog_takes_one_commit(spark, tmp_path):
    updater = GoldByFile(spark, str(tmp_path))
    assert updater.apply(made_up_files(spark, 150, 1)) == 150
    assert updater.store.manifest().select("run_id").distinct().count() == 1


def test_a_long_file_is_read_in_one_pass(spark):
    files = made_up_files(spark, 1, 30_000).persist()
    files.count()
    start = time.monotonic()
    assert landed_files.file_records(files).where("reason IS NULL").count() == 30_000
    assert time.monotonic() - start < 20
