"""Delivered files kept whole: their columns, their changes and the load to gold.

The files written out here are made up for the test. Delivered ones are
compared with a reading by Python's csv module.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections import Counter, defaultdict

import pytest

from touchline import jobs
from touchline.functions.text import clean_header_text
from touchline.plans import pipeline
from touchline.sources import tables
from touchline.sources.catalog import LayerStore
from touchline.sources.landed_files import file_records, schema_drift, snapshot_changes

FILE_SCHEMA = "file_name string, competition string, kind string, landed_at timestamp, content string"


def test_added_and_removed_columns(spark):
    day = [dt.datetime(2031, 6, d) for d in (1, 2, 3, 4)]
    files = [
        ("a1", "Cup", "matches", day[0], "\ufeffDate,Home Team,score\r\n1,2,3\r\n"),
        # Another order and spelling, and a new column with a line break in its quoted name.
        ("a2", "Cup", "matches", day[1], '"home team",DATE,Score,"Match\nReport, long"\n1,2,3,4\n'),
        ("a3", "Cup", "matches", day[2], "date,xG+/-,xG+/-,home_team"),
        ("b1", "Cup", "teams", day[3], "team\n"),
        ("c1", "Other Cup", "matches", day[3], "date\n"),
    ]
    found = schema_drift(spark.createDataFrame(files, FILE_SCHEMA))
    rows = {(r.file_name, r.column_name, r.change, r.position) for r in found.collect()}
    assert rows == {("a2", "match\nreport,_long", "added", 4), ("a3", "xgplus__", "added", 2),
                    ("a3", "score", "removed", 3), ("a3", "match\nreport,_long", "removed", 4)}
    assert found.count() == 4


def accepted_files(spark, base: str) -> dict[tuple[str, str], list[tuple[str, list[dict]]]]:
    """Per competition and kind, the accepted files in landing order with their good records."""
    out = defaultdict(list)
    for file in tables.landed_files(spark, base).orderBy("landed_at", "file_name").collect():
        header, *records = csv.reader(io.StringIO(file.content.removeprefix("\ufeff"), newline=""))
        names = [clean_header_text(h) for h in header]
        if len(set(names)) == len(names) and set(pipeline.FILE_COLUMNS[file.kind]) <= set(names):
            good = [dict(zip(names, (v or None for v in r))) for r in records if len(r) == len(names)]
            out[file.competition, file.kind].append((file.file_name, good))
    return out


@pytest.mark.parametrize("base", ["odd_dir", "mid_dir"])
def test_snapshot_changes_of_delivered_files(spark, base, request):
    base = request.getfixturevalue(base)
    want = []
    for (_, kind), files in accepted_files(spark, base).items():
        old: dict = {}
        old_counts: Counter = Counter()
        for name, records in files if kind == "matches" else ():
            keys = [(r["date"], r["home_team"], r["away_team"]) for r in records]
            new, counts = dict(zip(keys, records)), Counter(keys)
            for key in new.keys() | old.keys():
                if None in key or counts[key] > 1 or old_counts[key] > 1:
                    continue
                if key not in old or key not in new:
                    want.append((name, *key, "added" if key in new else "removed", None, None, None))
                    continue
                want += [(name, *key, "changed", c, old[key][c], new[key][c]) for c in new[key].keys() & old[key].keys()
                         if new[key][c] != old[key][c]]
            old, old_counts = new, counts
    got = [tuple(r) for r in jobs.snapshot_changes(spark, base).collect()]
    assert {r[4] for r in got} == {"added", "removed", "changed"}
    assert Counter(got) == Counter(want)


def test_changes_of_made_up_snapshots(spark):
    header = "date,home_team,away_team,home_score,notes\n"
    files = [
        ("a1", "Cup", "matches", dt.datetime(2031, 6, 1), header + 'd1,A,B,,"one\ntwo"\nd1,C,D,1,\nd2,E,F,1,\nd2,E,F,1,\nd3,,G,1,\n'),
        ("rejected", "Cup", "matches", dt.datetime(2031, 6, 2), "date,home_team\nd1,A\n"),
        ("a2", "Cup", "matches", dt.datetime(2031, 6, 3), 'notes,extra,DATE,Away Team,Home Team,home_score\r\n'
         '"one\ntwo",x,d1,B,A,2\r\n\r\n,,d2,F,E,3\r\n,,d4,I,H\r\n'),
    ]
    changes = snapshot_changes(spark.createDataFrame(files, FILE_SCHEMA), ["date", "home_team", "away_team", "home_score"])
    assert {tuple(r) for r in changes.collect()} == {
        ("a1", "d1", "A", "B", "added", None, None, None), ("a1", "d1", "C", "D", "added", None, None, None),
        ("a2", "d1", "A", "B", "changed", "home_score", None, "2"), ("a2", "d1", "C", "D", "removed", None, None, None)}


def test_rejected_records(spark):
    content = 'a,b\n1,2\n\n1,2,3\n"x,y","say ""so"""\n1,"never closed\n1,2\n'
    rows = file_records(spark.createDataFrame([("f", "Cup", "teams", None, content)], FILE_SCHEMA)).orderBy("record_no").collect()
    assert [(r.record, r.reason) for r in rows] == [
        ({"a": "1", "b": "2"}, None), (None, "field count differs from header"), ({"a": "x,y", "b": 'say "so"'}, None),
        (None, "unbalanced quotes")]


def test_newest_files_to_gold(spark, mid_dir, tmp_path):
    goals, played, cards, names = Counter(), Counter(), Counter(), defaultdict(set)

    def number(text: str | None) -> float | None:
        try:
            return None if text is None or float(text) != float(text) else float(text)
        except ValueError:
            return None

    for (_, kind), files in accepted_files(spark, mid_dir).items():
        for r in files[-1][1]:
            if kind == "matches":
                for side in ("home", "away"):
                    if number(r[f"{side}_score"]) is not None:
                        played[r[f"{side}_team"]] += 1
                        goals[r[f"{side}_team"]] += int(number(r[f"{side}_score"]))
            elif kind == "players" and number(r["goals"]) is not None:
                names[r["team"]].add(r["player"])
                cards[r["team"]] += int(number(r["cards_yellow"]) or 0)
    for _ in range(2):  # a second run changes nothing
        got = jobs.csv_to_gold_refresh(spark, mid_dir, str(tmp_path)).collect()
        assert len(got) == len({r.team for r in got})
        assert {r.team for r in got} == played.keys() | names.keys()
        for r in got:
            assert (r.matches_played or 0, r.goals_scored or 0) == (played[r.team], goals[r.team])
            assert (r.players_used or 0, r.yellow_cards or 0) == (len(names[r.team] - {None}), cards[r.team])
    store = LayerStore(spark, str(tmp_path))
    assert store.read("rejected_files").count() > 0
    assert {"record_no", "reason"} <= set(store.read("rejected_records").columns)
