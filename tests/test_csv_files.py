"""Delivered CSV files: header cleaning, quoting, missing values, one-pass
type choice, and the same gold results as from the Parquet tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import rows_of_spark
from touchline.plans import gold, silver
from touchline.sources import csv_files, tables
from touchline.sources.catalog import LayerStore

# Made up for this test: messy headers, a quoted comma, doubled quotes, a
# blank, NA tokens, whole numbers written as 2.0 and an empty column.
SAMPLE = (
    '" Home Team ",Away Team,Home Score,AWAY SCORE,Attendance,Referee,Save%,G+A-PK,pens_won\n'
    'Avon,Brae,2.0,0.0,"48,213","Ana ""Flag"" Pojå",71.5,3,\n'
    "Côte d'Or,Dun–Esk,NA,1.0,,Bo Li,,4,\n"
    'Fen,Gow,1.0,NaN,"1,002",,60,-2,\n'
)


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="touchline-csv-")
    path = os.path.join(folder, "matches.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_read_delivered_csv_types_and_values(spark):
    df = csv_files.read_delivered_csv(spark, _write(SAMPLE))
    types = dict(df.dtypes)
    assert list(types) == ["home_team", "away_team", "home_score", "away_score", "attendance", "referee",
                           "savepct", "gplusa_pk", "pens_won"]
    assert types["home_score"] == "double" and types["away_score"] == "double"
    assert types["gplusa_pk"] == "bigint" and types["pens_won"] == "double"
    assert types["attendance"] == "string" and types["savepct"] == "double"
    rows = df.orderBy("home_team").collect()
    assert rows[0].referee == 'Ana "Flag" Pojå' and rows[0].attendance == "48,213"
    assert rows[1].home_score is None and rows[1].attendance is None
    assert rows[2].away_score is None and rows[2].gplusa_pk == -2


def test_colliding_headers_raise(spark):
    with pytest.raises(ValueError):
        csv_files.read_delivered_csv(spark, _write("a-b,a/b\n1,2\n"))


def test_equal_headers_raise(spark):
    with pytest.raises(ValueError):
        csv_files.read_delivered_csv(spark, _write("Home Team,home team\nAvon,Brae\n"))


def test_files_of_a_folder_keep_their_own_column_order(spark):
    folder = tempfile.mkdtemp(prefix="touchline-csv-")
    for name, text in (("a 1.csv", "Home Team,Away Team\nAvon,Brae\n"), ("b.csv", "Away Team,Home Team,xG\r\nGow,Fen,1.5\r\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    rows = csv_files.read_delivered_csv(spark, folder).select("home_team", "away_team", "xg").collect()
    assert sorted(map(tuple, rows)) == [("Avon", "Brae", None), ("Fen", "Gow", 1.5)]


def test_quoted_line_breaks(spark):
    rows = csv_files.read_delivered_csv(spark, _write('Team,Notes\nAvon,"extra\ntime"\nBrae,x\n'), multi_line=True).collect()
    assert sorted(map(tuple, rows)) == [("Avon", "extra\ntime"), ("Brae", "x")]


def test_csv_route_gives_the_same_gold(spark, odd_dir):
    raw = tables.raw_matches(spark, odd_dir).select("date", "round", "home_team", "away_team",
                                                     "home_score", "away_score")
    folder = tempfile.mkdtemp(prefix="touchline-csv-")
    (raw.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, "m")))
    root = os.path.join(folder, "bronze")
    counts = csv_files.csv_bronze_load(spark, {"bronze_matches": os.path.join(folder, "m")}, root)
    assert counts["bronze_matches"] == raw.count()
    from_csv = gold.team_standings(silver.silver_team_matches(LayerStore(spark, root).read("bronze_matches")))
    from_parquet = gold.team_standings(silver.silver_team_matches(raw))
    assert rows_of_spark(from_csv) == rows_of_spark(from_parquet)
