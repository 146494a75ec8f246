"""Expression traps: rounding, division by zero, report integers, header
cleaning and text parsers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.functions.expressions import match_outcome, pct, report_int, round_half_up
from touchline.functions.text import (age_years, attendance_number, calendar_date, clean_header,
                                      clean_header_text, kickoff_utc, parse_score)


def one(spark, expr, schema="x double", rows=((None,),)):
    return spark.createDataFrame(list(rows), schema).select(expr.alias("v")).collect()


def test_round_half_up_scales_first(spark):
    got = [r.v for r in one(spark, round_half_up("x", 2), rows=[(0.125,), (11.5 / 20,), (-0.125,)])]
    # 0.575 is stored just below itself, so 57.49999... rounds down to 0.57.
    assert got == [0.13, 0.57, -0.13]


def test_pct_divides_then_multiplies(spark):
    df = spark.createDataFrame([(3, 14), (1, 0), (None, 4), (5, 16)], "a long, b long")
    assert [r.v for r in df.select(pct("a", "b").alias("v")).collect()] == [21.4, None, None, 31.3]


def test_match_outcome_null_is_draw(spark):
    df = spark.createDataFrame([(2, 1), (0, 3), (1, 1), (1, None)], "a long, b long")
    assert [r.v for r in df.select(match_outcome("a", "b").alias("v")).collect()] == ["W", "L", "D", "D"]


def test_report_int_rounds_halves_to_even(spark):
    got = [r.v for r in one(spark, report_int("x"), rows=[(2.7,), (2.5,), (3.0,), (None,)])]
    assert got == [3, 2, 3, None]


@pytest.mark.parametrize("raw,clean", [
    (" Home Team ", "home_team"), ("Coach's Name", "coachs_name"), ("Save%", "savepct"),
    ("G+A-PK", "gplusa_pk"), ("Sh/90", "sh_90"), ("+/-", "plus__"), ("Avg. Age", "avg._age"),
    ("AWAY SCORE", "away_score"), ("Wk", "wk"),
])
def test_clean_header(spark, raw, clean):
    assert one(spark, clean_header("x"), "x string", [(raw,)])[0].v == clean
    assert clean_header_text(raw) == clean
    # Cleaning is idempotent and ignores case.
    assert one(spark, clean_header(clean_header("x")), "x string", [(raw.upper(),)])[0].v == clean


def test_parse_score_forms(spark):
    rows = [("2–1",), (" 3-0 ",), ("(4)1–1(3)",), ("1:0",), ("(4)1–1",), (None,)]
    got = [tuple(r.v) for r in one(spark, parse_score("x"), "x string", rows)]
    assert got == [
        (True, False, 2, 1, None, None),
        (True, False, 3, 0, None, None),
        (True, True, 1, 1, 4, 3),
        (False, False, None, None, None, None),
        (False, False, None, None, None, None),
        (False, False, None, None, None, None),
    ]


def test_text_fields(spark):
    df = spark.createDataFrame([("48,213", "27-154", "2034-02-28", "19:30"), ("n/a", "27", "2034-02-30", None),
                                (None, None, "2034-2-3", "12:00")], "a string, g string, d string, t string")
    got = df.select(attendance_number("a").alias("a"), age_years("g").alias("g"),
                    calendar_date("d").cast("string").alias("d"),
                    F.date_format(kickoff_utc("d", "t"), "yyyy-MM-dd HH:mm").alias("k")).collect()
    assert [tuple(r) for r in got] == [(48213, 27, "2034-02-28", "2034-02-28 19:30"),
                                       (None, None, None, None), (None, None, None, None)]
