"""Parsers for the text fields the source delivers: scores, crowds, ages,
dates, kick-off times, header names and team-name spellings.

Everything but the Unicode normalisation of team names is a regular
expression or cast evaluated inside the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.expressions import col

# Score texts: "2–1" with an en dash (a hyphen-minus is also read), and
# "(4)1–1(3)" for a penalty shoot-out, penalties outside the brackets' goals.
PLAIN_SCORE = r"^([0-9]+)[–-]([0-9]+)$"
SHOOTOUT_SCORE = r"^\(([0-9]+)\)([0-9]+)[–-]([0-9]+)\(([0-9]+)\)$"

# Ages are written years-days, e.g. 27-154.
AGE_TEXT = r"^([0-9]+)-([0-9]+)$"

# Dates are written yyyy-MM-dd.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Header cleaning, applied in this order after trimming and lower-casing.
HEADER_REPLACEMENTS = ((" ", "_"), ("'", ""), ("%", "pct"), ("+", "plus"), ("-", "_"), ("/", "_"))


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def parse_score(score: str | Column) -> Column:
    """Parse a score text into a struct.

    Fields: parsed, shootout (booleans) and home_goals, away_goals,
    home_pens, away_pens (bigint). Spaces around the text are ignored;
    anything that is neither form gives parsed false and NULL numbers.
    """
    s = F.trim(col(score))
    plain = s.rlike(PLAIN_SCORE)
    shoot = s.rlike(SHOOTOUT_SCORE)

    def num(pattern: str, idx: int, cond: Column) -> Column:
        return F.when(cond, _group(s, pattern, idx).try_cast("bigint"))

    home = F.coalesce(num(PLAIN_SCORE, 1, plain), num(SHOOTOUT_SCORE, 2, shoot))
    away = F.coalesce(num(PLAIN_SCORE, 2, plain), num(SHOOTOUT_SCORE, 3, shoot))
    return F.struct(
        F.coalesce(plain | shoot, F.lit(False)).alias("parsed"),
        F.coalesce(shoot, F.lit(False)).alias("shootout"),
        home.alias("home_goals"),
        away.alias("away_goals"),
        num(SHOOTOUT_SCORE, 1, shoot).alias("home_pens"),
        num(SHOOTOUT_SCORE, 4, shoot).alias("away_pens"),
    )


def attendance_number(text: str | Column) -> Column:
    """Crowd text such as "48,213" as bigint; NULL unless it is digits and commas."""
    digits = F.regexp_replace(col(text), ",", "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint"))


def age_years(text: str | Column) -> Column:
    """Whole years of a years-days age text; NULL for other text."""
    t = col(text)
    return F.when(t.rlike(AGE_TEXT), _group(t, AGE_TEXT, 1).try_cast("int"))


def birth_date(age: str | Column, on: str | Column) -> Column:
    """The date of birth that a years-days age on a given day stands for; NULL for other text."""
    t = col(age)
    born = F.add_months(F.to_date(col(on)), -12 * _group(t, AGE_TEXT, 1).try_cast("int"))
    return F.when(t.rlike(AGE_TEXT), F.date_sub(born, _group(t, AGE_TEXT, 2).try_cast("int")))


def calendar_date(text: str | Column) -> Column:
    """The date of a yyyy-MM-dd text, NULL if it is not a real calendar date."""
    t = col(text)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def kickoff_utc(date: str | Column, start_time: str | Column) -> Column:
    """Kick-off instant from date and HH:mm start time read in UTC.

    A NULL start time counts as midnight; an unreadable date gives NULL.
    """
    d = col(date)
    t = F.coalesce(col(start_time), F.lit("00:00"))
    stamp = F.try_to_timestamp(F.concat(d, F.lit(" "), t, F.lit(" +00:00")),
                               F.lit("yyyy-MM-dd HH:mm XXX"))
    return F.when(calendar_date(d).isNotNull(), stamp)


def clean_header(name: str | Column) -> Column:
    """Clean a header name: trim white space, lower-case, then replace
    space by _, drop ', % by pct, + by plus, - by _ and / by _.

    Dots, accents and every other character stay as they are.
    """
    out = F.lower(F.regexp_replace(col(name), r"(?U)^\s+|\s+$", ""))
    for old, new in HEADER_REPLACEMENTS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def clean_header_text(name: str) -> str:
    """The same header rules on a Python string, for schema handling on the driver."""
    out = name.strip().lower()
    for old, new in HEADER_REPLACEMENTS:
        out = out.replace(old, new)
    return out


@F.pandas_udf(T.StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """Team-name key: Unicode NFC, trimmed of white space, case-folded."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().casefold())
