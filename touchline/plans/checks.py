"""Data checks on delivered matches: row counts per layer, uniqueness and
not-null checks, score-text parsing and consistency, and validation rules
that split deliveries into accepted and quarantined rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import calendar_date, parse_score
from touchline.operators.versions import distinct_deliveries

# ------------------------------------------------------------ generic checks


def layer_row_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, repeated rows counted.

    Each count is a global aggregate (partial counts per task, one final
    sum); the small results are stacked with ``unionByName``.
    """
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
              for name, df in layers.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row, with ``n``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_not_null(df: DataFrame, columns: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per input row and checked column holding NULL.

    Output: the ``carry`` columns of the row and ``column_name``. One scan:
    each row yields an array of the names of its NULL columns.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(*carry, F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name")))


# ---------------------------------------------------------------- scores

SCORE_FIELDS = ("parsed", "shootout", "home_goals", "away_goals", "home_pens", "away_pens")


def parse_score_text(matches: DataFrame) -> DataFrame:
    """Parsed score text of every distinct delivery with a score.

    Accepted forms after trimming spaces: H–A, or (P)H–A(Q) for a shoot-out,
    with an en dash or a hyphen-minus between the goals.
    """
    d = distinct_deliveries(matches.where(F.col("score").isNotNull()), ["score"])
    return d.select("match_id", "loaded_at", "score", parse_score("score").alias("_p")).select(
        "match_id", "loaded_at", "score", *[F.col(f"_p.{f}").alias(f) for f in SCORE_FIELDS])


def score_consistency_check(matches: DataFrame) -> DataFrame:
    """Deliveries whose score text disagrees with the numeric score columns.

    'unparsed' when the text has neither form; 'differs' when a plain text's
    goals are missing from or unequal to the score columns, or when a
    shoot-out text comes with a numeric score. A hyphen alone is no issue.
    """
    d = distinct_deliveries(matches.where(F.col("score").isNotNull()),
                            ["score", "home_score", "away_score"])
    p = parse_score("score")
    hs, as_ = F.col("home_score"), F.col("away_score")
    plain = p["parsed"] & ~p["shootout"]
    plain_differs = plain & (hs.isNull() | as_.isNull() | (hs != p["home_goals"]) | (as_ != p["away_goals"]))
    shoot_differs = p["shootout"] & (hs.isNotNull() | as_.isNotNull())
    issue = (F.when(~p["parsed"], F.lit("unparsed"))
             .when(plain_differs | shoot_differs, F.lit("differs")))
    return (d.select("match_id", "loaded_at", "score", "home_score", "away_score", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


# ------------------------------------------------------------- validation

MATCH_RECORD_COLUMNS = ("competition", "date", "round", "home_team", "away_team", "home_score", "away_score")


def _bad_score(s: F.Column) -> F.Column:
    return s.isNotNull() & ((s < 0) | (s != F.floor(s)))


def first_broken_rule(score: str = "score") -> F.Column:
    """The first validation rule a delivered match row breaks, or NULL.

    In order: missing_team (a team NULL), same_team (both equal),
    bad_date (not a real yyyy-MM-dd date), one_score (exactly one score
    NULL), bad_score (a score negative or not whole), score_text (both
    scores present and the text is not exactly H–A or (P)H–A(Q) with an en
    dash and the two scores as integers). Unplayed fixtures and shoot-outs
    pass.
    """
    ht, at = F.col("home_team"), F.col("away_team")
    hs, as_ = F.col("home_score"), F.col("away_score")
    both = hs.isNotNull() & as_.isNotNull()
    expected = F.concat(hs.cast("bigint").cast("string"), F.lit("–"), as_.cast("bigint").cast("string"))
    text = F.col(score)
    shootout_text = F.regexp_extract(text, r"^\([0-9]+\)(.*)\([0-9]+\)$", 1)
    text_ok = text.isNotNull() & ((text == expected) | (text.rlike(r"^\([0-9]+\).*\([0-9]+\)$")
                                                       & (shootout_text == expected)))
    return (F.when(ht.isNull() | at.isNull(), F.lit("missing_team"))
            .when(ht == at, F.lit("same_team"))
            .when(calendar_date("date").isNull(), F.lit("bad_date"))
            .when(hs.isNull() != as_.isNull(), F.lit("one_score"))
            .when(_bad_score(hs) | _bad_score(as_), F.lit("bad_score"))
            .when(both & ~text_ok, F.lit("score_text")))


def validate_matches(matches: DataFrame, columns: Sequence[str] = MATCH_RECORD_COLUMNS) -> DataFrame:
    """Distinct deliveries with a ``reason`` column: NULL when accepted."""
    d = distinct_deliveries(matches, list(dict.fromkeys([*columns, "score"])))
    return d.withColumn("reason", first_broken_rule())


def quarantine_bad_matches(matches: DataFrame) -> DataFrame:
    """Deliveries that break a rule, each with the first rule it breaks."""
    return validate_matches(matches).where(F.col("reason").isNotNull()).select("match_id", "loaded_at", "reason")


# ----------------------------------------------------------- reference SQL

LAYER_ROW_COUNTS_SQL = """
SELECT 'bronze_matches' AS table_name, COUNT(*) AS n_rows FROM raw_matches
UNION ALL SELECT 'bronze_teams', COUNT(*) FROM raw_teams
UNION ALL SELECT 'bronze_players', COUNT(*) FROM raw_players
UNION ALL SELECT 'silver_team_matches',
  (SELECT COUNT(*) FROM raw_matches WHERE home_score IS NOT NULL) + (SELECT COUNT(*) FROM raw_matches WHERE away_score IS NOT NULL)
UNION ALL SELECT 'silver_players', COUNT(*) FROM raw_players WHERE goals IS NOT NULL
"""

CHECK_UNIQUE_MATCH_ID_SQL = """
SELECT match_id, COUNT(*) AS n FROM raw_matches WHERE match_id IS NOT NULL GROUP BY match_id HAVING COUNT(*) > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT match_id, loaded_at, 'date' AS column_name FROM raw_matches WHERE date IS NULL
UNION ALL SELECT match_id, loaded_at, 'round' FROM raw_matches WHERE round IS NULL
UNION ALL SELECT match_id, loaded_at, 'home_team' FROM raw_matches WHERE home_team IS NULL
UNION ALL SELECT match_id, loaded_at, 'away_team' FROM raw_matches WHERE away_team IS NULL
"""

_PARSED_SQL = """
  SELECT match_id, loaded_at, score, home_score, away_score, TRIM(score, ' ') AS t,
         regexp_full_match(TRIM(score, ' '), '[0-9]+[–-][0-9]+') AS pl,
         regexp_full_match(TRIM(score, ' '), '\\([0-9]+\\)[0-9]+[–-][0-9]+\\([0-9]+\\)') AS so
  FROM (SELECT DISTINCT match_id, loaded_at, score, home_score, away_score FROM raw_matches WHERE score IS NOT NULL)
"""

PARSE_SCORE_TEXT_SQL = f"""
SELECT match_id, loaded_at, score, pl OR so AS parsed, so AS shootout,
       CASE WHEN pl THEN CAST(regexp_extract(t, '^([0-9]+)[–-]([0-9]+)$', 1) AS BIGINT)
            WHEN so THEN CAST(regexp_extract(t, '^\\(([0-9]+)\\)([0-9]+)[–-]([0-9]+)\\(([0-9]+)\\)$', 2) AS BIGINT)
       END AS home_goals,
       CASE WHEN pl THEN CAST(regexp_extract(t, '^([0-9]+)[–-]([0-9]+)$', 2) AS BIGINT)
            WHEN so THEN CAST(regexp_extract(t, '^\\(([0-9]+)\\)([0-9]+)[–-]([0-9]+)\\(([0-9]+)\\)$', 3) AS BIGINT)
       END AS away_goals,
       CASE WHEN so THEN CAST(regexp_extract(t, '^\\(([0-9]+)\\)([0-9]+)[–-]([0-9]+)\\(([0-9]+)\\)$', 1) AS BIGINT)
       END AS home_pens,
       CASE WHEN so THEN CAST(regexp_extract(t, '^\\(([0-9]+)\\)([0-9]+)[–-]([0-9]+)\\(([0-9]+)\\)$', 4) AS BIGINT)
       END AS away_pens
FROM ({_PARSED_SQL})
"""

SCORE_CONSISTENCY_CHECK_SQL = f"""
SELECT match_id, loaded_at, score, home_score, away_score, issue FROM (
  SELECT *, CASE
    WHEN NOT (parsed) THEN 'unparsed'
    WHEN parsed AND NOT shootout AND (home_score IS NULL OR away_score IS NULL
         OR home_score <> home_goals OR away_score <> away_goals) THEN 'differs'
    WHEN shootout AND (home_score IS NOT NULL OR away_score IS NOT NULL) THEN 'differs'
  END AS issue
  FROM (SELECT p.*, d.home_score, d.away_score FROM ({PARSE_SCORE_TEXT_SQL}) p
        JOIN (SELECT DISTINCT match_id, loaded_at, home_score, away_score FROM raw_matches WHERE score IS NOT NULL) d
        USING (match_id, loaded_at))
) WHERE issue IS NOT NULL
"""

_VALIDATED_SQL = """
WITH d AS (
  SELECT DISTINCT match_id, loaded_at, competition, date, round, home_team, away_team, score, home_score, away_score
  FROM raw_matches
), e AS (
  SELECT *, CAST(CAST(home_score AS BIGINT) AS VARCHAR) || '–' || CAST(CAST(away_score AS BIGINT) AS VARCHAR) AS x
  FROM d
)
SELECT *, CASE
    WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
    WHEN home_team = away_team THEN 'same_team'
    WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         OR TRY_STRPTIME(date, '%Y-%m-%d') IS NULL THEN 'bad_date'
    WHEN (home_score IS NULL) <> (away_score IS NULL) THEN 'one_score'
    WHEN home_score < 0 OR away_score < 0 OR home_score <> FLOOR(home_score) OR away_score <> FLOOR(away_score)
         THEN 'bad_score'
    WHEN home_score IS NOT NULL AND away_score IS NOT NULL
         AND NOT COALESCE(score = x OR (regexp_full_match(score, '\\([0-9]+\\).*\\([0-9]+\\)')
                                        AND regexp_extract(score, '^\\([0-9]+\\)(.*)\\([0-9]+\\)$', 1) = x), FALSE)
         THEN 'score_text'
  END AS reason
FROM e
"""

ACCEPTED_MATCHES_SQL = f"""
SELECT match_id, loaded_at, competition, date, round, home_team, away_team, home_score, away_score
FROM ({_VALIDATED_SQL}) WHERE reason IS NULL
"""

QUARANTINE_BAD_MATCHES_SQL = """
WITH d AS (
  SELECT DISTINCT match_id, loaded_at, date, home_team, away_team, score, home_score, away_score FROM raw_matches
), e AS (
  SELECT *, CAST(CAST(home_score AS BIGINT) AS VARCHAR) || '–' || CAST(CAST(away_score AS BIGINT) AS VARCHAR) AS x
  FROM d
)
SELECT match_id, loaded_at, reason FROM (
  SELECT match_id, loaded_at, CASE
    WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
    WHEN home_team = away_team THEN 'same_team'
    WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         OR TRY_STRPTIME(date, '%Y-%m-%d') IS NULL THEN 'bad_date'
    WHEN (home_score IS NULL) <> (away_score IS NULL) THEN 'one_score'
    WHEN home_score < 0 OR away_score < 0 OR home_score <> FLOOR(home_score) OR away_score <> FLOOR(away_score)
         THEN 'bad_score'
    WHEN home_score IS NOT NULL AND away_score IS NOT NULL
         AND NOT COALESCE(score = x OR (regexp_full_match(score, '\\([0-9]+\\).*\\([0-9]+\\)')
                                        AND regexp_extract(score, '^\\([0-9]+\\)(.*)\\([0-9]+\\)$', 1) = x), FALSE)
         THEN 'score_text'
  END AS reason
  FROM e
) WHERE reason IS NOT NULL
"""
