"""Delivered CSV files kept whole, one row per file.

Every file is a full snapshot of its competition so far. Quoted fields may hold
line breaks, so a file is cut into records, not lines. All parsing is done with
regular expressions in the JVM; their quantifiers are possessive, so a file of
any length is read in one pass without growing the regex engine's stack.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import clean_header
from touchline.sources.landed_csv import header_fault, record_fault, split_fields, unquote

# One field of a record: in quotes, where it may hold line breaks, or up to a comma or line end.
# Quotes that never close take the rest of the file; the record is then malformed.
_FIELD = r'(?:"(?:[^"]++|"")*+(?:"|\z)[^,\r\n]*+|[^,"\r\n][^,\r\n]*+|)'
RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

MATCHES, PLAYERS, TEAMS = "matches", "players", "teams"


def _body(content: str) -> Column:
    return F.regexp_replace(F.col(content), "^\ufeff", "")


def header_names(content: str) -> Column:
    """The cleaned names in a file's first record, in its order; NULL if the record is malformed."""
    fields = split_fields(F.regexp_extract(_body(content), f"^({RECORD})", 1))
    return F.transform(fields, lambda field: clean_header(unquote(field)))


def schema_drift(files: DataFrame) -> DataFrame:
    """Columns that a file has and the one before it lacked, or the other way round.

    Files are compared within a competition and kind, in the order they
    landed. Only cleaned names count, not their order or spelling. A file with
    a malformed header has no columns.
    """
    before = Window.partitionBy("competition", "kind").orderBy("landed_at", "file_name")
    names = F.coalesce(header_names("content"), F.array().cast("array<string>"))
    headers = (files.select("file_name", "competition", "kind", "landed_at", names.alias("names"))
               .withColumn("earlier", F.lag("names").over(before)).where(F.col("earlier").isNotNull()))

    def only_in(names: str, other: str, change: str) -> Column:
        return F.transform(F.array_except(names, other), lambda name: F.struct(
            name.alias("column_name"), F.lit(change).alias("change"),
            F.array_position(F.col(names), name).cast("int").alias("position")))

    return headers.select("file_name", "competition", "kind", "landed_at", F.inline(
        F.concat(only_in("names", "earlier", "added"), only_in("earlier", "names", "removed"))))


def file_faults(files: DataFrame, required: Mapping[str, Sequence[str]]) -> DataFrame:
    """(file_name, competition, kind, landed_at, reason) of the kinds in ``required``; reason is NULL for accepted files.

    ``required`` names the columns that each kind of file must have.
    """
    names = F.col("names")
    reason = F.coalesce(*[F.when(F.col("kind") == kind, header_fault(names, columns)) for kind, columns in required.items()])
    return (files.where(F.col("kind").isin(*required))
            .select("file_name", "competition", "kind", "landed_at", header_names("content").alias("names"))
            .withColumn("reason", reason).drop("names"))


def newest_files(faults: DataFrame) -> DataFrame:
    """The file_name of the accepted file that landed last, per competition and kind."""
    return (faults.where(F.col("reason").isNull()).groupBy("competition", "kind")
            .agg(F.max(F.struct("landed_at", "file_name")).alias("newest")).select("newest.file_name"))


def file_records(files: DataFrame) -> DataFrame:
    """One row per record after the header, empty lines left out.

    ``record`` maps cleaned column names to texts as delivered, with quotes
    resolved and an empty field NULL. It is NULL where ``reason`` says why the
    record is rejected. ``record_no`` counts from the top of the file, where
    the header and every empty line count too. Only for accepted files.
    """
    # The header is read before a file is cut; beside the records it would be read again for each of them.
    bodies = files.select("file_name", "competition", "kind", "landed_at", header_names("content").alias("names"),
                          _body("content").alias("body"))
    cut = bodies.select("file_name", "competition", "kind", "landed_at", "names",
                        F.posexplode(F.regexp_extract_all("body", F.lit(RECORD), F.lit(0))).alias("at", "text"))
    rows = (cut.where((F.col("at") > 0) & (F.col("text") != ""))
            .withColumn("fields", F.transform(split_fields(F.col("text")), unquote))
            .withColumn("reason", record_fault(F.col("fields"), F.col("names"))))
    values = F.transform("fields", lambda field: F.when(field != "", field))
    return rows.select("file_name", "competition", "kind", "landed_at", (F.col("at") + 1).alias("record_no"), "reason",
                       F.when(F.col("reason").isNull(), F.map_from_arrays("names", values)).alias("record"))


def typed_records(records: DataFrame, texts: Sequence[str], numbers: Sequence[str] = ()) -> DataFrame:
    """The named columns of accepted records, numbers as double, and all other columns as a map of texts.

    A number field that holds no number is NULL.
    """
    def value(name: str) -> Column:
        return F.element_at("record", name)

    named = [F.lit(c) for c in (*texts, *numbers)]
    return records.where(F.col("reason").isNull()).select(
        "file_name", "competition", "landed_at", *[value(c).alias(c) for c in texts],
        *[F.when(value(c).rlike(NUMBER), value(c).try_cast("double")).alias(c) for c in numbers],
        F.map_filter("record", lambda name, _: ~name.isin(*named)).alias("other_columns"))


def snapshot_changes(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """What each accepted match file changes against the accepted one that landed before it in its competition.

    A match is known by its date and teams. Its row says 'added' or 'removed',
    or 'changed' once for each column that both files have with different
    texts. The first file is compared with an empty one. Matches that lack a
    date or team, or that a file lists more than once, are left out.

    Each record is sent to its own file and to the next one, so one shuffle
    brings the two states of a match together.
    """
    key = ("date", "home_team", "away_team")
    order = Window.partitionBy("competition").orderBy("landed_at", "file_name")
    later = file_faults(files, {MATCHES: required}).where(F.col("reason").isNull()).select(
        "file_name", F.lead("file_name").over(order).alias("next_file"))
    records = file_records(files.join(later, "file_name", "left_semi")).where(F.col("reason").isNull())
    sent = records.join(later, "file_name").select(
        "record", *[F.element_at("record", c).alias(c) for c in key],
        F.inline(F.array(F.struct(F.col("file_name").alias("file"), F.lit(True).alias("newer")),
                         F.struct(F.col("next_file").alias("file"), F.lit(False).alias("newer")))))
    newer = F.col("newer")
    pairs = (sent.dropna(subset=["file", *key]).groupBy("file", *key)
             .agg(F.count_if(newer).alias("n_new"), F.count_if(~newer).alias("n_old"),
                  F.any_value(F.when(newer, F.col("record")), True).alias("new"),
                  F.any_value(F.when(~newer, F.col("record")), True).alias("old"))
             .where("n_new <= 1 AND n_old <= 1"))

    def change(kind: str, name: Column, old: Column, new: Column) -> Column:
        return F.struct(F.lit(kind).alias("change"), name.alias("column_name"), old.alias("old_value"), new.alias("new_value"))

    def value(state: str, name: Column) -> Column:
        return F.element_at(F.col(state), name)

    none = F.lit(None).cast("string")
    differing = F.filter(F.array_intersect(F.map_keys("new"), F.map_keys("old")),
                         lambda name: ~value("new", name).eqNullSafe(value("old", name)))
    changes = (F.when(F.col("n_old") == 0, F.array(change("added", none, none, none)))
               .when(F.col("n_new") == 0, F.array(change("removed", none, none, none)))
               .otherwise(F.transform(differing, lambda name: change("changed", name, value("old", name), value("new", name)))))
    return pairs.select(F.col("file").alias("file_name"), *key, F.inline(changes))
