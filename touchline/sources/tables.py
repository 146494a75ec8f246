"""Readers for the delivered raw tables.

Each raw table is one Parquet dataset ``<base>/<name>.parquet``. Readers
return lazy DataFrames; the queries select only the columns they use, so the
Parquet scan reads just those columns and receives their filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_MATCHES = "raw_matches"
RAW_PLAYERS = "raw_players"
RAW_TEAMS = "raw_teams"
LANDED_LINES = "landed_lines"
RAW_EVENTS = "raw_events"
LANDED_FILES = "landed_files"

RAW_TABLES = (RAW_MATCHES, RAW_TEAMS, RAW_PLAYERS)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def raw_matches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, RAW_MATCHES)


def raw_players(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, RAW_PLAYERS)


def raw_teams(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, RAW_TEAMS)


def landed_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LANDED_LINES)


def raw_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, RAW_EVENTS)


def landed_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LANDED_FILES)
