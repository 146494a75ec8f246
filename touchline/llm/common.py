"""What several corpus jobs share: tables, staging and ranges of document ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import fresh_work_dir
from touchline.sources.tables import read_table

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def staged(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write df once into the shared work folder and read it back.

    Later steps then read the written rows instead of repeating the work, also
    after executors were lost.
    """
    path = fresh_work_dir(spark, job)
    df.write.parquet(path, compression="zstd")  # a third to a half less disk than by default
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS + "+"), "")


def range_bounds(df: DataFrame, column: str, ranges: int) -> list[int]:
    """At most ranges - 1 ascending values that cut the column into ranges of similar row counts."""
    if ranges < 2:
        return []
    shares = [i / ranges for i in range(1, ranges)]
    return sorted({int(v) for v in df.select(column).approxQuantile(column, shares, 0.2 / ranges)})


def range_of(column: Column, bounds: list[int]) -> Column:
    """The number of the range, from 0, that holds the value: how many bounds lie below it. NULL: 0."""
    if not bounds:
        return F.lit(0)
    edges = F.array(*[F.lit(b) for b in bounds])
    return F.coalesce(F.size(F.filter(edges, lambda edge: edge < column)), F.lit(0))


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
