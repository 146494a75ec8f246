"""Delivered CSV files to typed bronze tables.

A headered, comma-separated file with ``"`` quoting (doubled quotes inside)
is read with every column as text, so nothing is lost to a wrong guess and
columns bind by header name, not position. Header names are cleaned by the
project's header rules; two names that clean alike are an error. Column
types are then chosen in one aggregate pass over the data: whole numbers
become bigint, other numbers double, everything else stays text; a column
with no value at all is double. Missing-value tokens become NULL first.
New columns pass through, so the bronze schema follows the file.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.text import clean_header_text
from touchline.sources.catalog import LayerStore, new_run_id

# Texts read as a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "n/a", "nan", "null", "NULL", "None")

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _value(c: str) -> Column:
    v = F.col(f"`{c}`")
    return F.when(~v.isin(*MISSING_TOKENS), v)


def _clean_names(header: str) -> list[str]:
    """The cleaned names of a header line as delivered; two that clean alike are an error."""
    originals = next(csv.reader([header.lstrip("\ufeff").rstrip("\r")]), [])
    seen: dict[str, str] = {}
    for original in originals:
        clean = clean_header_text(original)
        if clean in seen:
            raise ValueError(f"headers {seen[clean]!r} and {original!r} both clean to {clean!r}")
        seen[clean] = original
    return list(seen)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The file or folder at ``path`` with cleaned header names and text columns.

    Files of a folder may order their columns differently or have other ones;
    each is read by its own header, and a column that a file lacks is NULL.
    ``multi_line`` allows line breaks in quoted fields. Such a file can't be
    split, so one task reads it whole.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start").where(
        "file_block_start = 0").withColumn("at", F.monotonically_increasing_id())
    files: dict[str, list[str]] = {}
    for row in lines.groupBy("file_path").agg(F.min_by("value", "at").alias("header")).orderBy("file_path").collect():
        files.setdefault(row["header"], []).append(unquote(row["file_path"]))  # a row for each file
    if not files:
        raise ValueError(f"no header line under {path}")
    parts = []
    for header, paths in files.items():
        names = _clean_names(header)
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        rows = (spark.read.schema(schema).option("header", True).option("escape", '"').option("quote", '"')
                .option("multiLine", multi_line).option("mode", "PERMISSIVE").csv(paths))
        parts.append(rows.select(*[_value(n).alias(n) for n in names]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def infer_types(text: DataFrame) -> dict[str, str]:
    """Spark type per column from one aggregate over all rows."""
    checks = []
    for c in text.columns:
        v = F.col(f"`{c}`")
        checks += [F.count(v).alias(f"{c}__n"),
                   F.count_if(v.isNotNull() & ~v.rlike(_INTEGER)).alias(f"{c}__notint"),
                   F.count_if(v.isNotNull() & ~v.rlike(_NUMBER)).alias(f"{c}__notnum")]
    row = text.agg(*checks).collect()[0]  # one row of counts per column
    types = {}
    for c in text.columns:
        if row[f"{c}__n"] == 0:
            types[c] = "double"
        elif row[f"{c}__notint"] == 0:
            types[c] = "bigint"
        elif row[f"{c}__notnum"] == 0:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def read_delivered_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A delivered CSV file or folder as a typed DataFrame with cleaned column names."""
    text = read_csv_text(spark, path, multi_line)
    types = infer_types(text)
    return text.select(*[(F.col(f"`{c}`") if t == "string" else F.col(f"`{c}`").cast(t)).alias(c)
                         for c, t in types.items()])


def csv_bronze_load(spark: SparkSession, files: Mapping[str, str], root: str) -> dict[str, int]:
    """Replace the named bronze tables with the delivered files, together.

    ``files`` maps a table name (e.g. bronze_matches) to a CSV path. Returns
    the row count of each table as written.
    """
    store = LayerStore(spark, root)
    run_id = new_run_id()
    done = store.write_all({name: read_delivered_csv(spark, path) for name, path in files.items()}, run_id)
    store.commit(run_id, [(name, *done[name]) for name in files])
    return {name: n for name, (_, n) in done.items()}
