"""How text filters interact: what each removes, alone and in every order.

Each document is marked with the filters it fails. Whether an equal text with
a smaller id exists is an existential self-join: a left-semi join on the text's
hash, the text itself and a smaller doc_id. Its ids are united with those that
fail the other filters, and each document's failures are one number of five
bits. There are at most 32 such numbers per source, and every filter order is
worked out from their counts alone.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import documents, staged, words
from touchline.sources.tables import read_table

# Filters by letter; each letter's bit is its place here.
FILTERS = "ABCDE"
COPY_BIT = 1 << FILTERS.index("E")
# Rows that repeat one text and meet in one task of the self-join.
COPIES_PER_TASK = 1000


def text_failures(text: Column) -> Column:
    """The bits of the filters that look at one text only."""
    found = words(text)
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [F.size(found) < 200, 100 * F.size(F.array_distinct(found)) < 50 * F.size(found),
             100 * capitals > 2 * F.length(text), F.translate(text, "#$%&*|", "") != text]
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails)), F.lit(0)).cast("int")


def later_copies(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """(doc_id, hash) of the rows whose text also stands under a smaller doc_id.

    ``hashes`` has doc_id and hash of every row. Only texts whose hash occurs
    more than once are moved. Of each such text the smallest id is enough to
    compare with; it is given to as many tasks as the text's copies need.
    """
    repeated = (hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
                .select("hash", F.ceil(F.col("n") / COPIES_PER_TASK).cast("int").alias("tasks")))
    rows = texts.join(repeated, "hash").select(
        "doc_id", "hash", "text", "tasks", F.pmod(F.xxhash64("doc_id"), F.col("tasks")).cast("int").alias("task"))
    firsts = (rows.groupBy("hash", "text", "tasks").agg(F.min("doc_id").alias("first_id"))
              .select("first_id", F.col("hash").alias("first_hash"), F.col("text").alias("first_text"),
                      F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("first_task")))
    smaller = ((F.col("hash") == F.col("first_hash")) & (F.col("task") == F.col("first_task"))
               & (F.col("text") == F.col("first_text")) & (F.col("first_id") < F.col("doc_id")))
    return rows.join(firsts, smaller, "left_semi").select("doc_id", "hash").distinct()


def failure_counts(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, bits, n, good, toxic): how many documents of a source fail exactly these filters."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("hash"),
                        F.coalesce("source", F.lit("")).alias("part"))
    rows = staged(spark, texts.select("doc_id", "hash", "part", text_failures(F.col("text")).alias("bits")), "text_failures")
    failed = (rows.where("bits > 0").select("doc_id", "hash", "bits")
              .union(later_copies(texts.drop("part"), rows.select("doc_id", "hash")).select("doc_id", "hash", F.lit(COPY_BIT)))
              .groupBy("doc_id", "hash").agg(F.bit_or("bits").alias("fails"))
              .select(F.col("doc_id").alias("_id"), F.col("hash").alias("_hash"), "fails"))
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    known = rows.join(failed, rows["doc_id"].eqNullSafe(F.col("_id")) & (rows["hash"] == F.col("_hash")), "left")
    return (known.join(marked, "doc_id", "left").groupBy("part", F.coalesce("fails", F.lit(0)).alias("bits"))
            .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def filter_interactions(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per part; counts are those of ``failure_counts``."""
    steps = [(order, at + 1, 1 << FILTERS.index(order[at]), sum(1 << FILTERS.index(f) for f in order[:at]))
             for order in map("".join, permutations(FILTERS)) for at in range(len(FILTERS))]
    orders = F.from_json(F.lit(str([list(s) for s in steps]).replace("'", '"')), "array<array<string>>")
    step = F.explode(orders).alias("s")
    rows = counts.select("part", "bits", "n", "good", "toxic", step).select(
        "part", "bits", "n", "good", "toxic", F.col("s")[0].alias("filter_order"), F.col("s")[1].cast("int").alias("step"),
        F.col("s")[2].cast("int").alias("own"), F.col("s")[3].cast("int").alias("before"))
    fails, gone = F.col("bits").bitwiseAND(F.col("own")) != 0, F.col("bits").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("bigint")

    table = rows.groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("bits") == F.col("own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"))
    shares = table.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return table.join(shares, ["part", "own"]).drop("own")


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, filter order and step: documents kept, removed, redundant and lost there.

    A fails texts under 200 words, B those with fewer than half of their
    words distinct, C those with over 2% capitals, D those with any of
    ``#$%&*|``, E those equal to the text of a smaller doc_id anywhere.
    ``shapley`` sums what the step's filter removes over all orders. A NULL
    text is empty, a NULL source is the part ''. A row without doc_id is
    nobody's copy and has no labels; rows that repeat a doc_id count each.
    An empty table gives no rows.
    """
    return filter_interactions(staged(spark, failure_counts(spark, docs, labels), "failure_counts"))


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit_filters(spark, documents(spark, base), read_table(spark, base, "labels"))
