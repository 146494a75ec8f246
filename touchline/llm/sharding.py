"""Dealing documents into equal shards that keep linked documents together.

Balanced label propagation: linked documents start in shards by hash. In each
round every document wishes to go where most of its neighbours are, and as many
go as the shard has room for. Rounds end when no more links can be kept whole.
Documents without links then fill the shards up, so that row counts differ by
at most one. Neighbours are never listed in pairs: a link is a value that
documents share, and documents see how many sharers each shard holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import documents, staged

SHARDS = 16
# A link shared by more rows than this part of a shard is cut, as one shard could hardly take it whole.
WHOLE_LINK_SHARE = 0.9
PIECES_PER_SHARD = 4
# Moves are let in by hash bucket; a shard's room is used up to one bucket.
BUCKETS = 1024
ROWS_PER_NUMBERING = 100_000


def _at(values: list[int], i: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), i)


def numbered(df: DataFrame, group: str, row: str, count: int, alias: str) -> DataFrame:
    """df with gapless numbers from 0 within each group, without gathering a group in one task.

    Rows are numbered inside hash buckets of about ROWS_PER_NUMBERING rows;
    a bucket starts where the counts of the buckets before it end.
    """
    buckets = max(1, count // ROWS_PER_NUMBERING) * 16
    split = df.withColumn("_bucket", F.pmod(F.xxhash64(row), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = split.groupBy(group, "_bucket").count().select(
        group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(row)) - 1
    return (split.withColumn("_within", within).join(starts, [group, "_bucket"])
            .withColumn(alias, F.col("_start") + F.col("_within")).drop("_bucket", "_start", "_within"))


def propagate(spark: SparkSession, links: DataFrame, shards: int, room: int) -> DataFrame:
    """(row, shard) for every row of links (row, link), with at most room rows a shard where that fits.

    The number of links cut falls in every round that counts, so rounds end.
    """
    sizes = links.groupBy("link").agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.when(F.col("n") <= WHOLE_LINK_SHARE * room, 1).otherwise(
        F.ceil(F.col("n") * PIECES_PER_SHARD / max(1, room)))
    links = staged(spark, links.join(sizes, "link").select("row", F.xxhash64(
        "link", F.pmod(F.xxhash64("row"), pieces)).alias("link")), "links")
    placed = staged(spark, links.groupBy("row").agg(F.min("link").alias("bucket")).select(
        "row", F.pmod("bucket", F.lit(BUCKETS)).alias("bucket"),
        F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")), "placed")
    fewest_cut = None
    while True:
        near = staged(spark, links.join(placed, "row").groupBy("link", "shard").agg(F.count("*").alias("n")), "near")
        cut = near.groupBy("link").agg((F.sum("n") - F.max("n")).alias("cut")).agg(F.sum("cut")).first()[0] or 0
        if fewest_cut is not None and cut >= fewest_cut[0]:
            return fewest_cut[1]
        if not cut:
            return placed.select("row", "shard")
        fewest_cut = cut, placed.select("row", "shard")
        load = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
        free = F.array(*[F.lit(max(0, room - load.get(s, 0))) for s in range(shards)])
        # All sharers of a link see the same counts and so choose alike, also between equal counts.
        choices = (links.join(near.withColumnRenamed("shard", "to"), "link").groupBy("row", "to")
                   .agg(F.sum("n").alias("n"), F.min("link").alias("link")).join(placed, "row")
                   .where((F.col("to") == F.col("shard")) | (F.get(free, F.col("to")) > 0)))
        wishes = choices.groupBy("row", "bucket", "shard").agg(
            F.max_by("to", F.struct("n", F.xxhash64("link", "to"))).alias("to"))
        # Small moves go first, so that one too large for the shard doesn't keep others out.
        so_far = Window.partitionBy("to").orderBy("count", "bucket").rowsBetween(Window.unboundedPreceding, 0)
        let_in = (wishes.where("to != shard").groupBy("to", "bucket").count()
                  .withColumn("n", F.sum("count").over(so_far)).where(F.col("n") <= F.get(free, F.col("to")))
                  .select("to", "bucket", F.lit(True).alias("goes")))
        placed = staged(spark, wishes.join(let_in, ["to", "bucket"], "left").select(
            "row", "bucket", F.when(F.col("goes"), F.col("to")).otherwise(F.col("shard")).alias("shard")), "placed")


def even_shards(spark: SparkSession, docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of docs; documents with equal texts are linked.

    size is the UTF-8 bytes of the text plus 1; NULL counts as an empty text.
    Row counts of shards differ by at most one, and slots run from 0 without
    gaps. Repeated or missing ids do no harm: every row is placed for itself.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(spark, docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("link")), "rows")
    count = rows.count()
    linked = propagate(spark, rows.select("row", "link"), shards, count // shards)
    # Documents without links take the last group while they wait for a place.
    placed = staged(spark, numbered(
        rows.drop("link").join(linked, "row", "left").withColumn("shard", F.coalesce("shard", F.lit(shards))),
        "shard", "row", count, "number"), "numbered")
    taken = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    rooms = [count // shards + (s < count % shards) for s in range(shards)]
    over = [max(0, taken.get(s, 0) - rooms[s]) for s in range(shards)]
    gaps = [max(0, rooms[s] - taken.get(s, 0)) for s in range(shards)]
    # A waiting row's number among all waiting rows picks its place among all free places.
    waits_from = [sum(over[:s]) for s in range(shards)] + [sum(over)]
    first_gap = [sum(gaps[:s]) for s in range(shards)]
    shard, number = F.col("shard"), F.col("number")
    placed = placed.withColumn("waiting", F.when(number >= _at(rooms + [0], shard), number - _at(rooms + [0], shard)
                                                 + _at(waits_from, shard)))
    to = F.size(F.filter(F.array(*[F.lit(v).cast("long") for v in first_gap]), lambda v: v <= F.col("waiting"))) - 1
    placed = placed.withColumn("to", F.when(F.col("waiting").isNotNull(), to))
    return placed.select(
        "doc_id", "size", "text_crc32", F.coalesce("to", "shard").cast("int").alias("shard"),
        F.coalesce(_at([taken.get(s, 0) for s in range(shards)], F.col("to")) + F.col("waiting")
                   - _at(first_gap, F.col("to")), "number").cast("long").alias("slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard under the law of equal row counts, which has no shard to grow by."""
    return even_shards(spark, documents(spark, base)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
