"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits: bit i is 1 if it is set in more than half of the
hashes of the text's word shingles. Two documents are linked if their
fingerprints differ in few bits, and a group is everything that links reach.

Finding the links never compares all fingerprints. If two fingerprints differ
in at most r bits and the 64 bits are cut into r + 1 blocks, one block is equal
in both. Cutting the remaining bits again gives masks of about 35 bits (for
r = 2), and a shard is a set of fingerprints that are equal under one mask. Each
shard gets its own BK-tree. Shards above ``SHARD_ROWS`` are cut further until
fewer than ``FREE_BITS`` bits are free, so a tree never holds more than
2**FREE_BITS distinct fingerprints, whatever the data.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from touchline.llm.common import documents, staged
from touchline.llm.components import connected_components

HASH_SEED = 42
SHARD_ROWS = 1024
FREE_BITS = 14
# Shingles hashed at once, which bounds the memory a very long text takes.
CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned fingerprint of one text; 0 if it has no words."""
    found = (text or "").encode().lower().split()  # bytes.lower changes A-Z only
    if not found:
        return 0
    width = min(shingle_words, len(found))
    joined = b" ".join(found)
    ends = list(accumulate((len(w) + 1 for w in found), initial=0))
    set_bits = np.zeros(64, np.int64)
    total = len(found) - width + 1
    hashed = xxhash.xxh64_intdigest
    for low in range(0, total, CHUNK):
        high = min(low + CHUNK, total)
        hashes = np.array([hashed(joined[s:e - 1], HASH_SEED)
                           for s, e in zip(ends[low:high], ends[low + width:high + width])], np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view(np.uint64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a signed 64-bit column."""

    @F.pandas_udf(LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def _cut(mask: int, parts: int) -> list[int]:
    """The mask joined with each of the parts that its free bits are cut into."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[i * len(free) // parts:(i + 1) * len(free) // parts])
            for i in range(parts)]


def shard_masks(max_bits: int) -> list[int]:
    """Masks of which at least one hides every difference of up to max_bits bits."""
    return [m for first in _cut(0, max_bits + 1) for m in _cut(first, max_bits + 1)]


def finer_masks(mask: int, max_bits: int) -> list[int]:
    masks = [mask]
    while 64 - min(m.bit_count() for m in masks) > FREE_BITS:
        masks = [finer for m in masks for finer in _cut(m, max_bits + 1)]
    return masks


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def tree_groups(fingerprints: list[int], max_bits: int) -> list[int]:
    """For each distinct fingerprint, the position of the first one of its group.

    The BK-tree keys a node's children by their distance to it. By the triangle
    inequality, only children whose key is within max_bits of the searched
    fingerprint's distance can lead to a match.
    """
    group = list(range(len(fingerprints)))

    def first(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    children: list[dict[int, int]] = []
    for i, value in enumerate(fingerprints):
        open_nodes = [0] if i else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (value ^ fingerprints[node]).bit_count()
            if distance <= max_bits:
                a, b = first(node), first(i)
                group[max(a, b)] = min(a, b)
            open_nodes += [child for key, child in children[node].items() if abs(key - distance) <= max_bits]
        children.append({})
        node = 0
        while i:
            distance = (value ^ fingerprints[node]).bit_count()
            below = children[node].setdefault(distance, i)
            if below == i:
                break
            node = below
    return [first(i) for i in range(len(fingerprints))]


def fingerprint_links(spark: SparkSession, nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all nodes whose fingerprints are within max_bits, directly or through others.

    nodes has one row (fingerprint, node) for each distinct fingerprint. Each
    shard gives at most one link for each of its nodes, not all close pairs.
    """
    masks = shard_masks(max_bits)
    fingerprint = F.col("fingerprint")
    keyed = nodes.select("fingerprint", "node", F.inline(F.array(*[
        F.struct(F.lit(i).alias("mask"), fingerprint.bitwiseAND(F.lit(_signed(m))).alias("shard"))
        for i, m in enumerate(masks)])))
    sizes = keyed.groupBy("mask", "shard").count().where("count > 1")
    sharded = keyed.join(sizes, ["mask", "shard"])
    usual = sharded.where(F.col("count") <= SHARD_ROWS).select("fingerprint", "node", "mask", "shard")
    finer = F.array(*[F.array(*[F.lit(_signed(f)) for f in finer_masks(m, max_bits)]) for m in masks])
    split = (sharded.where(F.col("count") > SHARD_ROWS)
             .select("fingerprint", "node", "mask", F.posexplode(F.get(finer, F.col("mask"))).alias("part", "finer"))
             .select("fingerprint", "node",
                     (F.lit(len(masks)) + F.col("mask") * F.lit(1 << 16) + F.col("part")).alias("mask"),
                     fingerprint.bitwiseAND(F.col("finer")).alias("shard")))

    @F.pandas_udf(ArrayType(LongType()))
    def firsts(fingerprints: pd.Series, members: pd.Series) -> pd.Series:
        unsigned = (f.astype(np.uint64).tolist() for f in fingerprints)
        return pd.Series([m[tree_groups(f, max_bits)] for f, m in zip(unsigned, members)])

    shards = (usual.unionByName(split).groupBy("mask", "shard")
              .agg(F.collect_list(F.struct("fingerprint", "node")).alias("of")).where(F.size("of") > 1)
              .select(F.col("of.fingerprint").alias("fingerprints"), F.col("of.node").alias("members")))
    return (shards.select("members", firsts("fingerprints", "members").alias("firsts"))
            .select(F.inline(F.arrays_zip("members", "firsts"))).toDF("a", "b").where("a != b").distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of docs.

    component_id is the smallest doc_id that links reach. Texts without words
    (NULL, empty, white space) have fingerprint 0 and are linked like others.
    Rows that repeat a doc_id keep a row each. A row without doc_id gets the
    component of its fingerprint, NULL if no row with an id is in it. Only
    doc_id and text are read; an empty table gives an empty result.
    """
    prints = staged(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                       simhash(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    nodes = staged(spark, prints.where("doc_id IS NOT NULL").groupBy("fingerprint")
                   .agg(F.min("doc_id").alias("node")), "fingerprint_nodes")
    # Two fingerprints could share a smallest doc_id where an id repeats; that also joins them.
    roots = connected_components(spark, fingerprint_links(spark, nodes, max_bits))
    grouped = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(grouped, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """docs with one document of each near-duplicate group: the one with the smallest doc_id."""
    kept = near_duplicates(spark, docs, shingle_words, max_bits).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return near_duplicates(spark, documents(spark, base))
