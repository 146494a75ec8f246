"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

A document is the set of its word shingles. A table key needs several equal
minhashes to be selective, and many tables are needed to miss nothing. Tensored
banding makes both from few minhashes: they are cut into ``PARTS`` short
collections, and each pair of collections gives one table. Two sets with
a similarity of 0.8 share a key unless fewer than two of the 14 collections
agree, which happens to 7 in 10,000 of such pairs.

Sets that share a key form clusters, found by linking every set to the first
one under its key. Links are then looked for within clusters on whole sets,
so no chance decides there. A cluster is cut into sets of similar size, and
these into blocks of bounded weight that are compared with each other. A block
returns at most one link per set, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import documents, staged
from touchline.llm.components import connected_components

PARTS = 14
PART_HASHES = 3
HASH_SEED = 42
# Shingles hashed at once, which bounds the memory that a very long text takes.
CHUNK = 1 << 15
# Shingles of a cluster that one task compares with as many others.
BLOCK_SHINGLES = 1 << 20
MULTIPLIERS = np.random.default_rng(HASH_SEED).integers(1, 1 << 63, PARTS * PART_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
SIGNATURE_SCHEMA = "doc_id long, n_shingles long, high long, low long, parts array<long>"
SET_SCHEMA = "node long, shingles array<long>"


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles; all words as one where there are fewer."""
    found = (text or "").encode().lower().split()  # bytes.lower changes A-Z only
    width = min(shingle_words, len(found))
    if not width:
        return np.empty(0, np.uint64)
    joined = b" ".join(found)
    ends = list(accumulate((len(w) + 1 for w in found), initial=0))
    hashed = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((hashed(joined[s:e - 1], HASH_SEED) for s, e in zip(ends, ends[width:])), np.uint64))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for low in range(0, len(shingles), CHUNK):
        np.minimum(least, (MULTIPLIERS[:, None] * shingles[low:low + CHUNK]).min(axis=1), out=least)
    return least


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Size, 128-bit digest and minhash collections of each document's set."""
    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, parts = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                collections = minhashes(shingles).reshape(PARTS, PART_HASHES)
                parts.append([xxhash.xxh64_intdigest(c.tobytes()) for c in collections])
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            values = pa.array(np.array(parts, np.uint64).reshape(-1).view(np.int64))
            offsets = pa.array(np.arange(len(parts) + 1, dtype=np.int32) * PARTS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()),
                 pa.ListArray.from_arrays(offsets, values)], ["doc_id", "n_shingles", "high", "low", "parts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(signed, SIGNATURE_SCHEMA)


def clusters(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """(node, root) for all sets that share table keys, directly or through others."""
    keys = F.array(*[F.xxhash64(F.lit(table), F.col("parts")[i], F.col("parts")[j])
                     for table, (i, j) in enumerate(combinations(range(PARTS), 2))])
    keyed = nodes.select("node", F.explode(keys).alias("key"))
    first = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last").drop("last")
    # Repeats of a link are dropped before they are shuffled again.
    links = keyed.join(first, "key").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    return connected_components(spark, links)


def linked_sets(shingles: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all of the sets whose similarity reaches ``percent``, directly or through others.

    Each set is counted against all others at once. Sets of the largest group
    are left out as soon as it is known, since only links to it matter.
    """
    group, links = np.arange(len(shingles)), []
    sizes = np.array([len(s) for s in shingles])
    _, codes = np.unique(np.concatenate(shingles), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    holders = np.repeat(np.arange(len(shingles)), sizes)[order]
    starts = np.searchsorted(codes[order], np.arange(codes.max() + 2))
    own = np.split(codes, np.cumsum(sizes)[:-1])

    def link(i: int) -> None:
        low, high = starts[own[i]], starts[own[i] + 1]
        lengths = high - low
        at = np.repeat(low - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        shared = np.bincount(holders[at], minlength=len(sizes))
        near = np.flatnonzero((100 * shared >= percent * (sizes[i] + sizes - shared)) & (group != group[i]))
        for j in near:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]

    tried = min(len(shingles), 8)
    for i in range(tried):
        link(i)
    largest = np.bincount(group).argmax()
    for i in range(tried, len(shingles)):
        if group[i] != largest:
            link(i)
    return links


def set_links(docs: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between the clusters' sets that are similar enough.

    Sizes of similar sets differ by a factor of 100 / percent at most, so they
    lie in one size band or in neighbouring ones. Each band is compared with
    itself and the next one, in blocks if it is heavy.
    """
    band = F.floor(F.log(F.col("n_shingles")) / F.lit(log(100 / percent) * 1.0001)).cast("int")
    banded = members.select("node", "root", "n_shingles", F.explode(F.array(band, band - 1)).alias("band"))
    weights = (banded.groupBy("root", "band").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("n")).where("n > 1")
               .select("root", "band", F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(block, other).alias("one"), F.greatest(block, other).alias("two")))
    sent = banded.join(weights, ["root", "band"]).select("node", F.xxhash64("root", "band").alias("cluster"), F.inline(others))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), shingle_words).view(np.int64) for t in batch.column("text")]
            offsets = pa.array(np.r_[0, np.cumsum([len(s) for s in found])].astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(
                offsets, pa.array(np.concatenate([np.empty(0, np.int64), *found])))], ["node", "shingles"])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> Iterator[pa.RecordBatch]:
            found = [(nodes[a], nodes[b]) for a, b in linked_sets(shingles, percent)] if len(nodes) > 1 else []
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        unit, nodes, shingles = None, [], []
        for batch in batches:
            units = zip(*(batch.column(c).to_pylist() for c in ("cluster", "one", "two")))
            lists = batch.column("shingles")
            values, offsets = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            for row, (key, node) in enumerate(zip(units, batch.column("node").to_pylist())):
                if key != unit:
                    yield from links()
                    unit, nodes, shingles = key, [], []
                nodes.append(node)
                # Copied, so that a batch isn't kept for one of its sets.
                shingles.append(values[offsets[row]:offsets[row + 1]].copy())
        yield from links()

    named = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(members.select("node"), "node", "left_semi")
    rows = named.mapInArrow(sets, SET_SCHEMA).join(sent, "node")
    return (rows.repartition("cluster", "one", "two").sortWithinPartitions("cluster", "one", "two")
            .select("cluster", "one", "two", "node", "shingles").mapInArrow(compared, "a long, b long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of docs.

    Documents are linked if their shingle sets share at least ``percent`` of
    all their shingles; component_id is the smallest doc_id that links reach,
    and ``kept`` marks that document. Texts without words (NULL, empty, white
    space) are linked with nothing. Rows that repeat a doc_id keep a row
    each and are linked by any of their texts. A row without doc_id gets the
    component of equal sets, NULL if none has an id. Only doc_id and text are
    read; an empty table gives an empty result.
    """
    signed = staged(spark, signatures(docs, shingle_words), "minhashes")
    digest = ["high", "low"]
    nodes = staged(spark, signed.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy(*digest).agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("parts").alias("parts")), "minhash_nodes")
    members = staged(spark, clusters(spark, nodes).join(nodes.select("node", "n_shingles"), "node"), "minhash_clusters")
    links = set_links(docs, members, shingle_words, percent)
    roots = connected_components(spark, links)
    grouped = nodes.join(roots, "node", "left").select(*digest, F.coalesce("root", "node").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return signed.join(grouped, digest, "left").select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_minhash_groups(spark: SparkSession, base: str) -> DataFrame:
    return near_duplicates(spark, documents(spark, base), shingle_words=4)
