"""Scoring texts with a Brown class-based bigram model.

A word is predicted in two steps: its class from the class of the word before
it, then the word from its class. Exchange clustering finds the classes: word
after word moves to the class that makes the training text most likely, until
moves gain next to nothing.

Every word that occurs ``OWN_CLASS_COUNT`` times or more is clustered for itself.
Rarer ones say too little about their neighbours and share ``SPELLING_GROUPS``
groups by their ending. These words and groups are the types of the model. The
first classes come from the ``CORE_WORDS`` most frequent words, clustered one after
the other in one place. Then, in each round, tasks pick the best class of many
types at once against the counts between classes, a small table.

The ``KNOWN_WORDS`` most frequent words have a number, and tasks know their classes.
So what stands around each type is counted and brought together once; a round
only reads it. The number of other words with a class of their own grows with the
corpus. Theirs are rows of a table, found from the known words around them. Tasks
tell most of them from rare words by a Bloom filter of a fixed size.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import documents, staged

CLASSES = 64
OWN_CLASS_COUNT = 20
CORE_WORDS = 1000
SPELLING_GROUPS = 128
KNOWN_WORDS = 100_000
# Added to the count of every word, and to that of one word that stands for all unseen ones.
WORD_SMOOTHING = 0.1
# How many words after a class it takes to trust their classes as much as the overall class shares.
CLASS_SMOOTHING = 2.0
HELD_OUT_EVERY = 10
# A type moves if that raises the log likelihood by more than this.
MOVE_GAIN = 1.0
# Classes for which a round works out what a type gains there.
TRIED_CLASSES = 4
# Rounds end when all types together raised it by less than this for each pair of neighbours.
LEAST_GAIN = 1e-3
# Types move in so many turns, more after a round that made the text less likely, up to the last number.
TURNS, MOST_TURNS = 2, 64
# Pairs of neighbours that a worker combines at once.
HELD_PAIRS = 1 << 19

# Partial counts that a worker holds at once.
HELD_WORDS = 400_000
ROWS_AT_ONCE = 256

# Types that a worker looks at side by side, if they have no more than HELD_PAIRS neighbours in all.
TYPES_AT_ONCE = 2048

# Bits that mark which words without a number have a class of their own. A few rare words share theirs.
OWN_MARKS = 1 << 24

# From OWN on: hashes of words without a number that may have a class of their own, with their group in the last bits.
OWN = 1 << 62
HASH_SEED = 42  # as in Spark's xxhash64


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()  # for bytes, both know ASCII only


def spelling_group(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word[-3:], HASH_SEED) % SPELLING_GROUPS


def own_type(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, HASH_SEED) % OWN // SPELLING_GROUPS * SPELLING_GROUPS + OWN + spelling_group(word)


@dataclass(frozen=True)
class Known:
    """The most frequent words, with spaces between. The first n_own have a type of their own.

    own_marks has a bit for each other word that has one, too; it is empty if none does.
    """

    words: bytes
    n_own: int
    own_marks: bytes

    @property
    def more_own(self) -> bool:
        return bool(self.own_marks)


class Codes(dict):
    """Word to its rank among the known words. Others: len(known) plus their group, or own_type if they may have one.

    The last code is the end mark's. ``types`` gives the code under which each code is clustered: its own or its group's.
    """

    def __init__(self, known: Known):
        words = known.words.split()
        super().__init__(zip(words, range(len(words))))
        self.n_known, self.own_marks = len(words), known.own_marks
        self.end = self.n_known + SPELLING_GROUPS
        self.types = np.arange(self.end + 1)
        self.types[known.n_own:self.n_known] = [self.n_known + spelling_group(w) for w in words[known.n_own:]]

    def __missing__(self, word: bytes) -> int:
        # Such words seldom come again soon. To hold them would take more memory than the known words, and no less time.
        if self.own_marks:
            mark = xxhash.xxh64_intdigest(word, HASH_SEED) // SPELLING_GROUPS % OWN_MARKS
            if self.own_marks[mark >> 3] >> (mark & 7) & 1:
                return own_type(word)
        return self.n_known + spelling_group(word)

    def seen(self, coded: np.ndarray) -> np.ndarray:
        """The codes with words without a number in their group."""
        return np.where(coded < OWN, coded, self.n_known + coded % SPELLING_GROUPS)


@lru_cache(maxsize=2)
def codes_of(known: Known) -> Codes:
    """One lookup for each worker process."""
    return Codes(known)


def word_counts(training: DataFrame) -> DataFrame:
    """(word, n) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counted.keys(), pa.binary()).cast(pa.string()),
                                              pa.array(counted.values(), pa.int64())], ["word", "n"])
            counted.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                counted.update(words_of(text.as_py()))
                if len(counted) > HELD_WORDS:
                    yield rows()
        yield rows()

    return training.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def packed(numbers: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Runs of numbers as bytes, which Spark hands on without looking at each number."""
    offsets = (edges * numbers.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(numbers)])


def unpacked(runs: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in one row, and how many each run has."""
    offsets = np.frombuffer(runs.buffers()[1], np.int32)[runs.offset:runs.offset + len(runs) + 1]
    data = np.frombuffer(runs.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return np.frombuffer(data.tobytes(), kind), np.diff(offsets) // np.dtype(kind).itemsize


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch (type, near, n), some at a time, so that a worker holds about HELD_PAIRS neighbours at most."""
    if batch.num_rows:
        part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64)) // (4 * HELD_PAIRS)
        edges = {0, batch.num_rows, *range(0, batch.num_rows, TYPES_AT_ONCE), *(np.flatnonzero(np.diff(part)) + 1).tolist()}
        for low, high in itertools.pairwise(sorted(edges)):
            yield batch.slice(low, high - low)


def by_type(types: np.ndarray, near: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """(type, near, n) with one row per type, in order of appearance; equal pairs are added up."""
    places, found = pd.factorize(types)
    keys = places.astype(np.int64) << 32 | near
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    return packed_types(found, keys[firsts], np.add.reduceat(n[order], firsts))


def around_each(types: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
    """As by_type, for a row of words: their types, and the codes as which their neighbours see them."""
    places, found = pd.factorize(types)
    keys = np.empty(2 * len(types) - 2, np.int64)
    after, before = np.split(keys, 2)
    after[:], before[:] = places[:-1], places[1:]
    keys <<= 32
    after |= 2 * seen[1:]
    before |= 2 * seen[:-1] + 1
    keys.sort()  # in place, as this is most of what a worker holds
    firsts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    return packed_types(found, keys[firsts], np.diff(firsts, append=len(keys)))


def packed_types(found: np.ndarray, keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """(type, near, n) from ascending keys: the place of the type in found, then 32 bits for near."""
    edges = np.searchsorted(keys >> 32, np.arange(len(found) + 1))
    return pa.RecordBatch.from_arrays([pa.array(found), packed((keys & 0xFFFFFFFF).astype(np.int32), edges), packed(sums, edges)],
                                      ["type", "near", "n"])


def pairs_of(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What by_type brought together, as one entry per pair."""
    near, lengths = unpacked(rows.column(1), np.int32)
    return np.repeat(rows.column(0).to_numpy(), lengths), near, unpacked(rows.column(2), np.int64)[0]


def own_type_of(word: Column) -> Column:
    """own_type as a column."""
    return F.xxhash64(word).bitwiseAND(F.lit(OWN - SPELLING_GROUPS)) + F.lit(OWN) + spelling_group_of(word)


def spelling_group_of(word: Column) -> Column:
    return F.xxhash64(F.substring(word.cast("binary"), -3, 3)).bitwiseAND(F.lit(SPELLING_GROUPS - 1))


def known_words(counts: DataFrame) -> tuple[Known, np.ndarray, DataFrame]:
    """The most frequent words, how often each occurs, and the rows of counts with all others."""
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toPandas()
    last_n, last_word = (int(top["n"].iloc[-1]), top["word"].iloc[-1]) if len(top) else (0, "")
    others = counts.where((F.col("n") < last_n) | ((F.col("n") == last_n) & (F.col("word") > last_word)))
    n_own, marks = int((top["n"] >= OWN_CLASS_COUNT).sum()), b""
    if n_own == KNOWN_WORDS:
        mark = F.shiftright(own_type_of(F.col("word")), SPELLING_GROUPS.bit_length() - 1).bitwiseAND(F.lit(OWN_MARKS - 1))
        found = others.where(F.col("n") >= OWN_CLASS_COUNT).select(mark.alias("mark")).groupBy(
            F.shiftright("mark", 3).alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(mark & 7 as int))")).alias("bits")).toPandas()
        table = np.zeros(OWN_MARKS // 8, np.uint8)
        table[found["at"].to_numpy(np.int64)] = found["bits"]
        marks = table.tobytes()
    return Known(" ".join(top["word"]).encode(), n_own, marks), top["n"].to_numpy(float), others


def neighbours(training: DataFrame, known: Known) -> DataFrame:
    """(type, near, n): for each type the codes before and after it and how often they stand there.

    ``near`` is twice the neighbour's code, and one more if it stands before.
    A text begins and ends with the end mark. One row per type; it has at
    most two entries per known word, packed as 32-bit and 64-bit numbers. Tasks send one row per type for many texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, held, n_held = codes_of(known), [], 0

        def combined() -> pa.RecordBatch:
            coded = np.concatenate([[codes.end], *held])
            seen = codes.types[codes.seen(coded)]
            own = np.where(coded < OWN, codes.types[np.minimum(coded, codes.end)], coded)
            return around_each(own, seen)

        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                held.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
                held.append(np.array([codes.end]))
                n_held += len(words) + 1
                if n_held > HELD_PAIRS:
                    yield combined()
                    held, n_held = [], 0
        if held:
            yield combined()
        codes_of.cache_clear()  # workers live on, and the rounds that follow look up no words

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the type that the next rows may go on with
        for batch in batches:
            for some in in_parts(batch):
                parts = [pairs_of(rows) for rows in (last, some) if rows]
                rows = by_type(*map(np.concatenate, zip(*parts)))
                yield rows.slice(0, rows.num_rows - 1)
                last = rows.slice(rows.num_rows - 1)
        if last:
            yield last

    schema = "type long, near binary, n binary"
    return training.select("text").mapInArrow(count, schema).repartition("type").sortWithinPartitions("type").mapInArrow(merge, schema)


def _f(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def best_class(table: np.ndarray, behind: np.ndarray, ahead: np.ndarray, twice: float, old: int, least: float) -> int:
    """The class, but the last, that makes the text most likely; old unless another gains more than least.

    behind and ahead count the classes after and before the word, twice the word
    after itself. The word is taken out of table, and twice out of both counts.
    """
    table[old] -= behind
    table[:, old] -= ahead
    table[old, old] += twice
    behind[old] -= twice
    ahead[old] -= twice
    diagonal = np.arange(len(table))
    now = _f(table)
    row = _f(table + behind) - now
    column = _f(table + ahead[:, None]) - now
    own = table[diagonal, diagonal]
    gain = (row.sum(axis=1) - row[diagonal, diagonal] + column.sum(axis=0) - column[diagonal, diagonal]
            + _f(own + behind + ahead + twice) - _f(own))
    # Whatever its class, the word follows others and is followed by them, which counts in their totals.
    for totals, more in ((table.sum(axis=1) + ahead, behind.sum() + twice), (table.sum(axis=0) + behind, ahead.sum() + twice)):
        gain -= _f(totals + more) - _f(totals)
    new = int(np.argmax(gain[:-1]))
    return new if gain[new] > gain[old] + least else old


def exchange_classes(bigrams: np.ndarray, classes: int) -> np.ndarray:
    """The class of each type. The end mark, the last type, keeps the last class for itself.

    A move counts only if it raises the likelihood by more than a billionth of
    the number of bigrams, so the sweeps end.
    """
    size, movable = len(bigrams), classes - 1
    of = np.arange(size) % movable
    of[-1] = movable
    member = np.eye(classes)[of]
    after, before = bigrams @ member, bigrams.T @ member  # how often each type has each class after and before it
    table = member.T @ after
    least, moved = bigrams.sum() * 1e-9, True
    by_frequency = np.argsort(-bigrams.sum(axis=0), kind="stable")
    while moved:
        moved = False
        for word in by_frequency:
            old, twice = of[word], bigrams[word, word]
            if old == movable or not (after[word].any() or before[word].any()):
                continue
            behind, ahead = after[word].copy(), before[word].copy()
            new = best_class(table, behind, ahead, twice, old, least)
            table[new] += behind
            table[:, new] += ahead
            table[new, new] += twice
            if new != old:
                moved = True
                of[word] = new
                for counts, shift in ((after, bigrams[:, word]), (before, bigrams[word])):
                    counts[:, old] -= shift
                    counts[:, new] += shift
    return of


def better_classes(table: np.ndarray, behind: np.ndarray, ahead: np.ndarray, twice: np.ndarray, old: np.ndarray,
                   least: float) -> np.ndarray:
    """As best_class, for many words at once, each moving alone.

    The slope of the likelihood names the ``TRIED_CLASSES`` most promising classes of
    each word. Only for these and its old class the exact gain is worked out.
    """
    word, last = np.arange(len(old)), len(table) - 1
    behind, ahead = behind.copy(), ahead.copy()
    behind[word, old] -= twice
    ahead[word, old] -= twice
    slopes = np.log(table + 0.5)
    promise = (behind @ slopes.T + ahead @ slopes - np.outer(behind.sum(axis=1) + twice, np.log(table.sum(axis=1) + 1))
               - np.outer(ahead.sum(axis=1) + twice, np.log(table.sum(axis=0) + 1)))
    promise[word, old] = np.inf
    promise[:, last] = -np.inf
    tried = np.argsort(-promise, axis=1)[:, :TRIED_CLASSES + 1]  # the old class comes first
    gain = np.zeros(tried.shape)
    for i, new in enumerate(tried.T):
        to_new, from_new = behind[word, new], ahead[word, new]
        for counts, mine, others in ((table[new], behind, from_new), (table.T[new], ahead, to_new)):
            counts[word, old] -= others
            if i == 0:
                counts -= mine
                counts[word, old] -= twice
            total, more = counts.sum(axis=1) + others, mine.sum(axis=1) + twice
            gain[:, i] += (_f(counts + mine) - _f(counts)).sum(axis=1) - _f(total + more) + _f(total)
            itself = counts[word, new]  # the same on both sides
        gain[:, i] += (_f(itself + to_new + from_new + twice) + _f(itself) - _f(itself + to_new) - _f(itself + from_new))
    best = np.argmax(gain, axis=1)
    return np.where(gain[word, best] > gain[:, 0] + least, tried[word, best], old)


class Around:
    """Some types with the classes that stand around them."""

    def __init__(self, batch: pa.RecordBatch, classes: np.ndarray):
        types, near, n, *new = batch.columns
        self.types = types.to_numpy()
        self.counts = unpacked(n, np.int64)[0].astype(float)
        near, lengths = unpacked(near, np.int32)
        self.rows = np.repeat(np.arange(len(self.types)), lengths)
        self.slots = classes[near >> 1] + (near & 1) * (int(classes.max()) + 1)
        n_groups_from = len(classes) - SPELLING_GROUPS - 1
        self.old = classes[np.where(self.types < OWN, self.types, n_groups_from + self.types % SPELLING_GROUPS)].astype(np.int64)
        self.new = new[0].to_numpy() if new else self.old
        itself = near == 2 * self.types[self.rows]
        self.twice = np.bincount(self.rows[itself], self.counts[itself], len(self.types))


def arounds(batches: Iterator[pa.RecordBatch], classes: np.ndarray) -> Iterator[Around]:
    for batch in batches:
        for some in in_parts(batch):
            yield Around(some, classes)


def class_table(around: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each. ``classes`` has the class of every code."""
    size = int(classes.max()) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size * size)
        for of in arounds(batches, classes):
            after = of.slots < size
            table += np.bincount(of.old[of.rows[after]] * size + of.slots[after], of.counts[after], size * size)
        filled = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(table[filled])], ["at", "n"])

    table = np.zeros(size * size)
    # As Arrow, the driver holds a few bytes for each of over a million counts.
    for rows in around.mapInArrow(count, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow().to_batches():
        table[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return table.reshape(size, size)


def first_classes(around: DataFrame, codes: Codes, n_core: int) -> np.ndarray:
    """The class of every code: core words are clustered, all others go with their spelling group."""
    words = list(codes)[n_core:codes.n_known]
    places = np.concatenate([np.arange(n_core), np.array([n_core + spelling_group(w) for w in words], np.int64),
                             n_core + np.arange(SPELLING_GROUPS + 1)]).astype(np.int16)  # every round sends the classes to its tasks
    return exchange_classes(class_table(around, places), CLASSES).astype(np.int16)[places]


def best_classes(around: DataFrame, classes: np.ndarray, table: np.ndarray, moving: Column) -> DataFrame:
    """(type, class) for the moving types whose best class is another than now."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for of in arounds(batches, classes):
            counts = np.bincount(of.rows * 2 * CLASSES + of.slots, of.counts, len(of.types) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            new = better_classes(table, counts[:, :CLASSES], counts[:, CLASSES:], of.twice, of.old, MOVE_GAIN).astype(np.int32)
            moved = new != of.old
            yield pa.RecordBatch.from_arrays([pa.array(of.types[moved]), pa.array(new[moved])], ["type", "class"])

    return around.where(moving).mapInArrow(move, "type long, class int")


def refined_classes(around: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of every code and the counts between classes, once types gain next to nothing by moving.

    Types that move at once don't see each other's moves. If a round makes the
    text less likely, its moves are taken back and fewer types move at once.
    """
    numbered = around.where(F.col("type") < len(classes) - 1)  # all but the end mark and words without a number

    def likelihood(table: np.ndarray) -> float:
        return _f(table).sum() - _f(table.sum(axis=0)).sum() - _f(table.sum(axis=1)).sum()

    table, turns, turn, gains = class_table(around, classes), TURNS, 0, []
    # What two turns gained says how much all of them would.
    while turns <= MOST_TURNS and (len(gains) < 2 or sum(gains[-2:]) * turns / 2 > LEAST_GAIN * table.sum()):
        moves = best_classes(numbered, classes, table, F.pmod(F.xxhash64("type"), F.lit(turns)) == turn % turns).collect()
        turn += 1
        tried = classes.copy()
        tried[[m["type"] for m in moves]] = [m["class"] for m in moves]  # at most one for each known word
        changed = class_table(around, tried) if moves else table
        gain = likelihood(changed) - likelihood(table)
        if gain < 0:
            turns, gains = turns * 2, []
        else:
            classes, table, gains = tried, changed, [*gains, gain]
    return classes, table


def with_own_classes(table: np.ndarray, around: DataFrame, rows: DataFrame, classes: np.ndarray) -> np.ndarray:
    """The counts between classes after words without a number have left their spelling group for the classes in rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros(CLASSES * CLASSES)
        for of in arounds(batches, classes):
            after = of.slots < CLASSES
            for here, sign in ((of.old[of.rows], -1), (of.new[of.rows], 1)):
                at = np.where(after, here * CLASSES + of.slots, (of.slots - CLASSES) * CLASSES + here)
                change += sign * np.bincount(at, of.counts, len(change))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(change))), pa.array(change)], ["at", "n"])

    changes = around.join(rows, "type").select("type", "near", "n", "class").mapInArrow(count, "at long, n double").groupBy("at").agg(
        F.sum("n").alias("n")).orderBy("at").toPandas()["n"]
    # Two such words in a row leave their groups twice.
    return np.maximum(table + changes.to_numpy().reshape(table.shape), 0) if len(changes) else table


@dataclass(frozen=True)
class ClassModel:
    """log10 weights of a trained model; a text's score is their sum and that of its words' log10 smoothed counts."""

    known: Known
    known_weights: np.ndarray
    code_classes: np.ndarray
    class_steps: np.ndarray
    train_tokens: int
    vocabulary: int
    end_count: int


def train(spark: SparkSession, counts: DataFrame, training: DataFrame, n_texts: int) -> tuple[ClassModel, DataFrame]:
    """The model and the (type, class) of words without a number. counts is word_counts(training), written or cached."""
    known, known_counts, others = known_words(counts)
    codes = codes_of(known)
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
    around = staged(spark, neighbours(training, known), "neighbours")
    classes, table = refined_classes(around, first_classes(around, codes, min(CORE_WORDS, known.n_own)))
    classes = classes[codes.types]

    # Words in each class, with how often they occur: by number, by group, and those that have a class as a row.
    n_words, occur = (np.bincount(classes[:codes.n_known], w, CLASSES) for w in (None, known_counts))
    of_groups = classes[codes.n_known:codes.end]
    group, own = spelling_group_of(F.col("word")), own_type_of(F.col("word"))
    rare = others.where(F.col("n") >= OWN_CLASS_COUNT).select(own.alias("type")).distinct()
    moved = best_classes(around.join(rare, "type", "left_semi"), classes, table, F.lit(True))
    rows = staged(spark, moved, "word_classes")
    table = with_own_classes(table, around, rows, classes) if known.more_own else table
    in_class = F.coalesce("class", F.get(F.lit(of_groups.tolist()), group.cast("int"))).cast("int")
    for row in others.withColumn("type", own).join(rows, "type", "left").groupBy(in_class.alias("class")).agg(
            F.count("*").alias("words"), F.sum("n").alias("n")).collect():
        n_words[row["class"]] += row["words"]
        occur[row["class"]] += row["n"]
    n_words[-1], occur[-1] = 1, n_texts  # the end mark
    shares = (table.sum(axis=0) + 1) / (table.sum() + CLASSES)
    steps = (table + CLASS_SMOOTHING * shares) / (table.sum(axis=1, keepdims=True) + CLASS_SMOOTHING)
    words_in = occur + WORD_SMOOTHING * (n_words + 1)
    return ClassModel(known, np.log10(known_counts + WORD_SMOOTHING), classes, np.log10(steps) - np.log10(words_in),
                      int(total["n"] or 0) + n_texts, int(total["words"]) + (n_texts > 0), n_texts), rows


def joined_steps(spark: SparkSession, scored: DataFrame, model: ClassModel, classes: DataFrame) -> DataFrame:
    """(row, rare_steps): the weights of the steps from or to words whose class isn't known on the spot.

    The other side of such a step comes with its class and takes no part in the join.
    """
    steps = scored.select("row", F.inline(F.arrays_zip("a", "b")))
    of_groups = model.code_classes[-SPELLING_GROUPS - 1:-1].tolist()
    for side in ("a", "b"):
        apart = -1 - F.pmod("row", F.lit(1 << 16))  # spreads the rows that look nothing up
        steps = steps.withColumn("type", F.when(F.col(side) >= OWN, F.col(side)).otherwise(apart)).join(classes, "type", "left").withColumn(
            f"class_{side}", F.coalesce("class", F.when(F.col(side) < OWN, F.col(side)).otherwise(F.get(
                F.lit(of_groups), F.col(side).bitwiseAND(F.lit(SPELLING_GROUPS - 1)).cast("int")))).cast("int")).drop("class", "type")
    weights = spark.createDataFrame([(i, j, float(w)) for (i, j), w in np.ndenumerate(model.class_steps)],
                                    "class_a int, class_b int, weight double")
    return steps.join(F.broadcast(weights), ["class_a", "class_b"]).groupBy("row").agg(F.sum("weight").alias("rare_steps"))


def score_texts(spark: SparkSession, docs: DataFrame, model: ClassModel, classes: DataFrame, counts: DataFrame) -> DataFrame:
    """docs' columns doc_id and held_out with n_tokens, n_known, train_tokens, base_score and score."""
    shared = spark.sparkContext.broadcast(model)  # bounded by KNOWN_WORDS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        codes = codes_of(model.known)
        n_known, end = codes.n_known, codes.end
        # One more class, without weight, for words whose class has to be joined.
        classes = np.append(model.code_classes, CLASSES)
        class_steps = np.pad(model.class_steps, (0, 1))
        weights = np.concatenate([model.known_weights, np.zeros(len(classes) - n_known)])
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(low, ROWS_AT_ONCE)
                lengths, found, steps, sums, rare, times, ends = [], [], [], [], [], [], [0]
                joined, joined_ends = [np.zeros((2, 0), np.int64)], [0]
                for text in rows.column(2).to_pylist():
                    words = words_of(text)
                    coded = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
                    coded = np.concatenate([[end], coded, [end]])
                    places = np.minimum(coded, end + 1)
                    path = classes[places]
                    if model.known.more_own:
                        open_steps = np.flatnonzero((path[:-1] == CLASSES) | (path[1:] == CLASSES))
                        of = np.where(path < CLASSES, path, coded)
                        joined.append(np.stack([of[open_steps], of[open_steps + 1]]))
                    joined_ends.append(joined_ends[-1] + (joined[-1].shape[1] if model.known.more_own else 0))
                    others = Counter([words[i] for i in np.flatnonzero(coded[1:-1] >= n_known).tolist()])
                    lengths.append(len(words) + 1)
                    found.append(len(words) - others.total())
                    steps.append(class_steps[path[:-1], path[1:]].sum())
                    sums.append(weights[places].sum())
                    rare += others.keys()
                    times += others.values()
                    ends.append(len(rare))
                edges, joined_edges = pa.array(ends, pa.int32()), pa.array(joined_ends, pa.int32())
                before, after = np.concatenate(joined, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:2], pa.array(lengths, pa.int64()), pa.array(found, pa.int64()), pa.array(steps, pa.float64()),
                     pa.array(sums, pa.float64()), pa.ListArray.from_arrays(edges, pa.array(rare, pa.binary()).cast(pa.string())),
                     pa.ListArray.from_arrays(edges, pa.array(times, pa.int64())),
                     pa.ListArray.from_arrays(joined_edges, pa.array(before)), pa.ListArray.from_arrays(joined_edges, pa.array(after))],
                    ["doc_id", "held_out", "n_tokens", "known", "steps", "sums", "rare", "times", "a", "b"])

    scored = staged(spark, docs.select("doc_id", "held_out", "text").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, known long, steps double, sums double, rare array<string>, "
               "times array<long>, a array<long>, b array<long>").withColumn("row", F.monotonically_increasing_id()), "scored_texts")
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("times"))))
    rare = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + WORD_SMOOTHING)).alias("rare_sums"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"))
    if model.known.more_own:
        scored = scored.join(joined_steps(spark, scored, model, classes), "row", "left").withColumn(
            "steps", F.col("steps") + F.coalesce("rare_steps", F.lit(0.0)))
    end_weight = float(np.log10(model.end_count + WORD_SMOOTHING))
    sums = F.col("sums") + F.coalesce("rare_sums", F.lit(0.0)) + end_weight
    base = float(np.log10(model.train_tokens + WORD_SMOOTHING * (model.vocabulary + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(model.end_count > 0)).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), (sums - F.col("n_tokens") * base).alias("base_score"),
        (sums + F.col("steps")).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by its id alone; one without id is."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % HELD_OUT_EVERY == 0


def score_corpus(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Train on the documents that aren't held out and score every row of docs.

    A text's tokens are its words, with A-Z in lower case, and an end mark. NULL
    and empty texts have the end mark only. score is the model's log10
    probability of the text, base_score that of a model of single words.
    Repeated rows count and are scored each for itself. Without training texts,
    all counts are 0 and scores stay finite.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out(F.col("doc_id")).alias("held_out"))
    training = docs.where("NOT held_out")
    counts = staged(spark, word_counts(training), "word_counts")
    return score_texts(spark, docs, *train(spark, counts, training, training.count()), counts)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    return score_corpus(spark, documents(spark, base))
