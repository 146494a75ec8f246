"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Pieces are merged as in byte-pair encoding: an agenda holds the neighbours that
may merge, best score first. With dropout, each candidate taken from the agenda
is skipped at the dropout rate. The same word is thereby cut in different ways
across the corpus, and every way decodes to the same text. What is skipped is
drawn for every occurrence of a word by a hash of the seed, the document, its
repeat number and the word's position, never from a random state, so a rerun
gives the same pieces.

Merges never cross the start of a word. How a word is cut depends only on the
candidates skipped in it, so each way to cut a frequent word is worked out once and
then remembered. All other words are cut side by side: each step takes the best
candidate of thousands of words at once.
"""

from __future__ import annotations

import heapq
import itertools
import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import documents

MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
SEED = 6
# Words remembered in a worker, and further ways to cut them; later new ones are cut anew each time.
REMEMBERED = 400_000
REMEMBERED_SKIPS = 1_000_000
ROWS_AT_ONCE = 256
SHORT = 32
# Words from this length on are not remembered, and are cut one by one.
LONG = 64
NEVER = 1 << 62
# Words cut side by side.
WORDS_AT_ONCE = 1 << 12
# More than the letters of a word cut side by side.
PLACES = 128
NO_MERGE = np.int32(2**31 - 1)

WORD_START = "▁"  # stands for a space in the model's pieces


class Pieces:
    """The vocabulary of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        named = [(model.id_to_piece(i), i) for i in range(size)]
        self.bytes = {int(p[3:5], 16): i for p, i in named if model.is_byte(i)}
        usual = [(p.replace(WORD_START, " "), i) for p, i in named if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = dict(usual)
        self.order = {p: -model.get_score(i) for p, i in usual}
        self.texts = [b""] * size
        for piece, i in usual:
            self.texts[i] = piece.encode()
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        # For cutting side by side: the id of each letter, and which two ids merge to which one, by their joint number.
        # Letters that no piece has become bytes. They go as numbers below -1, which never merge. -1: only merge() can tell.
        self.letters = -2 - np.arange(0x110000, dtype=np.int32)
        for letter in set("".join(self.ids)):
            self.letters[ord(letter)] = self.ids.get(letter, -1)
        self.byte_ids = np.array([self.bytes.get(byte, 0) for byte in range(256)], np.int32)
        merges = {self.ids[p[:at]] * size + self.ids[p[at:]]: i for p, i in usual for at in range(1, len(p))
                  if p[:at] in self.ids and p[at:] in self.ids}
        self.size, self.pairs = size, np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int32)
        named_ids = set(self.ids.values())
        orders = np.array([self.order[p.decode()] if i in named_ids else 0 for i, p in enumerate(self.texts)])
        self.ranks = (np.unique(orders, return_inverse=True)[1] * PLACES).astype(np.int32)

    def joined(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What neighbouring ids merge to, and the merge's order with its place; NO_MERGE if they don't merge."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        merged = self.merged[at]
        return merged, np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.ranks[merged] + places, NO_MERGE)

    def spelled(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of ids, and their sizes, with bytes for letters that no piece has."""
        odd = ids < 0
        if not odd.any():
            return ids, sizes
        letters = -2 - ids[odd]
        lengths = np.ones(len(ids), np.int64)
        lengths[odd] += (letters >= 0x80).astype(np.int64) + (letters >= 0x800) + (letters >= 0x10000)
        found, from_letter = np.repeat(ids, lengths), np.repeat(odd, lengths)
        found[from_letter] = self.byte_ids[np.frombuffer("".join(map(chr, letters.tolist())).encode(), np.uint8)]
        return found, np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(sizes)], prepend=0)

    def decode(self, ids: np.ndarray) -> str:
        """The text whose encoding gave the ids; the space put before the first word is taken off again."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@lru_cache(maxsize=2)
def pieces_of(path: str) -> Pieces:
    return Pieces(path)


def _merged_short(chunk: str, pieces: Pieces, drops: Iterator[int]) -> tuple[int, list[str]]:
    """How many candidates were taken, and the chunk's pieces. The agenda is a list with the order of each neighbouring pair."""
    order, never = pieces.order.get, math.inf
    part, taken, skipped = list(chunk), 0, next(drops)
    agenda = [order(a + b, never) for a, b in zip(part, part[1:])]
    while agenda and (best := min(agenda)) < never:
        i = agenda.index(best)
        taken += 1
        if taken > skipped:
            skipped = next(drops)
            agenda[i] = never
            continue
        joined = part[i] + part[i + 1]
        part[i] = joined
        del part[i + 1], agenda[i]
        if i:
            agenda[i - 1] = order(part[i - 1] + joined, never)
        if i < len(agenda):
            agenda[i] = order(joined + part[i + 1], never)
    return taken, part


def _merged_long(chunk: str, pieces: Pieces, drops: Iterator[int]) -> tuple[int, list[str]]:
    """As _merged_short, with a heap as agenda, so that the time hardly grows faster than the text."""
    order = pieces.order
    part, taken, skipped = list(chunk), 0, next(drops)
    before, after = list(range(-1, len(part) - 1)), list(range(1, len(part) + 1))
    agenda = []
    for i in range(len(part) - 1):
        joined = part[i] + part[i + 1]
        if joined in order:
            agenda.append((order[joined], i, joined))
    heapq.heapify(agenda)
    while agenda:
        _, i, joined = heapq.heappop(agenda)
        right = after[i] if part[i] else len(part)
        if right == len(part) or len(part[i]) + len(part[right]) != len(joined) or part[i] + part[right] != joined:
            continue  # one of the two has merged since
        taken += 1
        if taken > skipped:
            skipped = next(drops)
            continue
        part[i], part[right] = joined, ""
        after[i] = after[right]
        if after[i] < len(part):
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < len(part):
                candidate = part[left] + part[after[left]]
                if candidate in order:
                    heapq.heappush(agenda, (order[candidate], left, candidate))
    return taken, part


def merge(word: str, pieces: Pieces, drops: Iterator[int]) -> tuple[int, bytes]:
    """How many candidates were taken for the word, and its piece ids; drops has the numbers of those to skip, ascending."""
    chunk = word if word.startswith("\n") else " " + word
    taken, part = (_merged_short if len(chunk) <= SHORT else _merged_long)(chunk, pieces, drops)
    ids = []
    for p in part:
        if p in pieces.ids:
            ids.append(pieces.ids[p])
        elif p:
            ids += [pieces.bytes[b] for b in p.encode()]
    return taken, np.array(ids, np.int32).tobytes()


def split_words(text: str) -> list[str]:
    """The words between single spaces; further spaces stay with the word after them, a line feed starts a word."""
    parts = text.replace("\n", " \n").split(" ")
    if "" not in parts:
        return parts
    found, spaces = [], 0
    for part in [*parts, "\n"]:
        if part.startswith("\n"):
            found += [" " * (spaces - 1)] * (spaces > 0) + [part]
        elif part:
            found.append(" " * spaces + part)
        spaces = 0 if part else spaces + 1
    return found[:-1]


class Ways:
    """The remembered ways to cut words.

    A way follows from a word and the candidates skipped in it. Each knows how many
    candidates it takes, and which way it becomes if one more of them is skipped. Way 0
    stands for one that isn't known.
    """

    def __init__(self) -> None:
        self.words: dict[str, int] = {}  # to the way without skips
        self.count, self.used, self.next_used = 1, 0, 0
        self.taken, self.starts, self.sizes, self.doors = (np.zeros(1 << 10, np.int64) for _ in range(4))
        # next has the way for each further candidate skipped; that for candidate i of a way lies i places behind its door.
        self.ids, self.next = np.zeros(1 << 12, np.int32), np.zeros(1 << 12, np.int32)

    def hold(self, ids: np.ndarray) -> int:
        """Put ids behind the remembered ones and return where. The next call overwrites those that no way was added for."""
        self.ids = _with_room(self.ids, self.used + len(ids))
        self.ids[self.used:self.used + len(ids)] = ids
        return self.used

    def add(self, taken: np.ndarray, sizes: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Remember ways with the ids held first; last is the last candidate each skips, or -1. Returns their numbers."""
        numbers = np.arange(self.count, self.count + len(taken))
        self.count += len(taken)
        self.taken, self.starts, self.sizes, self.doors = (
            _with_room(x, self.count) for x in (self.taken, self.starts, self.sizes, self.doors))
        more = np.maximum(taken - last - 1, 0)
        self.taken[numbers], self.sizes[numbers] = taken, sizes
        self.starts[numbers] = self.used + np.cumsum(sizes) - sizes
        self.doors[numbers] = self.next_used + np.cumsum(more) - more - last - 1
        self.used += int(sizes.sum())
        self.next_used += int(more.sum())
        self.next = _with_room(self.next, self.next_used)
        return numbers


def _with_room(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size - len(array), len(array) // 2), array.dtype)])


class Encoder:
    def __init__(self, path: str, dropout: float, seed: int):
        self.pieces = pieces_of(path)
        self.dropout, self.seed = dropout, seed
        self.ways = Ways()
        self.once = 0  # how many remembered ways skip a candidate

    def _kept(self, keys: np.ndarray, words: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """How many candidates are kept before the next is skipped, drawn by hash for each text, word's position and turn."""
        if not self.dropout:
            return np.full(len(words), NEVER)
        mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + turns.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed += keys
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(factor)
        uniform = ((mixed >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53
        return (np.log(uniform) / (math.log1p(-self.dropout) if self.dropout < 1 else -math.inf)).astype(np.int64)

    def _drops(self, key: np.uint64, word: int) -> Iterator[int]:
        """The numbers of all candidates to skip in the word at this position."""
        last = -1
        for low in itertools.count(0, SHORT):
            for kept in self._kept(key, np.full(SHORT, word), np.arange(low, low + SHORT)).tolist():
                last += kept + 1
                yield last

    def _cut(self, part: np.ndarray, keys: np.ndarray, words: np.ndarray, skipped: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cuts words given as columns of letter ids with -1 below them.

        ``skipped`` has the number of the first candidate to skip in each. Returns the
        columns with -1 for what merged into the piece above, and how many candidates
        each word took and skipped.
        """
        out, all_taken, all_turns = np.empty_like(part), np.zeros(part.shape[1], np.int64), np.zeros(part.shape[1], np.int64)
        columns = np.arange(part.shape[1])
        taken, turn = np.zeros_like(columns), np.zeros_like(columns)
        # Merges carry their place in the last bits, so that the least one tells where it is.
        places = np.arange(len(part), dtype=np.int32)[:, None]
        below, above = np.repeat(places + 1, len(columns), axis=1), np.repeat(places - 1, len(columns), axis=1)
        merged, agenda = np.full_like(part, -1), np.full_like(part, NO_MERGE)
        merged[:-1], agenda[:-1] = self.pieces.joined(part[:-1], part[1:], places[:-1])
        while len(columns):
            best = agenda.min(axis=0)
            live = np.flatnonzero(best < NO_MERGE)
            if len(live) <= 0.8 * len(columns):
                ended = np.flatnonzero(best == NO_MERGE)
                out[:, columns[ended]], all_taken[columns[ended]], all_turns[columns[ended]] = part[:, ended], taken[ended], turn[ended]
                part, below, above, merged, agenda = (x[:, live] for x in (part, below, above, merged, agenda))
                columns, taken, turn, keys, words, skipped, best = (x[live] for x in (columns, taken, turn, keys, words, skipped, best))
                live = np.arange(len(columns))
            at = best[live] % PLACES
            skip = taken[live] == skipped[live]
            taken[live] += 1
            if skip.any():
                here = live[skip]
                agenda[at[skip], here] = NO_MERGE
                turn[here] += 1
                skipped[here] += 1 + self._kept(keys[here], words[here], turn[here])
                live, at = live[~skip], at[~skip]
            gone = below[at, live]
            after, before = below[gone, live], above[at, live]  # before the first piece lies the last row, which is empty
            piece = merged[at, live]
            part[at, live], part[gone, live], agenda[gone, live] = piece, -1, NO_MERGE
            below[at, live], above[after, live] = after, at
            upper, both = np.concatenate([before, at]), np.concatenate([live, live])
            merged[upper, both], agenda[upper, both] = self.pieces.joined(
                np.concatenate([part[before, live], piece]), np.concatenate([piece, part[after, live]]), upper)
        return out, all_taken, all_turns

    def _cut_words(self, words: list[str], keys: np.ndarray, places: np.ndarray, skipped: np.ndarray) -> tuple[np.ndarray, ...]:
        """The ids of all words in one row, where each word's start, how many they are, and candidates taken and skipped.

        Words cut one by one count as skipping NEVER candidates.
        """
        found, held = [np.zeros(0, np.int32)], 0
        starts, sizes, taken, turns = (np.zeros(len(words), np.int64) for _ in range(4))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        alone = lengths >= LONG
        # Words of similar length are cut together.
        order = np.argsort(lengths, kind="stable")[:len(words) - int(alone.sum())]
        for low in range(0, len(order), WORDS_AT_ONCE):
            some = order[low:low + WORDS_AT_ONCE]
            chunks = [w if w.startswith("\n") else " " + w for w in map(words.__getitem__, some.tolist())]
            n_letters = np.fromiter(map(len, chunks), np.int64, len(chunks))
            letters = np.full((len(some), n_letters.max() + 1), -1, np.int32)
            inside = np.arange(letters.shape[1]) < n_letters[:, None]
            letters[inside] = self.pieces.letters[np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)]
            odd = ((letters == -1) & inside).any(axis=1)
            alone[some[odd]] = True
            some = some[~odd]
            cut, taken[some], turns[some] = self._cut(np.ascontiguousarray(letters[~odd].T), keys[some], places[some], skipped[some])
            ids, sizes[some] = self.pieces.spelled(cut.T[cut.T != -1], (cut != -1).sum(axis=0))
            starts[some] = held + np.cumsum(sizes[some]) - sizes[some]
            found.append(ids)
            held += len(ids)
        for i in np.flatnonzero(alone).tolist():
            drops = self._drops(keys[i], places[i]) if self.dropout else iter((math.inf,))
            found.append(np.frombuffer(merge(words[i], self.pieces, drops)[1], np.int32))
            starts[i], sizes[i], turns[i] = held, len(found[-1]), NEVER
            held += len(found[-1])
        return np.concatenate(found), starts, sizes, taken, turns

    def encode_all(self, texts: list[str | None], names: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; its name, such as a document's id, and a word's position say which candidates it skips."""
        split = [split_words(t) if t else [] for t in texts]
        words, ways = list(itertools.chain.from_iterable(split)), self.ways
        ends = np.cumsum([0, *map(len, split)])
        keys = np.repeat(np.array([xxhash.xxh64_intdigest(n, self.seed) for n in names], np.uint64), np.diff(ends))
        places = np.arange(len(words)) - np.repeat(ends[:-1], np.diff(ends))
        firsts = self._kept(keys, places, np.zeros(1))
        way = np.fromiter(map(ways.words.get, words, itertools.repeat(0)), np.int64, len(words))
        # Go from way to way, one skipped candidate after the other, as far as they are known.
        depth, last, door = np.zeros(len(words), np.int64), np.full(len(words), -1), np.zeros(len(words), np.int64)
        on = np.flatnonzero((way > 0) & (firsts < ways.taken[way]))
        following = firsts[on]
        while len(on):
            depth[on] += 1
            last[on], door[on] = following, ways.doors[way[on]] + following
            way[on] = ways.next[door[on]]
            known = way[on] > 0
            on = on[known]
            following = following[known] + 1 + self._kept(keys[on], places[on], depth[on])
            more = following < ways.taken[way[on]]
            on, following = on[more], following[more]
        starts, sizes = ways.starts[way], ways.sizes[way]
        anew = np.flatnonzero(way == 0)
        if len(anew):
            some = [words[i] for i in anew.tolist()]
            ids, at, sizes[anew], taken, turns = self._cut_words(some, keys[anew], places[anew], firsts[anew])
            new = self._new_ways(some, depth[anew], door[anew], turns)
            # What is remembered comes first.
            kept = ids[_runs(at[new], sizes[anew[new]])]
            starts[anew] = ways.hold(np.concatenate([kept, ids])) + len(kept) + at
            numbers = ways.add(taken[new], sizes[anew[new]], last[anew[new]])
            whole = depth[anew[new]] == 0
            ways.words.update(zip([some[i] for i in new[whole].tolist()], numbers[whole].tolist()))
            ways.next[door[anew[new[~whole]]]] = numbers[~whole]
            self.once += int((~whole).sum())
        until = np.cumsum(np.concatenate([[0], sizes]))[ends]
        found = ways.ids[_runs(starts, sizes)]
        return [found[a:b] for a, b in itertools.pairwise(until.tolist())]

    def _new_ways(self, words: list[str], depth: np.ndarray, door: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Which of the words just cut to remember: one of each way that skips no more than was looked up."""
        fit = np.flatnonzero(turns == depth)
        whole = fit[depth[fit] == 0].tolist() if len(self.ways.words) < REMEMBERED else []
        further = fit[depth[fit] > 0] if self.once < REMEMBERED_SKIPS else fit[:0]
        return np.concatenate([np.array(list({words[i]: i for i in whole}.values()), np.int64),
                               further[np.unique(door[further], return_index=True)[1]]])

    def encode(self, text: str | None, name: str) -> np.ndarray:
        return self.encode_all([text], [name])[0]


@lru_cache(maxsize=2)
def encoder_of(path: str, dropout: float, seed: int) -> Encoder:
    """One encoder for each worker process, which keeps its remembered words from task to task."""
    return Encoder(path, dropout, seed)


def encode_documents(docs: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = SEED,
                     repeat: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids, lossless) for every row of docs, whole texts, without a shuffle.

    lossless says whether the ids decode to the text again. NULL and empty
    texts have no ids and are lossless. Rows that repeat a doc_id and text get
    the same ids, unless they differ in the column named by repeat. model_file has to be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model_file, dropout, seed)
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                names, texts, repeats = batch.slice(low, ROWS_AT_ONCE).columns
                ids = encoder.encode_all(texts.to_pylist(), [f"{n} {r}" for n, r in zip(names.to_pylist(), repeats.to_pylist())])
                same = [encoder.pieces.decode(i) == (t or "") for i, t in zip(ids, texts.to_pylist())]
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                                             pa.array(np.concatenate(ids))),
                     pa.array(same)], ["doc_id", "n_tokens", "ids", "lossless"])

    number = F.col(repeat).cast("long") if repeat else F.lit(1).cast("long")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), number.alias("repeat")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids array<int>, lossless boolean")


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encoded_documents(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    return encode_documents(documents(spark, base), model_file or model_path())
