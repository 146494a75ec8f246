"""Document fingerprints that add up: homomorphic multiset hashes of paragraphs.

Every paragraph (line) is hashed to a wide vector of 32-bit lanes, and a text's
fingerprint is the sum of its paragraphs' vectors modulo 2 ** 32. The order of
paragraphs doesn't matter, and a paragraph is put in or taken out by adding or
subtracting its vector, without the rest of the text.

The first ``EXACT_LANES`` lanes come from a cryptographic hash of the paragraph
and tell texts apart. In the other ``LIKE_LANES`` lanes, each three-word shingle
of the paragraph adds or takes 1 in a lane of its own. The difference of two
fingerprints there measures how many shingles the texts don't share.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_LANES = 16
LIKE_LANES = 256
# Words hashed at once, which bounds the memory that a very long text takes.
CHUNK = 1 << 16
# Fingerprints of the latest texts are kept, as copies often lie close together.
REMEMBERED = 10_000
ROWS_AT_ONCE = 1024

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _mixed(numbers: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        numbers = (numbers ^ numbers >> np.uint64(shift)) * np.uint64(factor)
    return numbers ^ numbers >> np.uint64(31)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes, as differences of one running polynomial sum."""
    powers = np.full(len(data), _BASE)
    powers[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    back = np.full(len(data), _INVERSE)
    back[:1] = 1
    np.multiply.accumulate(back, out=back)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    return _mixed((sums[ends] - sums[starts]) * back[starts])


def shingle_lanes(text: bytes) -> np.ndarray:
    """The LIKE_LANES lanes of a text. A shingle is a word and up to two that follow it in its paragraph."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    lines = np.searchsorted(np.flatnonzero(data == 10), starts)
    signed = np.zeros(2 * LIKE_LANES, np.int64)
    for low in range(0, len(starts), CHUNK):
        high, more = min(low + CHUNK, len(starts)), min(low + CHUNK + 2, len(starts))
        first = starts[low]
        words = np.zeros(high - low + 2, np.uint64)
        words[:more - low] = _word_hashes(data[first:ends[more - 1]], starts[low:more] - first, ends[low:more] - first)
        line = np.full(high - low + 2, -1)
        line[:more - low] = lines[low:more]
        shingles = words[:-2] * np.uint64(3)
        for step, factor in ((1, 5), (2, 7)):
            same = line[step:len(line) - 2 + step] == line[:-2]
            shingles += np.where(same, words[step:len(words) - 2 + step] * np.uint64(factor), np.uint64(0))
        signed += np.bincount((_mixed(shingles) >> np.uint64(32)).astype(np.int64) % (2 * LIKE_LANES),
                              minlength=2 * LIKE_LANES)
    return signed[:LIKE_LANES] - signed[LIKE_LANES:]


def text_vector(text: str | None) -> np.ndarray:
    """The lanes of a text as 32-bit numbers; all 0 for NULL and empty texts, which have no paragraph."""
    if not text:
        return np.zeros(EXACT_LANES + LIKE_LANES, np.uint32)
    data = text.encode()
    digests = b"".join(hashlib.blake2b(p, digest_size=4 * EXACT_LANES).digest() for p in data.split(b"\n"))
    exact = np.frombuffer(digests, "<u4").reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.int64)
    return np.concatenate([exact, shingle_lanes(data)]).astype(np.uint32)


def to_string(vector: np.ndarray) -> str:
    return base64.b64encode(vector.astype("<u4").tobytes()).decode()


def from_string(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def changed(fingerprint: str, added: str | None = None, removed: str | None = None) -> str:
    """The fingerprint after whole paragraphs were added to the text or removed from it."""
    return to_string(from_string(fingerprint) + text_vector(added) - text_vector(removed))


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of rows of lanes, the share of shingles in common, from 0 to 1; 1 for equal fingerprints."""
    lanes = [v[:, EXACT_LANES:].astype(np.int32).astype(np.float64) for v in (a, b)]
    apart = np.square(lanes[0] - lanes[1]).sum(axis=1)
    total = sum(np.square(v).sum(axis=1) for v in lanes)
    shared = np.clip(1 - apart / np.maximum(total, 1), 0, 1) * (total > 0)
    return np.where((a == b).all(axis=1), 1.0, shared)


_latest: dict[bytes, str] = {}


def _fingerprint(text: str | None) -> str:
    key = hashlib.blake2b((text or "").encode(), digest_size=16).digest()
    if key not in _latest:
        if len(_latest) >= REMEMBERED:
            _latest.clear()
        _latest[key] = to_string(text_vector(text))
    return _latest[key]


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text as a string. Equal texts have equal ones; NULL counts as empty."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(_fingerprint)

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprinted texts are, from 0 to 1."""

    @F.pandas_udf("double")
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        found = [np.zeros(0)]
        for low in range(0, len(a), ROWS_AT_ONCE):
            rows = [np.frombuffer(b"".join(map(base64.b64decode, s[low:low + ROWS_AT_ONCE])), "<u4") for s in (a, b)]
            found.append(alike(*(v.reshape(-1, EXACT_LANES + LIKE_LANES) for v in rows)))
        return pd.Series(np.concatenate(found))

    return of(a, b)
