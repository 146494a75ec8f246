"""Elias-Fano coding of ascending numbers, such as where documents begin in a file of token ids."""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QqQQQ")
SAMPLE_EVERY = 512


class Ascending:
    """Ascending 64-bit numbers in little more than 2 + log2(range / count) bits each, with random access.

    Each number is split: its low bits are stored as they are, its high part as
    a one in a bit string at position high part + index. Every SAMPLE_EVERYth
    one's position is stored too, so that reading one number looks at a short
    stretch of bits only.
    """

    def __init__(self, count: int, first: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.first, self.low_bits = count, first, low_bits
        self.low, self.high, self.samples = low, high, samples

    def __len__(self) -> int:
        return self.count

    @classmethod
    def of(cls, numbers: np.ndarray) -> Ascending:
        first = int(numbers[0]) if len(numbers) else 0
        above = numbers.astype(np.int64).astype(np.uint64) - np.uint64(first % (1 << 64))
        low_bits = max(0, (int(above[-1]) // len(above)).bit_length() - 1) if len(above) else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((above[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (above >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(above))
        bits = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, np.uint8)
        bits[ones] = 1
        return cls(len(above), first, low_bits, low, np.packbits(bits, bitorder="little"),
                   ones[::SAMPLE_EVERY].astype(np.uint64))

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        at = int(self.samples[index // SAMPLE_EVERY])
        left, byte = index % SAMPLE_EVERY, at // 8
        bits = int(self.high[byte]) >> at % 8 << at % 8
        while bits.bit_count() <= left:
            left -= bits.bit_count()
            byte += 1
            bits = int(self.high[byte])
        for _ in range(left):
            bits &= bits - 1
        position = 8 * byte + (bits & -bits).bit_length() - 1
        start = index * self.low_bits
        cut = int.from_bytes(self.low[start // 8:(start + self.low_bits + 7) // 8].tobytes(), "little")
        low = cut >> start % 8 & (1 << self.low_bits) - 1
        return self.first + ((position - index) << self.low_bits | low)

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        high = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little")
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        low = bits.reshape(self.count, self.low_bits).astype(np.uint64) @ weights if self.low_bits else np.uint64(0)
        return ((high | low) + np.uint64(self.first % (1 << 64))).astype(np.int64)

    def to_bytes(self) -> bytes:
        head = _HEAD.pack(self.count, self.first, self.low_bits, len(self.low), len(self.high))
        return head + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Ascending:
        count, first, low_bits, n_low, n_high = _HEAD.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEAD.size)
        return cls(count, first, low_bits, body[:n_low], body[n_low:n_low + n_high],
                   np.frombuffer(body[n_low + n_high:].tobytes(), np.uint64))
