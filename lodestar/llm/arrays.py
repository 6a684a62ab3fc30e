"""Numpy building blocks that the operators share inside Spark tasks.

Everything here works on one bounded chunk of rows at a time: ragged gathers, 64-bit mixing
and an open-addressing hash table with vectorised lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers64(n: int, base: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(max(1, n), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """First position of each run when runs of these lengths are laid end to end."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def gather_runs(pool: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``pool[offset : offset + length]`` for every run."""
    total = int(lengths.sum())
    if not total:
        return pool[:0]
    index = np.repeat(offsets.astype(np.int64) - starts_of(lengths), lengths)
    index += np.arange(total, dtype=np.int64)
    return pool[index]


class HashTable:
    """Maps non-zero 64-bit keys to 32-bit values; lookups take whole arrays at once."""

    def __init__(self, capacity: int = 1024):
        self._make_room(capacity)

    def _make_room(self, capacity: int) -> None:
        self.bits = max(4, int(capacity * 2 - 1).bit_length())
        self.keys = np.zeros(1 << self.bits, dtype=np.uint64)
        self.values = np.full(1 << self.bits, -1, dtype=np.int32)
        self.size = 0

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MULTIPLIER) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where it is absent."""
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], np.int32(-1))
        open_ = np.flatnonzero((found != keys) & (found != 0))
        mask = len(self.keys) - 1
        while len(open_):
            slot_ = slot[open_] = (slot[open_] + 1) & mask
            found, wanted = self.keys[slot_], keys[open_]
            hit = found == wanted
            out[open_[hit]] = self.values[slot_[hit]]
            open_ = open_[~hit & (found != 0)]
        return out

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct keys that are not in the table yet."""
        if (self.size + len(keys)) * 2 > len(self.keys):
            old = self.keys != 0
            old_keys, old_values = self.keys[old], self.values[old]
            self._make_room(2 * (self.size + len(keys)))
            self.put(old_keys, old_values)
        self.size += len(keys)
        slot, mask = self._slot(keys), len(self.keys) - 1
        while len(keys):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[free]
            won = self.keys[slot] == keys
            self.values[slot[won]] = values[won]
            keys, values, slot = keys[~won], values[~won], (slot[~won] + 1) & mask


def text_chunks(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2_000_000
                ) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches whose texts hold about ``most_bytes`` (one longer text stands alone).

    Null texts come as empty ones.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < len(ends):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            part = batch.slice(begin, end - begin)
            yield part, [t or "" for t in texts.slice(begin, end - begin).to_pylist()]
            begin = end

