"""Finding the words of many texts at once, as places in one array of bytes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lodestar.llm.arrays import gather_runs, mix64, powers64, starts_of

#: Bytes that end a word: ASCII white space.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


@dataclass
class Words:
    """Words of some texts in order: ``raw[starts : starts + lengths]``, with a space after each."""

    raw: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray  # words of each text

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        place = np.arange(len(self.raw)) - np.repeat(self.starts, self.lengths + 1)
        values = _BYTE_VALUES[self.raw] * powers64(int(self.lengths.max()) + 1, 0x2545F4914F6CDD1D)[place]
        return mix64(np.add.reduceat(values, self.starts))

    def joined(self) -> list[str]:
        """Each text's words, joined by one space."""
        raw, ends = self.raw.tobytes(), np.append(0, np.cumsum(self.lengths + 1))
        cuts = ends[np.append(0, np.cumsum(self.counts))]
        return [raw[a : max(a, b - 1)].decode() for a, b in zip(cuts, cuts[1:])]


def find_words(texts: Sequence[str], separators: np.ndarray = WHITE_SPACE, lower: bool = True) -> Words:
    """Words are longest runs of bytes that aren't ``separators`` (which include the line feed).

    With ``lower``, A to Z become a to z first.
    """
    blobs = [text.encode() for text in texts]
    joined = b"\n".join([b"", *blobs, b""])
    raw = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
    solid = ~separators[raw]
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum([len(blob) + 1 for blob in blobs])
    counts = np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(blobs)) if len(blobs) else np.zeros(0, dtype=np.int64)
    kept = gather_runs(raw, starts, lengths + 1)
    if len(kept):
        kept[np.cumsum(lengths + 1) - 1] = 0x20
    return Words(kept, starts_of(lengths + 1), lengths, counts)
