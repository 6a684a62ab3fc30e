"""Byte-level BPE encoding and decoding with numpy matrices.

A text is cut into pieces by the vocabulary's split pattern, and each distinct piece is encoded
once: pieces of similar length form the rows of a padded matrix, and in every round each row
merges its leftmost pair of lowest rank. Pair ranks come from a hash table. Finished rows leave
the matrix and merged rows close their gap. Known pieces are kept per Python worker, so a
common word costs one table lookup.

Ids are those of a rank file (``base64(token) rank`` per line), as the public ``tiktoken``
library gives them. Special tokens have no meaning here: their strings are ordinary text.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.arrays import HashTable, gather_runs, mix64, powers64, starts_of, text_chunks
from lodestar.tables import read_table

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Unicode White_Space.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that the split pattern keeps with their apostrophe.
SHORT_ENDINGS, LONG_ENDINGS = ("s", "t", "m", "d"), ("re", "ve", "ll")
NO_PAIR = np.int32(2**31 - 1)
LONG_PIECE = 64
KEPT_PIECES = 1_000_000


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """For each code point: letter, number, white space or other."""
    out = np.full(0x110000, OTHER, dtype=np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            out[code] = LETTER
        elif kind == "N":
            out[code] = NUMBER
    out[SPACES] = SPACE
    return out


def piece_starts(codes: np.ndarray, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the split pattern begins a new piece, for texts laid end to end as code points.

    The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, dtype=np.int64)
    first = np.zeros(n + 3, dtype=bool)
    first[text_starts[text_starts < n]] = True
    first[n:] = True
    start = first.copy()
    start[1:n] |= classes[1:] != classes[:-1]
    # The last white space before a word leaves its run; a plain blank joins the word.
    word = np.flatnonzero(start[1:n] & ~first[1:n] & (classes[1:] != SPACE) & (classes[:-1] == SPACE)) + 1
    start[word - 1] = True
    start[word[codes[word - 1] == 0x20]] = False
    quote = np.flatnonzero((codes == ord("'")) & start[:n])
    quote = quote[~first[quote + 1]]
    quote = quote[classes[quote + 1] == LETTER]
    if len(quote):
        one = codes[quote + 1]
        two = np.where(first[quote + 2], 0, codes[np.minimum(quote + 2, n - 1)])
        size = np.where(np.isin(one, [ord(x) for x in SHORT_ENDINGS]), 1, 0)
        for a, b in LONG_ENDINGS:
            size[(one == ord(a)) & (two == ord(b))] = 2
        quote, size = quote[size > 0], size[size > 0]
        start[quote + 1] = False
        after = quote + 1 + size
        rest = after[~first[after]]
        start[rest[classes[rest] == LETTER]] = True
    return np.flatnonzero(start[:n])


class Codec:
    """Encodes and decodes with one rank file; lives as long as its Python worker."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.token_offsets = starts_of(self.token_lengths)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                a, b = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if a is not None and b is not None:
                    pairs[(a << 32) + b + 1] = rank
        self.pairs = HashTable(len(pairs))
        self.pairs.put(np.fromiter(pairs, dtype=np.uint64), np.fromiter(pairs.values(), dtype=np.int32))
        self.classes = character_classes()
        self.code_values = mix64(np.arange(1, 0x110001, dtype=np.uint64))
        self.forget()

    def forget(self) -> None:
        """Drop the kept pieces, which bounds a worker's memory."""
        self.known = HashTable(1 << 16)
        self.piece_ids = np.zeros(1 << 16, dtype=np.int32)
        self.piece_offsets = np.zeros(1 << 14, dtype=np.int64)
        self.piece_lengths = np.zeros(1 << 14, dtype=np.int64)
        self.used = 0

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.uint64) << np.uint64(32)) + right.astype(np.uint64) + np.uint64(1)
        rank = self.pairs.get(keys)
        rank[rank < 0] = NO_PAIR
        return rank

    def merge_rows(self, rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge padded rows of byte ids (pad -1) until no pair has a rank."""
        rows, lengths = rows.copy(), lengths.copy()
        width = rows.shape[1]
        if width < 2:
            return rows, lengths
        ranks = np.full((len(rows), width), NO_PAIR, dtype=np.int32)
        r, c = np.nonzero(rows[:, 1:] >= 0)
        ranks[r, c] = self.pair_ranks(rows[r, c], rows[r, c + 1])
        live = np.arange(len(rows))
        work, columns = rows, np.arange(width)
        while True:
            at = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(ranks)), at]
            going = rank != NO_PAIR
            if not going.all():
                rows[live[~going]] = work[~going]
                live, work, ranks, at, rank = live[going], work[going], ranks[going], at[going], rank[going]
            if not len(live):
                return rows, lengths
            row = np.arange(len(live))
            shift = np.minimum(columns + (columns > at[:, None]), width - 1)
            work, ranks = np.take_along_axis(work, shift, axis=1), np.take_along_axis(ranks, shift, axis=1)
            work[:, -1], ranks[:, -1] = -1, NO_PAIR
            work[row, at] = rank
            lengths[live] -= 1
            right = np.where(at + 1 < width, work[row, np.minimum(at + 1, width - 1)], -1)
            ranks[row, at] = NO_PAIR
            has = right >= 0
            ranks[row[has], at[has]] = self.pair_ranks(rank[has], right[has])
            has = at > 0
            ranks[row[has], at[has] - 1] = self.pair_ranks(work[row[has], at[has] - 1], rank[has])

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The same merges for one very long piece.

        A round merges every occurrence of the lowest rank, left to right, as far as no merge
        gives rise to a still lower one, so the rounds don't grow with the length.
        """
        ranks = self.pair_ranks(ids[:-1], ids[1:])
        while len(ranks) and (lowest := ranks.min()) != NO_PAIR:
            at = np.flatnonzero(ranks == lowest)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            joined = np.diff(at, prepend=-3) == 2
            merged = np.full(len(at), lowest, dtype=np.int32)
            left = np.where(joined, lowest, ids[np.maximum(at - 1, 0)])
            right = ids[np.minimum(at + 2, len(ids) - 1)]
            lower = ((at > 0) & (self.pair_ranks(left, merged) < lowest)) | (
                (at + 2 < len(ids)) & (self.pair_ranks(merged, right) < lowest))
            if lower.any():
                at = at[: lower.argmax() + 1]
            ids[at] = lowest
            ids = np.delete(ids, at + 1)
            ranks = np.delete(ranks, np.minimum(at + 1, len(ranks) - 1))
            near = at - np.arange(len(at))
            near = np.unique(np.concatenate([near - 1, near]))
            near = near[(near >= 0) & (near < len(ids) - 1)]
            ranks[near] = self.pair_ranks(ids[near], ids[near + 1])
        return ids

    def encode_pieces(self, pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Encode pieces group by group: which pieces, their ids end to end, and how many each has."""
        whole = np.array([self.ranks.get(piece, -1) for piece in pieces], dtype=np.int32)
        sizes = np.array([len(piece) for piece in pieces], dtype=np.int64)
        members = np.flatnonzero(whole >= 0)
        yield members, whole[members], np.ones(len(members), dtype=np.int64)
        widths = np.where(whole >= 0, 0, (sizes + 3) // 4 * 4)
        for k in np.flatnonzero(widths > LONG_PIECE):
            ids = self.merge_long(self.byte_ids[np.frombuffer(pieces[k], dtype=np.uint8)])
            yield np.array([k]), ids, np.array([len(ids)])
        for width in range(4, LONG_PIECE + 1, 4):
            same = np.flatnonzero(widths == width)
            for begin in range(0, len(same), 20_000):
                members = same[begin : begin + 20_000]
                raw = np.frombuffer(b"".join([pieces[k].ljust(width, b"\0") for k in members]), dtype=np.uint8)
                rows = self.byte_ids[raw].reshape(len(members), width)
                rows[np.arange(width) >= sizes[members, None]] = -1
                rows, lengths = self.merge_rows(rows, sizes[members])
                yield members, rows[np.arange(width) < lengths[:, None]], lengths

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        for members, ids, lengths in self.encode_pieces(pieces):
            begin, end, used = self.known.size, self.known.size + len(members), self.used + len(ids)
            while used > len(self.piece_ids):
                self.piece_ids = np.concatenate([self.piece_ids, np.zeros_like(self.piece_ids)])
            while end > len(self.piece_offsets):
                self.piece_offsets = np.concatenate([self.piece_offsets, np.zeros_like(self.piece_offsets)])
                self.piece_lengths = np.concatenate([self.piece_lengths, np.zeros_like(self.piece_lengths)])
            self.piece_ids[self.used : used] = ids
            self.piece_offsets[begin:end] = self.used + starts_of(lengths)
            self.piece_lengths[begin:end] = lengths
            self.known.put(hashes[members], np.arange(begin, end, dtype=np.int32))
            self.used = used

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the number of ids of each text."""
        if self.known.size > KEPT_PIECES:
            self.forget()
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        text_starts = starts_of(sizes)
        starts = piece_starts(codes, self.classes[codes], text_starts)
        if not len(starts):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
        lengths = np.diff(starts, append=len(codes))
        place = np.arange(len(codes)) - np.repeat(starts, lengths)
        values = self.code_values[codes] * powers64(int(lengths.max()), 0x2545F4914F6CDD1D)[place]
        hashes = mix64(np.add.reduceat(values, starts) + lengths.astype(np.uint64)) | np.uint64(1)
        found = self.known.get(hashes)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            first = missing[first]
            self._learn(new, [joined[a:b].encode() for a, b in zip(starts[first], starts[first] + lengths[first])])
            found[missing] = self.known.get(hashes[missing])
        counts = self.piece_lengths[found]
        ids = gather_runs(self.piece_ids, self.piece_offsets[found], counts)
        before = np.concatenate([[0], np.cumsum(counts)])
        cuts = before[np.searchsorted(starts, np.append(text_starts, len(codes)))]
        return ids, np.diff(cuts)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the ids, end to end."""
        return gather_runs(self.token_bytes, self.token_offsets[ids], self.token_lengths[ids])


@lru_cache(maxsize=1)
def codec_of(rank_file: bytes) -> Codec:
    """The worker's codec for the content of a rank file."""
    return Codec(rank_file)


def read_rank_file(path: str) -> bytes:
    """The content of a rank file (about a megabyte), read once where the job starts."""
    with open(path, "rb") as f:
        return f.read()


def _texts_only(df: DataFrame, key: str, column: str) -> DataFrame:
    """The two columns in use, under names that nothing else in the table can clash with."""
    return df.select(df[key].alias("key"), df[column].alias("value"))


def encode(df: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text: returns ``key``, ``n_tokens long``, ``ids binary``.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text has no ids. Other
    columns are left behind, repeated rows stay repeated, and an empty table gives an empty one.
    The work is one pass without a shuffle; a task holds a few megabytes of text at a time.
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_rank_file(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(ranks.value)
        for part, texts in text_chunks(batches, "value"):
            ids, counts = codec.encode(texts)
            ends = np.concatenate([[0], np.cumsum(counts)]) * 4
            raw = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts), pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary())],
                names=["key", "n_tokens", "ids"])

    source = _texts_only(df, key, text)
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, n_tokens long, ids binary").withColumnRenamed("key", key)


def decode(df: DataFrame, rank_file: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Turn ids (binary, as :func:`encode` makes them) back into bytes: returns ``key``, ``decoded binary``.

    Null or empty ids give empty bytes. The bytes need not be whole UTF-8 characters when the ids
    are only a part of a text.
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_rank_file(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(ranks.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                texts = [codec.decode(np.frombuffer(x or b"", dtype="<u4").astype(np.int64)).tobytes()
                         for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.binary())], names=["key", "decoded"])

    source = _texts_only(df, key, ids)
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, decoded binary").withColumnRenamed("key", key)


def document_round_trip_query(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again and give digests of both.

    The rank file is ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode(read_table(spark, folder, "documents"), ranks)
    kept = encoded.select(F.struct("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256")).alias("row"), "ids")
    return decode(kept, ranks, key="row").select("row.*", F.sha2("decoded", 256).alias("decoded_sha256"))
