"""Draw documents whose n-grams look like those of a target, by importance resampling.

N-grams fall into a fixed number of buckets. A document's weight is the sum of its n-grams' gains, the
logarithms of how much likelier their buckets are in the target than in the corpus. Random (Gumbel) noise that
depends on the key alone turns the highest sums into a sample drawn in proportion to the weights.

Inside a task, the n-grams of a batch of texts are interned in an open-addressed table of numpy arrays, so the
checksum that names the bucket is computed once for each distinct n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.arrays import text_chunks
from lodestar.llm.words import find_words
from lodestar.operators.ordering import with_position
from lodestar.session import run_dir
from lodestar.tables import read_table

BUCKETS = 10_000
LONGEST = 3
#: Text of one table, small enough for the table to stay in a processor's cache.
BATCH_BYTES = 250_000
#: Everything but digits, letters and the bytes of characters beyond ASCII ends a word.
SEPARATORS = np.isin(np.arange(256), [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


@cache
def _checksum_tables() -> np.ndarray:
    """CRC-32 of a byte that ``k`` zero bytes follow, for k from 0 to 7."""
    tables = np.zeros((8, 256), dtype=np.uint32)
    tables[0] = np.arange(256)
    for _ in range(8):
        tables[0] = np.where(tables[0] & 1, (tables[0] >> 1) ^ np.uint32(0xEDB88320), tables[0] >> 1)
    for k in range(1, 8):
        tables[k] = (tables[k - 1] >> 8) ^ tables[0][tables[k - 1] & 255]
    return tables


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class Slices:
    """Byte strings that lie in one array, read eight bytes at a time."""

    def __init__(self, raw: np.ndarray):
        self.raw = np.concatenate([raw, np.zeros(8, dtype=np.uint8)])
        self.eights = np.ndarray(len(raw) + 1, dtype="<u8", buffer=self.raw, strides=(1,))

    def eight(self, starts: np.ndarray) -> np.ndarray:
        return self.eights[starts].astype(np.uint64)

    def xxhash64(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The 64-bit xxHash (seed 0) of each string."""
        out = np.empty(len(starts), dtype=np.uint64)
        at, left = starts.copy(), lengths.copy()
        out[:] = _P5
        lanes = np.flatnonzero(lengths >= 32)
        if len(lanes):
            seeds = np.array([_P1, _P2, 0, 0], dtype=np.uint64) + np.array([_P2, 0, 0, ~_P1 + np.uint64(1)], dtype=np.uint64)
            state = [np.full(len(lanes), x, dtype=np.uint64) for x in seeds]
            open_ = np.arange(len(lanes))
            while len(open_):
                rows = lanes[open_]
                for k in range(4):
                    state[k][open_] = _turn(state[k][open_] + self.eight(at[rows] + 8 * k) * _P2, 31) * _P1
                at[rows] += 32
                left[rows] -= 32
                open_ = open_[left[rows] >= 32]
            total = _turn(state[0], 1) + _turn(state[1], 7) + _turn(state[2], 12) + _turn(state[3], 18)
            for s in state:
                total = (total ^ (_turn(s * _P2, 31) * _P1)) * _P1 + _P4
            out[lanes] = total
        out += lengths.astype(np.uint64)
        for _ in range(3):
            rows = np.flatnonzero(left >= 8)
            if not len(rows):
                break
            out[rows] = _turn(out[rows] ^ (_turn(self.eight(at[rows]) * _P2, 31) * _P1), 27) * _P1 + _P4
            at[rows] += 8
            left[rows] -= 8
        rows = np.flatnonzero(left >= 4)
        out[rows] = _turn(out[rows] ^ ((self.eight(at[rows]) & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
        at[rows] += 4
        left[rows] -= 4
        for _ in range(3):
            rows = np.flatnonzero(left)
            out[rows] = _turn(out[rows] ^ (self.raw[at[rows]].astype(np.uint64) * _P5), 11) * _P1
            at[rows] += 1
            left[rows] -= 1
        out = (out ^ (out >> np.uint64(33))) * _P2
        out = (out ^ (out >> np.uint64(29))) * _P3
        return out ^ (out >> np.uint64(32))

    def crc32(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The CRC-32 of each string.

        Zero bytes in front don't change a checksum that starts from 0, so the strings are read in eights that end with
        them. What the usual start adds depends on the length alone.
        """
        tables = _checksum_tables()
        out = np.zeros(len(starts), dtype=np.uint32)
        part = lengths % 8
        at, left = starts + part, lengths - part
        open_ = np.flatnonzero(part)
        block = self.eight(starts[open_]) << (np.uint64(8) * (np.uint64(8) - part[open_].astype(np.uint64)))
        while True:
            block ^= out[open_]
            total = np.zeros(len(open_), dtype=np.uint32)
            for k in range(8):
                total ^= tables[7 - k][(block >> np.uint64(8 * k)).astype(np.uint8)]
            out[open_] = total
            open_ = np.flatnonzero(left)
            if not len(open_):
                break
            block = self.eight(at[open_])
            at[open_] += 8
            left[open_] -= 8
        start, added = 0xFFFFFFFF, []
        table = tables[0].tolist()
        for _ in range(int(lengths.max(initial=0)) + 1):
            added.append(start)
            start = (start >> 8) ^ table[start & 255]
        return out ^ np.array(added, dtype=np.uint32)[lengths] ^ np.uint32(0xFFFFFFFF)

    def same(self, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether the strings at ``a`` and ``b`` hold the same bytes."""
        out = np.ones(len(a), dtype=bool)
        open_, done = np.arange(len(a)), 0
        while len(open_):
            left = lengths[open_] - done
            differ = self.eight(a[open_] + done) ^ self.eight(b[open_] + done)
            differ <<= np.uint64(8) * (np.uint64(8) - np.minimum(left, 8).astype(np.uint64))
            out[open_] = differ == 0
            open_ = open_[(differ == 0) & (left > 8)]
            done += 8
        return out


class NgramTable:
    """Distinct byte strings of one batch: open addressing by hash, bytes compared before two are called equal."""

    def __init__(self, strings: Slices, starts: np.ndarray, lengths: np.ndarray, buckets: int):
        hashes = strings.xxhash64(starts, lengths)
        bits = max(4, int(2 * len(starts)).bit_length())
        first = np.full(1 << bits, -1, dtype=np.int32)  # the occurrence that opened a slot
        self.slots = (hashes >> np.uint64(64 - bits)).astype(np.int64)
        open_ = np.arange(len(starts), dtype=np.int32)
        while len(open_):
            slot = self.slots[open_]
            free = first[slot] < 0
            first[slot[free]] = open_[free]
            holder = first[slot]
            equal = (hashes[holder] == hashes[open_]) & (lengths[holder] == lengths[open_])
            rows = np.flatnonzero(equal & (holder != open_))
            equal[rows] = strings.same(starts[holder[rows]], starts[open_[rows]], lengths[open_[rows]])
            open_ = open_[~equal]
            self.slots[open_] = (self.slots[open_] + 1) & (len(first) - 1)
        used = np.flatnonzero(first >= 0)
        self.bucket = np.zeros(len(first), dtype=np.int32)
        self.bucket[used] = strings.crc32(starts[first[used]], lengths[first[used]]) % np.uint32(buckets)
        self.count = np.bincount(self.slots, minlength=len(first))


def _interned(texts: list[str], buckets: int) -> tuple[NgramTable, np.ndarray, np.ndarray]:
    """The table of all runs of one to three words, the text of each occurrence, and the words of each text."""
    words = find_words(texts, SEPARATORS)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    ends = words.starts + words.lengths
    starts, lengths, owners = [], [], []
    for n in range(LONGEST):
        whole = np.flatnonzero(owner[n:] == owner[: len(owner) - n]) if n < len(owner) else np.zeros(0, dtype=np.int64)
        starts.append(words.starts[whole])
        lengths.append(ends[whole + n] - words.starts[whole])
        owners.append(owner[whole])
    return NgramTable(Slices(words.raw), np.concatenate(starts), np.concatenate(lengths), buckets), np.concatenate(owners), words.counts


def bucket_counts(df: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket. Each task sends one row for each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for _, texts in text_chunks(batches, "value", BATCH_BYTES):
            table = _interned(texts, buckets)[0]
            total += np.bincount(table.bucket, weights=table.count, minlength=buckets).astype(np.int64)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for row in df.select(df[text].alias("value")).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of each bucket's share in the target over that in the corpus."""
    share = (target + 1.0) * float(corpus.sum() + len(corpus)) / ((corpus + 1.0) * float(target.sum() + len(target)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def resample(df: DataFrame, target: DataFrame, percent: int = 5, fewest_words: int = 20, seed: int = 42, key: str = "doc_id",
             text: str = "text", target_text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``fewest_words`` words, without replacement.

    Returns for every row of ``df``: ``key``, ``n_features`` (its runs of one to three words), ``weight`` (the sum of
    their gains in thousandths), ``score`` (weight and noise) and ``rank``, from 1 in the order of the draw and null if
    it wasn't drawn. Ties go to the smaller key, a null key last. A null text has no words. Repeated rows share
    their noise and take part one by one. The driver only sees the counts of the buckets.
    """
    spark = df.sparkSession
    gain = gains(bucket_counts(df, text, buckets), bucket_counts(target, target_text, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "value", BATCH_BYTES):
            table, owner, words = _interned(texts, buckets)
            worth = gain[table.bucket][table.slots]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(words), pa.array(np.bincount(owner, minlength=len(texts))),
                 pa.array(np.bincount(owner, weights=worth, minlength=len(texts)).astype(np.int64))], names=["key", "words", "n_features", "weight"])

    source = df.select(df[key].alias("key"), df[text].alias("value"))
    weighed = source.mapInArrow(weigh, f"key {source.schema['key'].dataType.simpleString()}, words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    folder = run_dir(spark, "resampling")
    weighed.withColumn("score", F.col("weight") + noise).write.parquet(folder)
    scored = spark.read.parquet(folder)
    enough = F.col("words") >= fewest_words
    drawn = scored.where(enough).count() * percent // 100
    ordered = with_position(scored, [F.desc(enough), F.desc("score"), F.asc_nulls_last("key")], name="rank")
    return ordered.select(F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resampled_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the documents, preferring those that resemble the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
