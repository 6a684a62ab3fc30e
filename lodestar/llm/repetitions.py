"""Find every stretch of a text that repeats itself, such as looping generated text, and cut the repeats.

A run is a longest stretch of words in which each word equals the one a period earlier, for at least two
periods. Periods are handled in octaves. For each octave a text falls into overlapping tiles around boundaries that lie
closer together than the shortest period, so every run crosses one of them. In a tile, Z-functions to both sides of
the boundary tell for all periods at once how far the repetition reaches. Tiles are solved on their own, and
their pieces are brought together by document and period and stitched into whole runs.

Most tiles of ordinary text can't hold a run: no short window of words comes back at a distance of the octave.
They are left out before any tile is made. This loses nothing, as each run repeats such a window beside every
boundary it crosses.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.arrays import powers64, starts_of, text_chunks
from lodestar.llm.words import find_words
from lodestar.session import run_dir

SHORTEST_RUN = 12
_BASE = 0x2545F4914F6CDD1D


def octaves(longest: int) -> Iterator[tuple[int, int, int]]:
    """Shortest period, the end of the octave and the distance of boundaries, for texts of up to ``longest`` words.

    A run repeats at least as many words as boundaries lie apart.
    """
    yield 1, 8, SHORTEST_RUN // 2
    shortest = 8
    while 2 * shortest <= longest:
        yield shortest, 2 * shortest, shortest
        shortest *= 2


def tiles_with_repeats(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Octave (by its shortest period) and boundary of all tiles that may hold a run; boundaries are places in ``hashes``."""
    total = len(hashes)
    ends = np.repeat(np.cumsum(counts), counts)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers64(total, _BASE), dtype=np.uint64)])
    unshift = powers64(total + 1, pow(_BASE, -1, 1 << 64))
    found = []
    for shortest, end, apart in octaves(int(counts.max(initial=0))):
        size = apart // 2
        if total < size + shortest:
            continue
        windows = np.zeros(total + size + end, dtype=np.uint64)
        windows[: total - size + 1] = (sums[size:] - sums[: len(sums) - size]) * unshift[: total - size + 1]
        rows = (total - size) // size + 1
        later = np.lib.stride_tricks.as_strided(windows[shortest:], (rows, end - shortest), (8 * size, 8), writeable=False)
        row, period = np.nonzero(later == windows[: rows * size : size, None])
        begin = row * size
        begin = np.unique(begin[begin + period + shortest + size <= ends[begin]])
        below = begin // apart * apart
        at = np.unique(np.concatenate([below, below + apart]))
        found.append((np.full(len(at), shortest), at))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    octave, at = (np.concatenate(x) for x in zip(*found))
    inside = at < total
    return octave[inside], at[inside]


def z_function(words: list[int]) -> list[int]:
    """For each place, how many words from there on equal those at the beginning."""
    n = len(words)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


@cache
def parts_of(period: int) -> tuple[int, ...]:
    """The period divided by each of its prime factors."""
    found, rest, factor = [], period, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            found.append(period // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return (*found, period // rest) if rest > 1 else tuple(found)


def repeats_at(words: list[int], boundary: int, periods: range, reach: int) -> Iterator[tuple[int, int, int]]:
    """``period, begin, end``: the words from begin to end that come back a period later, the one at the boundary among them.

    They are followed ``reach`` words to either side, and left out if they end before that and are too few for a run. So are
    periods that consist of shorter ones: whatever repeats them has the shorter period, which finds it too.
    """
    ahead = z_function(words[boundary:])
    before = words[:boundary][::-1]
    back = z_function([*before, -1, *words[::-1]])
    for period in periods:
        if boundary + period >= len(words):
            break
        right = min(reach, ahead[period])
        if right and not any(ahead[part] >= period - part for part in parts_of(period)):
            left = min(reach, back[len(before) + 1 + len(words) - boundary - period])
            if right == reach or left == reach or left + right >= max(SHORTEST_RUN, 2 * period) - period:
                yield period, boundary - left, boundary + right


def _cut_into_words(docs: DataFrame) -> DataFrame:
    """Each row with its words, joined by a space; and where a run is possible the words' numbers and the tiles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for part, texts in text_chunks(batches, "value"):
            words = find_words(texts, lower=False)
            hashes, begins = words.hashes(), starts_of(words.counts)
            octave, at = tiles_with_repeats(hashes, words.counts)
            owner = np.searchsorted(np.cumsum(words.counts), at, side="right")
            order = np.argsort(owner, kind="stable")
            tiles = np.bincount(owner, minlength=len(texts))
            tile = pa.StructArray.from_arrays([pa.array(octave[order].astype(np.int32)), pa.array((at - begins[owner])[order])], names=["octave", "at"])
            numbers = [np.unique(hashes[b : b + n], return_inverse=True)[1].astype("<i4").tobytes() if t else None
                       for b, n, t in zip(begins, words.counts, tiles)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(texts))), part.column(0), pa.array(words.joined()), pa.array(numbers, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(tiles)).astype(np.int32)), tile)],
                names=["row", "key", "words", "numbers", "tiles"])
            row += len(texts)

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"row long, key {kind}, words string, numbers binary, tiles array<struct<octave: int, at: long>>")


def _solve(tiles: DataFrame) -> DataFrame:
    """``row, period, begin, end``: the pieces of repetitions that each tile (row, octave, at, first, part) holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reaches = {}
        for batch in batches:
            found = []
            for row, octave, at, first, part in zip(*(c.to_pylist() for c in batch.columns)):
                if octave not in reaches:
                    reaches |= {shortest: (range(shortest, end), apart) for shortest, end, apart in octaves(2 * octave)}
                for period, begin, end in repeats_at(np.frombuffer(part, "<i4").tolist(), at - first, *reaches[octave]):
                    found.append((row, period, first + begin, first + end))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["row", "period", "begin", "end"])

    return tiles.mapInArrow(run, "row long, period long, begin long, end long")


def _stitch(pieces: DataFrame) -> DataFrame:
    """``row, runs``: whole runs from pieces that overlap or touch."""
    in_order = Window.partitionBy("row", "period").orderBy("begin", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum(F.when(F.col("begin") <= F.col("reached"), 0).otherwise(1)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    whole = (pieces.withColumn("reached", reached).withColumn("stretch", stretch).groupBy("row", "period", "stretch")
             .agg(F.min("begin").alias("start"), F.max("end").alias("end"))
             .withColumn("length", F.col("end") - F.col("start") + F.col("period"))
             .where(F.col("length") >= F.greatest(F.lit(SHORTEST_RUN), 2 * F.col("period"))))
    return whole.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def _collapse(docs: DataFrame, kind: str) -> DataFrame:
    """``key, runs, collapsed`` from ``key, runs, words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for runs, text in zip(batch["runs"].to_pylist(), batch["words"].to_pylist()):
                words = text.split(" ")
                change = np.zeros(len(words) + 1, dtype=np.int64)
                for r in runs:
                    change[r["start"] + r["period"]] += 1
                    change[r["start"] + r["length"]] -= 1
                texts.append(" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["runs"], pa.array(texts, pa.string())], names=["key", "runs", "collapsed"])

    return docs.mapInArrow(run, f"key {kind}, {_RUNS}, collapsed string")


_RUNS = "runs array<struct<start: long, period: long, length: long>>"


def find_repetitions(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All runs of at least 12 words in each text, and the text without their repeats.

    Returns for every row of ``df``: ``key``; ``runs``, each with the number of its first word (from 0), its smallest period
    and its length in words, by start, then period; and ``collapsed``, the words joined by one space, without those
    that some run holds after its first period. Words are runs without ASCII white space and differ by case. A text without
    words (a null one too) has no runs and an empty ``collapsed``. Repeated rows and null keys are rows like any other.
    """
    docs = df.select(df[key].alias("key"), df[text].alias("value"))
    kind = docs.schema["key"].dataType.simpleString()
    folder = run_dir(df.sparkSession, "repetitions")
    _cut_into_words(docs).write.option("compression", "zstd").parquet(folder)
    cut = df.sparkSession.read.parquet(folder)
    tile = cut.where("numbers is not null").select("row", "numbers", F.explode("tiles").alias("tile")).select("row", "numbers", "tile.*")
    apart = F.when(F.col("octave") == 1, F.lit(SHORTEST_RUN // 2)).otherwise(F.col("octave"))
    end = F.when(F.col("octave") == 1, F.lit(8)).otherwise(2 * F.col("octave"))
    first = F.greatest(F.lit(0), F.col("at") - apart)
    part = F.substring("numbers", (4 * first + 1).cast("int"), (4 * (F.col("at") + end + apart - first)).cast("int"))
    # Dealt out anew, so that a long text full of repeats keeps more than one task busy.
    tiles = tile.select("row", "octave", "at", first.alias("first"), part.alias("part")).repartition("row", "octave", "at")
    runs = _stitch(_solve(tiles))
    possible = cut.where("numbers is not null").select("row", "key", "words").join(runs, "row", "left")
    none = F.array().cast(_RUNS.split(" ", 1)[1])
    collapsed = _collapse(possible.select("key", F.coalesce("runs", none).alias("runs"), "words"), kind)
    return cut.where("numbers is null").select("key", none.alias("runs"), F.col("words").alias("collapsed")).unionByName(
        collapsed).withColumnRenamed("key", key)
