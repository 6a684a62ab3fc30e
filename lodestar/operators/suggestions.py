"""Accounts to follow: those that most of the accounts which somebody follows also follow.

Readers and suggested accounts are each cut into blocks, and every pair of blocks is a tile. A tile gets the follows of its readers
and all edges that lead to its accounts, counts the accounts in between there, and passes on only the best few for each reader. So
no row for a pair of reader and account is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.ordering import top_k_per_group
from lodestar.session import ensure_checkpoint_dir

#: Edges that a tile holds, and pairs that it counts at a time.
EDGES_PER_TILE = 8_000_000
PAIRS_AT_ONCE = 4_000_000


def _lists(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, where the list of each begins (and the last ends), and the items of all lists."""
    ids, lists = (pa.chunked_array([b.column(c) for b in batches]).combine_chunks() for c in ("id", "follows"))
    return np.asarray(ids), np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))]), np.asarray(lists.flatten())


class _Tile:
    """The edges that lead to the accounts of one block, by the account where they start."""

    def __init__(self, batches: list[pa.RecordBatch]):
        self.starts, self.bounds, follows = _lists(batches)
        self.accounts, self.codes = np.unique(follows, return_inverse=True)

    def best(self, readers: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """The ``k`` accounts of the block that most of a reader's accounts follow, without the reader and what they follow."""
        ids, bounds, follows = _lists([readers])
        place = np.minimum(np.searchsorted(self.starts, follows), len(self.starts) - 1)
        sizes = np.where(self.starts[place] == follows, self.bounds[place + 1] - self.bounds[place], 0)
        before = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        begin = 0
        while begin < len(ids):
            end = max(begin + 1, int(np.searchsorted(before, before[begin] + PAIRS_AT_ONCE, side="right")) - 1)
            here = slice(bounds[begin], bounds[end])
            reader, size = np.repeat(np.arange(end - begin), np.diff(bounds[begin : end + 1])), sizes[here]
            edges = np.repeat(self.bounds[place[here]] - np.cumsum(size) + size, size) + np.arange(size.sum())
            pairs = np.sort(np.repeat(reader, size) * len(self.accounts) + self.codes[edges])
            first = np.flatnonzero(np.diff(pairs, prepend=-1))
            common, pairs = np.diff(np.append(first, len(pairs))), pairs[first]
            known = self._pairs(np.append(reader, np.arange(end - begin)), np.append(follows[here], ids[begin:end]))
            new = ~_marked(pairs, known)
            common, pairs = common[new], pairs[new]
            if len(pairs):
                reader = pairs // len(self.accounts)
                # Pairs are sorted by reader and account, which a stable sort keeps among equal counts.
                order = np.argsort(reader * (common.max() + 1) - common, kind="stable")
                order = order[np.arange(len(order)) - np.searchsorted(reader, reader) < k]
                yield pa.RecordBatch.from_arrays([pa.array(ids[begin + reader[order]]), pa.array(self.accounts[pairs[order] % len(self.accounts)]),
                                                  pa.array(common[order])], names=["u", "v", "common"])
            begin = end

    def _pairs(self, reader: np.ndarray, account: np.ndarray) -> np.ndarray:
        """Numbers of those pairs whose account is in the block."""
        code = np.minimum(np.searchsorted(self.accounts, account), len(self.accounts) - 1)
        return (reader * len(self.accounts) + code)[self.accounts[code] == account]


def _marked(numbers: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which of the sorted ``numbers`` are among ``some``."""
    marks = np.zeros(len(numbers) + 1, dtype=bool)
    place = np.searchsorted(numbers, some)
    marks[place[np.append(numbers, -1)[place] == some]] = True
    return marks[:-1]


def most_shared_follows(edges: DataFrame, members: DataFrame, k: int, edges_per_tile: int = EDGES_PER_TILE) -> DataFrame:
    """``(u, v, common, position)``: the ``k`` accounts v that most of those u follows also follow, ties to the smaller v.

    ``edges`` are simple and directed. Both u and v are in the column ``member_id`` of ``members``, and u does not follow v.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select(F.col("src").cast("long"), F.col("dst").cast("long")).checkpoint(eager=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = edges.count() // edges_per_tile + 1
    rows = -(-parts // columns)
    block = lambda account, blocks: F.pmod(F.xxhash64(account), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    member = lambda end: edges.join(members.select(F.col("member_id").alias(end)), end, "left_semi")
    follows = F.collect_list("dst").alias("follows")
    targets = member("dst").groupBy("src", block("dst", columns).alias("column")).agg(follows).select(
        each(rows).alias("row"), "column", F.lit(False).alias("reads"), F.col("src").alias("id"), "follows")
    readers = member("src").groupBy("src").agg(follows).select(
        block("src", rows).alias("row"), each(columns).alias("column"), F.lit(True).alias("reads"), F.col("src").alias("id"), "follows")

    def suggest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, tile = None, [], None
        for batch in batches:
            row, column, reads = (np.asarray(batch.column(c).to_numpy(zero_copy_only=False)) for c in range(3))
            new = np.flatnonzero((np.diff(row) != 0) | (np.diff(column) != 0) | (reads[1:] != reads[:-1])) + 1
            bounds = [0, *new.tolist(), batch.num_rows] if batch.num_rows else []
            for begin, end in zip(bounds, bounds[1:]):
                if place != (row[begin], column[begin]):
                    place, held, tile = (row[begin], column[begin]), [], None
                if not reads[begin]:
                    held.append(batch.slice(begin, end - begin))
                elif held or tile:
                    tile, held = tile or _Tile(held), []
                    yield from tile.best(batch.slice(begin, end - begin), k)

    # The edges of a tile come before its readers.
    found = targets.unionByName(readers).repartition(parts, "row", "column").sortWithinPartitions("row", "column", "reads", "id") \
        .mapInArrow(suggest, "u long, v long, common long")
    return top_k_per_group(found, ["u"], [F.desc("common"), F.asc("v")], k, "position")
