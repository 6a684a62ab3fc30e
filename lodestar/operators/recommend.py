"""Item-based collaborative filtering.

Similarity between two items is ``1 / (1 + d)`` with ``d`` the Euclidean distance of
their full rating vectors (missing ratings are 0), so ``d^2 = |a|^2 + |b|^2 - 2 a.b``:
norms come from one aggregate per item and dot products from pairs of items
rated by the same user.

Items are numbered and cut into blocks, and every pair of blocks is a tile. A rating goes to the tiles of
the blocks that its user rated, instead of meeting each other rating of the user in a row of its own. A tile
adds up its products in one array, so only sums of whole tiles are shuffled. Users are dealt into slices, so a
tile that very many users reach is still shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.ordering import maybe_broadcast, top_k_per_group, with_position
from lodestar.session import ensure_checkpoint_dir

ITEMS_PER_BLOCK = 1024
USERS_PER_SLICE = 1_000_000
#: Products that are added up at a time, and sums in a row between tasks.
PRODUCTS_AT_ONCE = 500_000
SUMS_PER_ROW = 1024
#: Similarities that a task holds while it scores candidates, and steps of a score that still count as different.
CELLS_PER_BLOCK = 16_000_000
SCORE_STEPS = 1e9


def dated_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user, item) with its time: the latest ``rated_at``, ties to the higher rating; nulls ignored."""
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "rating")).alias("last"))
            .select("user_id", "item_id", F.col("last.rating").cast("bigint").alias("rating"), "last.rated_at"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The rating of :func:`dated_ratings` without its time."""
    return dated_ratings(ratings).drop("rated_at")


class _Tile:
    """Sums of products for all pairs of two blocks of items, or only for those asked for, and which pairs had any."""

    def __init__(self, block: int, only_asked: bool = False):
        self.sums, self.met = np.zeros(block * block, dtype=np.int64), np.zeros(block * block, dtype=bool)
        self.asked = np.zeros(block * block, dtype=bool) if only_asked else None

    def add(self, cells: np.ndarray, products: np.ndarray) -> None:
        if self.asked is not None:
            keep = self.asked[cells]
            cells, products = cells[keep], products[keep]
        np.add.at(self.sums, cells, products)
        self.met[cells] = True

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The pairs met and their sums; the tile is empty afterwards."""
        cells = np.flatnonzero(self.met)
        sums = self.sums[cells]
        self.sums[cells], self.met[cells] = 0, False
        if self.asked is not None:
            self.asked[:] = False
        return cells, sums


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Bounds of the runs of rows that agree in all columns."""
    new = np.zeros(len(columns[0]) - 1, dtype=bool)
    for column in columns:
        new |= column[1:] != column[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(columns[0])]])


def _add_products(tile: _Tile, block: int, user: np.ndarray, code: np.ndarray, rating: np.ndarray, wanted: np.ndarray) -> None:
    """Add the products of each user's ratings in one tile; rows are sorted by user and item number."""
    bounds = _runs(user)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    partner = np.arange(1, len(user) + 1)  # each item meets the later ones of its user
    if code.min() // block != code.max() // block:  # or, between two blocks, those of the second block
        second = code // block == code.max() // block
        firsts = np.add.reduceat((~second).astype(np.int64), bounds[:-1])
        partner = np.where(second, ends, np.repeat(bounds[:-1] + firsts, np.diff(bounds)))
    before = np.concatenate([[0], np.cumsum(ends - partner)])
    begin = 0
    while begin < len(user):
        end = max(begin + 1, int(np.searchsorted(before, before[begin] + PRODUCTS_AT_ONCE, side="right")) - 1)
        a = np.repeat(np.arange(begin, end), ends[begin:end] - partner[begin:end])
        b = partner[a] + np.arange(len(a)) - (before[a] - before[begin])
        keep = wanted[a] | wanted[b]
        a, b = a[keep], b[keep]
        if len(a):
            tile.add(code[a] % block * block + code[b] % block, rating[a] * rating[b])
        begin = end


def _item_products(coded: DataFrame, block: int, pairs: DataFrame | None = None) -> DataFrame:
    """``code_a, code_b, dot`` for items with a common user, of which one at least is ``wanted``; if given, only for ``pairs``."""
    blocks = coded.groupBy("user_id").agg(F.collect_set("block").alias("blocks"), F.bool_or("wanted").alias("any"))
    slices = coded.agg(F.approx_count_distinct("user_id")).first()[0] // USERS_PER_SLICE + 1
    tiled = coded.join(blocks.where("any"), "user_id").select(
        "user_id", "code", "rating", "wanted", "block", F.explode("blocks").alias("other")).select(
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "user_id", "code", "rating", "wanted")
    users = F.pmod(F.xxhash64("user_id"), F.lit(slices))
    if pairs is not None:
        # A pair goes to its tile in every slice, ahead of the ratings. Its row has no ``wanted``, its cell as code and its slice as rating.
        cell = F.col("code_a") % block * block + F.col("code_b") % block
        tiled = tiled.unionByName(pairs.select(
            F.floor(F.col("code_a") / block).cast("int").alias("i"), F.floor(F.col("code_b") / block).cast("int").alias("j"),
            cell.alias("user_id"), cell.alias("code"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint"))).alias("rating"),
            F.lit(None).cast("boolean").alias("wanted")))
        users = F.when(F.col("wanted").isNull(), F.col("rating")).otherwise(users)
    only_asked = pairs is not None
    kind = "i int, j int, cells binary, sums binary"

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, place, rest = _Tile(block, only_asked), None, None

        def finished() -> Iterator[pa.RecordBatch]:
            cells, sums = tile.take()
            cuts = range(0, len(cells), SUMS_PER_ROW)
            if len(cells):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place[0]] * len(cuts), pa.int32()), pa.array([place[1]] * len(cuts), pa.int32()),
                     pa.array([cells[c : c + SUMS_PER_ROW].astype(np.int32).tobytes() for c in cuts], pa.binary()),
                     pa.array([sums[c : c + SUMS_PER_ROW].tobytes() for c in cuts], pa.binary())], names=["i", "j", "cells", "sums"])

        def whole_users() -> Iterator[list[np.ndarray]]:
            nonlocal rest
            for batch in batches:
                if batch.num_rows:
                    wanted = batch.column(5)
                    columns = [c.to_numpy(zero_copy_only=False) for c in (wanted.is_null(), *batch.columns[:5], wanted.fill_null(False))]
                    rest = columns if rest is None else [np.concatenate(x) for x in zip(rest, columns)]
                    cut = _runs(*rest[:4])[-2]
                    if cut:
                        yield [c[:cut] for c in rest]
                        rest = [c[cut:] for c in rest]
            if rest is not None:
                yield rest

        for rows in whole_users():
            bounds = _runs(*rows[:3])
            for begin, end in zip(bounds, bounds[1:]):
                here = int(rows[1][begin]), int(rows[2][begin])
                if here != place:
                    yield from finished()
                    place = here
                if rows[0][begin]:
                    tile.asked[rows[4][begin:end]] = True
                else:
                    _add_products(tile, block, *(c[begin:end] for c in rows[3:]))
        yield from finished()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, place = _Tile(block), None

        def finished() -> Iterator[pa.RecordBatch]:
            cells, sums = tile.take()
            for c in range(0, len(cells), 100_000):
                part = cells[c : c + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place[0] * block + part // block), pa.array(place[1] * block + part % block), pa.array(sums[c : c + 100_000])],
                    names=["code_a", "code_b", "dot"])

        for batch in batches:
            for i, j, cells, sums in zip(*(batch.column(c) for c in range(4))):
                here = i.as_py(), j.as_py()
                if here != place:
                    yield from finished()
                    place = here
                cells = np.frombuffer(cells.as_buffer(), dtype=np.int32)
                tile.sums[cells] += np.frombuffer(sums.as_buffer(), dtype=np.int64)
                tile.met[cells] = True
        yield from finished()

    parts = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = tiled.repartition(parts, "i", "j", users).sortWithinPartitions("i", "j", F.col("wanted").isNotNull(), "user_id", "code")
    if slices == 1:  # the sums of a tile are whole already
        return dealt.mapInArrow(lambda batches: add(multiply(batches)), "code_a long, code_b long, dot long")
    partial = dealt.mapInArrow(multiply, kind)
    return partial.repartition(parts, "i", "j").sortWithinPartitions("i", "j").mapInArrow(add, "code_a long, code_b long, dot long")


def item_similarity(ratings: DataFrame, chunk: int = ITEMS_PER_BLOCK, wanted: DataFrame | None = None,
                    pairs: DataFrame | None = None) -> DataFrame:
    """``(item_a, item_b, similarity)`` for every pair item_a < item_b with a common user.

    ``ratings`` holds one whole number for a user and item. Given a table ``wanted`` of distinct ``item_id``,
    only pairs with one of these items are returned, and given ``pairs`` of ``item_a < item_b``, which may repeat, only these.
    Blocks hold ``chunk`` items.
    """
    norms = ratings.groupBy("item_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("norm2"))
    norms = norms.withColumn("wanted", F.lit(True)) if wanted is None else norms.join(
        wanted.select("item_id", F.lit(True).alias("wanted")), "item_id", "left").fillna(False, ["wanted"])
    items = with_position(norms, [F.col("item_id")], name="code", start=0)
    n_items = items.count()
    coded = ratings.join(maybe_broadcast(items.drop("norm2"), n_items), "item_id").select(
        "user_id", "code", F.col("rating").cast("bigint"), "wanted", F.floor(F.col("code") / chunk).cast("int").alias("block"))
    a, b = (maybe_broadcast(items.select(F.col("code").alias(f"code_{x}"), F.col("item_id").alias(f"item_{x}"),
                                         F.col("norm2").alias(f"norm_{x}")), n_items) for x in "ab")
    d2 = F.greatest(F.col("norm_a") + F.col("norm_b") - 2 * F.col("dot"), F.lit(0))
    asked = None if pairs is None else pairs.join(a, "item_a").join(b, "item_b").select("code_a", "code_b")
    return _item_products(coded, chunk, asked).join(a, "code_a").join(b, "code_b").select(
        "item_a", "item_b", (F.lit(1.0) / (F.lit(1.0) + F.sqrt(d2.cast("double")))).alias("similarity"))


def _by_candidate(similarity: DataFrame, width: int, slices: int, kind: str) -> DataFrame:
    """Similarities of numbered items as rows of ``block, slice, user_id, items, numbers, candidates``, one copy for each slice of users.

    A block holds ``width`` candidates, which are given by their place in it.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _larger(batches, SUMS_PER_ROW * 1024):
            a, b, near = (np.asarray(c) for c in batch.columns)
            for item, candidate in ((a, b), (b, a)):
                order = np.argsort(candidate // width, kind="stable")
                block = candidate[order] // width
                bounds = _runs(block)
                cuts = np.concatenate([np.arange(begin, end, SUMS_PER_ROW) for begin, end in zip(bounds, bounds[1:])])
                lists = [pa.ListArray.from_arrays(pa.array(np.append(cuts, len(block)), pa.int32()), pa.array(values)) for values in
                         (item[order].astype(np.int32), near[order], (candidate[order] % width).astype(np.int32))]
                for part in range(slices):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block[cuts], pa.int32()), pa.array(np.full(len(cuts), part), pa.int32()), pa.nulls(len(cuts), pa.int64()), *lists],
                        names=["block", "slice", "user_id", "items", "numbers", "candidates"])

    return similarity.mapInArrow(pack, kind)


def _larger(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows``, except for the last."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.concat_batches(held)


def _best_in_block(near: np.ndarray, codes: np.ndarray, ratings: np.ndarray, first: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """A user's ``k`` best unrated candidates of one block and their scores; ``near`` has a row per item, a column per candidate."""
    sums = np.zeros((2, near.shape[1]))
    for c in range(0, len(codes), SUMS_PER_ROW):
        some = ratings[c : c + SUMS_PER_ROW]
        sums += np.stack([some, np.ones(len(some))]) @ near[codes[c : c + SUMS_PER_ROW]]
    sums[1, codes[(codes >= first) & (codes < first + near.shape[1])] - first] = 0  # rated already
    found = np.flatnonzero(sums[1])
    score = sums[0, found] / sums[1, found]
    if len(found) > k:
        order = np.rint(score * SCORE_STEPS)
        least = np.partition(order, len(found) - k)[len(found) - k]
        top = np.flatnonzero(order >= least)
        top = top[np.argsort(-order[top], kind="stable")[:k]]
        found, score = found[top], score[top]
    return found + first, score


def recommend(ratings: DataFrame, similarity: DataFrame, k: int = 10, cells: int = CELLS_PER_BLOCK) -> DataFrame:
    """Top ``k`` unrated items per user by ``sum(sim * rating) / sum(sim)`` over the user's rated neighbours.

    Candidates are cut into blocks, so that a block's similarities to all items fill at most ``cells`` numbers. Each user's
    ratings meet one block after another, and only the ``k`` best of every block are shuffled, not a score for every pair of
    user and item.
    """
    spark = ratings.sparkSession
    items = with_position(ratings.select("item_id").distinct(), [F.col("item_id")], name="code", start=0)
    n_items = items.count()
    width = max(1, min(n_items, cells // max(1, n_items)))
    slices = ratings.agg(F.approx_count_distinct("user_id")).first()[0] // USERS_PER_SLICE + 1
    a, b = (maybe_broadcast(items.select(F.col("code").alias(f"code_{x}"), F.col("item_id").alias(f"item_{x}")), n_items) for x in "ab")
    kind = "block int, slice int, user_id long, items array<int>, numbers array<double>, candidates array<int>"
    near = _by_candidate(similarity.join(a, "item_a").join(b, "item_b").select("code_a", "code_b", "similarity"), width, slices, kind)
    rated = ratings.join(maybe_broadcast(items, n_items), "item_id").groupBy("user_id").agg(
        F.collect_list(F.struct(F.col("code").cast("int").alias("code"), F.col("rating").cast("double").alias("rating"))).alias("rated"))
    blocks = max(0, n_items - 1) // width + 1
    users = rated.where("user_id is not null").select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64("user_id"), F.lit(slices)).cast("int").alias("slice"),
        "user_id", F.col("rated.code").alias("items"), F.col("rated.rating").alias("numbers"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, place = np.zeros((n_items, width)), None
        for batch in batches:
            block, part = (np.asarray(c) for c in batch.columns[:2])
            is_user = np.asarray(batch.column(2).is_valid())
            bounds, starts = (np.asarray(batch.column(c).offsets) for c in (3, 5))
            items, numbers, candidates = (np.asarray(c.values) for c in batch.columns[3:])
            who, best = [], []
            for row in range(batch.num_rows):
                if place != (block[row], part[row]):
                    place = block[row], part[row]
                    table[:] = 0
                here = slice(bounds[row], bounds[row + 1])
                if is_user[row]:
                    best.append(_best_in_block(table, items[here], numbers[here], int(block[row]) * width, k))
                    who.append(np.full(len(best[-1][0]), row))
                else:
                    table[items[here], candidates[starts[row] : starts[row + 1]]] = numbers[here]
            if who:
                found, scores = (np.concatenate(c) for c in zip(*best))
                yield pa.RecordBatch.from_arrays([batch.column(2).take(pa.array(np.concatenate(who))), pa.array(found), pa.array(scores)],
                                                 names=["user_id", "code", "score"])

    # A task sorts one block for one slice of users. The block's similarities, which have no user, come first.
    scored = near.unionByName(users, allowMissingColumns=True).repartitionById(
        blocks * slices, F.col("block") * slices + F.col("slice")).sortWithinPartitions(
        "block", "slice", F.asc_nulls_first("user_id")).mapInArrow(score, "user_id long, code long, score double")
    # Scores equal up to summation noise are ties, broken by item id. A block gives no more than k for a user,
    # so there is nothing to drop, and nothing to sort, before a user's rows are together.
    top = top_k_per_group(scored.repartition("user_id"), ["user_id"], [F.desc(F.rint(F.col("score") * SCORE_STEPS)), F.asc("code")], k, "rank")
    return top.join(maybe_broadcast(items, n_items), "code").select("user_id", F.col("rank").cast("int"), "item_id", "score")


def predict_last_ratings(dated: DataFrame) -> DataFrame:
    """Predict each user's latest rating (ties to the higher item) from all other ratings.

    Users with a single rating are left out.  ``prediction`` is null when no other item of the
    user is similar to the one held out.
    """
    last = (dated.groupBy("user_id").agg(F.max(F.struct("rated_at", "item_id")).alias("last"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("user_id", F.col("last.item_id").alias("held")))
    ensure_checkpoint_dir(dated.sparkSession)
    marked = dated.join(last, "user_id", "left").select("user_id", "item_id", "rating", "held").checkpoint(eager=True)
    held = marked.where(F.col("item_id") == F.col("held")).select("user_id", "item_id", "rating")
    known = marked.where(F.col("held").isNull() | (F.col("item_id") != F.col("held")))
    wanted = known.where("held is not null").select("user_id", F.least("item_id", "held").alias("item_a"),
                                                    F.greatest("item_id", "held").alias("item_b"), F.col("rating").alias("r"))
    similar = item_similarity(known.select("user_id", "item_id", "rating"), wanted=held.select("item_id").distinct(),
                              pairs=wanted.select("item_a", "item_b"))
    near = wanted.join(similar, ["item_a", "item_b"])
    predicted = near.groupBy("user_id").agg((F.sum(F.col("similarity") * F.col("r")) / F.sum("similarity")).alias("prediction"))
    return held.join(predicted, "user_id", "left").select("user_id", "item_id", F.col("rating").cast("int"), "prediction")
