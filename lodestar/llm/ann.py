"""Approximate nearest neighbours by inner product with an adaptive scan of the dimensions.

Vectors lie in lists around centres. A query looks through its nearest lists only, and there it
reads the vectors in blocks of columns. All vectors are rotated first, so that a partial squared
distance estimates the whole one; after each block a hypothesis test against the k-th best so
far abandons the candidates that are very unlikely to come closer.

Largest inner product becomes smallest distance by one added component that brings vectors to the
same norm. Vectors of similar norm form a band with lists of its own, and are scaled by its largest norm, so
that a few long vectors don't blur the distances of the others. Distances only decide what to abandon:
the best are chosen by inner products of the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.vectors import VectorFacts, blocks_for, matrix, search_each_length, usable_vectors
from lodestar.tables import read_table

ROWS_PER_BLOCK = 16_384
PAIRS_AT_ONCE = 16_384
RESULT = "query_id long, rank int, vec_id long, score double"


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """A random rotation, the same for every run."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def with_band(vectors: DataFrame) -> DataFrame:
    """Add ``norm`` and ``band``, the power of two nearest to it."""
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: F.hypot(total, x))
    return vectors.withColumn("norm", F.least(norm, F.lit(float(np.finfo(np.float64).max)))).withColumn(
        "band", F.floor(F.log2("norm") + 0.5).cast("int"))


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Centres of the lists by k-means on a sample; a centre without members stays where it is."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def scan_list(rows: np.ndarray, queries: np.ndarray, limits: np.ndarray, column_block: int, doubt: float) -> np.ndarray:
    """Squared distances of queries to the rows of one list; infinite where a test abandoned the row.

    ``limits`` are the squared distances to beat. After ``d`` of ``D`` columns a row is abandoned if
    its partial distance exceeds ``limit * d / D * (1 + doubt / sqrt(d)) ** 2``.
    """
    width = rows.shape[1]
    first = slice(0, column_block)
    out = ((rows[:, first] ** 2).sum(axis=1) + (queries[:, first] ** 2).sum(axis=1)[:, None]
           - 2 * queries[:, first] @ rows[:, first].T)
    query, row = np.nonzero(out <= (limits * column_block / width * (1 + doubt / column_block**0.5) ** 2)[:, None])
    partial = out[query, row]
    for begin in range(column_block, width, column_block):
        columns = slice(begin, begin + column_block)
        partial += ((queries[query, columns] - rows[row, columns]) ** 2).sum(axis=1)
        seen = min(begin + column_block, width)
        live = partial <= limits[query] * seen / width * (1 + (seen < width) * doubt / seen**0.5) ** 2
        query, row, partial = query[live], row[live], partial[live]
    out[:] = np.inf
    out[query, row] = partial
    return out


def inner_products(queries: np.ndarray, rows: np.ndarray, query: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Inner products of the pairs ``queries[query[i]]``, ``rows[row[i]]``."""
    parts = [slice(i, i + PAIRS_AT_ONCE) for i in range(0, len(query), PAIRS_AT_ONCE)]
    return np.concatenate([np.zeros(0), *[(queries[query[part]] * rows[row[part]]).sum(axis=1) for part in parts]])


def nearest(df: DataFrame, is_query: Callable[[Column], Column], k: int, key: str = "vec_id", vector: str = "embedding",
            probe: float = 0.75, fit_rows: int = 20_000, column_block: int = 16, doubt: float = 2.1) -> DataFrame:
    """The ``k`` nearest rows found for every query row, by inner product in double precision.

    Queries are the rows for whose key ``is_query`` holds; a query never
    finds its own key, and equal scores go to the smaller key. ``probe`` is the share of lists that a
    query looks through: clustered vectors need a few hundredths, vectors without clusters more than
    half for a recall of 0.9. The centres are fitted on at most ``fit_rows`` rows; every row is
    indexed. Vectors that are null, empty, zero, or hold a null or non-finite component take no part.
    Each length of vectors is searched among its own kind. Returns ``query_id, rank, vec_id, score``.
    """
    vectors = usable_vectors(df, key, vector).where(F.exists("vector", lambda x: x != 0))
    return search_each_length(
        vectors, lambda part, facts: _nearest_of_length(part, facts, is_query, k, probe, fit_rows, column_block, doubt), RESULT)


def _nearest_of_length(vectors: DataFrame, facts: VectorFacts, is_query: Callable[[Column], Column], k: int, probe: float,
                       fit_rows: int, column_block: int, doubt: float) -> DataFrame:
    """``nearest`` among usable vectors of one length."""
    spark = vectors.sparkSession
    dimensions = facts.dimensions
    vectors = with_band(vectors)
    # One row for each power of two among the norms.
    found_bands = vectors.groupBy("band").agg(F.count("*").alias("n"), F.max("norm").alias("radius")).orderBy("band").collect()
    bands, radii = np.array([b["band"] for b in found_bands]), np.array([b["radius"] for b in found_bands])
    turn = rotation(dimensions + 1)

    def turned(values: np.ndarray, norms: np.ndarray, as_query: bool) -> np.ndarray:
        """Queries divided by their own norm, rows by the largest of their band: all have norm 1 in the end."""
        values = values / norms[:, None]
        rest = np.zeros(len(values)) if as_query else np.sqrt(np.maximum(0, 1 - (values**2).sum(axis=1)))
        return np.column_stack([values, rest]) @ turn

    sample = vectors.orderBy(F.xxhash64("key"), "key").limit(fit_rows).select("vector", "band").toArrow()
    sample_band = np.searchsorted(bands, sample["band"].to_numpy())
    sample = turned(matrix(sample["vector"], dimensions), radii[sample_band], False)
    fitted = []
    for i, band in enumerate(found_bands):
        members = sample[sample_band == i]
        # A band too small to be in the sample is a single list.
        fitted.append(fit_centres(members, max(1, min(round(band["n"]**0.5), len(members) // 8))) if len(members) else np.zeros((1, dimensions + 1)))
    centres = np.concatenate(fitted)
    half_squares = (centres**2).sum(axis=1) / 2
    band_ends = np.cumsum([len(c) for c in fitted])
    band_lists = [slice(end - len(c), end) for end, c in zip(band_ends, fitted)]
    list_radii = np.repeat(radii, [len(c) for c in fitted])

    def into_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            band = np.searchsorted(bands, batch.column(2).to_numpy())
            values = turned(matrix(pa.chunked_array([batch.column(1)]), dimensions), radii[band], False)
            home = np.zeros(len(values), dtype=np.int32)
            for i in np.unique(band):
                own = band_lists[i]
                home[band == i] = own.start + (values[band == i] @ centres[own].T - half_squares[own]).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(home)], names=["key", "vector", "list"])

    listed = vectors.select("key", "vector", "band").mapInArrow(into_lists, "key long, vector array<double>, list int")
    sizes = np.zeros(len(centres), dtype=np.int64)
    for row in listed.groupBy("list").count().collect():  # one row for each centre
        sizes[row["list"]] = row["count"]
    # Lists follow one another along blocks of equal size; a list longer than a block spans several.
    block_count = blocks_for(facts.rows, int(spark.conf.get("spark.sql.shuffle.partitions")), ROWS_PER_BLOCK)
    per_block = -(-facts.rows // block_count)
    ends = np.cumsum(sizes)
    places = F.array(*[F.lit(int(x)) for x in ends - sizes])
    lengths = F.array(*[F.lit(int(max(1, x))) for x in sizes])
    rows = listed.withColumn("block", F.floor((F.get(places, F.col("list")) + F.pmod(
        F.xxhash64("key"), F.get(lengths, F.col("list")))) / per_block).cast("int"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = (ends - sizes) // per_block, np.maximum(ends - 1, ends - sizes) // per_block
        for batch in batches:
            for begin in range(0, batch.num_rows, 1_000):
                part = batch.slice(begin, 1_000)
                values = turned(matrix(pa.chunked_array([part.column(1)]), dimensions), part.column(2).to_numpy(), True)
                wanted = np.zeros((len(values), len(centres)), dtype=bool)
                for own in band_lists:
                    order = np.argsort(half_squares[own] - values @ centres[own].T, axis=1, kind="stable")
                    np.put_along_axis(wanted[:, own], order[:, :max(1, round(probe * order.shape[1]))], True, axis=1)
                packed = np.packbits(wanted, axis=1)
                wanted &= sizes > 0
                touched = np.zeros((len(values), block_count + 1), dtype=np.int64)
                query, at = np.nonzero(wanted)
                np.add.at(touched, (query, first[at]), 1)
                np.add.at(touched, (query, last[at] + 1), -1)
                query, block = np.nonzero(touched.cumsum(axis=1)[:, :block_count])
                taken = part.take(pa.array(query))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array([packed[i].tobytes() for i in query], pa.binary()), pa.array(block.astype(np.int32))],
                    names=["key", "vector", "norm", "lists", "block"])

    queries = vectors.where(is_query(F.col("key"))).select(F.col("key").alias("key"), F.col("vector").alias("vector"), F.col("norm").alias("norm"))
    asked = queries.mapInArrow(ask, "key long, vector array<double>, norm double, lists binary, block int")
    # More than rounding to single precision can change a squared distance between vectors of norm 1.
    slack = (dimensions + 64) * 2.0**-21

    def search(row_part: pa.Table, query_part: pa.Table) -> pa.Table:
        out = []
        if row_part.num_rows and query_part.num_rows:
            row_part = row_part.sort_by([("list", "ascending"), ("key", "ascending")])
            ids, homes, original = row_part["key"].to_numpy(), row_part["list"].to_numpy(), matrix(row_part["vector"], dimensions)
            values = turned(original, list_radii[homes], False).astype(np.float32)
            present, starts = np.unique(homes, return_index=True)
            stops = np.append(starts[1:], len(homes))
            for begin in range(0, query_part.num_rows, 256):
                part = query_part.slice(begin, 256)
                asked_ids, asked_values = part["key"].to_numpy(), matrix(part["vector"], dimensions)
                wanted = np.unpackbits(np.frombuffer(b"".join(part["lists"].to_pylist()), np.uint8).reshape(len(asked_ids), -1), axis=1)
                norms = part["norm"].to_numpy()
                turned_queries = turned(asked_values, norms, True).astype(np.float32)
                # The results so far, ordered by query: its place in this part, the row, and the score.
                query, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
                worst = np.full(len(asked_ids), -np.inf)
                for home, start, stop in zip(present, starts, stops):
                    who = np.flatnonzero(wanted[:, home])
                    if not len(who):
                        continue
                    with np.errstate(over="ignore"):
                        limit = (2 - 2 * (worst[who] / norms[who] / list_radii[home]) + slack).astype(np.float32)
                    found = scan_list(values[start:stop], turned_queries[who], limit, column_block, doubt)
                    found[ids[start:stop] == asked_ids[who, None]] = np.inf
                    near = np.isfinite(found)
                    if stop - start > k:
                        near &= found <= np.partition(found, k - 1, axis=1)[:, k - 1, None] + np.float32(2 * slack)
                    new_query, new_row = np.nonzero(near)
                    new_query, new_row = who[new_query], new_row + start
                    new_score = inner_products(asked_values, original, new_query, new_row)
                    better = new_score >= worst[new_query]
                    if not better.any():
                        continue
                    query, row, score = (np.concatenate([old, new[better]]) for old, new in ((query, new_query), (row, new_row), (score, new_score)))
                    order = np.lexsort((ids[row], -score, query))
                    query, row, score = query[order], row[order], score[order]
                    place = np.arange(len(query)) - np.searchsorted(query, query)
                    worst[query[place == k - 1]] = score[place == k - 1]
                    query, row, score = query[place < k], row[place < k], score[place < k]
                out.append((asked_ids[query], ids[row], score))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})

    found = rows.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours_query(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest other vectors found for every twentieth embedding."""
    return nearest(read_table(spark, folder, "embeddings"), lambda key: key % 20 == 0, k=20)
