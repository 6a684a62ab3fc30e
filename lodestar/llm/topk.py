"""Exact top-k search by inner product through distributed histogram selection.

All scores are integers. Each round scores every query against every row, in blocks, and
counts the scores in equal bins of the interval that must hold the query's k-th best. The
summed counts name one bin, which is the next round's interval, until it holds a single value.
A last pass keeps what lies above that value and the ties with the smallest keys. Blocks send
only the bins down to their own k-th best (the k-th best of all cannot lie lower), so the
histograms stay small and no score list ever leaves its task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.vectors import VectorFacts, blocks_for, matrix, search_each_length, usable_vectors
from lodestar.session import ensure_checkpoint_dir
from lodestar.tables import read_table

BIN_BITS = 9
LIMB_BITS = 18
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 4_096
RESULT = "query_id long, rank int, vec_id long, score long"


def integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for whole numbers held as float64, exact wherever the result fits 64 bits.

    Floating-point products are exact only up to 53 bits, so large numbers are cut into limbs whose products are added as integers.
    """
    fine = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53
    if fine:
        return (a @ b.T).astype(np.int64)
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for i, x in enumerate(_limbs(a)):
        for j, y in enumerate(_limbs(b)):
            if LIMB_BITS * (i + j) < 64:
                total += (x @ y.T).astype(np.int64) << (LIMB_BITS * (i + j))
    return total


def _limbs(values: np.ndarray) -> list[np.ndarray]:
    out = []
    while values.any():
        higher = np.floor(values / (1 << LIMB_BITS))
        if (higher == values).all():  # only -1 is left
            return [*out, values]
        out.append(values - higher * (1 << LIMB_BITS))
        values = higher
    return out


def _tiles(rows: pa.Table, queries: pa.Table, dimensions: int):
    """Integer scores of a few hundred queries at a time, and which of them count: none of a query's own row."""
    ids, values = rows["key"].to_numpy(), matrix(rows["vector"], dimensions)
    asked = queries["key"].to_numpy()
    wanted = matrix(queries["vector"], dimensions)
    for begin in range(0, len(asked), 256):
        part = slice(begin, begin + 256)
        yield part, ids, integer_products(wanted[part], values), asked[part, None] != ids


def exact_top_k(df: DataFrame, is_query: Callable[[Column], Column], k: int, key: str = "vec_id", vector: str = "embedding",
                scale: int = 256) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for every query row.

    Components become ``floor(scale * x)``. Queries are the rows for whose key
    ``is_query`` holds; a query never finds its own key. Equal scores go to the smaller
    key. Fewer than ``k`` other rows give fewer results. Vectors that are null, empty, or hold a
    null or non-finite component take no part. Each length of vectors is searched among its own
    kind. Returns ``query_id, rank, vec_id, score``. Components of any size take part as long as the two longest vectors
    can't have a product beyond 62 bits, which a ``long`` score couldn't hold; otherwise an ``OverflowError`` says so.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return search_each_length(
        usable_vectors(df, key, vector), lambda part, facts: _top_k_of_length(part, facts, is_query, k, scale), RESULT)


def _top_k_of_length(vectors: DataFrame, facts: VectorFacts, is_query: Callable[[Column], Column], k: int, scale: int) -> DataFrame:
    """``exact_top_k`` among usable vectors of one length."""
    spark = vectors.sparkSession
    vectors = vectors.select(
        "key", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    queries = vectors.where(is_query(F.col("key"))).select(F.col("key").alias("key"), F.col("vector").alias("vector"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_blocks = blocks_for(facts.rows, tasks, ROWS_PER_BLOCK)
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))

    def dealt(part: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return part.withColumn(own, F.pmod(F.xxhash64("key"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_blocks - 1).cast("bigint"))))

    rows = dealt(vectors, "row_block", row_blocks, "query_block", query_blocks).groupBy("row_block", "query_block")
    # No vector meets itself, so the two longest bound every score.
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x).alias("s")
    longest = [row["s"] ** 0.5 for row in vectors.select("key", square).groupBy("key").agg(F.max("s").alias("s")).orderBy(F.desc("s")).limit(2).collect()]
    if len(longest) < 2:
        return spark.createDataFrame([], RESULT)
    bound = int(longest[0] * longest[1] * 1.000001) + 1
    if bound >= 1 << 62:
        raise OverflowError("inner products of these vectors may exceed 62 bits; use a smaller scale")
    bits = -(-(2 * bound + 1).bit_length() // BIN_BITS) * BIN_BITS
    # low: smallest value of the interval; left: how many results are still to come from it.
    state = queries.select("key", F.lit(-bound).cast("bigint").alias("low"),
                           F.lit(min(k, facts.rows - 1)).cast("bigint").alias("left")).where("left > 0").distinct()
    dimensions = facts.dimensions
    while bits:
        bits -= BIN_BITS
        width = 1 << bits

        def count(row_part: pa.Table, query_part: pa.Table) -> pa.Table:
            out = []
            if row_part.num_rows and query_part.num_rows:
                keys, lows, lefts = (query_part[c].to_numpy() for c in ("key", "low", "left"))
                for part, _, scores, counted in _tiles(row_part, query_part, dimensions):
                    bins = (scores - lows[part, None]) >> bits
                    inside = counted & (bins >= 0) & (bins < 1 << BIN_BITS)
                    query, _ = np.nonzero(inside)
                    counts = np.bincount((query << BIN_BITS) + bins[inside],
                                         minlength=len(scores) << BIN_BITS).reshape(len(scores), -1)
                    above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
                    query, at = np.nonzero((counts > 0) & (above < lefts[part, None]))
                    out.append((keys[part][query], at, counts[query, at]))
            columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, dtype=np.int64)] * 3
            return pa.table({"key": columns[0], "bin": columns[1], "n": columns[2]})

        asked = dealt(queries.distinct().join(state, "key"), "query_block", query_blocks, "row_block", row_blocks)
        counts = rows.cogroup(asked.groupBy("row_block", "query_block")).applyInArrow(count, "key long, bin long, n long")
        downwards = Window.partitionBy("key").orderBy(F.desc("bin"))
        found = (counts.groupBy("key", "bin").agg(F.sum("n").alias("n"))
                 .withColumn("above", F.sum("n").over(downwards) - F.col("n"))
                 .join(state, "key").where("above < left and above + n >= left"))
        state = found.select("key", (F.col("low") + F.col("bin") * width).alias("low"),
                             (F.col("left") - F.col("above")).alias("left")).checkpoint()

    def keep(row_part: pa.Table, query_part: pa.Table) -> pa.Table:
        out = []
        if row_part.num_rows and query_part.num_rows:
            row_part = row_part.sort_by("key")
            keys, lows, lefts = (query_part[c].to_numpy() for c in ("key", "low", "left"))
            for part, ids, scores, counted in _tiles(row_part, query_part, dimensions):
                equal = counted & (scores == lows[part, None])
                equal &= equal.cumsum(axis=1) <= lefts[part, None]
                query, at = np.nonzero(counted & (scores > lows[part, None]) | equal)
                out.append((keys[part][query], ids[at], scores[query, at]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, dtype=np.int64)] * 3
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})

    asked = dealt(queries.distinct().join(state, "key"), "query_block", query_blocks, "row_block", row_blocks)
    kept = rows.cogroup(asked.groupBy("row_block", "query_block")).applyInArrow(
        keep, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_top_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-scoring other vectors for every fiftieth embedding, by exact integer scores."""
    return exact_top_k(read_table(spark, folder, "embeddings"), lambda key: key % 50 == 0, k=5)
