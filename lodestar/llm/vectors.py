"""Reading vector tables: which rows take part in a search, and bounded facts about them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class VectorFacts:
    dimensions: int
    rows: int
    largest_square: float


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows ``key``, ``vector array<double>`` whose vector has at least one component, all finite."""
    value = df[vector].cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return df.select(df[key].cast("bigint").alias("key"), value.alias("vector")).where(
        F.col("key").isNotNull() & (F.size("vector") > 0) & finite)


def vector_facts(vectors: DataFrame) -> list[VectorFacts]:
    """Count and largest squared norm of the vectors of each length, the most common length first."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = (vectors.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n"), F.max(square).alias("s"))
            .orderBy(F.desc("n"), "d").collect())
    return [VectorFacts(row["d"], row["n"], row["s"]) for row in rows]


def search_each_length(vectors: DataFrame, search: Callable[[DataFrame, VectorFacts], DataFrame], result: str) -> DataFrame:
    """The results of one search for each length of vectors; a single vector of its length has no neighbours."""
    found = [search(vectors.where(F.size("vector") == facts.dimensions), facts) for facts in vector_facts(vectors) if facts.rows > 1]
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], result)


def matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """A column of equally long vectors as a float64 matrix."""
    column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), dimensions)


def blocks_for(rows: int, tasks: int, most: int) -> int:
    """Number of row blocks: at most ``most`` rows each, and enough of them to keep the tasks busy."""
    return max(1, -(-rows // most), min(tasks, -(-rows // 256)))
