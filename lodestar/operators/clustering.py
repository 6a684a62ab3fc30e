"""k-means clustering of array<double> points, with a distributed consistency finish.

``spark.ml.KMeans`` (k-means|| start) is fitted for a few seeds and the lowest cost
wins.  Lloyd steps then run as DataFrame aggregates until the assignment is
stable, so every point ends nearest to the mean of its own cluster.  Only k
centres ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEEDS = (1, 2, 3, 4, 5)


def _sq_dist(features: Column, centre: list[float]) -> Column:
    return reduce(lambda a, b: a + b, [(features[i] - F.lit(float(c))) * (features[i] - F.lit(float(c)))
                                       for i, c in enumerate(centre)])


def distances(features: Column, centres: list[list[float]]) -> Column:
    """Squared distance ``d`` to each centre with its index ``j``, as an array expression."""
    return F.array(*[F.struct(_sq_dist(features, c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centres)])


def nearest(features: Column, centres: list[list[float]]) -> Column:
    """Index of the nearest centre (lowest index on ties), as a column expression."""
    return F.array_min(distances(features, centres))["j"]


def cluster_means(assigned: DataFrame, dim: int) -> dict[int, list[float]]:
    rows = assigned.groupBy("cluster").agg(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(dim)]).collect()
    return {r["cluster"]: [r[f"m{i}"] for i in range(dim)] for r in rows}


def kmeans(points: DataFrame, k: int, dim: int, seeds=SEEDS, max_iter: int = 100,
           finish_rounds: int = 1000) -> DataFrame:
    """Add ``cluster`` (0..k-1) to every point; centres are the means of their clusters."""
    data = points.withColumn("_vec", array_to_vector("features")).cache()
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_vec").fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
    centres = best[1]
    assigned = data.drop("_vec").withColumn("cluster", nearest(F.col("features"), centres))
    for _ in range(finish_rounds):
        means = cluster_means(assigned, dim)
        new_centres = [means.get(j, centres[j]) for j in range(len(centres))]
        moved = assigned.withColumn("_next", nearest(F.col("features"), new_centres))
        changed = moved.where(F.col("_next") != F.col("cluster")).limit(1).count()
        centres = new_centres
        assigned = moved.drop("cluster").withColumnRenamed("_next", "cluster")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"points still change cluster after {finish_rounds} more rounds")
    data.unpersist()
    return assigned.withColumn("cluster", F.col("cluster").cast("int"))


def cluster_summary(assigned: DataFrame, dim: int) -> DataFrame:
    """Per cluster: its size and centre (mean of the points)."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(F.col("features")[i]) for i in range(dim)]).alias("centre"))
