"""Online linear regression over a stream of labelled vector files.

Each file is one update of the model.  For every micro-batch a single aggregation
computes, per training file, the sufficient statistics ``X^T X``, ``X^T y`` and
``n``; only these ``d*d + d + 1`` numbers per file reach the driver, where
full-batch gradient descent runs exactly as on the rows, since the mean squared
loss gradient is ``(X^T X w - X^T y) / n``.  Files are applied in
(arrived_at, file_name) order.  The weights after every file are stored under the
batch id, so a replayed or restarted batch starts from the state of the batch
before it.  Test lines are scored by joining them with a small table of the
weights each test file saw.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lodestar.operators.clustering import distances
from lodestar.plans.points import DIM, parse_points
from lodestar.session import run_dir
from lodestar.sources.replay import read_replay, replay
from lodestar.streaming.sinks import batch_folder, read_batches, run_available
from lodestar.tables import read_table

MAX_STEPS = 50
TOLERANCE = 0.001
REPLAY_SLICES = 10


def gradient_descent(w: np.ndarray, xtx: np.ndarray, xty: np.ndarray, n: int, steps: int = MAX_STEPS,
                     step_size: float | None = None, tol: float = TOLERANCE) -> tuple[np.ndarray, int]:
    """Full-batch descent on mean squared loss with step ``step_size / sqrt(t)``, t from 1.

    The step size is 1 over the mean squared length of the rows unless it is given, so it suits features of any scale.

    Stops after a step that changes the weights by less than ``tol * max(|w|, 1)``. Returns the weights and the number of steps taken.
    """
    size = float(np.trace(xtx)) / n if n else 0.0
    if size == 0.0:
        return w, 0
    for t in range(1, steps + 1):
        change = (step_size or 1 / size) / math.sqrt(t) * (xtx @ w - xty) / n
        w = w - change
        if np.linalg.norm(change) < tol * max(np.linalg.norm(w), 1.0):
            break
    return w, t


def file_statistics(points: DataFrame, dim: int = DIM) -> DataFrame:
    """Per file: n, the upper triangle of X^T X and X^T y, as one aggregation."""
    x = [F.col("features")[i] for i in range(dim)]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(dim) for j in range(i, dim)]
    aggs += [F.sum(x[i] * F.col("label")).alias(f"xy_{i}") for i in range(dim)]
    return points.groupBy("file_name", "arrived_at").agg(*aggs)


def _matrices(row, dim: int):
    xtx = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(dim)], dtype=float)
    return xtx, xty


def _weights_schema(dim: int) -> str:
    return "seq int, file_name string, " + ", ".join(f"w{i} double" for i in range(dim))


def previous_weights(spark: SparkSession, store: str, batch_id: int, dim: int) -> np.ndarray:
    """The weights after the last file of the latest batch before ``batch_id`` (zeros at first)."""
    try:
        stored = read_batches(spark, store, _weights_schema(dim) + ", batch_id bigint").where(F.col("batch_id") < batch_id)
        last = stored.orderBy(F.desc("batch_id"), F.desc("seq")).limit(1).collect()
    except AnalysisException:
        last = []
    if not last:
        return np.zeros(dim)
    return np.array([last[0][f"w{i}"] for i in range(dim)], dtype=float)


def regression_writer(out: str, dim: int = DIM):
    """``foreachBatch`` body: update on training files, score test files, store weights and scores."""
    store = f"{out}/weights"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        points = parse_points(batch).where("valid").cache()
        stats = {(r["file_name"], r["arrived_at"]): r for r in file_statistics(points.where(F.col("stream") == "train"), dim).collect()}
        files = points.select("file_name", "arrived_at", "stream").distinct().collect()
        w = previous_weights(spark, store, batch_id, dim)
        history, seen = [], []
        for seq, f in enumerate(sorted(files, key=lambda r: (r["arrived_at"], r["file_name"], r["stream"]))):
            if f["stream"] == "test":
                seen.append((f["file_name"], f["arrived_at"], *map(float, w)))
            elif (f["file_name"], f["arrived_at"]) in stats:
                row = stats[f["file_name"], f["arrived_at"]]
                xtx, xty = _matrices(row, dim)
                w, _ = gradient_descent(w, xtx, xty, int(row["n"]))
            history.append((seq, f["file_name"], *map(float, w)))
        spark.createDataFrame(history, _weights_schema(dim)).coalesce(1).write.mode("overwrite") \
            .parquet(batch_folder(store, batch_id))
        seen_df = spark.createDataFrame(seen, "file_name string, arrived_at timestamp, " + ", ".join(f"v{i} double" for i in range(dim)))
        prediction = sum((F.col("features")[i] * F.col(f"v{i}") for i in range(dim)), F.lit(0.0))
        batch_of = ["file_name", "arrived_at"]
        scored = (points.where(F.col("stream") == "test").join(F.broadcast(seen_df), batch_of)
                  .select(*batch_of, "line_no", "label", prediction.alias("prediction")))
        mse = scored.groupBy(*batch_of).agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"))
        scored.join(mse, batch_of).write.mode("overwrite").parquet(batch_folder(f"{out}/scores", batch_id))
        points.unpersist()

    return process


def _stream_files(lines: DataFrame, out: str, process: Callable[[DataFrame, int], None]) -> None:
    """Replay the lines as they arrived; those that arrived together, as a file's lines do, are in one batch."""
    source = f"{out}/input"

    def take_in() -> None:
        stream = read_replay(lines.sparkSession, source, lines.schema, None)
        run_available(stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/checkpoint"), more_to_come=True)

    replay(lines, "arrived_at", source, take_in, REPLAY_SLICES)


def stream_linear_regression(lines: DataFrame, out: str) -> DataFrame:
    _stream_files(lines, out, regression_writer(out))
    return read_batches(lines.sparkSession, f"{out}/scores").select("file_name", "line_no", "label", "prediction", "mse")


def stream_linear_regression_query(spark: SparkSession, folder: str) -> DataFrame:
    """Online linear regression over the point files; scores and MSE of test files."""
    out = run_dir(spark, "stream_linear_regression")
    return stream_linear_regression(read_table(spark, folder, "point_lines"), out)


# Online k-means: centres move towards each training file's points, weighted by how
# many points each centre has absorbed (decay 1: nothing is forgotten).

KMEANS_K = 2
KMEANS_SEED = 0
#: Training files in the first aggregation of a batch, and the share of points that count as close to two centres.
FILES_AHEAD = 8
CLOSE_SHARE = 0.02


def initial_centres(k: int, dim: int, seed: int = KMEANS_SEED) -> tuple[np.ndarray, np.ndarray]:
    """Random Gaussian centres with weight 0, so the first training points replace them."""
    rng = np.random.default_rng(seed)
    return rng.standard_normal((k, dim)), np.zeros(k)


def kmeans_step(centres: np.ndarray, weights: np.ndarray, sums: np.ndarray, counts: np.ndarray,
                decay: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """One update: c' = (c * w * decay + sum) / (w * decay + m) per cluster that got points.

    When the lightest cluster has almost no weight left compared to the heaviest, the
    heaviest is split in two so no cluster stays dead.
    """
    centres, weights = centres.copy(), weights * decay
    for j in np.nonzero(counts)[0]:
        updated = weights[j] + counts[j]
        lam = counts[j] / max(updated, 1e-16)
        centres[j] = centres[j] * (1.0 - lam) + sums[j] * (lam / counts[j])
        weights[j] = updated
    largest, smallest = int(np.argmax(weights)), int(np.argmin(weights))
    if weights[smallest] < 1e-8 * weights[largest]:
        share = (weights[largest] + weights[smallest]) / 2.0
        weights[largest] = weights[smallest] = share
        x = centres[largest].copy()
        p = 1e-14 * np.maximum(np.abs(x), 1.0)
        centres[largest], centres[smallest] = x + p, x - p
    return centres, weights


def _nearest_in(features, centres_col):
    dist = F.transform(centres_col, lambda c, j: F.struct(
        F.aggregate(F.zip_with(features, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v).alias("d"),
        j.alias("j")))
    return F.array_min(dist)["j"]


class _FileSums:
    """Sums and counts per cluster of training files, for centres that move from file to file.

    One aggregation covers many files. It assigns points to the centres as they are then, and hands back those nearly as close
    to a second centre. While no centre has moved by half that margin, only these few can have changed their cluster.
    """

    def __init__(self, points: DataFrame, k: int, dim: int):
        self.points, self.k, self.dim = points, k, dim
        self.first, self.end, self.ahead, self.margin, self.reference, self.rows = 0, 0, FILES_AHEAD, 0.0, None, {}

    def _aggregate(self, first: int, centres: np.ndarray) -> None:
        if self.reference is not None:
            self.ahead = 2 * (first - self.first)
        self.first, self.end, self.reference = first, first + self.ahead, centres
        two = F.slice(F.array_sort(distances(F.col("features"), centres.tolist())), 1, 2)
        gap = F.sqrt(F.try_element_at("two", F.lit(2))["d"]) - F.sqrt(F.col("two")[0]["d"])
        placed = self.points.where(F.col("nth").between(first, self.end - 1)).withColumn("two", two).select(
            "nth", "features", F.col("two")[0]["j"].alias("c"), F.coalesce(gap, F.lit(math.inf)).alias("gap"))
        self.margin = placed.agg(F.percentile_approx("gap", CLOSE_SHARE)).first()[0] or 0.0
        close = F.col("gap") < self.margin
        found = placed.groupBy("nth", "c").agg(
            F.count_if(~close).alias("m"), F.collect_list(F.when(close, F.col("features"))).alias("close"),
            *[F.coalesce(F.sum(F.when(~close, F.col("features")[i])), F.lit(0.0)).alias(f"s{i}") for i in range(self.dim)]).collect()
        self.rows = {}
        for r in found:
            self.rows.setdefault(r["nth"], []).append(r)

    def of(self, nth: int, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums and counts of the ``nth`` training file's points under ``centres``; files are asked for in order."""
        moved = math.inf if nth >= self.end else float(np.sqrt(((centres - self.reference) ** 2).sum(1)).max())
        rounding = 1e-9 * (1 + float(np.abs(centres).max()))
        if moved != 0 and not 2 * moved < self.margin - rounding:
            self._aggregate(nth, centres)
        sums, counts = np.zeros((self.k, self.dim)), np.zeros(self.k)
        for r in self.rows.get(nth, []):
            counts[r["c"]] += r["m"]
            sums[r["c"]] += [r[f"s{i}"] for i in range(self.dim)]
            if r["close"]:
                x = np.array(r["close"], dtype=float)
                near = np.argmin(sum((x[:, None, i] - centres[None, :, i]) ** 2 for i in range(self.dim)), axis=1)
                np.add.at(sums, near, x)
                np.add.at(counts, near, 1)
        return sums, counts


def kmeans_writer(out: str, k: int = KMEANS_K, dim: int = DIM, seed: int = KMEANS_SEED):
    """``foreachBatch`` body: update on the per-cluster sums and counts of each training file (in
    arrival order) under the current centres; test files are labelled with the centres they saw.
    Centres and weights are stored per batch id."""
    store = f"{out}/centres"
    schema = "seq int, centres array<array<double>>, weights array<double>"

    def previous(spark: SparkSession, batch_id: int):
        try:
            rows = (spark.read.schema(schema + ", batch_id bigint").parquet(store)
                    .where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id"), F.desc("seq")).limit(1).collect())
        except AnalysisException:
            rows = []
        if not rows:
            return initial_centres(k, dim, seed)
        return np.array(rows[0]["centres"], dtype=float), np.array(rows[0]["weights"], dtype=float)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        points = parse_points(batch).where("valid").cache()
        files = sorted(points.select("file_name", "arrived_at", "stream").distinct().collect(), key=lambda r: (r["arrived_at"], r["file_name"], r["stream"]))
        training = [f for f in files if f["stream"] != "test"]
        numbers = spark.createDataFrame([(*f, nth) for nth, f in enumerate(training)], "file_name string, arrived_at timestamp, stream string, nth int")
        file_sums = _FileSums(points.join(F.broadcast(numbers), ["file_name", "arrived_at", "stream"]).select("nth", "features"), k, dim)
        centres, weights = previous(spark, batch_id)
        history, seen, nth = [], [], 0
        for seq, f in enumerate(files):
            if f["stream"] == "test":
                seen.append((f["file_name"], f["arrived_at"], centres.tolist()))
            else:
                centres, weights = kmeans_step(centres, weights, *file_sums.of(nth, centres))
                nth += 1
            history.append((seq, centres.tolist(), weights.tolist()))
        spark.createDataFrame(history, schema).coalesce(1).write.mode("overwrite").parquet(batch_folder(store, batch_id))
        seen_df = spark.createDataFrame(seen, "file_name string, arrived_at timestamp, centres array<array<double>>")
        labelled = (points.where(F.col("stream") == "test").join(F.broadcast(seen_df), ["file_name", "arrived_at"])
                    .select("file_name", "line_no", _nearest_in(F.col("features"), F.col("centres")).cast("int").alias("cluster")))
        labelled.write.mode("overwrite").parquet(batch_folder(f"{out}/labels", batch_id))
        points.unpersist()

    return process


def stream_kmeans(lines: DataFrame, out: str, k: int = KMEANS_K) -> DataFrame:
    _stream_files(lines, out, kmeans_writer(out, k))
    return read_batches(lines.sparkSession, f"{out}/labels").select("file_name", "line_no", "cluster")


def stream_kmeans_query(spark: SparkSession, folder: str) -> DataFrame:
    """Online k-means over the training files of point_lines; every valid test line gets a cluster."""
    out = run_dir(spark, "stream_kmeans")
    return stream_kmeans(read_table(spark, folder, "point_lines"), out, 5)
