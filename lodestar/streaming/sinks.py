"""Replay-safe sinks for micro-batches.

``foreachBatch`` is at-least-once: a batch can run again after a failure.  Each
sink here owns its root folder: it writes a batch to a sub-folder named by its
batch id and overwrites only that sub-folder on replay, so a repeated batch never
shows up twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def overwrite_batch(root: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes (optionally transformed) rows under their batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(batch_folder(root, batch_id))
    return write


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batch outputs with their ``batch_id`` column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(root).withColumn("batch_id", F.col("batch_id").cast("bigint"))


def state_before(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """What the last batch before ``batch_id`` left under ``root``; no rows if there was none."""
    try:
        stored = read_batches(spark, root, f"{schema}, batch_id bigint")
        # The names of the folders tell the last batch, without reading what all of them hold.
        batches = {int(re.search(r"/batch_id=(\d+)/", file)[1]) for file in stored.inputFiles()}
    except AnalysisException:
        batches = set()
    last = max((b for b in batches if b < batch_id), default=None)
    return spark.createDataFrame([], schema) if last is None else stored.where(F.col("batch_id") == last).drop("batch_id")


def latest_per_key(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for every key (the running state after the last update)."""
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    best = F.max_by(F.struct(*values), F.col("batch_id"))
    return batches.groupBy(*keys).agg(best.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stream: as many as the session has cores, and no more than its shuffle partitions.

    Every batch opens and commits the state of each partition, even of one without rows, so further partitions only add time.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def run_available(writer, partitions: int | None = None, stop_after: int | None = None, more_to_come: bool = False) -> list[dict]:
    """Start a stream writer with the available-now trigger, wait for it, return progress reports.

    With ``stop_after`` the running query is stopped once it has reported that many batches,
    whatever it is doing then and however much input is left.  With ``more_to_come`` results that only wait for
    the watermark are left to the next run, which saves a batch.
    Stateful operators get ``partitions`` state partitions (by default ``state_partitions``).
    The query copies the session settings when it starts and its checkpoint keeps the
    count for every restart, so the session settings are changed only around ``start()``.
    """
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    wanted = {"spark.sql.shuffle.partitions": str(partitions or state_partitions(spark)),
              "spark.sql.streaming.noDataMicroBatches.enabled": str(not more_to_come).lower()}
    previous = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        query = writer.trigger(availableNow=True).start()
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
    if stop_after is None:
        query.awaitTermination()
    else:
        while not query.awaitTermination(0.05) and len(query.recentProgress) < stop_after:
            pass
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return [p for p in query.recentProgress]
