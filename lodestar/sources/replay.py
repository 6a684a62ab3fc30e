"""Replay a table as a stream of arriving files, in event order.

Backfills and reprocessing runs feed history through the same streaming job
that handles live data.  The table is cut into time slices; each slice is
written after the previous one, so file modification times follow event order
and a file stream with ``maxFilesPerTrigger`` sees the slices in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def slice_bounds(df: DataFrame, order_col: str, slices: int) -> list[tuple[int, int]]:
    """Half-open microsecond ranges covering the order column in ``slices`` equal widths."""
    lo, hi = df.agg(F.min(F.unix_micros(order_col)), F.max(F.unix_micros(order_col))).first()
    if lo is None:
        return []
    width = max(1, -(-(hi - lo + 1) // slices))
    return [(lo + i * width, lo + (i + 1) * width) for i in range(slices) if lo + i * width <= hi]


def write_slices(df: DataFrame, order_col: str, bounds: list[tuple[int, int]], destination: str) -> None:
    """Append each slice to ``destination`` in order, written by as many tasks as the table's scan has.

    The time range reaches the scan as a filter, so each write reads little more than its slice.
    """
    for lo, hi in bounds:
        begin, end = (F.timestamp_micros(F.lit(t)) for t in (lo, hi))
        df.where((F.col(order_col) >= begin) & (F.col(order_col) < end)).write.mode("append").parquet(destination)


def cut_slices(df: DataFrame, order_col: str, bounds: list[tuple[int, int]], folder: str) -> Iterator[DataFrame]:
    """The rows of each slice, in order.

    The table is read once and written to ``folder`` slice by slice, so a slice costs no more than its own rows. They are spread
    evenly, so that large slices are written and read by many tasks even if the table lies in one file.
    """
    if not bounds:
        return
    begin, width = bounds[0][0], bounds[0][1] - bounds[0][0]
    since = F.unix_micros(order_col) - F.lit(begin)
    df.withColumn("replay_slice", ((since - since % width) / width).cast("int")).write.partitionBy("replay_slice").parquet(folder)
    cut = df.sparkSession.read.parquet(folder)
    for i in range(len(bounds)):
        yield cut.where(F.col("replay_slice") == i).drop("replay_slice").repartition(df.sparkSession.sparkContext.defaultParallelism)


def replay_as_files(df: DataFrame, order_col: str, destination: str, slices: int = 10) -> list[tuple[int, int]]:
    """Stage the whole table under ``destination`` as time-ordered slices; returns the bounds."""
    bounds = slice_bounds(df, order_col, slices)
    for rows in cut_slices(df, order_col, bounds, f"{destination}-slices"):
        rows.write.mode("append").parquet(destination)
    return bounds


def read_replay(spark: SparkSession, source: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """A streaming frame over staged slice files, a few files per micro-batch, or all that have arrived (None)."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


def stage_batches(df: DataFrame, order_col: str, source: str, batches: int = 10) -> int:
    """Stage the whole table under ``source``; returns how many files to take at a time to read it in at most ``batches`` micro-batches."""
    if not replay_as_files(df, order_col, source, batches):
        return 1
    files = len(df.sparkSession.read.schema(df.schema).parquet(source).inputFiles())
    return -(-files // batches)


def replay(df: DataFrame, order_col: str, source: str, take_in: Callable[[], object], slices: int = 10) -> None:
    """Write one slice after another to ``source``, and call ``take_in`` after each to process all that has arrived.

    Each slice is one micro-batch, however many files it has, so rows arrive in order from batch to batch. Every
    call continues from the stream's checkpoint.
    """
    for rows in cut_slices(df, order_col, slice_bounds(df, order_col, slices), f"{source}-slices"):
        rows.write.mode("append").parquet(source)
        take_in()
