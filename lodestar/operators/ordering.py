"""Global order, consecutive numbering, top-k and size-checked broadcasts.

Numbering a whole table 1..n must not funnel it through one task, so
``with_position`` range-partitions and sorts, counts each partition, and adds
a per-partition offset (a table with one row per partition, so its broadcast is
bounded by the partition count, not the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits

DEFAULT_BROADCAST_ROWS = 1_000_000


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add a gap-free position ``start, start+1, ...`` following ``order``.

    The order must be total (break ties in ``order``) for the numbering to repeat.
    The sorted data is checkpointed once so the count pass and the numbering pass
    see identical partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    low = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + low + F.lit(start)).cast("bigint"))
            .drop("_part", "_off", "_mid"))


def placed_checkpoint(df: DataFrame, *keys: str) -> DataFrame:
    """Partition by ``keys`` and checkpoint, so that later joins on them leave these rows where they are.

    Adaptive plans don't tell a checkpoint how their rows are partitioned, so this one step runs without.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    placed = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return placed.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def top_k_ranked(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` numbered 1..k (planned as TakeOrderedAndProject)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of every group; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def maybe_broadcast(df: DataFrame, rows: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the counted row total is within ``max_rows``.

    Beyond the bound the join stays a shuffle join, where adaptive execution can
    still split skewed partitions.
    """
    return F.broadcast(df) if rows <= max_rows else df
