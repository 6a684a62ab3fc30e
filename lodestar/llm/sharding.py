"""Assign rows to shards by descending a weighted tree of regions, racks and shards.

At every level each child draws an exponential number from a hash of the row's key and the
child's name, divided by the child's weight, and the smallest draw wins. A child's draws don't
depend on its siblings, so a changed weight moves rows only into or out of that child's subtree.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.tables import read_table


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Equal shards, numbered from 0, in equal racks and regions."""
    per_region = racks * shards
    return [Shard(f"region{n // per_region}", f"rack{n % per_region // shards}", n) for n in range(regions * per_region)]


def with_own_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own, so that all rows that move go to it."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(f"region-of-{number}", "rack0", number, weight)]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The number of the shard that a key belongs to. Shards of weight 0 take no rows."""
    children: dict[str, dict[str, float]] = {}
    for shard in tree:
        if shard.weight > 0:
            path = ["", f"/{shard.region}", f"/{shard.region}/{shard.rack}", f"/{shard.region}/{shard.rack}/{shard.number}"]
            for parent, child in zip(path, path[1:]):
                weights = children.setdefault(parent, {})
                weights[child] = weights.get(child, 0.0) + shard.weight
    nodes = F.create_map(*[x for parent, weights in children.items() for x in (
        F.lit(parent), F.array(*[F.struct(F.lit(w).alias("weight"), F.lit(c).alias("path")) for c, w in weights.items()]))])

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child["path"].alias("path"))

    place = F.lit("")
    for _ in ("region", "rack", "shard"):
        place = F.array_min(F.transform(F.element_at(nodes, place), draw))["path"]
    return F.substring_index(place, "/", -1).cast("int")


def assign_shards(df: DataFrame, tree: Sequence[Shard], key: str = "doc_id", shard: str = "shard", slot: str = "slot"
                  ) -> DataFrame:
    """Add each row's shard, and its slot there: 0, 1, 2 and so on without gaps.

    Equal keys share a shard, and null keys are one key. Slots are counted in many small hash groups
    for each shard, so no task sorts a whole shard; the group counts (a few for each shuffle
    partition) are the only thing that is broadcast. An existing column of either name is replaced.
    """
    groups = max(8, 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // len(tree))
    placed = df.withColumn(shard, shard_of(F.col(key), tree)).withColumn(
        "_group", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(groups)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(shard, "_group").count().select(
        F.col(shard).alias("_shard"), F.col("_group").alias("_counted"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(shard, "_group").orderBy(key)
    numbered = placed.withColumn("_row", F.row_number().over(inside))
    joined = numbered.join(F.broadcast(counts), (F.col(shard) == F.col("_shard")) & (F.col("_group") == F.col("_counted")))
    return joined.withColumn(slot, F.col("_before") + F.col("_row") - 1).drop("_group", "_shard", "_counted", "_before", "_row")


def document_shards_query(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 equal shards in four regions, and say where each goes with one shard more."""
    tree = even_tree(regions=4, racks=3, shards=2)
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text).cast("bigint") + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), with_own_region(tree)).alias("grown_shard"))
    return assign_shards(rows, tree).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
