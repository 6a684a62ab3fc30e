"""Graph analytics on edge DataFrames ``(src, dst)``.

PageRank is a loop of join + aggregate.  The weighted edges are computed once and
stay partitioned by source, with very popular sources cut into parts, so a round only moves
ranks; contributions are summed with a map-side partial aggregate, and lineage is cut with
reliable checkpoints every few rounds.

Triangle counting orients each edge from the lower to the higher (degree, id)
endpoint, so a vertex's out-degree is at most sqrt(2m); each triangle is then found
exactly once by joining two-edge paths with the closing edge.  No vertex
materialises all pairs of its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.ordering import placed_checkpoint
from lodestar.session import ensure_checkpoint_dir

PART_EDGES = 100_000  # edges of one vertex that stay together


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Put the smaller id first; repeats and self-loops are kept."""
    return edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))


def simple_directed_edges(edges: DataFrame) -> DataFrame:
    """Collapse repeated edges and drop self-loops, keeping direction."""
    return edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()


def simple_undirected_edges(edges: DataFrame) -> DataFrame:
    """Undirected simple graph: repeats and reverse pairs collapse, self-loops are dropped."""
    return canonical_edges(edges.where(F.col("src") != F.col("dst"))).distinct()


def vertices_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def _weighted_edges(edges: DataFrame) -> DataFrame:
    """:func:`edge_weights` with the number of distinct edges that leave ``src`` (``fan``)."""
    grouped = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    outdeg = grouped.groupBy("src").agg(F.sum("copies").alias("outdeg"), F.count(F.lit(1)).alias("fan"))
    return grouped.join(outdeg, "src").select("src", "dst", "copies", (F.lit(1.0) / F.col("outdeg")).alias("weight"), "fan")


def edge_weights(edges: DataFrame) -> DataFrame:
    """One row per distinct (src, dst): copies and weight = 1 / out-degree(src), repeats counted."""
    return _weighted_edges(edges).drop("fan")


def pagerank(edges: DataFrame, reset: float, start: float, iterations: int = 10,
             checkpoint_every: int = 3, part_edges: int = PART_EDGES) -> DataFrame:
    """Un-normalised PageRank: r'(v) = reset + (1 - reset) * sum(r(u) * copies / outdeg(u)).

    Dead ends lose their rank.  Returns ``(id, rank)`` for every endpoint.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    weighted = _weighted_edges(edges).withColumn("parts", F.ceil(F.col("fan") / part_edges)).select(
        "src", F.pmod(F.xxhash64("dst"), "parts").alias("part"), "dst", (F.col("copies") * F.col("weight")).alias("w"), "parts")
    weighted = weighted.checkpoint(eager=True)
    placed = placed_checkpoint(weighted.drop("parts"), "src", "part")
    ends = F.inline(F.array(F.struct(F.col("src").alias("id"), "parts"), F.struct(F.col("dst").alias("id"), F.lit(None).alias("parts"))))
    vertices = placed_checkpoint(weighted.select(ends).groupBy("id").agg(F.max("parts").alias("parts")), "id")
    ranks = vertices.withColumn("rank", F.lit(float(start)))
    for i in range(iterations):
        sources = ranks.where("parts is not null").select(
            F.col("id").alias("src"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), "rank")
        contrib = placed.join(sources, ["src", "part"]).groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("w")).alias("s"))
        ranks = vertices.join(contrib, "id", "left").select(
            "id", "parts", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("s"), F.lit(0.0))).alias("rank"))
        if (i + 1) % checkpoint_every == 0 and i + 1 < iterations:
            ranks = ranks.checkpoint(eager=True)
    return ranks.select("id", "rank")


def shared_follows(edges: DataFrame, part_edges: int = PART_EDGES) -> DataFrame:
    """``(u, v, common)``: over how many accounts w the simple edges lead from u to w and from w to v.

    An account with very many edges is cut into parts on both sides, so that no task pairs all its
    followers with all it follows.
    """
    def cut(end: str, name: str) -> DataFrame:
        return edges.groupBy(F.col(end).alias("w")).agg(F.ceil(F.count(F.lit(1)) / part_edges).cast("int").alias(name))

    cuts = cut("dst", "ups").join(cut("src", "vps"), "w")
    part = lambda column, parts: F.pmod(F.xxhash64(column), parts).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    into = edges.select(F.col("src").alias("u"), F.col("dst").alias("w")).join(cuts, "w").select(
        "w", "u", part("u", "ups").alias("up"), each("vps").alias("vp"))
    out = edges.select(F.col("src").alias("w"), F.col("dst").alias("v")).join(cuts, "w").select(
        "w", "v", part("v", "vps").alias("vp"), each("ups").alias("up"))
    return (into.join(out, ["w", "up", "vp"]).where(F.col("u") != F.col("v"))
            .groupBy("u", "v").agg(F.count(F.lit(1)).alias("common")))


def steps_to(edges: DataFrame, targets: DataFrame, part_edges: int = PART_EDGES, checkpoint_every: int = 8) -> DataFrame:
    """``(target, id, steps)``: the fewest simple edges that lead from each vertex to each target (column ``id``).

    Every round follows the edges backwards from the vertices found in the last one, until none is new. The edges stay
    where they are, with those into very popular vertices cut into parts.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    fans = edges.groupBy("dst").agg(F.ceil(F.count(F.lit(1)) / part_edges).alias("parts")).checkpoint(eager=True)
    placed = placed_checkpoint(edges.join(fans, "dst").select("dst", F.pmod(F.xxhash64("src"), "parts").alias("part"), "src"), "dst", "part")
    last = targets.select(F.col("id").alias("target"), "id", F.lit(0).alias("steps")).checkpoint(eager=True)
    found, steps = last, 0
    while not last.isEmpty():
        steps += 1
        ends = last.select("target", F.col("id").alias("dst")).join(fans, "dst").select(
            "target", "dst", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
        reached = placed.join(ends, ["dst", "part"]).select("target", F.col("src").alias("id")).distinct()
        last = reached.join(found, ["target", "id"], "left_anti").withColumn("steps", F.lit(steps)).checkpoint(eager=True)
        found = found.unionByName(last)
        if steps % checkpoint_every == 0:
            found = found.checkpoint(eager=True)
    return found


def triangle_count(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph; vertices without any get 0."""
    simple = simple_undirected_edges(edges).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    degree = (simple.select(F.explode(F.array("a", "b")).alias("v"))
              .groupBy("v").agg(F.count(F.lit(1)).alias("deg")))
    with_deg = (simple.join(degree.withColumnRenamed("v", "a").withColumnRenamed("deg", "da"), "a")
                .join(degree.withColumnRenamed("v", "b").withColumnRenamed("deg", "db"), "b"))
    a_first = F.struct("da", "a") < F.struct("db", "b")
    ensure_checkpoint_dir(edges.sparkSession)
    # The oriented edge set feeds three joins; materialise it once.
    oriented = with_deg.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                               F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("w")).checkpoint(eager=True)
    first = oriented.select(F.col("u").alias("x"), F.col("w").alias("y"))
    second = oriented.select(F.col("u").alias("y"), F.col("w").alias("z"))
    closing = oriented.select(F.col("u").alias("x"), F.col("w").alias("z"))
    triangles = first.join(second, "y").join(closing, ["x", "z"])
    per_vertex = (triangles.select(F.explode(F.array("x", "y", "z")).alias("id"))
                  .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    verts = vertices_of(oriented.select(F.col("u").alias("src"), F.col("w").alias("dst")))
    return verts.join(per_vertex, "id", "left").select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def name_vertices(scores: DataFrame, users: DataFrame, id_col: str = "member_id") -> DataFrame:
    """Inner join of per-vertex scores with users: vertices without a user and users without edges drop out."""
    return users.join(scores.withColumnRenamed("id", id_col), id_col)
