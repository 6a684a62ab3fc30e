"""Influence in the follower network: PageRank and triangle counts by username."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import graph as g
from lodestar.operators.suggestions import most_shared_follows
from lodestar.session import ensure_checkpoint_dir
from lodestar.tables import read_table

CANONICAL_RESET = 0.0001
DIRECTED_RESET = 0.15
ROUNDS = 10


def _follows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "follows").select("src", "dst")


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "members").select("member_id", "username")


def follow_edge_weights_query(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical follower edges with their copies and 1 / out-degree weight."""
    return g.edge_weights(g.canonical_edges(_follows(spark, folder)))


def user_pagerank_query(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank on canonical edges (smaller id first), reset 0.0001 and start rank 0.0001."""
    ranks = g.pagerank(g.canonical_edges(_follows(spark, folder)), CANONICAL_RESET, CANONICAL_RESET, ROUNDS)
    return g.name_vertices(ranks, _members(spark, folder)).select("member_id", "username", "rank")


def user_pagerank_directed_query(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank over who-follows-whom: reset 0.15, start rank 1.0, repeats collapsed, no self-loops."""
    ranks = g.pagerank(g.simple_directed_edges(_follows(spark, folder)), DIRECTED_RESET, 1.0, ROUNDS)
    return g.name_vertices(ranks, _members(spark, folder)).select("member_id", "username", "rank")


def user_triangles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through each member of the undirected follower graph."""
    counts = g.triangle_count(_follows(spark, folder))
    return g.name_vertices(counts, _members(spark, folder)).select("member_id", "username", "triangles")


FOLLOW_EDGE_WEIGHTS_SQL = """
WITH e AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM follows),
od AS (SELECT src, count(*) AS outdeg FROM e GROUP BY src)
SELECT e.src, e.dst, count(*) AS copies, 1.0 / any_value(od.outdeg) AS weight
FROM e JOIN od USING (src) GROUP BY e.src, e.dst
"""


def _pagerank_sql(edges: str, reset: float, start: float, rounds: int) -> str:
    parts = [f"e AS ({edges})",
             "v AS (SELECT DISTINCT id FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e))",
             "od AS (SELECT src, count(*) AS outdeg FROM e GROUP BY src)",
             "w AS (SELECT e.src, e.dst, count(*) / any_value(od.outdeg) AS w FROM e JOIN od USING (src) GROUP BY e.src, e.dst)",
             f"r0 AS (SELECT id, CAST({start} AS DOUBLE) AS rank FROM v)"]
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i} AS (SELECT v.id, {reset} + {1.0 - reset} * coalesce(c.s, 0) AS rank FROM v LEFT JOIN "
            f"(SELECT w.dst, sum(r{i - 1}.rank * w.w) AS s FROM w JOIN r{i - 1} ON w.src = r{i - 1}.id GROUP BY w.dst) c "
            f"ON v.id = c.dst)")
    return ("WITH " + ",\n".join(parts) +
            f"\nSELECT m.member_id, m.username, r{rounds}.rank FROM r{rounds} JOIN members m ON m.member_id = r{rounds}.id")


USER_PAGERANK_SQL = _pagerank_sql("SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM follows",
                                  CANONICAL_RESET, CANONICAL_RESET, ROUNDS)

USER_PAGERANK_DIRECTED_SQL = _pagerank_sql("SELECT DISTINCT src, dst FROM follows WHERE src <> dst",
                                           DIRECTED_RESET, 1.0, ROUNDS)

USER_TRIANGLES_SQL = """
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follows WHERE src <> dst),
v AS (SELECT DISTINCT id FROM (SELECT a AS id FROM e UNION ALL SELECT b FROM e)),
t AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM e e1 JOIN e e2 ON e1.b = e2.a JOIN e e3 ON e3.a = e1.a AND e3.b = e2.b),
c AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY id)
SELECT m.member_id, m.username, coalesce(c.n, 0) AS triangles FROM v LEFT JOIN c USING (id) JOIN members m ON m.member_id = v.id
"""


def user_influence_query(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank on canonical edges and triangle counts side by side, per member with edges."""
    follows = _follows(spark, folder)
    ranks = g.pagerank(g.canonical_edges(follows), CANONICAL_RESET, CANONICAL_RESET, ROUNDS)
    triangles = g.triangle_count(follows)
    scores = ranks.join(triangles, "id")
    return g.name_vertices(scores, _members(spark, folder)).select("member_id", "username", "rank", "triangles")


USER_INFLUENCE_SQL = ("SELECT p.member_id, p.username, p.rank, t.triangles FROM (" + USER_PAGERANK_SQL +
                      ") p JOIN (" + USER_TRIANGLES_SQL + ") t USING (member_id)")


def follow_suggestions(follows: DataFrame, members: DataFrame, k: int = 10) -> DataFrame:
    """Per member the ``k`` accounts not yet followed that most of those they follow also follow."""
    # Pairs can only start and end at members; the account between them needs no member row.
    top = most_shared_follows(g.simple_directed_edges(follows), members, k).join(members.toDF("v", "suggested_username"), "v")
    return top.select(F.col("u").alias("member_id"), F.col("position").cast("int"), F.col("v").alias("suggested_id"),
                      "suggested_username", "common")


def follow_suggestions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ten accounts to follow for each member."""
    return follow_suggestions(_follows(spark, folder), _members(spark, folder))


def follow_distance(follows: DataFrame, members: DataFrame, k: int = 10) -> DataFrame:
    """The fewest follows that lead from each member to each of the ``k`` members with the most followers.

    Chains may pass through accounts without a member row. Members without a chain to a target have no row for it.
    """
    edges = g.simple_directed_edges(follows)
    followers = edges.groupBy(F.col("dst").alias("member_id")).agg(F.count(F.lit(1)).alias("followers"))
    top = members.join(followers, "member_id", "left").orderBy(F.coalesce("followers", F.lit(0)).desc(), "member_id").limit(k)
    top = top.select(F.col("member_id").alias("target_id"), F.col("username").alias("target_username")).checkpoint(eager=True)
    steps = g.steps_to(edges, top.select(F.col("target_id").alias("id"))).withColumnsRenamed({"target": "target_id", "id": "member_id"})
    # Of the targets there are only k.
    return steps.join(members.select("member_id"), "member_id", "left_semi").join(F.broadcast(top), "target_id").select(
        "target_id", "target_username", "member_id", "steps")


def follow_distance_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many follows away each member is from the ten with the most followers."""
    ensure_checkpoint_dir(spark)
    return follow_distance(_follows(spark, folder), _members(spark, folder))


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
c AS (SELECT a.src AS u, b.dst AS v, count(*) AS common FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL),
n AS (SELECT c.*, m.username FROM c JOIN members m ON m.member_id = c.v
      WHERE u IN (SELECT member_id FROM members) AND NOT EXISTS (SELECT 1 FROM e WHERE e.src = u AND e.dst = v))
SELECT u AS member_id, CAST(row_number() OVER (PARTITION BY u ORDER BY common DESC, v) AS INTEGER) AS position,
       v AS suggested_id, username AS suggested_username, common FROM n QUALIFY position <= 10
"""
