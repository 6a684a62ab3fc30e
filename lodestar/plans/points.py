"""Labelled vector lines: parsing, clustering and the cluster report.

A line is ``label,f1 f2 f3``.  After trimming spaces, tabs and carriage returns,
the text before the first comma must be a number and the rest must split on runs
of whitespace into exactly three numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import is_number
from lodestar.operators.clustering import cluster_summary, kmeans
from lodestar.tables import read_table

DIM = 3
K = 5


def parse_labeled_vector(line, dim: int = DIM) -> Column:
    """A struct (label, features, valid); label and features are null on invalid lines."""
    raw = F.col(line) if isinstance(line, str) else line
    text = F.regexp_replace(raw, r"^[ \t\r]+|[ \t\r]+$", "")
    comma = F.instr(text, ",")
    label_text = F.substring_index(text, ",", 1)
    rest = F.substr(text, comma + 1)
    tokens = F.filter(F.split(rest, r"\s+"), lambda t: t != "")
    valid = F.coalesce((comma > 0) & is_number(label_text) & (F.size(tokens) == dim)
                       & F.forall(tokens, lambda t: is_number(t)), F.lit(False))
    features = F.transform(tokens, lambda t: t.cast("double"))
    return F.struct(F.when(valid, label_text.cast("double")).alias("label"),
                    F.when(valid, features).alias("features"), valid.alias("valid"))


def parse_points(lines: DataFrame) -> DataFrame:
    p = parse_labeled_vector("line").alias("p")
    return lines.select("file_name", "line_no", "stream", "arrived_at", p) \
        .select("file_name", "line_no", "stream", "arrived_at", "p.label", "p.features", "p.valid")


def point_parse_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every point line parsed into label and features, or flagged invalid."""
    return parse_points(read_table(spark, folder, "point_lines")).drop("arrived_at")


def clustered_points(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    valid = parse_points(read_table(spark, folder, "point_lines")).where("valid")
    return kmeans(valid.select("file_name", "line_no", "features"), k, DIM)


def kmeans_points_query(spark: SparkSession, folder: str) -> DataFrame:
    """A k-means cluster (k = 5) for every valid point line."""
    return clustered_points(spark, folder).select("file_name", "line_no", "cluster")


def cluster_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Size and centre of each k-means cluster of the point lines."""
    return cluster_summary(clustered_points(spark, folder), DIM)


_POINTS_SQL = r"""
WITH t AS (
  SELECT file_name, line_no, stream, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS text FROM point_lines
), s AS (
  SELECT *, strpos(text, ',') AS c, split_part(text, ',', 1) AS lt,
         list_filter(regexp_split_to_array(substr(text, strpos(text, ',') + 1), '\s+'), lambda x: x <> '') AS toks
  FROM t
), v AS (
  SELECT *, c > 0 AND regexp_full_match(lt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND len(toks) = 3
         AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 AS valid
  FROM s
)
"""

POINT_PARSE_SQL = _POINTS_SQL + """
SELECT file_name, line_no, stream, CASE WHEN valid THEN CAST(lt AS DOUBLE) END AS label,
       CASE WHEN valid THEN list_transform(toks, lambda x: CAST(x AS DOUBLE)) END AS features, valid FROM v
"""
