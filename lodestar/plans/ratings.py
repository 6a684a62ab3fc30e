"""Rating jobs: the ranked rating report, item similarity, item-based
recommendations and loading rating files into a catalog table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.ordering import with_position
from lodestar.operators.recommend import dated_ratings, item_similarity, latest_ratings, predict_last_ratings, recommend
from lodestar.session import run_dir
from lodestar.sources.catalog import create_table, load_into
from lodestar.sources.files import read_csv, write_csv, write_text
from lodestar.tables import read_table

RATINGS_DDL = "user_id BIGINT, item_id BIGINT, rating INT, rated_at BIGINT"


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def rating_report(ratings: DataFrame, users=(1, 10), items=(1, 10), min_rating: int = 3) -> DataFrame:
    """Ratings >= min_rating by the user and item ranges, highest first, as numbered report lines.

    The range filters reach the Parquet scan; exact duplicate rows count once.
    """
    kept = (ratings.where(F.col("user_id").between(*users) & F.col("item_id").between(*items)
                          & (F.col("rating") >= min_rating))
            .select("user_id", "item_id", "rating", "rated_at").distinct())
    order = [F.desc("rating"), F.asc("user_id"), F.asc("item_id"), F.asc("rated_at")]
    ranked = with_position(kept, order)
    line = F.format_string("User %d 評價 Item %d 為 %d", "user_id", "item_id", "rating")
    return ranked.select(F.col("position").cast("int"), "user_id", "item_id", "rating", "rated_at", line.alias("line"))


def rating_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """The report, also written in order as text lines."""
    out = run_dir(spark, "rating_report")
    rating_report(_ratings(spark, folder)).write.parquet(f"{out}/report_rows")
    rows = spark.read.parquet(f"{out}/report_rows")
    write_text(rows.orderBy("position").select("line"), f"{out}/report")
    return rows


def item_similarity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity of every two items rated by a common user."""
    return item_similarity(latest_ratings(_ratings(spark, folder)))


def item_recommend_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best unrated items per user by item-based prediction."""
    reduced = latest_ratings(_ratings(spark, folder))
    return recommend(reduced, item_similarity(reduced), 10)


def recommender_holdout_query(spark: SparkSession, folder: str) -> DataFrame:
    """Item-based predictions of each user's latest rating; the errors are saved next to them."""
    out = run_dir(spark, "recommender_holdout")
    predict_last_ratings(dated_ratings(_ratings(spark, folder))).write.parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    miss = F.col("prediction") - F.col("rating")
    predictions.agg(F.avg(F.abs(miss)).alias("mean_absolute_error"), F.sqrt(F.avg(miss * miss)).alias("root_mean_squared_error"),
                    F.count("prediction").alias("predicted"), F.count_if(F.col("prediction").isNull()).alias("not_predicted")) \
        .write.json(f"{out}/errors")
    return predictions


def ratings_table_load_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write ratings as delimited files, then load them into a catalog table.

    Loads in overwrite mode, appends the same files (every row doubles), and
    overwrites again, leaving exactly one copy of every row.
    """
    out = run_dir(spark, "ratings_table")
    files = f"{out}/files"
    write_csv(_ratings(spark, folder).select("user_id", "item_id", "rating", "rated_at"), files)
    name = f"ratings_{uuid.uuid4().hex[:8]}"
    create_table(spark, name, RATINGS_DDL, f"{out}/table")
    staged = read_csv(spark, files, RATINGS_DDL)
    load_into(staged, name, overwrite=True)
    load_into(staged, name, overwrite=False)
    load_into(staged, name, overwrite=True)
    return spark.table(name)


RATING_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rating DESC, user_id, item_id, rated_at) AS INTEGER) AS position,
       user_id, item_id, rating, rated_at,
       'User ' || user_id || ' 評價 Item ' || item_id || ' 為 ' || rating AS line
FROM (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings
      WHERE user_id BETWEEN 1 AND 10 AND item_id BETWEEN 1 AND 10 AND rating >= 3)
"""

_LATEST_SQL = """
WITH r AS (
  SELECT user_id, item_id, CAST(arg_max(rating, (rated_at, rating)) AS BIGINT) AS rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id
), n AS (SELECT item_id, sum(rating * rating) AS n2 FROM r GROUP BY item_id),
d AS (SELECT x.item_id AS item_a, y.item_id AS item_b, sum(x.rating * y.rating) AS dot
      FROM r x JOIN r y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY ALL),
s AS (SELECT item_a, item_b, 1.0 / (1.0 + sqrt(greatest(na.n2 + nb.n2 - 2 * dot, 0))) AS similarity
      FROM d JOIN n na ON na.item_id = item_a JOIN n nb ON nb.item_id = item_b)
"""

ITEM_SIMILARITY_SQL = _LATEST_SQL + "SELECT * FROM s"

ITEM_RECOMMEND_SQL = _LATEST_SQL + """
, b AS (SELECT item_a AS j, item_b AS i, similarity FROM s UNION ALL SELECT item_b, item_a, similarity FROM s),
sc AS (SELECT r.user_id, b.i AS item_id, sum(b.similarity * r.rating) / sum(b.similarity) AS score
       FROM r JOIN b ON r.item_id = b.j GROUP BY ALL),
c AS (SELECT * FROM sc WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = sc.user_id AND r.item_id = sc.item_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank FROM c) WHERE rank <= 10
"""

RATINGS_TABLE_LOAD_SQL = "SELECT user_id, item_id, rating, rated_at FROM ratings"

RECOMMENDER_HOLDOUT_SQL = """
WITH d AS (
  SELECT user_id, item_id, CAST(arg_max(rating, (rated_at, rating)) AS BIGINT) AS rating, max(rated_at) AS rated_at
  FROM ratings WHERE rating IS NOT NULL GROUP BY ALL
), o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, item_id DESC) AS nth,
                count(*) OVER (PARTITION BY user_id) AS n FROM d),
h AS (SELECT * FROM o WHERE nth = 1 AND n > 1),
r AS (SELECT * FROM o WHERE nth > 1 OR n = 1),
l AS (SELECT item_id, sum(rating * rating) AS n2 FROM r GROUP BY item_id),
p AS (SELECT x.item_id AS i, y.item_id AS j, sum(x.rating * y.rating) AS dot
      FROM r x JOIN r y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL),
s AS (SELECT i, j, 1.0 / (1.0 + sqrt(greatest(a.n2 + b.n2 - 2 * dot, 0))) AS similarity
      FROM p JOIN l a ON a.item_id = i JOIN l b ON b.item_id = j)
SELECT h.user_id, h.item_id, CAST(any_value(h.rating) AS INTEGER) AS rating,
       sum(s.similarity * r.rating) / sum(s.similarity) AS prediction
FROM h JOIN r ON r.user_id = h.user_id LEFT JOIN s ON s.i = h.item_id AND s.j = r.item_id GROUP BY h.user_id, h.item_id
"""
