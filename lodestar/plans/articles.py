"""Article jobs: word counts, place-name keyword lines, a repeatable split, TF-IDF
weights, Naive Bayes classification and a document-collection round trip."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import count_occurrences
from lodestar.operators.features import spread_split_side, term_weights, word_count
from lodestar.session import run_dir
from lodestar.sources.files import read_documents, write_documents
from lodestar.tables import read_table

# The fourteen place names counted in every article, in report order.
PLACE_NAMES = (
    "Varnhollow", "Quillmere", "Ostrabay", "Tessaline", "Brambleford", "Kelvoria", "Duneholt",
    "Marrowgate", "Sylvanport", "Crestwick", "Faylinn", "Rookmoor", "Ebberlyn", "Zantovar",
)

HASH_FEATURES = 1 << 18
SPLIT_SEED = 42


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "articles")


def article_word_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every space-separated token over all bodies, case and punctuation kept."""
    return word_count(_articles(spark, folder).select("body"), "body", " ")


def keyword_counts(df: DataFrame, id_col: str, text_col: str, words=PLACE_NAMES) -> DataFrame:
    """Per row: non-overlapping, case-sensitive counts of each word, their sum and a summary line."""
    counts = [count_occurrences(text_col, w) for w in words]
    total = sum(counts[1:], counts[0])
    parts = [F.concat(F.lit(f"{w}:"), c.cast("string")) for w, c in zip(words, counts)]
    summary = F.concat_ws(",", *parts, F.concat(F.lit("wordSum:"), total.cast("string")))
    return df.select(id_col, total.alias("word_sum"), summary.alias("summary"))


def keyword_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per article: counts of the fourteen place names, their sum and a summary line."""
    return keyword_counts(_articles(spark, folder), "article_id", "body")


def article_split(df: DataFrame, train_share: float = 0.7, seed: int = SPLIT_SEED) -> DataFrame:
    return df.select("article_id", spread_split_side("article_id", train_share, seed).alias("side"))


def article_split_query(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 70/30 train/test side per article, from its id and a seed."""
    return article_split(_articles(spark, folder))


def article_term_weights_query(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weight of every (article, term) pair."""
    return term_weights(_articles(spark, folder).select("article_id", "body"), "article_id", "body")


def classification_pipeline() -> Pipeline:
    """Lower-case, split on whitespace, hash term counts, weight by IDF, multinomial Naive Bayes."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="body", outputCol="words", pattern=r"\s+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
    ])


def text_classification(df: DataFrame, model_path: str | None = None, seed: int = SPLIT_SEED):
    """Train on a 70% split by article id, predict the rest; returns (predictions, accuracy)."""
    labelled = (df.where(F.col("category").isNotNull())
                .withColumn("label", F.col("category").try_cast("double"))
                .where(F.col("label").isNotNull())
                .withColumn("side", spread_split_side("article_id", 0.7, seed)))
    train = labelled.where(F.col("side") == "train")
    test = labelled.where(F.col("side") == "test")
    model = classification_pipeline().fit(train)
    if model_path:
        model.write().save(model_path)
    scored = model.transform(test).select(
        "article_id", "category", F.col("prediction").cast("int").cast("string").alias("prediction"))
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("category")).cast("double"))).first()[0]
    return scored, accuracy


def text_classification_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for held-out articles; the model and the test accuracy are saved."""
    out = run_dir(spark, "text_classification")
    scored, accuracy = text_classification(_articles(spark, folder), model_path=f"{out}/model")
    scored.write.parquet(f"{out}/predictions")
    spark.createDataFrame([(json.dumps({"accuracy": accuracy}),)], "value string") \
        .coalesce(1).write.text(f"{out}/metrics")
    return spark.read.parquet(f"{out}/predictions")


DOCUMENT_SCHEMA = "_id string, category string, body string"


def article_document_copy_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write articles as JSON documents keyed by ``_id`` and read the collection back; a difference is an error."""
    out = run_dir(spark, "article_documents")
    docs = _articles(spark, folder).select(F.col("article_id").cast("string").alias("_id"), "category", "body")
    write_documents(docs, f"{out}/collection")
    copied = read_documents(spark, f"{out}/collection", DOCUMENT_SCHEMA)
    digest = [F.count("*"), F.sum(F.xxhash64("_id", "category", "body").cast("decimal(38,0)"))]
    if docs.agg(*digest).first() != copied.agg(*digest).first():
        raise RuntimeError("the document collection differs from the articles")
    return copied


ARTICLE_WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(body, ' ')) AS word FROM articles)
WHERE word <> '' GROUP BY word
"""

KEYWORD_COUNTS_SQL = "SELECT article_id, " + " + ".join(
    f"CAST((length(body) - length(replace(body, '{w}', ''))) / {len(w)} AS BIGINT)" for w in PLACE_NAMES
) + " AS word_sum, concat(" + ", ".join(
    f"'{w}:', CAST((length(body) - length(replace(body, '{w}', ''))) // {len(w)} AS VARCHAR), ','"
    for w in PLACE_NAMES
) + ", 'wordSum:', CAST(" + " + ".join(
    f"(length(body) - length(replace(body, '{w}', ''))) // {len(w)}" for w in PLACE_NAMES
) + " AS VARCHAR)) AS summary FROM articles"

ARTICLE_TERM_WEIGHTS_SQL = r"""
WITH t AS (
  SELECT article_id, unnest(regexp_split_to_array(lower(body), '\s+')) AS term FROM articles
), tf AS (
  SELECT article_id, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY ALL
), d AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT article_id, term, tf, tf * ln(((SELECT count(*) FROM articles) + 1) / (df + 1)) AS weight
FROM tf JOIN d USING (term)
"""

ARTICLE_DOCUMENT_COPY_SQL = "SELECT CAST(article_id AS VARCHAR) AS _id, category, body FROM articles"
