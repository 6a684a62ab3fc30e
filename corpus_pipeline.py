"""Prepare a document corpus for training: filter, remove near-duplicates and pack into sequences.

Every stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables, and returns a DataFrame. All
but the last return the columns of ``docs``. Any column may hold nulls, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.llm import jaccard, language, packing, toxicity
from lodestar.session import run_dir
from lodestar.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a classifier fitted on the table ``labels`` finds toxic (0.3 and above)."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, folder, "labels")))


def name_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill in the missing values of ``lang``, and leave out documents in no language, as null texts and mere symbols are."""
    return language.keep_identified(docs, language.fit(docs))


def keep_one_of_similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id.

    Rows that repeat an id stay or go together.
    """
    groups = jaccard.similar_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into pieces that fill sequences of 2048 tokens, similar ones side by side."""
    return packing.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("language", name_languages),
    ("near_duplicates", keep_one_of_similar_documents),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written to the shared work folder."""
    docs = read_table(spark, folder, "documents")
    path = run_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return STAGES[-1][1](spark, docs, folder)
