"""The corpus pipeline stage by stage, on small made-up documents with nulls, repeated rows and more columns."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, key string, value string, name string"


def documents(named=True):
    draw = random.Random(6)
    english, french = ["the", "and", "with", "thing", "other", "that", "which"], ["le", "que", "avec", "chose", "autre", "cette", "nous"]
    rows = []
    for i in range(60):
        words = [draw.choice(french if i % 2 else english) + draw.choice(["", "s", "t"]) for _ in range(40)]
        rows.append((i, " ".join(words), ("fr" if i % 2 else "en") if named and i % 5 else None, None, "k", "v", None))
    copy = rows[3][1]
    return rows + [(100, copy, None, "x", None, "v", "n"), (100, copy, None, "x", None, "v", "n"), (101, None, "en", None, None, None, None),
                   (102, "12 -- 34", None, None, None, None, None), (None, copy + " more", None, None, None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, 0, 0), (2, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("named", [True, False])
def test_language_stage_keeps_texts_and_names_them(spark, folder, named):
    docs = spark.createDataFrame(documents(named), COLUMNS)
    kept = corpus_pipeline.name_languages(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len(rows) == len(documents()) - 2 and not {101, 102} & {r["doc_id"] for r in rows}
    assert [r["lang"] for r in rows if r["doc_id"] in (0, 5)] == (["en", "fr"] if named else [None, None])


def test_one_document_of_each_group_stays(spark, folder):
    docs = spark.createDataFrame(documents(), COLUMNS)
    kept = corpus_pipeline.keep_one_of_similar_documents(spark, docs, folder)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and 3 in ids and 100 not in ids and {0, 1, 2, 101, 102} <= set(ids)


def test_every_stage_takes_odd_rows_and_empty_tables(spark, folder):
    for rows in (documents(), []):
        docs = spark.createDataFrame(rows, COLUMNS)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folder)
            assert kept.columns == docs.columns and (kept.count() > 40 if rows else kept.count() == 0)
        pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert pieces.select("doc_id").distinct().count() == (len({r[0] for r in rows}) if rows else 0)


def test_the_whole_pipeline(spark, folder):
    spark.createDataFrame(documents(), COLUMNS).write.parquet(f"{folder}/documents.parquet")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert {0, 1, 2, 3} <= packed and not {100, 101, 102} & packed
