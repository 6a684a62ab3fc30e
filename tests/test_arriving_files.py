"""Streams give the same result however their table is cut into files, and equal plain SQL over the whole table."""

import os

import pytest
from compare import assert_same_rows, rows_of_spark
from conftest import data_dir

from lodestar.streaming import online
from lodestar.tables import read_table, table_path


def cut(spark, tmp_path, folder, table, files=5):
    """The table in several files, each holding rows from all over it."""
    read_table(spark, os.path.join(data_dir(), folder), table).repartition(files).write.parquet(table_path(str(tmp_path), table))
    return str(tmp_path)


@pytest.mark.parametrize("query", [online.stream_linear_regression_query, online.stream_kmeans_query])
def test_online_models_over_several_files(spark, tmp_path, small, query):
    whole, parts = (rows_of_spark(query(spark, folder), 4) for folder in (small, cut(spark, tmp_path, "sf0.001", "point_lines")))
    assert len(whole) > 0
    assert_same_rows(parts, whole, query.__name__)


def test_replay_of_a_single_file_is_read_by_all_cores(spark, tmp_path):
    from lodestar.sources.replay import stage_batches
    cores = spark.sparkContext.defaultParallelism
    words = spark.range(0, 4000, 1, 1).selectExpr("timestamp_seconds(id * 7 % 4000) as at", "id")
    assert stage_batches(words, "at", str(tmp_path / "input"), 4) == cores
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "input")).collect()) == list(range(4000))


def test_a_cluster_keeps_no_more_state_partitions_than_cores():
    from types import SimpleNamespace
    from lodestar.streaming.sinks import state_partitions
    context = SimpleNamespace(master="spark://made-up-for-this-test:7077", defaultParallelism=12)
    assert state_partitions(SimpleNamespace(conf={"spark.sql.shuffle.partitions": "200"}, sparkContext=context)) == 12
