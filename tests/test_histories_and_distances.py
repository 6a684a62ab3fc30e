"""Record histories, follower distances, day loads, rating files and strict JSON. All rows are made up."""

import datetime as dt
from collections import defaultdict, deque

from compare import rows_of_spark
from pyspark.sql import functions as F

from lodestar.operators import graph
from lodestar.plans import rating_files, sales, topics
from lodestar.plans.graph import follow_distance
from lodestar.tables import read_table


def test_follow_distances_equal_a_plain_search(spark, small):
    follows, members = read_table(spark, small, "follows"), read_table(spark, small, "members")
    into = defaultdict(set)
    for r in follows.collect():
        if r["src"] != r["dst"]:
            into[r["dst"]].add(r["src"])
    names = {r["member_id"]: r["username"] for r in members.collect()}
    expected = []
    for target in sorted(names, key=lambda m: (-len(into[m]), m))[:10]:
        steps, queue = {target: 0}, deque([target])
        while queue:
            at = queue.popleft()
            for near in into[at] - steps.keys():
                steps[near] = steps[at] + 1
                queue.append(near)
        expected += [(target, names[target], m, n) for m, n in steps.items() if m in names]
    assert sorted(rows_of_spark(follow_distance(follows, members.select("member_id", "username")))) == sorted(expected)


def test_long_chains_and_cut_vertices_keep_their_distances(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(11)] + [(i, 0) for i in (20, 21, 22, 5)] + [(0, 11)], "src long, dst long")
    targets = spark.createDataFrame([(0,), (99,)], "id long")
    near = {i: i for i in range(5)} | {i: i - 4 for i in range(5, 12)} | {20: 1, 21: 1, 22: 1}
    got = graph.steps_to(edges, targets, part_edges=2, checkpoint_every=3)
    assert sorted(rows_of_spark(got)) == sorted([(0, i, n) for i, n in near.items()] + [(99, 99, 0)])


def test_a_repeated_load_counts_once(spark, tmp_path):
    at = lambda day: dt.datetime(2026, 3, day, 12)
    line = "act=order;time=2026-03-0{}T10:00:00;plist={}"
    rows = [("f", 1, at(1), line.format(1, "1,2,5")), ("f", 2, at(2), line.format(1, "1,1,7")), ("f", 3, at(2), line.format(2, "1,1")),
            ("f", 4, at(2), "act=order;time=soon;plist=1,1,1")]
    log = spark.createDataFrame(rows + rows[:1], "log_file string, line_no long, received_at timestamp, line string")
    day = lambda d: dt.date(2026, 3, d)
    for load_no, d in enumerate([1, 2, 2, 1]):
        sales.load_received_day(log, day(d), load_no, str(tmp_path / "sales"))
    assert sorted(rows_of_spark(sales.sales_by_load(spark.read.parquet(str(tmp_path / "sales"))))) == [
        (day(1), day(1), 1, 1, 10), (day(2), day(1), 1, 2, 17), (day(2), day(2), 1, 1, 0)]


def test_rating_lines_are_set_aside_with_a_reason(spark):
    files = {"a": ["﻿Item, USER,note,rating", "7,1,x,5\r", " 7 ,\t+2,,", "", " \r", "item,user,NOTE,Rating", "7,1,x", "7,,x,5", "7,1,x,5.0",
                   "9223372036854775808,1,x,5"],
             "b": ["user,item,time,time", "1,2,3,4"], "c": ["1,2,3"]}
    lines = spark.createDataFrame([(f, i, t) for f, texts in files.items() for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    got = {(r["file_name"], r["line_no"]): tuple(r)[3:] for r in rating_files.parse_rating_lines(lines).collect()}
    assert {k: v[:4] for k, v in got.items() if v[4] is None} == {("a", 1): (1, 7, 5, None), ("a", 2): (2, 7, None, None)}
    assert {k: v[4] for k, v in got.items() if v[4]} == {
        ("a", 6): "fields", ("a", 7): "number", ("a", 8): "number", ("a", 9): "number", ("b", 0): "header", ("b", 1): "header", ("c", 0): "header"}


def test_text_that_is_nearly_json_gives_nulls(spark):
    texts = ['{"owner":"a","age":14}', "{'owner':'a','age':14}", '{"owner":"a\tb","age":14}', '{"owner":"a","age":14} x', '{"owner":"a","age":14']
    docs = topics.store_documents(spark.createDataFrame([(0, i, None, t) for i, t in enumerate(texts)],
                                                        "partition int, offset long, ts timestamp, text string"))
    assert [r["offset"] for r in docs.where(F.col("doc").isNotNull()).collect()] == [0]
    assert [r["owner"] for r in topics.store_json_paths(docs).orderBy("offset").collect()] == ["a", None, None, None, None]
    assert rows_of_spark(topics.store_teen_owners(spark, docs, "made_up_owners")) == [(0, 0, "a", 14)]
    assert rows_of_spark(topics.store_owners_by_age(docs)) == [(1, "a")]
