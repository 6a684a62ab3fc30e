"""Visits, access lines, JSON field reports, catalog inventory, raw files and restarts. All rows are made up."""

import datetime as dt

import pytest
from compare import rows_of_spark
from pyspark.sql import functions as F

from lodestar.operators import graph
from lodestar.operators.recommend import dated_ratings, predict_last_ratings
from lodestar.plans import inventory, logs, topics, visits
from lodestar.tables import read_table


def test_a_visit_ends_after_more_than_half_an_hour(spark):
    texts = ["ip=a;time=2026-03-01T10:00:00;act=view;pid=1", "ip=a;time=2026-03-01T10:30:00;act=view;pid=1",
             "ip=a;time=2026-03-01T11:00:01;act=view;pid=2", "ip=a;time=2026-03-01T11:00:02;act=order;plist=1,2,5",
             "ip=a;time=2026-03-01T11:00:02;act=order;plist=1,2", "ip=;time=2026-03-01T10:00:00", "ip=b;time=yesterday", "act=view"]
    log = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)] + [("f", 0, texts[0])], "log_file string, line_no long, line string")
    got = sorted(rows_of_spark(visits.shop_sessions(log)))
    at = lambda h, m, s: dt.datetime(2026, 3, 1, h, m, s)
    assert got == [("a", at(10, 0, 0), at(10, 30, 0), 2, 1, 0, 0), ("a", at(11, 0, 1), at(11, 0, 2), 3, 1, 2, 10)]


def test_access_lines_use_their_own_offset(spark):
    line = '{} - - [{}] "GET / HTTP/1.1" {} {}'
    texts = [line.format("c1", "01/Mar/2026:00:30:00 +0530", 200, 10), line.format("c2", "28/Feb/2026:19:59:59 +0000", 404, "-"),
             line.format("c3", "30/Feb/2026:19:00:00 +0000", 200, 1), line.format("c4", "28/Feb/2026:19:00:00 +0000", 200, 1) + "\n", "text"]
    report = logs.web_traffic_report(spark.createDataFrame([(t,) for t in texts], "message string"))
    assert rows_of_spark(report) == [(dt.datetime(2026, 2, 28, 19), 2, 1, 2, 10)]


def test_json_fields_take_the_type_that_fits_all_values(spark):
    texts = ['{"a":1,"b":{"c":[1,2.5]},"m":{"x":1},"n":null,"E":{}}', ' {"a":9223372036854775808,"b":{"c":[]},"m":"t"} ', '{"a":NaN}', '{"a":true} x',
             "[1]", "7", "", '{"s":"1","f":false}', None]
    lines = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "partition int, offset long, text string")
    assert sorted(rows_of_spark(topics.store_json_schema(lines, "made_up_messages"))) == [
        ("E", "object", 1), ("a", "double", 2), ("b", "object", 2), ("b.c", "array", 2), ("b.c[]", "double", 1), ("f", "boolean", 1),
        ("m", "string", 2), ("n", "string", 0), ("s", "string", 1)]
    assert spark.table("made_up_messages").where("offset = 0").select("message.b.c", "message.m").first() == ([1.0, 2.5], '{"x":1}')
    assert topics.store_json_schema(lines.where("offset = 4"), "made_up_messages").count() == 0


def test_inventory_leaves_the_catalog_as_it_was(spark, small):
    before = {d.name for d in spark.catalog.listDatabases()}
    rows = inventory.catalog_inventory_query(spark, small)
    assert {d.name for d in spark.catalog.listDatabases()} == before
    ratings = read_table(spark, small, "ratings")
    found = {r["column_name"]: r for r in rows.where("table_name = 'ratings'").collect()}
    assert list(found) and all(found[c]["n_nulls"] == ratings.where(F.col(c).isNull()).count() for c in ratings.columns)


def test_a_held_out_rating_does_not_sway_its_prediction(spark):
    rows = [(1, 1, 5, 1), (1, 2, 4, 2), (2, 1, 3, 1), (2, 2, 2, 1), (2, 3, 1, 0), (3, 9, 1, 1)]
    predict = lambda value: {r["user_id"]: r["prediction"] for r in predict_last_ratings(dated_ratings(spark.createDataFrame(
        rows[:1] + [(1, 2, value, 2)] + rows[2:], "user_id long, item_id long, rating int, rated_at long"))).collect()}
    assert predict(4) == predict(1) and set(predict(4)) == {1, 2}


def test_cut_vertices_give_the_same_graph_results(spark, small):
    edges = graph.simple_directed_edges(read_table(spark, small, "follows"))
    for job in (graph.shared_follows, lambda e, part_edges: graph.pagerank(e, 0.15, 1.0, 3, part_edges=part_edges)):
        whole, cut = (sorted(rows_of_spark(job(edges, part_edges=n))) for n in (100_000, 2))
        assert whole == cut and whole
