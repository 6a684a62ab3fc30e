"""Small hand-built inputs with known answers, including the odd cases each parser must handle."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.functions.logs import parse_syslog
from lodestar.functions.text import is_int32, split_dropping_trailing
from lodestar.operators import cells as cell_ops
from lodestar.operators import graph as g
from lodestar.operators.ordering import with_position
from lodestar.operators.recommend import item_similarity, latest_ratings, recommend
from lodestar.plans import articles, shop, topics
from lodestar.plans.points import parse_points
from lodestar.streaming.online import gradient_descent

TOKEN_LINES = [
    "a,123,456,789,11344,2142,123",
    "b,1234,124,1234,123,123",
    "c,123,4123,5435,1231,5345",
    "d,123,456,789,113,2142,143",
    "e,123,446,789,14,2142,113",
    "f,123,446,789,14,2142,1113,323",
]
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def metric_lines(spark, lines):
    rows = [(0, i, T0 + dt.timedelta(seconds=i), text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "partition int, offset bigint, ts timestamp, text string")


def test_split_drops_trailing_empty_tokens(spark):
    df = spark.createDataFrame([("a,,1,,",), ("",), (",,",), ("x",)], "s string")
    got = [r[0] for r in df.select(split_dropping_trailing("s", ",")).collect()]
    assert got == [["a", "", "1"], [], [], ["x"]]


def test_int32_rule(spark):
    tokens = ["500", "-7", "+7", "1.5", "2147483648", " 7", "", "2147483647", "-2147483648", "٣"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r[0] for r in df.select(is_int32("t")).collect()]
    assert got == [True, True, True, False, False, False, False, True, True, False]


def test_token_line_reports(spark):
    lines = metric_lines(spark, TOKEN_LINES)
    sums = {r["name"]: r["total"] for r in topics.metrics_row_sum(lines).collect()}
    assert sums == {"a": 14977, "b": 2838, "c": 16257, "d": 3766, "e": 3627, "f": 4950}
    buckets = {r["bucket"]: r["s"] for r in topics.metrics_buckets(lines).groupBy("bucket").agg(F.sum("n").alias("s")).collect()}
    assert buckets == {"above_500": 16, "at_most_500": 19, "not_integer": 6}
    contains = topics.metrics_contains_tokens(lines).agg(F.sum("n")).first()[0]
    assert contains == 14
    first = topics.metrics_first_fields(lines).first()
    assert (first["text"], first["lines"]) == ("abcdef", 6)
    counts = {r["token"]: r["n"] for r in topics.metrics_tokens(lines).groupBy("token").count().withColumnRenamed("count", "n").collect()}
    assert len(counts) == 23 and counts["123"] == 8 and counts["789"] == 4 and counts["2142"] == 4


def test_first_fields_of_empty_input(spark):
    out = topics.metrics_first_fields(metric_lines(spark, [])).first()
    assert (out["text"], out["lines"]) == ("", 0)


def shop_log(spark, lines):
    return spark.createDataFrame([("f1", i + 1, line) for i, line in enumerate(lines)],
                                 "log_file string, line_no bigint, line string")


def test_top_products_on_a_tiny_log(spark):
    log = shop_log(spark, [
        "ip=a;act=order;uid=1;plist=007,2,100,008,1,50;end=1",
        "ip=b;act=view;uid=2;pid=008;end=1",
        "ip=c;act=order;uid=3;plist=008,3,50,009,1,300;end=1",
        "ip=d;act=order;plist=010,1,;end=1",
        "ip=e;act=order;plist=011,x,5;end=1",
        "ip=f;act=order;plist=;end=1",
        "ip=g;act=orders;plist=012,9,9;end=1",
    ])
    ranked = [(r["rank"], r["product_id"], r["revenue"]) for r in shop.top_products(log, 20).orderBy("rank").collect()]
    assert ranked == [(1, "009", 300), (2, "007", 200), (3, "008", 200)]
    lines = [r[0] for r in shop.report_lines(shop.top_products(log, 20)).collect()]
    assert lines == ["01,009", "02,007", "03,008"]
    reasons = {r["line_no"]: r["reason"] for r in shop.order_log_quarantine(log).collect()}
    assert reasons == {4: "ragged", 5: "not_integer", 6: "empty"}


def test_copies_count_once_but_repeated_text_counts_again(spark):
    line = "ip=a;act=order;plist=1,2,3;end=1"
    log = spark.createDataFrame([("f", 1, line), ("f", 1, line), ("f", 2, line)], "log_file string, line_no bigint, line string")
    assert shop.top_products(log, 5).first()["revenue"] == 12


def test_large_amounts_do_not_wrap(spark):
    log = shop_log(spark, ["act=order;plist=1,2147483647,2147483647;end=1"])
    assert shop.order_items(log).first()["amount"] == 2147483647 * 2147483647


def test_keyword_counts_are_non_overlapping_and_case_sensitive(spark):
    df = spark.createDataFrame([(1, "abcabab"), (2, "ABab"), (3, "aaaa")], "id bigint, text string")
    got = {r["id"]: r["summary"] for r in articles.keyword_counts(df, "id", "text", ("ab", "zz", "aa")).collect()}
    assert got[1] == "ab:3,zz:0,aa:0,wordSum:3"
    assert got[2] == "ab:1,zz:0,aa:0,wordSum:1"
    assert got[3] == "ab:0,zz:0,aa:2,wordSum:2"


FOLLOWS = [(2, 1), (4, 1), (1, 2), (6, 3), (7, 3), (7, 6), (6, 7), (3, 7)]
USERS = [(1, "u1"), (2, "u2"), (3, "u3"), (4, "u4"), (6, "u6"), (7, "u7"), (8, "u8")]


def test_canonical_pagerank_and_triangles(spark):
    edges = spark.createDataFrame(FOLLOWS, "src bigint, dst bigint")
    users = spark.createDataFrame(USERS, "member_id bigint, username string")
    ranks = g.name_vertices(g.pagerank(g.canonical_edges(edges), 0.0001, 0.0001, 10), users)
    got = {r["member_id"]: r["rank"] for r in ranks.collect()}
    expected = {1: 0.0001, 2: 0.00016666, 3: 0.0001, 4: 0.00013333, 6: 0.00013333, 7: 0.000299976667}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-4)
    tri = {r["member_id"]: r["triangles"] for r in g.name_vertices(g.triangle_count(edges), users).collect()}
    assert tri == {1: 0, 2: 0, 3: 1, 4: 0, 6: 1, 7: 1}
    weights = {(r["src"], r["dst"]): r["weight"] for r in g.edge_weights(g.canonical_edges(edges)).collect()}
    assert weights[(1, 2)] == pytest.approx(1 / 3) and weights[(6, 7)] == pytest.approx(1 / 2)


def test_directed_pagerank_matches_power_iteration(spark):
    edges = spark.createDataFrame(FOLLOWS + [(7, 6), (5, 5)], "src bigint, dst bigint")
    simple = sorted({(s, d) for s, d in FOLLOWS + [(7, 6)] if s != d})
    verts = sorted({v for e in simple for v in e})
    out = {v: sum(1 for s, _ in simple if s == v) for v in verts}
    r = {v: 1.0 for v in verts}
    for _ in range(10):
        r = {v: 0.15 + 0.85 * sum(r[s] / out[s] for s, d in simple if d == v) for v in verts}
    got = {row["id"]: row["rank"] for row in g.pagerank(g.simple_directed_edges(edges), 0.15, 1.0, 10).collect()}
    assert set(got) == set(verts)
    for v in verts:
        assert got[v] == pytest.approx(r[v], rel=1e-12)


ITEM_RATINGS = [(1, 1, 5), (1, 2, 4), (1, 3, 5), (2, 1, 4), (2, 2, 5), (2, 3, 4), (3, 1, 5), (3, 2, 4),
                (4, 1, 1), (4, 2, 2), (5, 1, 2), (5, 2, 1), (5, 3, 1)]


def test_item_similarity_and_recommendation(spark):
    ratings = spark.createDataFrame([(u, i, r, 0) for u, i, r in ITEM_RATINGS],
                                    "user_id bigint, item_id bigint, rating int, rated_at bigint")
    reduced = latest_ratings(ratings)
    sims = {(r["item_a"], r["item_b"]): r["similarity"] for r in item_similarity(reduced, chunk=1).collect()}
    assert sims[(1, 3)] == pytest.approx(1 / (1 + math.sqrt(27)))
    assert sims[(2, 3)] == pytest.approx(1 / (1 + math.sqrt(22)))
    recs = {(r["user_id"], r["item_id"]): r["score"] for r in recommend(reduced, item_similarity(reduced), 10).collect()}
    assert recs[(3, 3)] == pytest.approx(4.4787264, abs=1e-6)
    assert recs[(4, 3)] == pytest.approx(1.5212735, abs=1e-6)
    assert set(recs) == {(3, 3), (4, 3)}


def test_similarity_does_not_depend_on_chunk_size(spark):
    rows = [(u, i, (u * i) % 5 + 1, 0) for u in range(1, 6) for i in range(1, 40) if (u + i) % 3]
    ratings = latest_ratings(spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating int, rated_at bigint"))
    a = sorted(tuple(r) for r in item_similarity(ratings, chunk=512).collect())
    b = sorted(tuple(r) for r in item_similarity(ratings, chunk=4).collect())
    assert len(a) == len(b) and all(x[:2] == y[:2] and x[2] == pytest.approx(y[2]) for x, y in zip(a, b))


def test_latest_rating_wins_and_nulls_are_ignored(spark):
    rows = [(1, 1, 2, 10), (1, 1, 5, 20), (1, 1, None, 30), (1, 2, 3, 5), (1, 2, 4, 5)]
    got = {(r[0], r[1]): r[2] for r in latest_ratings(spark.createDataFrame(
        rows, "user_id bigint, item_id bigint, rating int, rated_at bigint")).collect()}
    assert got == {(1, 1): 5, (1, 2): 4}


BASKETS = """HR_higher,SBP_normal,DBP_lower,MBP_normal,RR_lower,SPO2_normal
HR_normal,SBP_higher,DBP_normal,MBP_higher,RR_normal,SPO2_normal
HR_normal,SBP_normal,DBP_higher,MBP_higher,RR_normal,SPO2_normal
HR_normal,SBP_normal,DBP_lower,MBP_lower,RR_lower,SPO2_normal
HR_higher,SBP_normal,DBP_normal,MBP_normal,RR_normal,SPO2_normal
HR_normal,SBP_normal,DBP_lower,MBP_normal,RR_lower,SPO2_normal
HR_normal,SBP_normal,DBP_lower,MBP_normal,RR_lower,SPO2_normal
HR_higher,SBP_higher,DBP_normal,MBP_normal,RR_lower,SPO2_normal
HR_higher,SBP_higher,DBP_higher,MBP_higher,RR_lower,SPO2_normal
HR_normal,SBP_higher,DBP_normal,MBP_normal,RR_normal,SPO2_normal
HR_normal,SBP_higher,DBP_normal,MBP_higher,RR_normal,SPO2_normal
HR_normal,SBP_normal,DBP_lower,MBP_normal,RR_lower,SPO2_lower
HR_normal,SBP_higher,DBP_lower,MBP_normal,RR_normal,SPO2_normal
HR_normal,SBP_normal,DBP_normal,MBP_normal,RR_lower,SPO2_normal
HR_normal,SBP_higher,DBP_higher,MBP_higher,RR_normal,SPO2_normal
HR_normal,SBP_higher,DBP_normal,MBP_normal,RR_lower,SPO2_normal
HR_normal,SBP_normal,DBP_lower,MBP_lower,RR_lower,SPO2_normal"""


def test_frequent_itemsets_of_vital_signs(spark):
    baskets = spark.createDataFrame([(sorted(set(line.split(","))),) for line in BASKETS.split("\n")], "items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in shop.frequent_itemsets(baskets, 10).collect()}
    assert got == {("SPO2_normal",): 16, ("HR_normal",): 13, ("HR_normal", "SPO2_normal"): 12,
                   ("MBP_normal",): 10, ("RR_lower",): 10}


def test_regression_step_rule_matches_published_prediction():
    x = np.array([1.0, 2.0, 0.0])
    w, steps = gradient_descent(np.zeros(3), np.outer(x, x), 9527.0 * x, 1, step_size=0.1)
    assert steps == 24
    assert w @ np.array([100.0, 200.0, 300.0]) == pytest.approx(945033.2506427156, rel=1e-12)
    assert w @ np.array([66.0, 78.0, 89.0]) == pytest.approx(419594.7632853657, rel=1e-12)


def test_point_lines_parse_and_flag(spark):
    lines = ["1.5,1 2 3", "  2,4\t5  6\r", "", ",1 2 3", "3,1 2", "4,1 2 3 4", "5,a b c", "nan", "-1e2,.5 -2. +3"]
    df = spark.createDataFrame([("f", i, "train", T0, l) for i, l in enumerate(lines)],
                               "file_name string, line_no int, stream string, arrived_at timestamp, line string")
    got = {r["line_no"]: (r["label"], r["features"], r["valid"]) for r in parse_points(df).collect()}
    assert got[0] == (1.5, [1.0, 2.0, 3.0], True)
    assert got[1] == (2.0, [4.0, 5.0, 6.0], True)
    assert got[8] == (-100.0, [0.5, -2.0, 3.0], True)
    assert all(got[i] == (None, None, False) for i in (2, 3, 4, 5, 6, 7))


def test_cells_put_get_render_delete(spark):
    puts = spark.createDataFrame([(str(k), "f", "a", str(k).encode(), 1) for k in range(1, 6)],
                                 "row_key string, family string, qualifier string, value binary, version bigint")
    latest = cell_ops.latest_cells(puts)
    keys = spark.createDataFrame([("1",), ("1",), ("9",)], "row_key string")
    got = cell_ops.render_rows(cell_ops.get_rows(latest, keys)).collect()
    assert [(r["row_key"], r["text"]) for r in got] == [("1", "1:(a,1)")]
    all_keys = spark.createDataFrame([(str(k),) for k in range(1, 6)], "row_key string")
    assert cell_ops.delete_rows(latest, all_keys).count() == 0


def test_latest_cell_rules(spark):
    counter = (123456789).to_bytes(8, "big", signed=True)
    negative = (-5).to_bytes(8, "big", signed=True)
    rows = [("r", "info", "name", b"old", 1), ("r", "info", "name", b"new", 2), ("r", "info", "name", b"new", 2),
            ("r", "info", "city", b"A", 5), ("r", "info", "city", b"B", 5), ("r", "stat", "counter", counter, 1),
            ("s", "stat", "counter", negative, 1), ("s", "info", "email", b"", 1), ("s", "info", "a", b"\xffok", 1)]
    puts = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value binary, version bigint")
    latest = cell_ops.latest_cells(puts)
    got = {(r[0], r[2]): bytes(r[3]) for r in latest.collect()}
    assert got[("r", "name")] == b"new" and got[("r", "city")] == b"B"
    text = {r["row_key"]: r["text"] for r in cell_ops.render_rows(latest).collect()}
    assert text["r"] == "r:(city,B)(name,new)(counter,123456789)"
    assert text["s"] == "s:(a,�ok)(email,)(counter,-5)"


def test_syslog_parse(spark):
    recv = dt.datetime(2026, 1, 5, 2, 0, tzinfo=dt.timezone.utc)
    rows = [("syslog", "h", recv, "Jan  5 01:02:03 web1 sshd[42]: accepted"),
            ("syslog", "h", recv, "Jan 05 01:02:03 web1 cron: ran"),
            ("syslog", "h", recv, "Dec 31 23:59:59 web1 cron: last year"),
            ("syslog", "h", recv, "not a syslog line"),
            ("nginx", "h", recv, "Jan  5 01:02:03 web1 sshd[42]: accepted")]
    df = spark.createDataFrame(rows, "type string, host string, received_at timestamp, message string")
    got = parse_syslog(df).collect()
    assert [r["matched"] for r in got] == [True, True, True, False, False]
    assert (got[0]["syslog_hostname"], got[0]["syslog_program"], got[0]["syslog_pid"], got[0]["syslog_message"]) == \
        ("web1", "sshd", 42, "accepted")
    assert got[1]["syslog_pid"] is None
    assert got[0]["syslog_timestamp"].replace(tzinfo=None) == dt.datetime(2026, 1, 5, 1, 2, 3) or \
        got[0]["syslog_timestamp"] == dt.datetime(2026, 1, 5, 1, 2, 3)
    assert got[2]["syslog_timestamp"].year == 2025
    assert (got[0]["facility"], got[0]["severity"], got[3]["facility"]) == (1, 5, None)
    assert got[4]["syslog_message"] is None and got[4]["received_from"] == "h"


def test_with_position_is_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    ranked = with_position(df, [F.col("g"), F.col("k")], partitions=7).collect()
    positions = sorted(r["position"] for r in ranked)
    assert positions == list(range(1, 5001))
    by_pos = [(r["g"], r["k"]) for r in sorted(ranked, key=lambda r: r["position"])]
    assert by_pos == sorted(by_pos)


def test_online_kmeans_step_matches_published_labels():
    from lodestar.streaming.online import kmeans_step
    centres, weights = np.array([[0.0, 0.0, 0.0], [20.0, 20.0, 0.0]]), np.zeros(2)
    pts = np.array([[1.0, 2.0, 0.0], [4.0, 5.0, 0.0], [21.0, 22.0, 0.0]])
    labels = np.array([np.argmin(((centres - p) ** 2).sum(1)) for p in pts])
    sums = np.array([pts[labels == j].sum(0) for j in range(2)])
    counts = np.array([(labels == j).sum() for j in range(2)], dtype=float)
    centres, weights = kmeans_step(centres, weights, sums, counts)
    assert np.allclose(centres, [[2.5, 3.5, 0.0], [21.0, 22.0, 0.0]])
    nearest = [int(np.argmin(((centres - np.array(p)) ** 2).sum(1))) for p in ([7, 8, 9], [17, 18, 19])]
    assert nearest == [0, 1]


def test_online_kmeans_revives_a_dead_cluster():
    from lodestar.streaming.online import kmeans_step
    centres, weights = kmeans_step(np.zeros((2, 2)), np.zeros(2), np.array([[4.0, 4.0], [0.0, 0.0]]), np.array([2.0, 0.0]))
    assert weights[0] == weights[1] == 1.0
    assert np.allclose(centres[0], [2.0, 2.0]) and np.allclose(centres[1], [2.0, 2.0])
