"""Queries without a fixed answer, checked by laws, brute force or round trips on the small tables."""

import collections
import itertools
import math
import os
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.operators.clustering import cluster_summary
from lodestar.plans import articles, cells, clicks, points, shop
from lodestar.streaming import online
from lodestar.tables import read_table, table_path


def chat_word_totals(folder):
    con = duckdb.connect()
    values = con.execute(f"SELECT value FROM read_parquet('{table_path(folder, 'topic_messages')}') WHERE topic = 'chat'").fetchall()
    counts = collections.Counter()
    for (v,) in values:
        counts.update(t for t in bytes(v).decode("utf-8", "replace").split(" ") if t)
    return counts


def test_article_split_is_disjoint_complete_and_repeatable(spark, medium):
    a = {r["article_id"]: r["side"] for r in articles.article_split_query(spark, medium).collect()}
    b = {r["article_id"]: r["side"] for r in articles.article_split_query(spark, medium).collect()}
    n = read_table(spark, medium, "articles").count()
    assert a == b and len(a) == n
    share = sum(1 for s in a.values() if s == "train") / n
    assert abs(share - 0.7) <= (0.01 if n >= 10_000 else 0.05)


def test_split_share_on_many_keys(spark):
    from lodestar.operators.features import split_side
    df = spark.range(0, 200_000).select(split_side("id", 0.7, 42).alias("side"))
    share = df.where("side = 'train'").count() / 200_000
    assert abs(share - 0.7) <= 0.01


def test_text_classification_accuracy(spark, medium):
    _, accuracy = articles.text_classification(read_table(spark, medium, "articles"))
    assert accuracy >= 0.80


def test_kmeans_laws(spark, small):
    assigned = points.clustered_points(spark, small).collect()
    valid = points.parse_points(read_table(spark, small, "point_lines")).where("valid").count()
    assert len(assigned) == valid
    by_cluster = collections.defaultdict(list)
    for r in assigned:
        by_cluster[r["cluster"]].append(np.array(r["features"]))
    assert sorted(by_cluster) == list(range(points.K))
    centres = {c: np.mean(v, axis=0) for c, v in by_cluster.items()}
    for r in assigned:
        x = np.array(r["features"])
        own = np.sum((x - centres[r["cluster"]]) ** 2)
        assert all(own <= np.sum((x - c) ** 2) * (1 + 1e-9) + 1e-12 for c in centres.values())
    report = cluster_summary(spark.createDataFrame(
        [(r["cluster"], r["features"]) for r in assigned], "cluster int, features array<double>"), 3).collect()
    assert sum(r["n"] for r in report) == valid
    for r in report:
        assert np.allclose(r["centre"], centres[r["cluster"]])


def test_frequent_itemsets_against_enumeration(spark, small):
    log = read_table(spark, small, "shop_log").select("log_file", "line_no", "line")
    baskets = [set(r["items"]) for r in shop.order_baskets(log).collect()]
    got = {tuple(r["items"]): r["freq"] for r in shop.frequent_itemsets(shop.order_baskets(log), 10).collect()}
    counts = collections.Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            if k > 4:
                break
            for combo in itertools.combinations(sorted(b), k):
                counts[combo] += 1
    expected = {c: n for c, n in counts.items() if n >= 10}
    assert {k: v for k, v in got.items() if len(k) <= 4} == expected
    top = shop.itemsets_top3(spark.createDataFrame([(list(k), v) for k, v in got.items()], "items array<string>, freq bigint"))
    for r in top.collect():
        ranked = sorted(((-v, ",".join(k)) for k, v in got.items() if len(k) >= 2 and r["product_id"] in k))
        assert (-r["freq"], ",".join(r["items"])) == ranked[r["position"] - 1]


def test_cells_render_and_pivot_against_python(spark, small):
    con = duckdb.connect()
    puts = con.execute(f"SELECT row_key, family, qualifier, value, version FROM read_parquet('{table_path(small, 'cell_puts')}')").fetchall()
    best = {}
    for rk, fam, q, v, ver in puts:
        key = (rk, fam, q)
        cand = (ver, bytes(v))
        if key not in best or cand > best[key]:
            best[key] = cand

    def show(q, v):
        if q == "counter":
            return str(int.from_bytes(v, "big", signed=True)) if len(v) == 8 else ""
        return v.decode("utf-8", "replace")

    rows = collections.defaultdict(list)
    for (rk, fam, q), (_, v) in best.items():
        rows[rk].append((fam, q, show(q, v)))
    expected = {rk: rk + ":" + "".join(f"({q},{t})" for _, q, t in sorted(cs)) for rk, cs in rows.items()}
    got = {r["row_key"]: r["text"] for r in cells.cells_render_query(spark, small).collect()}
    assert got == expected
    pivot = {r["row_key"]: r for r in cells.cells_to_rows_query(spark, small).collect()}
    for rk, cs in rows.items():
        d = {(f, q): t for f, q, t in cs}
        assert pivot[rk]["name"] == d.get(("info", "name"))
        counter = d.get(("stat", "counter"))
        assert pivot[rk]["counter"] == (int(counter) if counter else None)


def test_members_to_cells(spark, small):
    got = sorted((r["row_key"], r["family"], r["qualifier"], bytes(r["value"])) for r in cells.members_to_cells_query(spark, small).collect())
    con = duckdb.connect()
    members = con.execute(f"SELECT member_id, username, full_name FROM read_parquet('{table_path(small, 'members')}')").fetchall()
    expected = sorted([(str(m), "info", "username", u.encode()) for m, u, _ in members if u is not None]
                      + [(str(m), "info", "full_name", f.encode()) for m, _, f in members if f is not None])
    assert got == expected


def test_click_model_reload_scores_like_the_original(spark, small):
    imps = clicks.distinct_impressions(read_table(spark, small, "ad_impressions"))
    model, dictionary, _, test = clicks.train_click_model(imps)
    before = {r["id"]: (r["prediction"], r["probability"]) for r in clicks.score(model, imps, dictionary).collect()}
    after = {r["id"]: (r["prediction"], r["probability"]) for r in clicks.click_model_rescore_query(spark, small).collect()}
    assert set(before) == set(after)
    assert all(before[k][0] == after[k][0] and before[k][1] == pytest.approx(after[k][1]) for k in before)


def test_both_code_lookups_agree(spark, small):
    imps = clicks.distinct_impressions(read_table(spark, small, "ad_impressions"))
    d = clicks.category_dictionary(imps)
    a = clicks.feature_vectors(clicks.encode(imps, d))
    b = clicks.feature_vectors(clicks.encode(imps, d, max_broadcast_rows=0))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def test_stream_linear_regression_against_row_by_row(spark, small):
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_name, line_no, stream, arrived_at, line FROM read_parquet('{table_path(small, 'point_lines')}')").fetchall()
    files = {}
    for f, ln, s, a, line in rows:
        text = re.sub(r"^[ \t\r]+|[ \t\r]+$", "", line)
        if "," not in text:
            continue
        label, rest = text.split(",", 1)
        toks = [t for t in re.split(r"\s+", rest) if t]
        if NUMBER.match(label) and len(toks) == 3 and all(NUMBER.match(t) for t in toks):
            files.setdefault((a, f, s), []).append((ln, float(label), [float(t) for t in toks]))
    w = np.zeros(3)
    expected = {}
    for (a, f, s), pts in sorted(files.items(), key=lambda kv: kv[0]):
        x = np.array([p[2] for p in pts])
        y = np.array([p[1] for p in pts])
        if s == "train":
            m = np.mean((x * x).sum(axis=1))
            for t in range(1, 51) if m else ():
                prev, w = w, w - (x.T @ (x @ w - y) / len(y)) / (m * math.sqrt(t))
                if np.linalg.norm(prev - w) < 0.001 * max(np.linalg.norm(w), 1):
                    break
        else:
            pred = x @ w
            mse = float(np.mean((y - pred) ** 2))
            for (ln, lab, _), p in zip(pts, pred):
                expected[(f, ln)] = (lab, float(p), mse)
    got = {(r["file_name"], r["line_no"]): (r["label"], r["prediction"], r["mse"])
           for r in online.stream_linear_regression_query(spark, small).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-6)


def test_stream_kmeans_against_row_by_row(spark, small):
    from lodestar.streaming.online import initial_centres, kmeans_step
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_name, line_no, stream, arrived_at, line FROM read_parquet('{table_path(small, 'point_lines')}')").fetchall()
    files = {}
    for f, ln, s, a, line in rows:
        text = re.sub(r"^[ \t\r]+|[ \t\r]+$", "", line)
        if "," not in text:
            continue
        label, rest = text.split(",", 1)
        toks = [t for t in re.split(r"\s+", rest) if t]
        if NUMBER.match(label) and len(toks) == 3 and all(NUMBER.match(t) for t in toks):
            files.setdefault((a, f, s), []).append((ln, np.array([float(t) for t in toks])))
    centres, weights = initial_centres(5, 3)
    expected = {}
    for (a, f, s), pts in sorted(files.items(), key=lambda kv: kv[0]):
        near = [int(np.argmin(((centres - x) ** 2).sum(1))) for _, x in pts]
        if s == "train":
            sums, counts = np.zeros((5, 3)), np.zeros(5)
            for j, (_, x) in zip(near, pts):
                sums[j] += x
                counts[j] += 1
            centres, weights = kmeans_step(centres, weights, sums, counts)
        else:
            expected.update({(f, ln): j for j, (ln, _) in zip(near, pts)})
    got = {(r["file_name"], r["line_no"]): r["cluster"] for r in online.stream_kmeans_query(spark, small).collect()}
    assert got == expected


def _two_phase(spark, table, order_col, folder, out, run):
    """Feed half the slices, run, feed the rest, run again on the same checkpoint."""
    from lodestar.sources.replay import read_replay, slice_bounds, write_slices
    df = read_table(spark, folder, table)
    bounds = slice_bounds(df, order_col, 6)
    write_slices(df, order_col, bounds[:3], f"{out}/input")
    run(read_replay(spark, f"{out}/input", df.schema))
    write_slices(df, order_col, bounds[3:], f"{out}/input")
    run(read_replay(spark, f"{out}/input", df.schema))


def test_product_revenue_restart_continues_totals(spark, small):
    from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

    from lodestar.session import run_dir
    from lodestar.streaming import shop as shop_stream
    from lodestar.streaming.sinks import latest_per_key, overwrite_batch, read_batches, run_available
    out = run_dir(spark, "revenue_restart")

    def run(stream):
        totals = shop_stream.product_revenue_stream(stream)
        run_available(totals.writeStream.outputMode("update").foreachBatch(overwrite_batch(f"{out}/updates"))
                      .option("checkpointLocation", f"{out}/checkpoint"))

    _two_phase(spark, "shop_log", "received_at", small, out, run)
    got = latest_per_key(read_batches(spark, f"{out}/updates"), ["product_id"]).select("product_id", "revenue", "orders")
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(small), shop_stream.STREAM_PRODUCT_REVENUE_SQL), "restart")
