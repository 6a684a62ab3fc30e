"""Physical plans: filters and projections reach the scan, top-k stays a top-k, no Python in the hot path."""

from pyspark.sql import functions as F

from lodestar.operators import graph
from lodestar.plans import ratings, shop
from lodestar.tables import read_table


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_rating_report_filters_reach_the_scan(spark, small):
    plan = plan_text(read_table(spark, small, "ratings").where(
        F.col("user_id").between(1, 10) & F.col("item_id").between(1, 10) & (F.col("rating") >= 3)))
    assert "GreaterThanOrEqual(user_id,1)" in plan and "LessThanOrEqual(item_id,10)" in plan
    assert "GreaterThanOrEqual(rating,3)" in plan


def test_top_products_plan(spark, small):
    log = read_table(spark, small, "shop_log").select("log_file", "line_no", "line")
    plan = plan_text(shop.top_products(log))
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<log_file:string,line_no:bigint,line:string>" in plan
    assert "HashAggregate" in plan and "partial_sum" in plan


def test_rating_report_has_no_python(spark, small):
    plan = plan_text(ratings.rating_report(read_table(spark, small, "ratings")))
    assert "EvalPython" not in plan


def test_pagerank_rounds_do_not_move_edges(spark, small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(graph.pagerank(read_table(spark, small, "follows"), 0.15, 1.0, 1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    lines = plan.splitlines()
    edges = next(i for i, line in enumerate(lines) if "Scan ExistingRDD" in line and "w#" in line)
    join = max(i for i in range(edges) if "Join" in lines[i])
    assert not any("Exchange" in line for line in lines[join:edges])
