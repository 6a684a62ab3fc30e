"""A sales table by order day, loaded one received day at a time.

A load adds rows and changes none: for every order day that it brings lines of, how many and their amount. If a day
is loaded again, readers use its latest load only, so nothing counts twice and a load that failed can simply be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.fields import event_time, has_field
from lodestar.functions.logs import utc_day
from lodestar.plans.shop import _ORDER_LINES_SQL, LINE_TIME_SQL, parse_orders
from lodestar.plans.visits import order_amount
from lodestar.session import run_dir
from lodestar.tables import read_table


def load_received_day(log: DataFrame, day: dt.date, load_no: int, table: str) -> None:
    """Add the order lines received on ``day`` (UTC) to the table at path ``table``, which is partitioned by ``sales_day``.

    ``load_no`` must grow from load to load. Order lines without a valid time are left out, and re-ingested ones count once.
    """
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    received = log.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + dt.timedelta(days=1))))
    lines = received.where(has_field("line", "act", "order")).select("log_file", "line_no", "line").dropDuplicates(["log_file", "line_no"])
    sales = parse_orders(lines).groupBy(utc_day(event_time("line")).alias("sales_day")).agg(
        F.count(F.lit(1)).alias("new_orders"), F.sum(order_amount()).alias("new_revenue")).where("sales_day is not null")
    sales.select(F.lit(day).alias("load_day"), F.lit(load_no).alias("load_no"), "sales_day", "new_orders", "new_revenue").coalesce(1) \
        .write.mode("append").partitionBy("sales_day").parquet(table)


def sales_by_load(table: DataFrame) -> DataFrame:
    """For each load and order day that it changed: the orders it brought, and the day's orders and revenue after it."""
    latest = F.max("load_no").over(Window.partitionBy("load_day"))
    until = Window.partitionBy("sales_day").orderBy("load_day")
    return table.withColumn("latest", latest).where("load_no = latest").select(
        "load_day", F.col("sales_day").cast("date").alias("sales_day"), "new_orders", F.sum("new_orders").over(until).alias("orders"),
        F.sum("new_revenue").over(until).alias("revenue"))


def daily_sales_load_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load the shop log day by day as it was received, repeat the last load, and return what each load changed."""
    table = f"{run_dir(spark, 'daily_sales')}/sales"
    log = read_table(spark, folder, "shop_log")
    days = [r["day"] for r in log.select(utc_day("received_at").alias("day")).distinct().orderBy("day").collect()]
    for load_no, day in enumerate([*days, *days[-1:]]):
        load_received_day(log, day, load_no, table)
    schema = "load_day date, load_no int, new_orders bigint, new_revenue bigint, sales_day date"
    return sales_by_load(spark.read.schema(schema).parquet(table) if days else spark.createDataFrame([], schema))


DAILY_SALES_LOAD_SQL = _ORDER_LINES_SQL + f"""
, a AS (SELECT log_file, line_no, sum(quantity * price) AS amount FROM items GROUP BY ALL),
c AS (SELECT DISTINCT ON (log_file, line_no) log_file, line_no, line, received_at FROM shop_log),
d AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS load_day, CAST({LINE_TIME_SQL} AT TIME ZONE 'UTC' AS DATE) AS sales_day, amount
      FROM (SELECT line, received_at, amount FROM c SEMI JOIN o USING (log_file, line_no) LEFT JOIN a USING (log_file, line_no))),
s AS (SELECT load_day, sales_day, count(*) AS new_orders, coalesce(sum(amount), 0) AS revenue FROM d WHERE sales_day IS NOT NULL GROUP BY ALL)
SELECT load_day, sales_day, new_orders, CAST(sum(new_orders) OVER w AS BIGINT) AS orders, CAST(sum(revenue) OVER w AS BIGINT) AS revenue
FROM s WINDOW w AS (PARTITION BY sales_day ORDER BY load_day)
"""
