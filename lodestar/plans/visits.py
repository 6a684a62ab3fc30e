"""Visits of the web shop: an ip's log lines without a pause of more than half an hour.

Two lines in the same half hour always belong to one visit, so lines are first summed per
ip and half hour with a map-side partial aggregate.  Only those sums, at most 48 a day for
even the busiest ip, are then put in order to find the pauses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.fields import event_time, field_value, has_field
from lodestar.functions.logs import parse_syslog
from lodestar.operators.intervals import last_before, within
from lodestar.plans.logs import _SYSLOG_SQL
from lodestar.plans.shop import _ORDER_LINES_SQL, LINE_TIME_SQL, parse_orders
from lodestar.session import ensure_checkpoint_dir
from lodestar.tables import read_table

PAUSE_SECONDS = 1800


def order_amount():
    """The summed amount of a parsed order line (columns ``tokens`` and ``reason``), 0 for any other line."""
    number = lambda i: F.get(F.col("tokens"), i).cast("bigint")
    items = F.sequence(F.lit(0), (F.size("tokens") / 3).cast("int") - 1)
    total = F.aggregate(items, F.lit(0).cast("bigint"), lambda acc, j: acc + number(j * 3 + 1) * number(j * 3 + 2))
    return F.when(has_field("line", "act", "order") & F.col("reason").isNull(), total).otherwise(F.lit(0))


def visitor_lines(log: DataFrame) -> DataFrame:
    """Log lines with their ip and time. Re-ingested lines count once; lines without either are left out."""
    return (log.select("log_file", "line_no", "line").dropDuplicates(["log_file", "line_no"])
            .withColumn("ip", field_value("line", "ip")).withColumn("time", event_time("line"))
            .where((F.col("ip") != "") & F.col("time").isNotNull()))


def shop_sessions(log: DataFrame) -> DataFrame:
    """One row per visit: its first and last time, lines, distinct products viewed, orders and revenue.

    Re-ingested lines count once; lines without an ip or a valid time are left out.
    """
    lines = visitor_lines(log)
    seen = F.when(has_field("line", "act", "view"), field_value("line", "pid"))
    slots = (parse_orders(lines)
             .groupBy("ip", F.floor(F.unix_seconds("time") / PAUSE_SECONDS).alias("slot"))
             .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("lines"),
                  F.count_if(has_field("line", "act", "order")).alias("orders"), F.sum(order_amount()).alias("revenue"),
                  F.collect_set(seen).alias("pids")))
    in_order = Window.partitionBy("ip").orderBy("slot")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    visits = (slots.withColumn("start", F.when(F.coalesce(pause > PAUSE_SECONDS, F.lit(True)), F.col("first")))
              .withColumn("session_start", F.last("start", ignorenulls=True).over(in_order)))
    # Products are counted over the visit's half hours, whose sums ride on the first product of each.
    products = visits.select("ip", "session_start", "last", "lines", "orders", "revenue", F.posexplode_outer("pids").alias("i", "pid"))
    once = lambda c: F.sum(F.when(F.coalesce("i", F.lit(0)) == 0, F.col(c)).otherwise(F.lit(0))).alias(c)
    return (products.groupBy("ip", "session_start")
            .agg(F.max("last").alias("session_end"), once("lines"), F.count_distinct("pid").alias("products"),
                 once("orders"), once("revenue"))
            .select("ip", "session_start", "session_end", "lines", "products", "orders", "revenue"))


def shop_sessions_query(spark: SparkSession, folder: str) -> DataFrame:
    """The visits in the shop log."""
    return shop_sessions(read_table(spark, folder, "shop_log"))


def order_last_view(log: DataFrame) -> DataFrame:
    """Each order line with the product that its ip viewed last before it, and whether the order holds that product."""
    orders = parse_orders(visitor_lines(log.where(has_field("line", "act", "order"))))
    n_items = F.when(F.col("reason").isNull(), F.size("tokens") / 3).otherwise(0).cast("int")
    products = F.transform(F.sequence(F.lit(1), n_items), lambda j: F.get(F.col("tokens"), (j - 1) * 3))
    orders = orders.select("log_file", "line_no", "ip", "time", F.when(n_items > 0, products).otherwise(F.array().cast("array<string>")).alias("products"))
    views = visitor_lines(log.where(has_field("line", "act", "view"))).withColumn("pid", field_value("line", "pid")).where("pid <> ''")
    found = last_before(orders, views.select("ip", "time", "log_file", "line_no", "pid"), ["ip"], "time", ["log_file", "line_no"])
    return found.select("log_file", "line_no", "ip", F.col("time").alias("ordered_at"), F.col("last.pid").alias("viewed_product"),
                        F.col("last.time").alias("viewed_at"), F.array_contains("products", F.col("last.pid")).alias("bought"))


def order_last_view_query(spark: SparkSession, folder: str) -> DataFrame:
    """What each order's visitor looked at last, and whether they bought it."""
    return order_last_view(read_table(spark, folder, "shop_log"))


def visits_during_failures(log: DataFrame, lines: DataFrame, message: str = "Out of memory") -> DataFrame:
    """Visits during which some server logged a failure, with its first time and the orders after that.

    Failures are counted by second first, so a visit meets at most 3,600 rows an hour however many servers fail.
    """
    ensure_checkpoint_dir(log.sparkSession)
    failed = parse_syslog(lines.where(F.col("message").contains(message))).where(F.col("syslog_message").startswith(message))
    seconds = failed.groupBy(F.col("syslog_timestamp").alias("failed_at")).agg(F.count("*").alias("n")).where("failed_at is not null")
    visits = shop_sessions(log).select("ip", "session_start", "session_end")
    hit = within(visits, seconds, "session_start", "session_end", "failed_at").groupBy("ip", "session_start", "session_end").agg(
        F.sum("n").alias("failures"), F.min("failed_at").alias("first_failure")).checkpoint()
    orders = visitor_lines(log.where(has_field("line", "act", "order"))).select("ip", "time")
    inside = last_before(orders, hit.withColumn("time", F.col("session_start")), ["ip"], "time").select("ip", "time", "last.*").toDF(
        "ip", "ordered_at", "time", "session_start", "session_end", "failures", "first_failure")
    after = inside.where("ordered_at <= session_end and ordered_at > first_failure").groupBy("ip", "session_start").agg(F.count("*").alias("orders_after"))
    return hit.join(after, ["ip", "session_start"], "left").select(
        "ip", "session_start", "session_end", "failures", "first_failure", F.coalesce("orders_after", F.lit(0)).alias("orders_after"))


def visits_during_failures_query(spark: SparkSession, folder: str) -> DataFrame:
    """Shop visits during which a server ran out of memory, and the orders placed after that."""
    return visits_during_failures(read_table(spark, folder, "shop_log"), read_table(spark, folder, "syslog_lines"))


SHOP_SESSIONS_SQL = _ORDER_LINES_SQL + r"""
, amounts AS (SELECT log_file, line_no, sum(quantity * price) AS amount FROM items GROUP BY ALL),
l AS (SELECT DISTINCT log_file, line_no, line FROM shop_log),
u AS (
  SELECT l.*, regexp_extract(line, '(^|;)ip=([^;]*)', 2) AS ip, coalesce(amount, 0) AS amount,
         CASE WHEN regexp_full_match(regexp_extract(line, '(^|;)time=([^;]*)', 2), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
              THEN try_strptime(regexp_extract(line, '(^|;)time=([^;]*)', 2), '%Y-%m-%dT%H:%M:%S') END AS t
  FROM l LEFT JOIN amounts USING (log_file, line_no)
), b AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY ip ORDER BY t) > INTERVAL 30 MINUTE, true) AS opens
  FROM u WHERE ip <> '' AND t IS NOT NULL
), s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM b)
SELECT ip, min(t) AS session_start, max(t) AS session_end, count(*) AS lines,
       count(DISTINCT CASE WHEN regexp_matches(line, '(^|;)act=view(;|$)') AND regexp_matches(line, '(^|;)pid=')
                           THEN regexp_extract(line, '(^|;)pid=([^;]*)', 2) END) AS products,
       count(*) FILTER (WHERE regexp_matches(line, '(^|;)act=order(;|$)')) AS orders, CAST(sum(amount) AS BIGINT) AS revenue
FROM s GROUP BY ip, visit
"""

_VISITOR_LINES_SQL = f"""
l AS (
  SELECT *, regexp_extract(line, '(^|;)ip=([^;]*)', 2) AS ip, {LINE_TIME_SQL} AS t, regexp_extract(line, '(^|;)pid=([^;]*)', 2) AS pid,
         regexp_matches(line, '(^|;)act=order(;|$)') AS is_order, regexp_matches(line, '(^|;)act=view(;|$)') AS is_view
  FROM (SELECT DISTINCT log_file, line_no, line FROM shop_log)
)"""

ORDER_LAST_VIEW_SQL = _ORDER_LINES_SQL + "," + _VISITOR_LINES_SQL + """
, w AS (
  SELECT *, last_value(CASE WHEN is_view AND pid <> '' THEN {'pid': pid, 't': t} END IGNORE NULLS) OVER (
      PARTITION BY ip ORDER BY t, NOT (is_view AND pid <> ''), log_file, line_no ROWS UNBOUNDED PRECEDING) AS v
  FROM l WHERE ip <> '' AND t IS NOT NULL
), b AS (SELECT log_file, line_no, list(product_id) AS products FROM items GROUP BY ALL)
SELECT log_file, line_no, ip, t AS ordered_at, v.pid AS viewed_product, v.t AS viewed_at,
       CASE WHEN v IS NOT NULL THEN coalesce(list_contains(products, v.pid), false) END AS bought
FROM w LEFT JOIN b USING (log_file, line_no) WHERE is_order
"""

VISITS_DURING_FAILURES_SQL = _SYSLOG_SQL + "," + _VISITOR_LINES_SQL + """
, f AS (SELECT syslog_timestamp AS failed_at FROM s WHERE matched AND starts_with(syslog_message, 'Out of memory')),
o AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY ip ORDER BY t) > INTERVAL 30 MINUTE, true) AS opens FROM l WHERE ip <> '' AND t IS NOT NULL
), n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM o),
v AS (SELECT ip, visit, min(t) AS session_start, max(t) AS session_end FROM n GROUP BY ALL),
h AS (
  SELECT ip, visit, session_start, session_end, count(*) AS failures, min(failed_at) AS first_failure
  FROM v JOIN f ON failed_at BETWEEN session_start AND session_end GROUP BY ALL
)
SELECT h.ip, session_start, session_end, failures, first_failure, count(n.t) FILTER (WHERE is_order AND t > first_failure) AS orders_after
FROM h JOIN n ON h.ip = n.ip AND h.visit = n.visit GROUP BY ALL
"""
