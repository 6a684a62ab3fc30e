"""Streaming analytics over the shop log: running product revenue and event-time windows.

Re-ingested copies (same ``log_file`` and ``line_no``) are dropped with
``dropDuplicatesWithinWatermark``, whose state expires with the watermark, so the
de-duplication state stays bounded however long the stream runs.  Windowed
aggregates carry a watermark of four days on the line's own time field.
Revenue windows are appended once finished.  Views per ip are written as they change,
replay-safe by batch id, and a window's final value is its latest update.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lodestar.functions.fields import event_time, field_value, has_field
from lodestar.plans.shop import _ORDER_LINES_SQL, parse_orders
from lodestar.session import run_dir
from lodestar.sources.replay import read_replay, replay
from lodestar.streaming.sinks import latest_per_key, overwrite_batch, read_batches, run_available
from lodestar.tables import read_table

REPLAY_SLICES = 6
DEDUP_DELAY = "1 day"
LATENESS = "4 days"


def stream_log(log: DataFrame, out: str, start: Callable[[DataFrame], DataStreamWriter], close: bool = False) -> None:
    """Replay the log in the order it was received, and run the stream that ``start`` builds on it.

    Its checkpoint is kept under ``out``. With ``close``, two lines dated far ahead end the stream, so that everything that waits for
    the watermark is finished.
    """
    spark, source = log.sparkSession, f"{out}/input"

    def take_in(more_to_come: bool = True) -> None:
        stream = start(read_replay(spark, source, log.schema, None))
        run_available(stream.option("checkpointLocation", f"{out}/checkpoint"), more_to_come=more_to_come)

    replay(log, "received_at", source, take_in, REPLAY_SLICES)
    if close:
        close_windows(log, source)
        take_in(more_to_come=False)


def line_product_totals(orders: DataFrame) -> DataFrame:
    """Per valid order line and product: the summed amount (array expressions, no state)."""
    parsed = parse_orders(orders).where(F.col("reason").isNull())
    n_items = (F.size("tokens") / 3).cast("int")
    triples = F.transform(F.sequence(F.lit(0), n_items - 1), lambda j: F.struct(
        F.get(F.col("tokens"), j * 3).alias("pid"),
        (F.get(F.col("tokens"), j * 3 + 1).cast("bigint") * F.get(F.col("tokens"), j * 3 + 2).cast("bigint")).alias("amt")))
    with_items = parsed.withColumn("_items", triples)
    products = F.array_distinct(F.transform("_items", lambda t: t["pid"]))
    per_product = F.transform(products, lambda p: F.struct(
        p.alias("product_id"),
        F.aggregate(F.filter("_items", lambda t: t["pid"] == p), F.lit(0).cast("bigint"),
                    lambda acc, t: acc + t["amt"]).alias("amount")))
    return with_items.select(F.inline(per_product))


def product_revenue_stream(log: DataFrame) -> DataFrame:
    orders = (log.where(has_field("line", "act", "order"))
              .withWatermark("received_at", DEDUP_DELAY)
              .dropDuplicatesWithinWatermark(["log_file", "line_no"])
              .select("log_file", "line_no", "line"))
    return (line_product_totals(orders).groupBy("product_id")
            .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders")))


def stream_product_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue and order count per product over the streamed shop log."""
    out = run_dir(spark, "stream_product_revenue")
    stream_log(read_table(spark, folder, "shop_log"), out, lambda log: product_revenue_stream(log).writeStream.outputMode("update")
               .foreachBatch(overwrite_batch(f"{out}/updates")))
    return latest_per_key(read_batches(spark, f"{out}/updates"), ["product_id"]).select("product_id", "revenue", "orders")


def _timed_lines(log: DataFrame, act: str) -> DataFrame:
    return (log.where(has_field("line", "act", act))
            .withColumn("event_time", event_time("line"))
            .withWatermark("event_time", LATENESS)
            .dropDuplicatesWithinWatermark(["log_file", "line_no"]))


def window_revenue_stream(log: DataFrame, size: str = "1 hour", slide: str = "30 minutes") -> DataFrame:
    """Revenue and item count per product over sliding event-time windows."""
    orders = parse_orders(_timed_lines(log, "order").select("log_file", "line_no", "line", "event_time"))
    n_items = (F.size("tokens") / 3).cast("int")
    triples = F.transform(F.sequence(F.lit(0), n_items - 1), lambda j: F.struct(
        F.get(F.col("tokens"), j * 3).alias("product_id"),
        (F.get(F.col("tokens"), j * 3 + 1).cast("bigint") * F.get(F.col("tokens"), j * 3 + 2).cast("bigint")).alias("amount")))
    items = orders.where(F.col("reason").isNull()).select("event_time", F.inline(triples))
    return (items.groupBy(F.window("event_time", size, slide).alias("w"), "product_id")
            .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("items"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "product_id", "revenue", "items"))


def close_windows(log: DataFrame, destination: str) -> None:
    """End a finite replay: add an order line without items and a view, dated far ahead, so that every window finishes.

    Whatever arrives after them is late, so they must be the last lines of the stream.
    """
    end = "9999-01-01T00:00:00"
    last = {"log_file": F.lit("end"), "line_no": F.col("id"), "received_at": F.lit(f"{end}Z"),
            "line": F.concat(F.lit(f"ip=end;time={end};pid=end;act="), F.when(F.col("id") == 0, "order").otherwise("view"))}
    two = log.sparkSession.range(0, 2, 1, 1)
    two.select(*[last.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in log.schema]).write.mode("append").parquet(destination)


def stream_window_reduce_query(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product over one-hour windows sliding by 30 minutes, appended to a table once finished."""
    out = run_dir(spark, "stream_window_reduce")
    stream_log(read_table(spark, folder, "shop_log"), out, lambda log: window_revenue_stream(log).writeStream.outputMode("append")
               .foreachBatch(overwrite_batch(f"{out}/windows")), close=True)
    return read_batches(spark, f"{out}/windows").drop("batch_id")


def window_views_stream(log: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per ip and tumbling window: the number of view lines and the distinct products viewed."""
    views = _timed_lines(log, "view").select("event_time", field_value("line", "ip").alias("ip"),
                                             field_value("line", "pid").alias("pid"))
    return (views.groupBy(F.window("event_time", size).alias("w"), "ip")
            .agg(F.count(F.lit(1)).alias("views"), F.array_sort(F.collect_set("pid")).alias("products"))
            .select(F.col("w.start").alias("window_start"), "ip", "views", "products"))


def stream_window_group_query(spark: SparkSession, folder: str) -> DataFrame:
    """Views and distinct products per ip over tumbling hour windows."""
    out = run_dir(spark, "stream_window_group")
    stream_log(read_table(spark, folder, "shop_log"), out, lambda log: window_views_stream(log).writeStream.outputMode("update")
               .foreachBatch(overwrite_batch(f"{out}/updates")))
    return latest_per_key(read_batches(spark, f"{out}/updates"), ["window_start", "ip"]).select(
        "window_start", "ip", "views", "products")


STREAM_PRODUCT_REVENUE_SQL = _ORDER_LINES_SQL + """
SELECT product_id, CAST(sum(quantity * price) AS BIGINT) AS revenue, count(DISTINCT (log_file, line_no)) AS orders
FROM items GROUP BY product_id
"""

STREAM_WINDOW_REDUCE_SQL = _ORDER_LINES_SQL + """
, ti AS (
  SELECT *, time_bucket(INTERVAL 30 MINUTE,
      strptime(regexp_extract(line, '(^|;)time=([^;]*)', 2), '%Y-%m-%dT%H:%M:%S')::TIMESTAMPTZ) AS b FROM items
), w AS (
  SELECT b AS window_start, product_id, quantity * price AS amount FROM ti
  UNION ALL SELECT b - INTERVAL 30 MINUTE, product_id, quantity * price FROM ti
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, product_id,
       CAST(sum(amount) AS BIGINT) AS revenue, count(*) AS items
FROM w GROUP BY ALL
"""

STREAM_WINDOW_GROUP_SQL = """
WITH v AS (
  SELECT DISTINCT log_file, line_no, line FROM shop_log WHERE regexp_matches(line, '(^|;)act=view(;|$)')
), t AS (
  SELECT time_bucket(INTERVAL 1 HOUR,
           strptime(regexp_extract(line, '(^|;)time=([^;]*)', 2), '%Y-%m-%dT%H:%M:%S')::TIMESTAMPTZ) AS window_start,
         CASE WHEN regexp_matches(line, '(^|;)ip=') THEN regexp_extract(line, '(^|;)ip=([^;]*)', 2) END AS ip,
         CASE WHEN regexp_matches(line, '(^|;)pid=') THEN regexp_extract(line, '(^|;)pid=([^;]*)', 2) END AS pid
  FROM v
)
SELECT window_start, ip, count(*) AS views,
       coalesce(list_sort(list_distinct(list(pid) FILTER (WHERE pid IS NOT NULL))), []) AS products
FROM t GROUP BY ALL
"""
