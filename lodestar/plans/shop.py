"""Order analytics over the web-shop access log.

A log line is ``;``-separated ``name=value`` fields.  Order lines (``act=order``) carry
``plist=id,qty,price,id,qty,price,...``.  The parse keeps Java ``split`` semantics
(trailing empty tokens dropped) and accepts a quantity or price only when it is an
optional sign plus ASCII digits within 32 bits.  Re-ingested copies share
``(log_file, line_no)`` and count once; the same text on another line counts again.

Plan shape at scale: the order filter runs in the scan stage, only order lines are
shuffled for de-duplication, items are exploded with array expressions (no UDF),
revenue is summed with a map-side partial aggregate (hot products are combined
before the shuffle), and the top-k runs as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.fields import event_time, field_value, has_field
from lodestar.functions.logs import utc_day
from lodestar.functions.text import is_int32, split_dropping_trailing
from lodestar.operators.ordering import top_k_ranked, top_k_per_group
from lodestar.session import ensure_checkpoint_dir, run_dir
from lodestar.sources.files import write_text
from lodestar.tables import read_table

TOP_K = 20
MIN_ITEMSET_COUNT = 10
BASKETS_PER_PART = 20_000


def order_lines(log: DataFrame) -> DataFrame:
    """Distinct order lines with their item-list tokens and validity reason.

    Columns: log_file, line_no, line, uid, tokens, reason (null when valid).
    """
    orders = (log.where(has_field("line", "act", "order"))
              .select("log_file", "line_no", "line")
              .dropDuplicates(["log_file", "line_no"]))
    return parse_orders(orders)


def parse_orders(orders: DataFrame) -> DataFrame:
    """Add tokens, uid and reason to order lines (works on batch and streaming frames)."""
    tokens = split_dropping_trailing(F.coalesce(field_value("line", "plist"), F.lit("")), ",")
    orders = orders.withColumn("tokens", tokens)
    n = F.size("tokens")
    # A filter on the reason may split the text again wherever it names the tokens, so no lambda does.
    numbers_ok = F.forall(F.transform("tokens", lambda token, i: (i % 3 == 0) | is_int32(token)), lambda ok: ok)
    reason = (F.when(n == 0, F.lit("empty"))
              .when(n % 3 != 0, F.lit("ragged"))
              .when(~numbers_ok, F.lit("not_integer")))
    return orders.withColumn("uid", field_value("line", "uid")).withColumn("reason", reason)


def explode_items(lines: DataFrame, keep: Sequence[str] = ("log_file", "line_no", "uid")) -> DataFrame:
    """One row per (product, quantity, price) triple of each valid order line, with the line's columns ``keep``."""
    n_items = (F.size("tokens") / 3).cast("int")
    triples = F.transform(
        F.sequence(F.lit(1), n_items),
        lambda j: F.struct(
            j.alias("item_no"),
            F.get(F.col("tokens"), (j - 1) * 3).alias("product_id"),
            F.get(F.col("tokens"), (j - 1) * 3 + 1).cast("bigint").alias("quantity"),
            F.get(F.col("tokens"), (j - 1) * 3 + 2).cast("bigint").alias("price"),
        ),
    )
    return (lines.where(F.col("reason").isNull())
            .select(*keep, F.inline(triples))
            .withColumn("amount", F.col("quantity") * F.col("price")))


def order_items(log: DataFrame) -> DataFrame:
    """Every item of every valid order line with its 64-bit amount."""
    return explode_items(order_lines(log)).select(
        "log_file", "line_no", "item_no", "uid", "product_id", "quantity", "price", "amount")


def product_revenue(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(F.sum("amount").alias("revenue"))


def top_products(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` products with the most revenue, ties by product id, ranked 1..k."""
    revenue = product_revenue(explode_items(order_lines(log)))
    ranked = top_k_ranked(revenue, [F.desc("revenue"), F.asc("product_id")], k)
    return ranked.select(F.col("rank").cast("int"), "product_id", "revenue")


def report_lines(ranked: DataFrame) -> DataFrame:
    """Render ``NN,product_id`` report lines in rank order."""
    return ranked.orderBy("rank").select(F.format_string("%02d,%s", "rank", "product_id").alias("value"))


def top_products_query(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 products by revenue; writes the ranked report as text and returns the ranking."""
    out = run_dir(spark, "top_products")
    log = read_table(spark, folder, "shop_log").select("log_file", "line_no", "line")
    top_products(log).write.parquet(f"{out}/ranking")
    ranking = spark.read.parquet(f"{out}/ranking")
    write_text(report_lines(ranking), f"{out}/report", single_file=True)
    return ranking


def order_items_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of every valid order line of the shop log."""
    return order_items(read_table(spark, folder, "shop_log").select("log_file", "line_no", "line"))


def product_revenue_week(log: DataFrame, days: int = 7) -> DataFrame:
    """Revenue of each product and day, of the ``days`` up to that day, and of as many days before those.

    Amounts are summed by product and day first, so even the busiest product has only one row a day to look back over.
    """
    lines = order_lines(log).withColumn("day", utc_day(event_time("line"))).where("day is not null")
    daily = explode_items(lines, ["day"]).groupBy("product_id", "day").agg(F.sum("amount").alias("revenue"))
    by_day = Window.partitionBy("product_id").orderBy(F.unix_date("day"))
    back = lambda first, last: F.coalesce(F.sum("revenue").over(by_day.rangeBetween(-first, -last)), F.lit(0))
    return daily.select("product_id", "day", "revenue", back(days - 1, 0).alias(f"revenue_{days}d"),
                        back(2 * days - 1, days).alias(f"previous_{days}d"))


def product_revenue_week_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's revenue day by day, next to that of the last seven days and the seven before."""
    return product_revenue_week(read_table(spark, folder, "shop_log"))


def order_log_quarantine(log: DataFrame) -> DataFrame:
    """Order lines whose item list does not parse, with the first failing reason."""
    return order_lines(log).where(F.col("reason").isNotNull()).select("log_file", "line_no", "line", "reason")


def order_log_quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected order lines to their own table and return that table."""
    out = run_dir(spark, "order_log_quarantine")
    log = read_table(spark, folder, "shop_log").select("log_file", "line_no", "line")
    order_log_quarantine(log).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def order_baskets(log: DataFrame) -> DataFrame:
    """One basket per valid order line: its distinct product ids."""
    products = F.filter("tokens", lambda token, i: i % 3 == 0)
    return (order_lines(log).where(F.col("reason").isNull())
            .select("log_file", "line_no", F.array_sort(F.array_distinct(products)).alias("items")))


def frequent_itemsets(baskets: DataFrame, min_count: int = MIN_ITEMSET_COUNT) -> DataFrame:
    """All product sets contained in at least ``min_count`` baskets (parallel FP-growth)."""
    ensure_checkpoint_dir(baskets.sparkSession)
    # Counted, then mined: materialise once on the shared checkpoint folder.
    baskets = baskets.select("items").checkpoint(eager=True)
    total = baskets.count()
    if total == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, freq bigint")
    # FP-growth keeps sets with freq >= ceil(minSupport * total); the half keeps the bound exact.
    support = min(1.0, (min_count - 0.5) / total)
    # A task holds the trees of its baskets, then those of its group of products: more baskets make more and not larger trees.
    parts = max(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BASKETS_PER_PART + 1)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0, numPartitions=parts).fit(baskets.repartition(parts))
    return (model.freqItemsets.where(F.col("freq") >= min_count)
            .select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint")))


def frequent_itemsets_query(spark: SparkSession, folder: str) -> DataFrame:
    """Product sets found together in at least ten orders."""
    log = read_table(spark, folder, "shop_log").select("log_file", "line_no", "line")
    return frequent_itemsets(order_baskets(log))


def itemsets_top3(itemsets: DataFrame, k: int = 3) -> DataFrame:
    """For every product in a set of two or more, its ``k`` most frequent such sets."""
    multi = itemsets.where(F.size("items") >= 2)
    per_product = multi.select(F.explode("items").alias("product_id"), "items", "freq")
    order = [F.desc("freq"), F.asc(F.array_join("items", ","))]
    return (top_k_per_group(per_product, ["product_id"], order, k, "position")
            .select("product_id", F.col("position").cast("int"), "items", "freq"))


def product_itemsets_top3_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's three most frequent multi-product sets."""
    log = read_table(spark, folder, "shop_log").select("log_file", "line_no", "line")
    return itemsets_top3(frequent_itemsets(order_baskets(log)))


# Reference SQL (DuckDB) for the order parse, shared by the checks below.
_ORDER_LINES_SQL = r"""
WITH o AS (
  SELECT DISTINCT log_file, line_no, line FROM shop_log
  WHERE regexp_matches(line, '(^|;)act=order(;|$)')
), p AS (
  SELECT log_file, line_no, line,
         CASE WHEN regexp_matches(line, '(^|;)uid=') THEN regexp_extract(line, '(^|;)uid=([^;]*)', 2) END AS uid,
         regexp_replace(regexp_extract(line, '(^|;)plist=([^;]*)', 2), ',+$', '') AS plist
  FROM o
), t AS (
  SELECT *, CASE WHEN plist = '' THEN []::VARCHAR[] ELSE string_split(plist, ',') END AS tok FROM p
), v AS (
  SELECT *, CASE
      WHEN len(tok) = 0 THEN 'empty'
      WHEN len(tok) % 3 <> 0 THEN 'ragged'
      WHEN len(list_filter(range(len(tok)), lambda i: i % 3 <> 0 AND NOT coalesce(
             regexp_full_match(tok[i + 1], '[+-]?[0-9]+') AND TRY_CAST(tok[i + 1] AS INTEGER) IS NOT NULL, false))) > 0
        THEN 'not_integer' END AS reason
  FROM t
), items AS (
  SELECT log_file, line_no, line, uid, CAST(j + 1 AS INTEGER) AS item_no, tok[j * 3 + 1] AS product_id,
         CAST(tok[j * 3 + 2] AS BIGINT) AS quantity, CAST(tok[j * 3 + 3] AS BIGINT) AS price
  FROM (SELECT *, unnest(range(len(tok) // 3)) AS j FROM v WHERE reason IS NULL)
)
"""

TOP_PRODUCTS_SQL = _ORDER_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue
FROM (SELECT product_id, CAST(sum(quantity * price) AS BIGINT) AS revenue FROM items GROUP BY product_id)
QUALIFY rank <= 20
"""

ORDER_ITEMS_SQL = _ORDER_LINES_SQL + """
SELECT log_file, line_no, item_no, uid, product_id, quantity, price, quantity * price AS amount FROM items
"""

ORDER_LOG_QUARANTINE_SQL = _ORDER_LINES_SQL + """
SELECT log_file, line_no, line, reason FROM v WHERE reason IS NOT NULL
"""

#: The time of a line as UTC; null unless it has the exact form.
LINE_TIME_SQL = r"""CASE WHEN regexp_full_match(regexp_extract(line, '(^|;)time=([^;]*)', 2), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
  THEN try_strptime(regexp_extract(line, '(^|;)time=([^;]*)', 2), '%Y-%m-%dT%H:%M:%S')::TIMESTAMPTZ END"""

PRODUCT_REVENUE_WEEK_SQL = _ORDER_LINES_SQL + f"""
, d AS (
  SELECT product_id, CAST({LINE_TIME_SQL} AT TIME ZONE 'UTC' AS DATE) AS day, CAST(sum(quantity * price) AS BIGINT) AS revenue
  FROM items GROUP BY ALL
)
SELECT a.product_id, a.day, a.revenue, CAST(sum(b.revenue) FILTER (WHERE b.day > a.day - 7) AS BIGINT) AS revenue_7d,
       CAST(coalesce(sum(b.revenue) FILTER (WHERE b.day <= a.day - 7), 0) AS BIGINT) AS previous_7d
FROM d a JOIN d b ON a.product_id = b.product_id AND b.day BETWEEN a.day - 13 AND a.day
WHERE a.day IS NOT NULL GROUP BY ALL
"""
