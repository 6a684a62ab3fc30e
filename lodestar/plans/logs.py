"""Batch jobs over shipped log events: searching parsed syslog lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.logs import contains_term, hour_start, parse_access_lines, parse_syslog, with_priority
from lodestar.session import run_dir
from lodestar.tables import read_table

SEARCH_TERM = "session"
#: Sizes of the traffic sketches: 2 ** 14 registers for clients, and the k of the quantile sketch.
CLIENT_SKETCH, BYTES_SKETCH = 14, 400


def search_summary(parsed: DataFrame, term: str, by=("syslog_hostname", "syslog_program")) -> DataFrame:
    """Hits of ``term`` in matched syslog messages, counted per host, program and hour."""
    hits = parsed.where(F.col("matched") & contains_term("syslog_message", term))
    return (hits.groupBy(*by, hour_start("syslog_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("hits")))


def syslog_priority_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Facility and severity, by number and name, of every syslog message received over the network."""
    messages = read_table(spark, folder, "syslog_datagrams").select("sender", "received_at", "message")
    return with_priority(messages)


def log_search_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of 'session' in parsed syslog messages per host, program and hour."""
    return search_summary(parse_syslog(read_table(spark, folder, "syslog_lines")), SEARCH_TERM)


def web_traffic_report(lines: DataFrame) -> DataFrame:
    """Per UTC hour: requests, errors (status 400 and above), distinct clients and bytes sent."""
    return (parse_access_lines(lines).groupBy(hour_start("time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"),
                 F.count_distinct("client").alias("clients"), F.sum("bytes").alias("bytes")))


def web_traffic_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly traffic of the web servers from their shipped access lines."""
    return web_traffic_report(read_table(spark, folder, "syslog_lines").where(F.col("type") == "nginx").select("message"))


def traffic_summaries(lines: DataFrame) -> DataFrame:
    """One small row per hour of access lines: requests, a sketch of the clients and one of the bytes sent.

    Summaries of any hours can be merged, which answers questions about spans without the lines.
    """
    return parse_access_lines(lines).groupBy(hour_start("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg("client", F.lit(CLIENT_SKETCH)).alias("clients"),
        F.kll_sketch_agg_bigint("bytes", BYTES_SKETCH).alias("bytes"))


def traffic_of_spans(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """For each summarised hour, the traffic of the ``hours`` that end with it, from the summaries alone.

    Clients are within about 2%, and a percentile's rank is within one hundredth.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("later")
    spread = summaries.select("hour", "requests", "clients", "bytes", later)
    span = spread.groupBy(F.timestamp_seconds(F.unix_seconds("hour") + 3600 * F.col("later")).alias("hour")).agg(
        F.min("later").alias("own"), F.sum("requests").alias("requests"), F.hll_union_agg("clients").alias("clients"),
        F.kll_merge_agg_bigint("bytes", BYTES_SKETCH).alias("bytes"))
    percentile = lambda share: F.kll_sketch_get_quantile_bigint("bytes", F.lit(share))
    return span.where("own = 0").select("hour", "requests", F.hll_sketch_estimate("clients").alias("clients"),
                                        percentile(0.5).alias("bytes_p50"), percentile(0.95).alias("bytes_p95"))


def web_traffic_spans_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write one traffic summary per hour to a table, and answer every span of 24 hours from it."""
    out = run_dir(spark, "web_traffic")
    lines = read_table(spark, folder, "syslog_lines").where(F.col("type") == "nginx").select("message")
    traffic_summaries(lines).write.parquet(f"{out}/hours")
    return traffic_of_spans(spark.read.parquet(f"{out}/hours"))


WEB_TRAFFIC_REPORT_SQL = r"""
WITH m AS (
  SELECT regexp_extract(message, '^(\S+) \S+ \S+ \[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\] "[^"]*" (\d{3}) (\d+|-)$',
                        ['client', 'time', 'status', 'bytes']) AS f
  FROM syslog_lines WHERE type = 'nginx'
), t AS (SELECT f, try_strptime(f.time, '%d/%b/%Y:%H:%M:%S %z') AS t FROM m WHERE f.client <> '')
SELECT time_bucket(INTERVAL 1 HOUR, t) AS hour, count(*) AS requests, count(*) FILTER (WHERE CAST(f.status AS INT) >= 400) AS errors,
       count(DISTINCT f.client) AS clients, CAST(sum(coalesce(TRY_CAST(f.bytes AS BIGINT), 0)) AS BIGINT) AS bytes
FROM t WHERE t IS NOT NULL GROUP BY 1
"""


_SYSLOG_SQL = r"""
WITH p AS (
  SELECT *, type = 'syslog' AND regexp_full_match(message,
    '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ( [1-9]|[0-3][0-9]) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (\S+) ([^ \[:]+)(\[([0-9]+)\])?: (.*)', 's') AS matched
  FROM syslog_lines
), g AS (
  SELECT *, regexp_extract(message,
    '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ( [1-9]|[0-3][0-9]) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (\S+) ([^ \[:]+)(\[([0-9]+)\])?: (.*)$',
    ['mon', 'day', 'hh', 'mi', 'ss', 'host', 'prog', 'pidpart', 'pid', 'rest'], 's') AS f
  FROM p
), t AS (
  SELECT *, CASE WHEN matched THEN make_timestamptz(year(received_at AT TIME ZONE 'UTC'),
        list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], f.mon),
        TRY_CAST(trim(f.day) AS INTEGER), TRY_CAST(f.hh AS INTEGER), TRY_CAST(f.mi AS INTEGER), TRY_CAST(f.ss AS DOUBLE), 'UTC') END AS ts0
  FROM g
), s AS (
  SELECT *, CASE WHEN ts0 > received_at + INTERVAL 1 DAY THEN ts0 - INTERVAL 1 YEAR ELSE ts0 END AS syslog_timestamp,
         CASE WHEN matched THEN f.host END AS syslog_hostname, CASE WHEN matched THEN f.prog END AS syslog_program,
         CASE WHEN matched THEN f.rest END AS syslog_message
  FROM t
)
"""

LOG_SEARCH_SUMMARY_SQL = _SYSLOG_SQL + """
SELECT syslog_hostname, syslog_program, date_trunc('hour', syslog_timestamp) AS hour, count(*) AS hits
FROM s WHERE matched AND contains(lower(syslog_message), 'session') GROUP BY ALL
"""

SYSLOG_INGEST_SQL = _SYSLOG_SQL + """
SELECT type, host, received_at, message, matched, syslog_timestamp, syslog_hostname, syslog_program,
       CASE WHEN matched THEN TRY_CAST(nullif(f.pid, '') AS INTEGER) END AS syslog_pid, syslog_message,
       host AS received_from, CASE WHEN matched THEN 1 END AS facility, CASE WHEN matched THEN 5 END AS severity
FROM s
"""
