"""Loading the project's tables from a folder of Parquet files (one file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "shop_log", "ratings", "ad_impressions", "members", "follows", "articles",
    "syslog_lines", "cell_puts", "employee_writes", "point_lines", "agent_events",
    "topic_messages", "syslog_datagrams",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))
