"""Jobs over the wide-column table built from a log of cell puts."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import cells as ops
from lodestar.session import run_dir
from lodestar.tables import read_table

PIVOT_COLUMNS = (
    ("name", "info", "name", "string"),
    ("city", "info", "city", "string"),
    ("email", "info", "email", "string"),
    ("a", "info", "a", "string"),
    ("counter", "stat", "counter", "bigint"),
)


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return ops.latest_cells(read_table(spark, folder, "cell_puts"))


def requested_keys(puts: DataFrame) -> DataFrame:
    """Row keys asked for: the hot row, an absent row, and every row ending in 7 (repeats kept)."""
    spark = puts.sparkSession
    fixed = spark.createDataFrame([("r0000000000",), ("r9999999999",), ("r0000000000",)], "row_key string")
    return fixed.unionByName(puts.select("row_key").where(F.col("row_key").endswith("7")))


def keys_to_delete(puts: DataFrame) -> DataFrame:
    spark = puts.sparkSession
    fixed = spark.createDataFrame([("r9999999999",)], "row_key string")
    return fixed.unionByName(puts.select("row_key").where(F.col("row_key").endswith("3")))


def cells_latest_query(spark: SparkSession, folder: str) -> DataFrame:
    """The current value and version of every cell after all puts."""
    return _latest(spark, folder)


def cells_get_query(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells of the requested row keys (missing keys give nothing)."""
    puts = read_table(spark, folder, "cell_puts")
    return ops.latest_cells(ops.get_rows(puts, requested_keys(puts)))


def cells_delete_query(spark: SparkSession, folder: str) -> DataFrame:
    """The current cells left after deleting whole rows by key."""
    puts = read_table(spark, folder, "cell_puts")
    return ops.latest_cells(ops.delete_rows(puts, keys_to_delete(puts)))


def cells_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells in (row_key, family, qualifier) order, numbered from 1."""
    return ops.scan_cells(_latest(spark, folder))


def cells_render_query(spark: SparkSession, folder: str) -> DataFrame:
    """One text line per row of its qualifiers and decoded values."""
    return ops.render_rows(_latest(spark, folder))


def cells_to_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per row key with a column per qualifier."""
    return ops.cells_to_rows(_latest(spark, folder), PIVOT_COLUMNS)


def members_to_cells_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write member rows as cells of family ``info`` to a cell table and read it back."""
    out = run_dir(spark, "members_cells")
    members = read_table(spark, folder, "members")
    cells = ops.rows_to_cells(members, "member_id", "info", ["username", "full_name"], int(time.time() * 1000))
    cells.write.parquet(f"{out}/cells")
    return spark.read.parquet(f"{out}/cells")


_LATEST_SQL = """
WITH latest AS (
  SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
  FROM cell_puts GROUP BY ALL
)
"""

CELLS_LATEST_SQL = _LATEST_SQL + "SELECT * FROM latest"

CELLS_GET_SQL = _LATEST_SQL + """
SELECT * FROM latest WHERE row_key IN ('r0000000000', 'r9999999999') OR suffix(row_key, '7')
"""

CELLS_DELETE_SQL = _LATEST_SQL + """
SELECT * FROM latest WHERE NOT (row_key = 'r9999999999' OR suffix(row_key, '3'))
"""

CELLS_SCAN_SQL = _LATEST_SQL + """
SELECT row_number() OVER (ORDER BY row_key, family, qualifier) AS position, * FROM latest
"""
