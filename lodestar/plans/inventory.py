"""An inventory of a folder of tables, taken through a catalog database of its own."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import run_dir
from lodestar.tables import TABLES, read_table


def column_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Every column of every table of ``database``: position, type, the table's rows and the column's nulls."""
    parts = []
    for table in spark.catalog.listTables(database):
        if table.isTemporary:
            continue
        name = f"`{database}`.`{table.name}`"
        columns = spark.catalog.listColumns(f"{database}.{table.name}")
        counts = spark.table(name).agg(F.count(F.lit(1)).alias("n_rows"), *[
            F.count_if(F.col(f"`{c.name}`").isNull()).alias(f"nulls_{i}") for i, c in enumerate(columns, 1)])
        parts.append(counts.select(F.inline(F.array(*[F.struct(
            F.lit(table.name).alias("table_name"), F.lit(i).alias("position"), F.lit(c.name).alias("column_name"),
            F.lit(c.dataType).alias("data_type"), "n_rows", F.col(f"nulls_{i}").alias("n_nulls")) for i, c in enumerate(columns, 1)]))))
    return reduce(DataFrame.unionByName, parts)


def catalog_inventory_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load all tables into a new catalog database, list their columns and null counts, and drop it again."""
    out = run_dir(spark, "catalog_inventory")
    database = f"inventory_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{out}/database'")
    try:
        for name in TABLES:
            read_table(spark, folder, name).write.saveAsTable(f"{database}.{name}")
        column_inventory(spark, database).write.parquet(f"{out}/columns")
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return spark.read.parquet(f"{out}/columns")
