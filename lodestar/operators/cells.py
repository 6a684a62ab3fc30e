"""Wide-column cells as a long table ``(row_key, family, qualifier, value, version)``.

Puts, gets, deletes and scans become DataFrame operations: the current cell is the
put with the highest version (ties to the greater value, byte order), found with a
partially aggregated ``max_by`` so a hot row key is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.binary import cell_text
from lodestar.operators.ordering import with_position

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]


def latest_cells(puts: DataFrame) -> DataFrame:
    """Apply all puts: one row per cell holding its winning value and version."""
    best = F.max_by(F.struct("value", "version"), F.struct("version", "value"))
    return (puts.groupBy(*CELL_KEY).agg(best.alias("_w"))
            .select(*CELL_KEY, F.col("_w.value").alias("value"), F.col("_w.version").alias("version")))


def get_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """All cells of the requested row keys; missing keys give nothing, repeated keys give once."""
    return cells.join(keys.select("row_key"), "row_key", "left_semi")


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove whole rows by key."""
    return cells.join(keys.select("row_key"), "row_key", "left_anti")


def scan_cells(cells: DataFrame) -> DataFrame:
    """Cells in (row_key, family, qualifier) byte order, numbered from 1."""
    ranked = with_position(cells, [F.col(c) for c in CELL_KEY])
    return ranked.select("position", *CELL_COLUMNS)


def render_rows(cells: DataFrame, counter_qualifier: str = "counter") -> DataFrame:
    """One line per row: ``row_key:(qualifier,value)(qualifier,value)...`` by family, qualifier."""
    shown = cells.select("row_key", F.struct(
        "family", "qualifier", cell_text("qualifier", "value", counter_qualifier).alias("text")).alias("c"))
    parts = F.transform(F.array_sort(F.collect_list("c")),
                        lambda c: F.concat(F.lit("("), c["qualifier"], F.lit(","), F.coalesce(c["text"], F.lit("")), F.lit(")")))
    return (shown.groupBy("row_key")
            .agg(F.concat(F.col("row_key"), F.lit(":"), F.array_join(parts, "")).alias("text")))


def cells_to_rows(cells: DataFrame, columns: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Pivot cells to one column per (family, qualifier); each entry is (name, family, qualifier, type)."""
    aggs = []
    for name, family, qualifier, kind in columns:
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        text = cell_text("qualifier", "value")
        aggs.append(F.max(F.when(hit, text)).cast(kind).alias(name))
    return cells.groupBy("row_key").agg(*aggs)


def rows_to_cells(df: DataFrame, key: str, family: str, columns: Sequence[str], version) -> DataFrame:
    """Turn a relational table into cells of one family; null columns give no cell."""
    pairs = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("text")) for c in columns])
    return (df.select(F.col(key).cast("string").alias("row_key"), F.inline(pairs))
            .where(F.col("text").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier",
                    F.encode("text", "UTF-8").alias("value"), F.lit(version).cast("bigint").alias("version")))
