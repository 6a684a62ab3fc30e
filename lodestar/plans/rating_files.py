"""Merge raw rating files, whose headers name their columns in different orders, into one typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.ordering import maybe_broadcast
from lodestar.session import run_dir
from lodestar.tables import read_table

#: Header names and the columns that they fill.
COLUMNS = {"user": "user_id", "item": "item_id", "rating": "rating", "time": "rated_at"}
REQUIRED = ("user", "item")


def _fields(line) -> Column:
    return F.transform(F.split(line, ",", -1), lambda f: F.btrim(f, F.lit(" \t\r")))


def _lower(fields: str) -> Column:
    return F.transform(fields, lambda f: F.lower(f))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line (file_name, line_no, line) but headers and blank lines, with its numbers and the ``reason`` to set it aside.

    A file's first line names its columns, in any order and case. ``reason`` is null for good lines, else 'header' (the
    file's header lacks a required column or names one twice), 'fields' (more or fewer than the header has) or 'number'.
    """
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("header_no"), F.min_by("line", "line_no").alias("header"))
    headers = first.select("file_name", "header_no", _fields(F.regexp_replace("header", "^\ufeff", "")).alias("header")).withColumn(
        "header", _lower("header"))
    times = lambda name: F.size(F.filter("header", lambda f: f == name))
    named = F.lit(True)
    for name in COLUMNS:
        named = named & (times(name) == 1 if name in REQUIRED else times(name) <= 1)
    headers = maybe_broadcast(headers.withColumn("named", named), headers.count())

    text = {c: F.get("fields", F.array_position("header", name).cast("int") - 1) for name, c in COLUMNS.items()}
    number = {c: F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("bigint")) for c, t in text.items()}
    sound = F.lit(True)
    for name, c in COLUMNS.items():
        sound = sound & (F.col(c).isNotNull() if name in REQUIRED else F.col(c).isNotNull() | (F.coalesce(text[c], F.lit("")) == ""))
    reason = (F.when(~F.col("named"), "header").when(F.size("fields") != F.size("header"), "fields").when(~sound, "number"))
    repeated = (F.col("line_no") == F.col("header_no")) | (F.col("fields") == F.array(F.lit(""))) | (_lower("fields") == F.col("header"))
    return (lines.join(headers, "file_name").withColumn("fields", _fields("line")).where(~F.col("named") | ~repeated)
            .withColumns(number).withColumn("reason", reason).select("file_name", "line_no", "line", *COLUMNS.values(), "reason"))


def rating_files_merge_query(spark: SparkSession, folder: str) -> DataFrame:
    """The good lines of all rating files as one table; the others are written to a table of their own, with the reason."""
    out = run_dir(spark, "rating_files")
    parsed = parse_rating_lines(read_table(spark, folder, "rating_files"))
    parsed.where("reason is null").drop("line", "reason").write.parquet(f"{out}/ratings")
    parsed.where("reason is not null").select("file_name", "line_no", "line", "reason").write.parquet(f"{out}/set_aside")
    return spark.read.parquet(f"{out}/ratings")


RATING_FILES_MERGE_SQL = r"""
WITH h AS (
  SELECT file_name, min(line_no) AS header_no,
         list_transform(string_split(ltrim(arg_min(line, line_no), chr(65279)), ','), lambda f: lower(trim(f, chr(32) || chr(9) || chr(13)))) AS h
  FROM rating_files GROUP BY file_name
), l AS (
  SELECT file_name, line_no, h, list_transform(string_split(line, ','), lambda f: trim(f, chr(32) || chr(9) || chr(13))) AS f
  FROM rating_files JOIN h USING (file_name) WHERE line_no > header_no
), t AS (
  SELECT file_name, line_no, f[list_position(h, 'user')] AS u, f[list_position(h, 'item')] AS i,
         coalesce(f[list_position(h, 'rating')], '') AS r, coalesce(f[list_position(h, 'time')], '') AS t
  FROM l WHERE len(f) = len(h) AND len(list_filter(h, lambda n: n = 'user')) = 1 AND len(list_filter(h, lambda n: n = 'item')) = 1
    AND len(list_filter(h, lambda n: n = 'rating')) <= 1 AND len(list_filter(h, lambda n: n = 'time')) <= 1
)
SELECT file_name, line_no, TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(i AS BIGINT) AS item_id, TRY_CAST(r AS BIGINT) AS rating,
       TRY_CAST(t AS BIGINT) AS rated_at
FROM t WHERE regexp_full_match(u, '[+-]?[0-9]+') AND regexp_full_match(i, '[+-]?[0-9]+') AND regexp_full_match(r, '([+-]?[0-9]+)?')
  AND regexp_full_match(t, '([+-]?[0-9]+)?') AND user_id IS NOT NULL AND item_id IS NOT NULL AND (r = '' OR rating IS NOT NULL)
  AND (t = '' OR rated_at IS NOT NULL)
"""
