"""Finding out which fields a column of JSON objects holds, and reading it by what was found.

Each task parses its own texts once and keeps one entry per field path; only these entries are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType)

PLAIN_TYPES = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType(), "string": StringType()}
ELEMENT = "[]"


def _not_json(text: str):
    raise ValueError(f"{text} is not JSON")


# Objects become tuples of pairs, which keeps repeated names and tells them from arrays.
_decoder = json.JSONDecoder(object_pairs_hook=tuple, parse_constant=_not_json,
                            parse_int=lambda digits: int(digits) if len(digits) <= 20 else float("inf"))


def _kind(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint" if -(1 << 63) <= value < 1 << 63 else "double"
    return {float: "double", str: "string", tuple: "object", list: "array"}[type(value)]


def text_fields(text: str) -> dict[tuple[str, ...], set[str]]:
    """The kinds of non-null values at each path of one text; nothing unless it is one valid JSON object."""
    try:
        document = _decoder.decode(text.strip(" \t\r\n"))
    except (ValueError, RecursionError):
        return {}
    found: dict[tuple[str, ...], set[str]] = {}
    todo = [((), document)] if isinstance(document, tuple) else []
    while todo:
        path, value = todo.pop()
        children = value if isinstance(value, tuple) else [(ELEMENT, v) for v in value]
        for name, child in children:
            below = (*path, name.encode("utf-8", "replace").decode())
            kinds = found.setdefault(below, set())
            if child is not None:
                kinds.add(_kind(child))
            if isinstance(child, (tuple, list)):
                todo.append((below, child))
    return found


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        totals: dict[tuple[str, ...], tuple[set[str], int]] = {}
        for text in batch["text"].dropna():
            for path, kinds in text_fields(text).items():
                known, messages = totals.get(path, (set(), 0))
                totals[path] = (known | kinds, messages + bool(kinds))
        yield pd.DataFrame([(list(p), sorted(k), n) for p, (k, n) in totals.items()], columns=["steps", "kinds", "messages"])


def json_fields(texts: DataFrame, column: str = "text") -> DataFrame:
    """``steps, type, messages``: every field path, the type that fits all its values, and how many texts fill it.

    Texts that are not one JSON object count for nothing, as do those nested too deeply for
    Python's parser (thousands of levels).  Values of different kinds are a string, and
    nothing below them is listed.
    """
    kinds = F.array_distinct(F.flatten(F.collect_set("kinds")))
    fields = (texts.select(F.col(column).alias("text")).mapInPandas(_count_fields, "steps array<string>, kinds array<string>, messages bigint")
              .groupBy("steps").agg(kinds.alias("kinds"), F.sum("messages").alias("messages")))
    numeric = F.size(F.array_except("kinds", F.array(F.lit("bigint"), F.lit("double")))) == 0
    kind = (F.when(F.size("kinds") == 1, F.col("kinds")[0]).when((F.size("kinds") == 2) & numeric, "double").otherwise("string"))
    typed = fields.select("steps", kind.alias("type"), "messages")
    # A path is listed only if every level above it is an object or array throughout.
    levels = typed.withColumn("n", F.explode(F.sequence(F.lit(0), F.size("steps") - 1))).withColumn(
        "above", F.slice("steps", F.lit(1), F.col("n")))
    nested = typed.where(F.col("type").isin("object", "array")).select(F.col("steps").alias("above"), F.lit(True).alias("nested"))
    return (levels.join(nested, "above", "left").groupBy("steps", "type", "messages")
            .agg(F.every(F.coalesce("nested", F.col("n") == 0)).alias("listed")).where("listed").drop("listed"))


def fields_schema(fields: list[tuple[tuple[str, ...], str]]) -> StructType:
    """The schema that the listed (steps, type) pairs describe; empty objects and arrays are read as text."""
    types = dict(fields)
    children: dict[tuple[str, ...], list[tuple[str, ...]]] = {}
    for path in sorted(types):
        children.setdefault(path[:-1], []).append(path)

    def struct(path) -> StructType:
        return StructType([StructField(p[-1], data_type(p)) for p in children.get(path, [])])

    def data_type(path) -> DataType:
        if path not in children:
            return PLAIN_TYPES.get(types[path], StringType())
        return ArrayType(data_type((*path, ELEMENT))) if types[path] == "array" else struct(path)

    return struct(())
