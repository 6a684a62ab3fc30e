"""Jobs over message-bus topics: integer token reports on ``metrics`` lines and
JSON path extraction and SQL over ``store`` documents.

A metrics line is a name followed by comma-separated integers.  Fields follow Java
``split`` semantics (trailing empty fields dropped); a field is an integer only when
it is an optional sign plus ASCII digits within 32 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.json_fields import fields_schema, json_fields
from lodestar.functions.text import (contains_any, first_field, int32_or_null, int_bucket,
                                     split_dropping_trailing, utf8_text)
from lodestar.operators.ordering import with_position
from lodestar.tables import read_table


def topic_text(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic with the value decoded as UTF-8 text."""
    return (messages.where(F.col("topic") == topic)
            .select("partition", "offset", "ts", utf8_text("value").alias("text")))


def metrics_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split_dropping_trailing("text", ","))


def metrics_row_sum(lines: DataFrame) -> DataFrame:
    """Per line: its first field and the 64-bit sum of all its integer fields."""
    fields = metrics_fields(lines)
    total = F.aggregate("fields", F.lit(0).cast("bigint"),
                        lambda acc, f: acc + F.coalesce(int32_or_null(f).cast("bigint"), F.lit(0).cast("bigint")))
    return fields.select("partition", "offset", first_field("text", ",").alias("name"), total.alias("total"))


def metrics_tokens(lines: DataFrame) -> DataFrame:
    return metrics_fields(lines).select(F.explode("fields").alias("token"))


def metrics_buckets(lines: DataFrame) -> DataFrame:
    """Count every token within its bucket: above 500, at most 500, or not an integer."""
    return (metrics_tokens(lines).groupBy(int_bucket("token").alias("bucket"), "token")
            .agg(F.count(F.lit(1)).alias("n")))


def metrics_contains_tokens(lines: DataFrame, needles=("123", "456")) -> DataFrame:
    """Count the tokens that contain any of the needles as a substring."""
    return (metrics_tokens(lines).where(contains_any("token", needles))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))


def concat_in_order(df: DataFrame, value: str, order: list[str]) -> DataFrame:
    """Concatenate ``value`` over all rows in ``order`` into one row (text, lines).

    The sort is distributed (range partitions); each partition is concatenated on its
    own, and only one piece per partition meets in the final row.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.select(*order, F.col(value).alias("_v"))
    ranged = keyed.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    pieces = (ranged.groupBy("_part").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, "_v"))), lambda s: s["_v"]), "")
        .alias("_piece"), F.count(F.lit(1)).alias("_n")))
    return pieces.agg(
        F.coalesce(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_part", "_piece"))),
                                            lambda s: s["_piece"]), ""), F.lit("")).alias("text"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("lines"))


def metrics_first_fields(lines: DataFrame) -> DataFrame:
    """All first fields joined without a separator, in (ts, partition, offset) order."""
    firsts = lines.select("ts", "partition", "offset", first_field("text", ",").alias("first"))
    return concat_in_order(firsts, "first", ["ts", "partition", "offset"])


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return topic_text(read_table(spark, folder, "topic_messages"), "metrics")


def metrics_row_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per metrics message: its name and the 64-bit sum of its integer fields."""
    return metrics_row_sum(_metrics(spark, folder))


def metrics_buckets_query(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of metrics tokens within their integer bucket."""
    return metrics_buckets(_metrics(spark, folder))


def metrics_contains_tokens_query(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of metrics tokens that contain 123 or 456."""
    return metrics_contains_tokens(_metrics(spark, folder))


def metrics_first_fields_query(spark: SparkSession, folder: str) -> DataFrame:
    """The first fields of all metrics messages joined in message order."""
    return metrics_first_fields(_metrics(spark, folder))


def metrics_table(lines: DataFrame) -> DataFrame:
    """Metrics lines by field position: a name, five integers (null if malformed), and the surplus text."""
    fields = F.split("text", ",", 7)
    numbers = {f"m{i}": int32_or_null(F.get(fields, F.lit(i))) for i in range(1, 6)}
    return lines.select("partition", "offset", F.get(fields, F.lit(0)).alias("name"), *[c.alias(n) for n, c in numbers.items()],
                        F.get(fields, F.lit(6)).alias("rest")).withColumn(
        "valid", F.forall(F.array(*numbers), lambda m: m.isNotNull()))


def metrics_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """All metrics messages as a typed table; one bad field leaves the others alone."""
    return metrics_table(_metrics(spark, folder))


STORE_SCHEMA = "owner string, email string, age bigint, store struct<fruit: array<string>, bicycle: struct<color: string>>"


def store_documents(lines: DataFrame) -> DataFrame:
    """Parse store messages as JSON objects; text that is not valid JSON gives nulls."""
    # The two wraps only parse if nothing but white space follows the object.
    alone = (F.json_array_length(F.concat(F.lit("["), "text", F.lit("]"))) == 1) & (F.get_json_object(
        F.concat(F.lit('{"document":'), "text", F.lit(',"end":1}')), "$.end") == "1")
    # JSON functions accept single quotes and raw control characters, which only the strict parser refuses.
    valid = F.json_object_keys("text").isNotNull() & alone & F.try_parse_json("text").isNotNull()
    doc = F.when(valid, F.from_json("text", STORE_SCHEMA))
    return lines.select("partition", "offset", "ts", "text", doc.alias("doc"))


def json_path(text, path: str):
    """A JSON path lookup; a missing key or bad JSON gives null."""
    return F.get_json_object(text if not isinstance(text, str) else F.col(text), path)


def json_value(text: str, path: str):
    """Like :func:`json_path`, but as JSON text: a string keeps its quotes."""
    value = F.try_variant_get(F.try_parse_json(text), path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.to_json(value)).otherwise(json_path(text, path))


def store_json_paths(docs: DataFrame) -> DataFrame:
    valid = F.col("doc").isNotNull()
    return docs.select(
        "partition", "offset",
        F.when(valid, json_path("text", "$.owner")).alias("owner"),
        F.when(valid, json_path("text", "$.email")).alias("email"),
        F.when(valid, json_value("text", "$.store.fruit[0]")).alias("first_fruit"),
        F.when(valid, json_path("text", "$.store.fruit[0].type")).alias("first_fruit_type"),
        F.when(valid, json_path("text", "$.store.bicycle.color")).alias("bicycle_color"),
    )


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return store_documents(topic_text(read_table(spark, folder, "topic_messages"), "store"))


def store_json_paths_query(spark: SparkSession, folder: str) -> DataFrame:
    """Owner, email, first fruit, its type and bicycle colour of store messages."""
    return store_json_paths(_store(spark, folder))


TEEN_OWNERS_SQL_TEMPLATE = "SELECT partition, offset, owner, age FROM {view} WHERE age BETWEEN 13 AND 19"


def store_teen_owners(spark: SparkSession, docs: DataFrame, view: str = "store_owners") -> DataFrame:
    """Register parsed owners as a named view and select ages 13 to 19 in SQL."""
    docs.select("partition", "offset", F.col("doc.owner").alias("owner"),
                F.col("doc.age").alias("age")).createOrReplaceTempView(view)
    return spark.sql(TEEN_OWNERS_SQL_TEMPLATE.format(view=view))


def store_teen_owners_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store owners aged 13 to 19, selected in SQL over a named view."""
    return store_teen_owners(spark, _store(spark, folder))


def store_owners_by_age(docs: DataFrame) -> DataFrame:
    """Owners sorted by numeric age (then partition, offset), numbered; age not returned."""
    age = F.when(F.col("doc").isNotNull(), F.from_json("text", "age double")["age"])
    aged = docs.select("partition", "offset", F.col("doc.owner").alias("owner"), age.alias("age")).where(
        F.abs("age") < float("inf"))
    ranked = with_position(aged, [F.col("age"), F.col("partition"), F.col("offset")])
    return ranked.select("position", "owner")


def store_owners_by_age_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store owners numbered by numeric age, without the age."""
    return store_owners_by_age(_store(spark, folder))


def store_json_schema(lines: DataFrame, view: str = "store_messages") -> DataFrame:
    """Field paths of the messages with their type and how many messages fill them.

    The messages are also offered as a temporary view, parsed by the schema found (column ``message``).
    """
    # The schema has one entry per field, so it is small enough for the driver, which needs it to plan the view.
    fields = json_fields(lines)
    rows = fields.collect()
    schema = fields_schema([(tuple(r["steps"]), r["type"]) for r in rows])
    lines.select("partition", "offset", F.from_json("text", schema).alias("message")).createOrReplaceTempView(view)
    listed = lines.sparkSession.createDataFrame(rows, fields.schema)
    path = F.replace(F.array_join("steps", "."), F.lit(".[]"), F.lit("[]"))
    return listed.select(path.alias("path"), "type", "messages")


def store_json_schema_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields the store messages hold, of what type and how often, without a given schema."""
    return store_json_schema(topic_text(read_table(spark, folder, "topic_messages"), "store"))


_METRICS_SQL = r"""
WITH m AS (
  SELECT partition, "offset", ts, decode(value) AS text FROM topic_messages WHERE topic = 'metrics'
), f AS (
  SELECT *, CASE WHEN regexp_replace(text, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS fields FROM m
)
"""

_INT32 = "(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS INTEGER) IS NOT NULL)"

METRICS_ROW_SUM_SQL = _METRICS_SQL + """
SELECT partition, "offset", split_part(text, ',', 1) AS name,
       CAST(coalesce(list_sum(list_transform(fields, lambda t: CASE WHEN """ + _INT32.format(t="t") + """
            THEN CAST(t AS BIGINT) ELSE 0 END)), 0) AS BIGINT) AS total
FROM f
"""

METRICS_BUCKETS_SQL = _METRICS_SQL + """
SELECT CASE WHEN NOT coalesce(""" + _INT32.format(t="token") + """, false) THEN 'not_integer'
            WHEN CAST(token AS BIGINT) > 500 THEN 'above_500' ELSE 'at_most_500' END AS bucket,
       token, count(*) AS n
FROM (SELECT unnest(fields) AS token FROM f) GROUP BY ALL
"""

METRICS_CONTAINS_TOKENS_SQL = _METRICS_SQL + """
SELECT token, count(*) AS n FROM (SELECT unnest(fields) AS token FROM f)
WHERE contains(token, '123') OR contains(token, '456') GROUP BY token
"""

METRICS_FIRST_FIELDS_SQL = _METRICS_SQL + """
SELECT coalesce(string_agg(split_part(text, ',', 1), '' ORDER BY ts, partition, "offset"), '') AS text,
       count(*) AS lines FROM f
"""

_STORE_SQL = """
WITH s AS (
  SELECT partition, "offset", decode(value) AS text FROM topic_messages WHERE topic = 'store'
), j AS (
  SELECT partition, "offset", CASE WHEN json_valid(text) THEN CAST(text AS JSON) END AS doc FROM s
)
"""

STORE_JSON_PATHS_SQL = _STORE_SQL + """
SELECT partition, "offset", doc->>'$.owner' AS owner, doc->>'$.email' AS email,
       CAST(doc->'$.store.fruit[0]' AS VARCHAR) AS first_fruit,
       doc->>'$.store.fruit[0].type' AS first_fruit_type,
       doc->>'$.store.bicycle.color' AS bicycle_color
FROM j
"""

STORE_TEEN_OWNERS_SQL = _STORE_SQL + """
SELECT partition, "offset", doc->>'$.owner' AS owner, CAST(doc->>'$.age' AS BIGINT) AS age FROM j
WHERE json_type(doc->'$.age') IN ('UBIGINT', 'BIGINT') AND CAST(doc->>'$.age' AS BIGINT) BETWEEN 13 AND 19
"""

STORE_OWNERS_BY_AGE_SQL = _STORE_SQL + """
SELECT row_number() OVER (ORDER BY CAST(doc->>'$.age' AS DOUBLE), partition, "offset") AS position,
       doc->>'$.owner' AS owner FROM j
WHERE json_type(doc->'$.age') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
"""
