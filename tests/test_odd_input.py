"""Ordinary but awkward input: line breaks in fields, trailing text, malformed numbers. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from lodestar.functions.logs import with_priority
from lodestar.functions.text import is_int32, is_number, split_dropping_trailing
from lodestar.plans import topics


def lines(spark, texts):
    now = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(0, i, now, t) for i, t in enumerate(texts)], "partition int, offset long, ts timestamp, text string")


def test_a_trailing_newline_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("7",), ("7\n",), ("+7",), ("7\r",)], "t string")
    assert [tuple(r) for r in df.select(is_int32("t"), is_number("t")).collect()] == [
        (True, True), (False, False), (True, True), (False, False)]
    assert topics.metrics_row_sum(lines(spark, ["a,1,700\n"])).first()["total"] == 1
    assert df.limit(1).select(split_dropping_trailing(F.lit("a,,\n"), ",").alias("x")).first()["x"] == ["a", "", "\n"]


def test_metrics_table_keeps_good_fields_and_surplus(spark):
    rows = topics.metrics_table(lines(spark, ["a,1,2,3,4,5", "b,1.5, 7,2147483648,,-5,x,,y,", "c"])).orderBy("offset").collect()
    assert [tuple(r)[2:] for r in rows] == [
        ("a", 1, 2, 3, 4, 5, None, True), ("b", None, None, None, None, -5, "x,,y,", False), ("c", None, None, None, None, None, None, False)]


def test_only_whole_json_documents_count(spark):
    texts = ['{"owner":"a","age":15.5,"store":{"fruit":["apple"]}}', '{"owner":"c","age":14} x', '{"owner":"d","age":14}, "b":2',
             '{"owner":"e","age":"14"}', '{"owner":"f","age":14,"store":{"fruit":[{"type":"pear","b":1}]}} ', "[1]", "", "{", '{"owner":"g","age":2}],[{}']
    docs = topics.store_documents(lines(spark, texts))
    assert [r["owner"] for r in topics.store_owners_by_age(docs).orderBy("position").collect()] == ["f", "a"]
    paths = {r["offset"]: (r["owner"], r["first_fruit"]) for r in topics.store_json_paths(docs).collect()}
    assert paths == {0: ("a", '"apple"'), 1: (None, None), 2: (None, None), 3: ("e", None), 4: ("f", '{"type":"pear","b":1}'), 5: (None, None),
                     6: (None, None), 7: (None, None), 8: (None, None)}


def test_syslog_priority_is_read_only_at_the_start(spark):
    line = "Mar  5 01:02:03 node07-12 sshd[4242]: text <7> more"
    starts = ["", "<0>", "<38>", "<191>", "<192>", "<013>", "<>", "<13> ", "<13"]
    df = spark.createDataFrame([(s + line,) for s in starts], "message string")
    assert sorted((r["priority"], r["facility_name"], r["severity_name"]) for r in with_priority(df).collect()) == [
        (0, "kernel", "emergency"), (13, "user-level", "notice"), (38, "security/authorization", "informational"), (191, "local7", "debug")]
